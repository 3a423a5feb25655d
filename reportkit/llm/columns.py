"""Add columns computed from whole texts to a DataFrame, in one pass and without a join."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from reportkit.llm.text import slices


def free_name(frame: DataFrame, wish: str) -> str:
    """`wish`, with underscores appended until no column of `frame` has that name in any case."""
    taken = {c.lower() for c in frame.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def with_text_struct(frame: DataFrame, column: str, name: str, fields: str,
                     compute: Callable[[pa.Array], dict[str, object]], keep: list[str] | None = None) -> DataFrame:
    """`frame` with a struct column `name` that `compute` derives from the texts in `column`.

    `compute` gets an Arrow array of texts (nulls included) and returns one array for each
    field of the DDL string `fields`. `keep` names the columns to carry along, all by
    default. Rows pass one by one, so repeated rows and null keys stay as they are, and the
    work is a scan: no row is shuffled.
    """
    kept = frame.columns if keep is None else keep
    inner = T.StructType.fromDDL(fields)
    schema = T.StructType([*(frame.schema[c] for c in kept), T.StructField(name, inner)])
    # Spark prescribes the Arrow types of the session, such as large strings or time zones.
    struct = to_arrow_schema(inner)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, column):
            values = compute(part[column])
            arrays = [pa.array(values[f.name], f.type) if not isinstance(values[f.name], pa.Array)
                      else values[f.name].cast(f.type) for f in struct]
            made = pa.StructArray.from_arrays(arrays, fields=list(struct))
            yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), made], names=[*kept, name])

    source = frame if keep is None else frame.select(*dict.fromkeys([*kept, column]))
    return source.mapInArrow(run, schema)
