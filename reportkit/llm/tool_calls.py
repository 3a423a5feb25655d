"""Link tool calls with their results, order them, check their arguments and write canonical JSON."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportkit.session import work_dir

_TYPES = {"object": dict, "array": list, "string": str, "integer": int, "number": (int, float), "boolean": bool, "null": type(None)}


def schema_errors(value: object, schema: dict, at: str = "arguments") -> list[str]:
    """What in `value` breaks a JSON schema; knows `type`, `enum`, `properties`, `required`, `additionalProperties` and `items`."""
    kind = schema.get("type")
    if kind and (not isinstance(value, _TYPES[kind]) or (isinstance(value, bool) and kind in ("integer", "number"))):
        return [f"{at} is not of type {kind}"]
    found = [f"{at} is not one of the allowed values"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{at}.{name} is missing" for name in schema.get("required", []) if name not in value]
        for name, part in sorted(value.items()):
            if name in known:
                found += schema_errors(part, known[name], f"{at}.{name}")
            elif schema.get("additionalProperties") is False:
                found.append(f"{at}.{name} is not known")
    if isinstance(value, list) and "items" in schema:
        found += [error for i, part in enumerate(value) for error in schema_errors(part, schema["items"], f"{at}[{i}]")]
    return found


def canonical(value: object) -> str:
    """JSON without spaces, with sorted names, so that equal values have equal texts."""
    return json.dumps(value, ensure_ascii=False, sort_keys=True, separators=(",", ":"), allow_nan=False)


def _steps(calls: DataFrame) -> DataFrame:
    """The place of each call (`conv_id`, `call_id`, `step`) in an order that puts calls after those they need.

    Calls without open needs form the first step, those that need only these the next, and so on:
    one round of joins per step. What is left when no call is ready waits on itself and gets none.
    """
    spark = calls.sparkSession
    folder = work_dir(spark, "tool-calls", fresh=True)

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    key = ["conv_id", "call_id"]
    waiting = stored(calls.select(*key), "calls-0")
    needs = calls.select(*key, F.explode("needs").alias("need")).distinct()
    # a need that names no call of the conversation cannot hold anything up
    needs = stored(needs.join(waiting.toDF("conv_id", "need"), ["conv_id", "need"], "left_semi").select(*key, "need"), "needs-0")
    steps, step = None, 0
    while True:
        ready = stored(waiting.join(needs, key, "left_anti").withColumn("step", F.lit(step)), f"step-{step}")
        if ready.isEmpty():
            break
        steps = ready if steps is None else steps.union(ready)
        if needs.isEmpty():
            break
        step += 1
        waiting = stored(waiting.join(ready, key, "left_anti"), f"calls-{step}")
        needs = stored(needs.join(ready.select("conv_id", F.col("call_id").alias("need")), ["conv_id", "need"], "left_anti")
                       .select(*key, "need"), f"needs-{step}")
    return ready if steps is None else steps


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row for each call ID of a conversation, with its result, place, errors and canonical JSON.

    `calls` has `conv_id`, `turn`, `call_id`, `name`, `arguments` (JSON text) and `needs` (IDs of calls whose
    results it uses, or null); `results` has `conv_id`, `turn`, `call_id` and `content`. Of repeated calls or
    results with one ID the earliest counts, ties going to the smaller text. Rows without a
    conversation or call ID cannot be linked and are left out.

    Returns `conv_id`, `call_id`, `turn`, `step` (a call's step is above that of every call it needs; null
    if it waits on itself), `status` (`answered`, `unanswered`, or `unasked` for a result without a
    call), `errors` and `exchange`, the canonical JSON of the call and its result.
    """
    key = ["conv_id", "call_id"]

    def earliest(rows: DataFrame, *columns: str) -> DataFrame:
        first = F.min(F.struct(F.coalesce("turn", F.lit((1 << 63) - 1)).alias("at"), *columns))
        return rows.dropna(subset=key).groupBy(*key).agg(first.alias("first")).select(*key, *(F.col("first")[c].alias(c) for c in columns))

    calls = earliest(calls.withColumn("needs", F.coalesce("needs", F.array().cast("array<string>"))), "turn", "name", "arguments", "needs")
    answers = earliest(results, "turn", "content").withColumnRenamed("turn", "answered_at").withColumn("has_result", F.lit(True))
    linked = (calls.join(_steps(calls), key, "left").withColumn("has_call", F.lit(True))
              .join(answers.hint("shuffle_hash"), key, "full_outer"))
    linked = linked.select(
        *key, F.coalesce("turn", "answered_at").alias("turn"), "step",
        F.when(F.col("has_call").isNull(), "unasked").when(F.col("has_result").isNull(), "unanswered").otherwise("answered").alias("status"),
        "name", "arguments", "content")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors, exchanges = [], []
            for call_id, status, name, arguments, content in zip(*(batch[c].to_pylist() for c in ("call_id", "status", "name", "arguments", "content"))):
                found, value = [], None
                if status != "unasked":
                    try:
                        value = json.loads(arguments or "")
                        canonical(value)
                    except (ValueError, RecursionError):
                        value, found = None, ["arguments are not JSON"]
                    else:
                        found = schema_errors(value, schemas[name]) if name in schemas else [f"no tool is named {name}"]
                errors.append(found)
                exchanges.append(canonical({"arguments": value, "id": call_id, "name": name, "result": content}))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("conv_id", "call_id", "turn", "step", "status")), pa.array(errors, pa.list_(pa.string())), pa.array(exchanges, pa.string())],
                names=["conv_id", "call_id", "turn", "step", "status", "errors", "exchange"])

    types = dict(linked.dtypes)
    schema = ", ".join(f"{c} {types[c]}" for c in ("conv_id", "call_id", "turn", "step", "status"))
    return linked.mapInArrow(write, f"{schema}, errors array<string>, exchange string")
