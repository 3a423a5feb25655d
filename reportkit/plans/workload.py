"""How much approval work waits and how much is to come: the month-end backlog and a forecast of sign-offs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reportkit.functions.periods import Period, date_literal, month_start, ts_literal
from reportkit.functions.text import literal_key, text_in, text_key
from reportkit.operators.dedup import null_safe_join
from reportkit.plans.productivity import FIRST_LEVEL, REPORTED_DOC_TYPES, specialists
from reportkit.session import checkpoint_dir
from reportkit.sources import load
from reportkit.sources.tables import literal_rows

# The months of the history.
HISTORY = Period.of("2023-01-01", "2025-07-01")
# Months that are forecast: the last year of the history and the month after it.
FORECAST = Period.of("2024-07-01", "2025-08-01")
# Weights of the newest month that the forecast chooses from.
NEWEST_WEIGHTS = (0.05, 0.1, 0.2, 0.35, 0.5, 0.75, 1.0)


def months_of(spark: SparkSession, period: Period) -> DataFrame:
    """First days of the months in ``period``."""
    start, last = date_literal(period.start.date()), date_literal((period.end - dt.timedelta(days=1)).date())
    return spark.range(1).select(F.explode(F.sequence(start, last, F.expr("interval 1 month"))).alias("month"))


# Backlog -------------------------------------------------------------------------------

def month_end_backlog(projects: DataFrame, approvals: DataFrame, period: Period = HISTORY) -> DataFrame:
    """Documents of each kind that began to wait, were confirmed, and were waiting at each month end.

    A document adds itself and its starting time to its kind in the month of its first sign-off and takes
    both back in the month of its confirmation. Running sums over the months then give the number
    waiting and, from the summed starting times, their mean age.
    """
    first = approvals.groupBy(text_key("project_id").alias("_pk")).agg(F.min("created_at").alias("first"))
    waiting = (projects.select(text_key("project_id").alias("_pk"), text_key("doc_type").alias("_kind"), "confirmed_at").join(first, "_pk")
               .where(F.col("confirmed_at").isNull() | (F.col("confirmed_at") > F.col("first"))))
    start = F.timestamp_diff("MICROSECOND", ts_literal(period.start), F.col("first")).cast("decimal(20,0)").alias("start")
    change = lambda moment, opened, closed: F.struct(month_start(moment).alias("month"), F.lit(opened).alias("opened"), F.lit(closed).alias("closed"))
    changes = (waiting.select("_kind", start, F.explode(F.array(change("first", 1, 0), change("confirmed_at", 0, 1))).alias("c"))
               .where(F.col("c.month").isNotNull())
               # what happened before the period counts as one month before it
               .select("_kind", "start", "c.opened", "c.closed", F.greatest("c.month", F.add_months(date_literal(period.start.date()), -1)).alias("month"))
               .groupBy("_kind", "month").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"),
                                              F.sum(F.col("start") * (F.col("opened") - F.col("closed"))).alias("starts")))

    covered = Period(period.start - dt.timedelta(days=1), period.end)
    grid = changes.select("_kind").distinct().crossJoin(F.broadcast(months_of(projects.sparkSession, covered).select(month_start("month").alias("month"))))
    so_far = Window.partitionBy("_kind").orderBy("month")  # one row for each month
    filled = null_safe_join(grid, changes, ["_kind", "month"], "left").na.fill(0, ["opened", "closed"])
    sums = filled.select("*", F.sum(F.col("opened") - F.col("closed")).over(so_far).alias("pending"),
                         F.sum(F.coalesce("starts", F.lit(0))).over(so_far).alias("_starts"))
    month_end = F.timestamp_diff("MICROSECOND", ts_literal(period.start), F.add_months("month", 1).cast("timestamp_ntz"))
    age = (month_end - F.col("_starts").cast("double") / F.col("pending")) / F.lit(86_400_000_000.0)
    kinds = projects.groupBy(text_key("doc_type").alias("_kind")).agg(F.min("doc_type").alias("doc_type"))
    shown = sums.where(period.contains("month") & F.expr("opened > 0 OR closed > 0 OR pending > 0"))
    return null_safe_join(shown, kinds, ["_kind"]).select(
        "month", "doc_type", "opened", "closed", "pending", F.when(F.col("pending") > 0, age).alias("mean_age_days"))


def approval_backlog_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents waiting for confirmation at every month end, by kind, and for how long."""
    return month_end_backlog(load(spark, source_dir, "projects"), load(spark, source_dir, "approvals"))


# Forecast ------------------------------------------------------------------------------

def monthly_workload(org: DataFrame, projects: DataFrame, approvals: DataFrame) -> DataFrame:
    """First-level sign-offs by access specialists per month and reported kind (``month``, ``_kind``, ``actual``)."""
    logins = specialists(org).select(text_key("login").alias("_lk")).distinct()
    kinds = projects.where(text_in("doc_type", REPORTED_DOC_TYPES)).select(text_key("project_id").alias("_pk"), text_key("doc_type").alias("_kind"))
    signs = approvals.where(F.col("level") == FIRST_LEVEL).select(
        text_key("login").alias("_lk"), text_key("project_id").alias("_pk"), month_start("created_at").alias("month"))
    # sign-offs are counted per document before they meet the documents
    per_document = signs.join(logins, "_lk", "left_semi").groupBy("_pk", "month").agg(F.count(F.lit(1)).alias("n"))
    return per_document.join(kinds, "_pk").groupBy("month", "_kind").agg(F.sum("n").alias("actual"))


def smoothed_forecast(series: DataFrame, weights: Sequence[float] = NEWEST_WEIGHTS) -> DataFrame:
    """``series`` (``month``, ``_kind``, ``actual`` for every month) with a ``forecast`` from earlier months alone.

    Exponential smoothing: a forecast is the mean of all earlier months, each weighing less than the one
    after it. How fast the weights fall is chosen for each month by the squared errors, over all kinds,
    of the forecasts before it. The series holds one row for each month and kind, whatever the data's size.
    """
    levels = literal_rows(series.sparkSession, T.StructType.fromDDL("alpha double"), [(w,) for w in weights])
    age = F.months_between("month", "_earlier") - 1
    earlier = series.select("_kind", F.col("month").alias("_earlier"), F.col("actual").alias("_past"))
    weight = F.pow(F.lit(1.0) - F.col("alpha"), age)
    guesses = (series.join(earlier, "_kind").where("_earlier < month").crossJoin(F.broadcast(levels))
               .groupBy("month", "_kind", "alpha").agg(F.first("actual").alias("actual"), (F.sum(weight * F.col("_past")) / F.sum(weight)).alias("guess")))
    before = Window.partitionBy("alpha").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    errors = guesses.groupBy("month", "alpha").agg(F.sum(F.pow(F.col("actual") - F.col("guess"), 2)).alias("_error"))
    past = errors.select("month", "alpha", F.coalesce(F.sum("_error").over(before), F.lit(0.0)).alias("_errors"))
    chosen = past.groupBy("month").agg(F.min_by("alpha", F.struct("_errors", "alpha")).alias("alpha"))
    best = guesses.join(chosen, ["month", "alpha"]).select("month", "_kind", F.col("guess").alias("forecast"))
    return series.join(best, ["month", "_kind"], "left").withColumn("forecast", F.coalesce("forecast", F.lit(0.0)))


def forecast_workload(org: DataFrame, projects: DataFrame, approvals: DataFrame, history: Period = HISTORY,
                      shown: Period = FORECAST) -> DataFrame:
    """Actual and expected sign-offs per month and reported kind; ``actual`` is NULL after the history."""
    spark = org.sparkSession
    kinds = literal_rows(spark, T.StructType.fromDDL("doc_type string, _kind string"), [(k, literal_key(k)) for k in REPORTED_DOC_TYPES])
    months = months_of(spark, Period(history.start, max(history.end, shown.end)))
    known = F.when(F.col("month") < date_literal(history.end.date()), F.coalesce("actual", F.lit(0)))
    series = (months.crossJoin(F.broadcast(kinds)).join(monthly_workload(org, projects, approvals), ["month", "_kind"], "left")
              .withColumn("actual", known).checkpoint(eager=True))  # read several times below
    return smoothed_forecast(series).where(shown.contains("month")).select("month", "doc_type", "actual", "forecast")


def specialist_workload_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected first-level sign-offs by access specialists per document kind, for staffing next month."""
    checkpoint_dir(spark)
    return forecast_workload(*[load(spark, source_dir, t) for t in ("org_units", "projects", "approvals")])


# DuckDB statement of the backlog.
APPROVAL_BACKLOG_BY_MONTH_SQL = """
WITH waiting AS (
    SELECT lower(rtrim(p.doc_type, ' ')) AS kind, p.confirmed_at, s.first
    FROM projects p JOIN (SELECT lower(rtrim(project_id, ' ')) AS pk, min(created_at) AS first FROM approvals GROUP BY 1) s
      ON s.pk = lower(rtrim(p.project_id, ' '))
    WHERE p.confirmed_at IS NULL OR p.confirmed_at > s.first
),
months AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2025-06-01', INTERVAL 1 MONTH)) AS DATE) AS month),
kinds AS (SELECT lower(rtrim(doc_type, ' ')) AS kind, min(doc_type) AS doc_type FROM projects GROUP BY 1),
counted AS (
    SELECT m.month, w.kind,
           count(*) FILTER (WHERE date_trunc('month', first) = m.month) AS opened,
           count(*) FILTER (WHERE date_trunc('month', confirmed_at) = m.month) AS closed,
           count(*) FILTER (WHERE first < m.month + INTERVAL 1 MONTH
                            AND (confirmed_at IS NULL OR confirmed_at >= m.month + INTERVAL 1 MONTH)) AS pending,
           avg(epoch_us(m.month + INTERVAL 1 MONTH) - epoch_us(first)) FILTER (
               WHERE first < m.month + INTERVAL 1 MONTH AND (confirmed_at IS NULL OR confirmed_at >= m.month + INTERVAL 1 MONTH)) / 86400e6 AS age
    FROM months m CROSS JOIN waiting w GROUP BY ALL
)
SELECT c.month, k.doc_type, CAST(opened AS BIGINT) AS opened, CAST(closed AS BIGINT) AS closed, CAST(pending AS BIGINT) AS pending,
       age AS mean_age_days
FROM counted c JOIN kinds k ON k.kind IS NOT DISTINCT FROM c.kind WHERE opened > 0 OR closed > 0 OR pending > 0"""
