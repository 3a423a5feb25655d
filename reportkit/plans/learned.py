"""Learned jobs: category suggestions, filing-risk scores and sign-off volume anomalies.

Each learns from the tables themselves with the small learners in
``reportkit.operators.learn``; fitting and scoring are grouped counts and joins, so they
scale with the tables like the reports do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.functions.periods import month_start
from reportkit.functions.text import is_blank, text_key
from reportkit.operators.learn import naive_bayes_fit, naive_bayes_predict, robust_baseline, shrunk_rate
from reportkit.plans.compliance import YEARLY_AS_OF, grades_for, reporting_as_of_dates
from reportkit.plans.productivity import FIRST_LEVEL, specialists
from reportkit.session import checkpoint_dir
from reportkit.sources import load

# Equipment category suggestions ------------------------------------------------------

def equipment_features(units: DataFrame) -> DataFrame:
    """Add ``features``: device name, function, owner and each comma-separated location part."""
    loc_parts = F.coalesce(F.split(F.lower(F.col("location")), r",\s*"), F.array().cast("array<string>"))
    loc = F.transform(loc_parts, lambda t: F.struct(F.lit("location").alias("ftype"), F.trim(t).alias("fvalue")))
    fixed = F.array(
        F.struct(F.lit("name").alias("ftype"), F.col("name").alias("fvalue")),
        F.struct(F.lit("function").alias("ftype"), text_key("function").alias("fvalue")),
        F.struct(F.lit("owner").alias("ftype"), text_key("owner").alias("fvalue")))
    return units.withColumn("features", F.concat(fixed, loc))


def suggest_categories(labelled: DataFrame, unlabelled: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Naive Bayes category suggestion for ``unlabelled`` records, learned from ``labelled``.

    Categories are learned by text key and shown in their least stored spelling.
    """
    train = equipment_features(labelled).withColumn("_label", text_key("category"))
    model = naive_bayes_fit(train, "_label", "features", alpha)
    shown = train.groupBy("_label").agg(F.min("category").alias("suggested_category"))
    pred = naive_bayes_predict(model, equipment_features(unlabelled), "universal_id", "features")
    pred = pred.join(shown, pred["label"] == shown["_label"]).drop("_label", "label")
    return (unlabelled.select("universal_id", "name", "function", "location", "owner")
            .join(pred, "universal_id", "left")
            .select("universal_id", "name", "function", "location", "owner", "suggested_category",
                    "probability", "matched_features"))


def equipment_category_inference(spark: SparkSession, source_dir: str) -> DataFrame:
    """A suggested category, with its probability, for every record whose category is missing."""
    units = load(spark, source_dir, "equipment_units")
    return suggest_categories(units.where(~is_blank("category")), units.where(is_blank("category")))


# Filing risk --------------------------------------------------------------------------

def yearly_outcomes(grades: DataFrame) -> DataFrame:
    """Per (entity, reporting year): ``violated`` = no graded pair of that year was on time."""
    return (grades.groupBy("entity_id", "period_year")
            .agg(F.min("predpr").alias("enterprise"), F.min("type").alias("best_type"))
            .withColumn("violated", (F.col("best_type") > 0).cast("int")))


# Candidate pseudo-counts for the entity and enterprise levels; the pair that best
# predicts later years from earlier ones is used.
ENTITY_STRENGTHS = (0.5, 1.0, 2.0, 4.0, 8.0, 16.0, 64.0, 1e6)
ENTERPRISE_STRENGTHS = (1.0, 5.0, 20.0, 100.0, 1e6)


def _scored(history: DataFrame, grid: DataFrame) -> DataFrame:
    """Per (entity, strength pair): risk from ``history``, plus the entity's stats."""
    overall = history.agg((F.sum("violated") / F.count(F.lit(1))).alias("_global"))
    ent = (history.groupBy("enterprise").agg(F.sum("violated").alias("_ev"), F.count(F.lit(1)).alias("_en"))
           .crossJoin(F.broadcast(overall)).crossJoin(F.broadcast(grid))
           .select("enterprise", "s_entity", "s_enterprise",
                   shrunk_rate(F.col("_ev"), F.col("_en"), F.col("_global"), 0.0, F.col("s_enterprise"))
                   .alias("enterprise_rate")))
    last = (history.groupBy("entity_id")
            .agg(F.max_by("best_type", "period_year").alias("last_type"), F.max("period_year").alias("last_year"),
                 F.count(F.lit(1)).alias("years_observed"), F.sum("violated").alias("past_violations"),
                 F.min("enterprise").alias("enterprise")))
    scored = (last.crossJoin(F.broadcast(grid)).crossJoin(F.broadcast(overall))
              .join(ent, ["enterprise", "s_entity", "s_enterprise"], "left"))
    prior = F.coalesce(F.col("enterprise_rate"), F.col("_global"))
    return scored.withColumn("risk", shrunk_rate(F.col("past_violations"), F.col("years_observed"), prior, 0.0,
                                                 F.col("s_entity")))


def strength_grid(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(a, b) for a in ENTITY_STRENGTHS for b in ENTERPRISE_STRENGTHS],
                                 "s_entity double, s_enterprise double")


def choose_strengths(outcomes: DataFrame) -> tuple[float, float]:
    """The strength pair with the least Brier score predicting each later year from earlier ones."""
    spark = outcomes.sparkSession
    grid = strength_grid(spark)
    years = sorted(r[0] for r in outcomes.select("period_year").distinct().collect())
    losses = None
    for year in years[1:]:
        scored = _scored(outcomes.where(F.col("period_year") < year), grid)
        target = outcomes.where(F.col("period_year") == year).select("entity_id", "violated")
        loss = (scored.join(target, "entity_id")
                .groupBy("s_entity", "s_enterprise")
                .agg(F.sum((F.col("risk") - F.col("violated")) ** 2).alias("sq"), F.count(F.lit(1)).alias("n")))
        losses = loss if losses is None else losses.unionByName(loss)
    if losses is None:
        return 2.0, 5.0
    best = (losses.groupBy("s_entity", "s_enterprise").agg((F.sum("sq") / F.sum("n")).alias("brier"))
            .orderBy("brier", F.col("s_entity").desc(), F.col("s_enterprise").desc()).first())
    return best["s_entity"], best["s_enterprise"]


def risk_scores(outcomes: DataFrame, strengths: tuple[float, float] | None = None) -> DataFrame:
    """Risk that an entity's next statement is missing, unconfirmed or late.

    The entity's past violation rate is shrunk towards its enterprise's rate, which
    is shrunk towards the overall rate. The two pseudo-counts are learned: those that
    best predict each later year of the history from the years before it.
    """
    s_entity, s_enterprise = strengths or choose_strengths(outcomes)
    grid = outcomes.sparkSession.createDataFrame([(float(s_entity), float(s_enterprise))],
                                                 "s_entity double, s_enterprise double")
    risk = F.col("risk")
    return _scored(outcomes, grid).select(
        "entity_id", "enterprise", "years_observed", "past_violations", "last_year",
        F.col("last_type").cast("int").alias("last_type"), risk.alias("risk"),
        F.when(risk >= 2 / 3, "high").when(risk >= 1 / 3, "medium").otherwise("low").alias("risk_band"))


def late_filing_risk(spark: SparkSession, source_dir: str, as_of_dates=None) -> DataFrame:
    """Each eligible entity's risk of a missing, unconfirmed or late next statement.

    Learns from every reporting year in the tables unless ``as_of_dates`` names run dates.
    The graded outcomes are written once, because choosing the strengths reads them for
    every year.
    """
    dates = as_of_dates or reporting_as_of_dates(load(spark, source_dir, "filings")) or YEARLY_AS_OF
    checkpoint_dir(spark)
    return risk_scores(yearly_outcomes(grades_for(spark, source_dir, list(dates))).checkpoint(eager=True))


# Sign-off volume anomalies -----------------------------------------------------------

def monthly_signoffs(approvals: DataFrame) -> DataFrame:
    """Level-1 sign-offs per signer and month, with zero months filled between first and last."""
    counts = (approvals.where(F.col("level") == FIRST_LEVEL)
              .groupBy(text_key("login").alias("signer"), month_start("created_at").alias("month"))
              .agg(F.count(F.lit(1)).alias("signoffs")))
    span = counts.groupBy("signer").agg(F.min("month").alias("_lo"), F.max("month").alias("_hi"))
    months = span.select("signer", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return (months.join(counts, ["signer", "month"], "left")
            .select("signer", "month", F.coalesce("signoffs", F.lit(0)).alias("signoffs")))


def volume_anomalies(monthly: DataFrame, threshold: float = 3.5) -> DataFrame:
    scored = robust_baseline(monthly, ["signer"], "signoffs")
    return scored.withColumn("is_anomaly", F.abs(F.col("score")) >= threshold)


def signoff_volume_anomalies(spark: SparkSession, source_dir: str, threshold: float = 3.5) -> DataFrame:
    """Signer-months whose level-1 volume departs from the signer's median by a robust z-score."""
    scored = volume_anomalies(monthly_signoffs(load(spark, source_dir, "approvals")), threshold)
    spec = specialists(load(spark, source_dir, "org_units")).select(text_key("login").alias("signer")).distinct()
    spec = spec.withColumn("is_specialist", F.lit(True))
    return (scored.join(spec, "signer", "left")
            .select("signer", "month", "signoffs", "usual", "spread", "score", "is_anomaly",
                    F.coalesce("is_specialist", F.lit(False)).alias("is_specialist")))
