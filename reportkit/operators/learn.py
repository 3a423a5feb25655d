"""Small learners written as aggregations and joins.

* ``naive_bayes_fit`` / ``naive_bayes_predict``: a multinomial naive Bayes classifier
  over categorical features. Fitting is one grouped count per (feature, label); scoring
  joins each row's features to those counts, so only labels seen with at least one of
  a row's features are candidates, and no rows x labels product is formed.
* ``shrunk_rate``: a rate per group pulled towards a parent rate by a pseudo-count
  (Beta-binomial smoothing), for groups with little history.
* ``robust_baseline``: per-series median and median absolute deviation from
  fixed-size quantile sketches, and the robust z-score of each point.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class NaiveBayesModel:
    priors: DataFrame       # label, n_label, log_prior
    features: DataFrame     # ftype, fvalue, label, n
    type_totals: DataFrame  # label, ftype, n_total
    vocab: DataFrame        # ftype, v
    alpha: float


def naive_bayes_fit(labelled: DataFrame, label: str, features: str, alpha: float = 1.0) -> NaiveBayesModel:
    """Fit from rows with a ``label`` and ``features`` (array of struct<ftype, fvalue>)."""
    rows = labelled.select(F.col(label).alias("label"), F.explode(features).alias("f")).select(
        "label", F.col("f.ftype").alias("ftype"), F.col("f.fvalue").alias("fvalue"))
    rows = rows.where(F.col("fvalue").isNotNull())
    feats = rows.groupBy("ftype", "fvalue", "label").agg(F.count(F.lit(1)).alias("n"))
    totals = feats.groupBy("label", "ftype").agg(F.sum("n").alias("n_total"))
    vocab = feats.groupBy("ftype").agg(F.count_distinct("fvalue").alias("v"))
    counts = labelled.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n_label"))
    total = counts.agg(F.sum("n_label").alias("_all"))
    priors = counts.crossJoin(F.broadcast(total)).select(
        "label", "n_label", F.log(F.col("n_label") / F.col("_all")).alias("log_prior"))
    return NaiveBayesModel(priors, feats, totals, vocab, alpha)


def naive_bayes_predict(model: NaiveBayesModel, rows: DataFrame, row_id: str, features: str) -> DataFrame:
    """Best label per row: ``row_id, label, log_score, probability, matched_features``.

    ``probability`` is normalised over the row's candidate labels. Rows none of whose
    features were seen in training get no prediction.
    """
    a = model.alpha
    f = rows.select(row_id, F.explode(features).alias("f")).select(
        row_id, F.col("f.ftype").alias("ftype"), F.col("f.fvalue").alias("fvalue")).where(
        F.col("fvalue").isNotNull())
    per_type = f.groupBy(row_id, "ftype").agg(F.count(F.lit(1)).alias("k"))
    n_feats = per_type.groupBy(row_id).agg(F.sum("k").alias("k_all"))
    hits = f.join(model.features, ["ftype", "fvalue"])
    cand = hits.groupBy(row_id, "label").agg(F.sum(F.log(F.col("n") + F.lit(a))).alias("hit_log"),
                                             F.count(F.lit(1)).alias("matched"))
    # Denominator term: sum over the row's feature types of k_t * log(N_ct + alpha * V_t).
    denom = (cand.select(row_id, "label").join(per_type, row_id)
             .join(model.type_totals, ["label", "ftype"], "left").join(model.vocab, "ftype", "left")
             .groupBy(row_id, "label")
             .agg(F.sum(F.col("k") * F.log(F.coalesce("n_total", F.lit(0)) + F.lit(a) * F.coalesce("v", F.lit(1))))
                  .alias("denom_log")))
    scored = (cand.join(denom, [row_id, "label"]).join(n_feats, row_id).join(model.priors, "label")
              .withColumn("log_score", F.col("log_prior") + F.col("hit_log")
                          + (F.col("k_all") - F.col("matched")) * F.lit(math.log(a))
                          - F.col("denom_log")))
    best = scored.groupBy(row_id).agg(
        F.max_by(F.struct("label", "matched"), F.struct("log_score", F.col("label"))).alias("_best"),
        F.max("log_score").alias("_max"))
    norm = (scored.join(best.select(row_id, "_max"), row_id)
            .groupBy(row_id).agg(F.sum(F.exp(F.col("log_score") - F.col("_max"))).alias("_z")))
    return (best.join(norm, row_id)
            .select(row_id, F.col("_best.label").alias("label"), F.col("_max").alias("log_score"),
                    (F.lit(1.0) / F.col("_z")).alias("probability"),
                    F.col("_best.matched").alias("matched_features")))


def shrunk_rate(successes: Column, trials: Column, prior_rate: Column, strength: float,
                strength_col: Column | None = None) -> Column:
    """(successes + k * prior_rate) / (trials + k), with k = ``strength_col`` or ``strength``."""
    k = strength_col if strength_col is not None else F.lit(strength)
    return (successes + k * prior_rate) / (trials + k)


def robust_baseline(points: DataFrame, series: list[str], value: str, accuracy: int = 10_000) -> DataFrame:
    """Per series: median, MAD, and for each point the robust z-score.

    Adds ``usual`` (median), ``spread`` (median absolute deviation) and ``score`` =
    (value - usual) / max(1.4826 * spread, 1). Quantiles come from fixed-size
    sketches, so a very long series costs no more memory than a short one.
    """
    med = points.groupBy(*series).agg(F.percentile_approx(value, 0.5, accuracy).alias("usual"))
    with_med = points.join(med, series)
    mad = with_med.groupBy(*series).agg(
        F.percentile_approx(F.abs(F.col(value) - F.col("usual")), 0.5, accuracy).alias("spread"))
    out = with_med.join(mad, series)
    scale = F.greatest(F.lit(1.4826) * F.col("spread"), F.lit(1.0))
    return out.withColumn("score", (F.col(value) - F.col("usual")) / scale)
