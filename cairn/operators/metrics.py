"""Ranking and classification metrics computed as distributed aggregates.

Curves are built from per-score counts: scores are collapsed to one row per
distinct value first, then cumulative counts come from the skew-safe running
totals, so no step sorts every row in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators.windows import running_totals


def score_counts(df: DataFrame, positive: Column, score: Column, by: Sequence[str] = ()) -> DataFrame:
    """Per (by..., score): positives and negatives."""
    return df.groupBy(*by, score.alias("score")).agg(
        F.sum(positive.cast("long")).alias("pos"), F.sum((~positive).cast("long")).alias("neg")
    )


def roc_auc_from_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """AUC per group: P(score of a positive > score of a negative), ties one half."""
    cum = running_totals(counts, list(by), ["score"], {"neg_below": ("sum", F.col("neg"))})
    return cum.groupBy(*by).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("_wins"),
    ).select(
        *by,
        "positives",
        "negatives",
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("_wins") / (F.col("positives") * F.col("negatives"))).alias("auc"),
    )


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    return roc_auc_from_counts(score_counts(df, F.col(label) == 1, F.col(score), by), by)


def precision_recall_points(counts: DataFrame) -> DataFrame:
    """Per distinct threshold t (score >= t): TP, FP, precision, recall, and the previous point.

    ``counts`` has one row per score with ``pos``/``neg``. The previous point
    (next higher threshold) comes from exclusive totals; above the top score
    it is (recall 0, precision 1).
    """
    cum = running_totals(
        counts,
        [],
        [F.col("score").desc()],
        {"tp": ("sum", F.col("pos")), "fp": ("sum", F.col("neg"))},
        inclusive=True,
    )
    total_pos = counts.agg(F.sum("pos")).first()[0] or 0
    tp, fp = F.col("tp"), F.col("fp")
    ptp, pfp = tp - F.col("pos"), fp - F.col("neg")
    recall = tp / F.lit(total_pos) if total_pos else F.lit(None).cast("double")
    prev_recall = ptp / F.lit(total_pos) if total_pos else F.lit(None).cast("double")
    return cum.select(
        "score",
        "tp",
        "fp",
        (tp / (tp + fp)).alias("precision"),
        recall.alias("recall"),
        F.when(ptp + pfp > 0, ptp / (ptp + pfp)).otherwise(F.lit(1.0)).alias("prev_precision"),
        prev_recall.alias("prev_recall"),
    )


def pr_auc_from_counts(counts: DataFrame) -> float | None:
    pts = precision_recall_points(counts)
    area = (F.col("recall") - F.col("prev_recall")) * (F.col("precision") + F.col("prev_precision")) / 2
    return pts.agg(F.sum(area)).first()[0]


def log_loss(df: DataFrame, prob_true: Column, eps: float = 1e-15) -> float | None:
    p = F.least(F.greatest(prob_true, F.lit(eps)), F.lit(1 - eps))
    return df.agg(F.avg(-F.log(p))).first()[0]


def binary_log_loss(df: DataFrame, label: Column, prob: Column, eps: float = 1e-15) -> float | None:
    p = F.least(F.greatest(prob, F.lit(eps)), F.lit(1 - eps))
    return df.agg(F.avg(-(label * F.log(p) + (F.lit(1) - label) * F.log(F.lit(1) - p)))).first()[0]


def rmse(df: DataFrame, actual: Column, predicted: Column) -> float | None:
    err = actual - predicted
    return df.agg(F.sqrt(F.avg(err * err))).first()[0]
