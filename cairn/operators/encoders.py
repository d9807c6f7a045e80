"""Categorical encoders in long form.

Categorical tables are unpivoted to ``(id, ..., column, value)`` so that one
aggregate and one join serve every column, whatever the number of columns or
distinct values. Per-value statistics are joined back with Spark's adaptive
join: a small statistics table is broadcast at run time, a large one is
shuffled, and a value holding a large share of rows is split by the
skew-join handling instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators.windows import dense_codes, running_totals


def to_long(df: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Unpivot categorical columns to (keep..., column, value)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])
    return df.select(*keep, F.explode(pairs).alias("kv")).select(*keep, "kv.column", "kv.value")


def label_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value, code): codes number each column's values from 0 in ascending order."""
    values = to_long(df, columns, []).filter(F.col("value").isNotNull()).distinct()
    return dense_codes(values, ["column"], ["value"]).select("column", "value", "code")


def random_codes(df: DataFrame, columns: Sequence[str], seeds: Sequence[int]) -> DataFrame:
    """(seed, column, value, code): a seeded permutation of each column's values.

    The order key is a hash of (seed, column, value), so codes do not depend on
    row order or partitioning.
    """
    values = to_long(df, columns, []).filter(F.col("value").isNotNull()).distinct()
    seeded = values.select(F.explode(F.array(*[F.lit(s) for s in seeds])).alias("seed"), "column", "value")
    shuffled = seeded.withColumn("h", F.xxhash64("seed", "column", "value"))
    return dense_codes(shuffled, ["seed", "column"], ["h", "value"]).select(
        F.col("seed").cast("int").alias("seed"), "column", "value", "code"
    )


def value_counts(long: DataFrame) -> DataFrame:
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))


def frequency_wide(df: DataFrame, columns: Sequence[str], key: str = "id", suffix: str = "_freq") -> DataFrame:
    """Per row: how many rows share its value in each column (one column per input column)."""
    long = to_long(df, columns, [key])
    counts = value_counts(long)
    joined = long.join(counts, ["column", "value"], "left")
    wide = joined.groupBy(key).pivot("column", list(columns)).agg(F.first("count"))
    return wide.select(key, *[F.col(c).cast("long").alias(f"{c}{suffix}") for c in columns])


def cross_values(df: DataFrame, columns: Sequence[str], key: str = "id") -> DataFrame:
    """Every unordered column pair as a new category 'a_b', long form (key, pair, value)."""
    pairs = [
        F.struct(
            F.lit(f"{a}+{b}").alias("pair"),
            F.concat_ws("_", F.col(a).cast("string"), F.col(b).cast("string")).alias("value"),
        )
        for a, b in combinations(columns, 2)
    ]
    return df.select(key, F.explode(F.array(*pairs)).alias("p")).select(key, "p.pair", "p.value")


def target_stats(long: DataFrame, label: str) -> DataFrame:
    """Per (column, value): labelled rows and their label sum."""
    labelled = long.filter(F.col(label).isNotNull())
    return labelled.groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(label)).cast("double").alias("s")
    )


def smoothing_weight(n: Column, k: float, f: float) -> Column:
    """Sigmoid weight of a category's own mean: 1 / (1 + exp(-(n - k) / f))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-(n - F.lit(k)) / F.lit(f)))


def fold_stats(long: DataFrame, label: str, fold: str, folds: int) -> DataFrame:
    """Per (column, value): label sums and counts per fold as arrays, plus totals."""
    labelled = long.filter(F.col(label).isNotNull())
    aggs = []
    for f in range(folds):
        in_f = F.col(fold) == f
        aggs.append(F.sum(F.when(in_f, F.col(label)).otherwise(0)).cast("double").alias(f"s{f}"))
        aggs.append(F.sum(F.when(in_f, 1).otherwise(0)).cast("long").alias(f"n{f}"))
    stats = labelled.groupBy("column", "value").agg(*aggs)
    return stats.select(
        "column",
        "value",
        F.array(*[F.col(f"s{f}") for f in range(folds)]).alias("s_by_fold"),
        F.array(*[F.col(f"n{f}") for f in range(folds)]).alias("n_by_fold"),
    )


def expanding_means(long: DataFrame, label: str, order: str, prior: float) -> DataFrame:
    """Mean label of earlier labelled rows with the same value (prior when none)."""
    labelled = F.col(label).isNotNull()
    hist = running_totals(
        long,
        ["column", "value"],
        [order],
        {
            "s": ("sum", F.when(labelled, F.col(label).cast("double"))),
            "n": ("sum", labelled.cast("long")),
        },
    )
    return hist.withColumn(
        "encoding", F.when(F.col("n") > 0, F.col("s") / F.col("n")).otherwise(F.lit(prior))
    )
