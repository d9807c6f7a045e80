"""Quadratic discriminant models for any number of groups at once.

A group's model follows from the count, means and covariances of its two
classes, so one aggregate fits all groups. The log odds of class 1 are a
quadratic form; its coefficients are one short row per group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_discriminants(rows: DataFrame, group: str, positive: Column, features: Sequence[str], ridge: float) -> DataFrame:
    """``(group, square, linear, constant)`` for each group with two rows or more in either class.

    ``ridge`` is added to each variance; both classes count as equally likely.
    Rows with a null feature or class are ignored.
    """
    width = len(features)
    full = rows.select(group, positive.alias("_class"), *features).dropna(subset=["_class", *features])
    means = F.array(*[F.avg(f) for f in features]).alias("means")
    spread = F.array(*[F.covar_samp(a, b) for a in features for b in features]).alias("spread")
    classes = full.groupBy(group, "_class").agg(means, spread, F.count(F.lit(1)).alias("n")).filter("n >= 2")
    one, other = (classes.filter(F.col("_class") == side).select(group, F.struct("means", "spread").alias(name)) for side, name in ((True, "one"), (False, "other")))
    both = one.join(other, group).select(group, *[F.col(f"{s}.{c}").alias(f"{s}_{c}") for s in ("one", "other") for c in ("means", "spread")])

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for side in ("one", "other"):
                mean = np.array(batch[f"{side}_means"].tolist(), float).reshape(-1, width)
                spread = np.array(batch[f"{side}_spread"].tolist(), float).reshape(-1, width, width) + ridge * np.eye(width)
                inverse = np.linalg.inv(spread)
                linear = np.einsum("gij,gj->gi", inverse, mean)
                parts.append((-inverse / 2, linear, -(np.linalg.slogdet(spread)[1] + (linear * mean).sum(axis=1)) / 2))
            square, linear, constant = (a - b for a, b in zip(*parts))
            yield pd.DataFrame({group: batch[group], "square": list(square.reshape(-1, width * width)), "linear": list(linear), "constant": constant})

    kind = dict(both.dtypes)[group]
    return both.mapInPandas(solve, f"`{group}` {kind}, square array<double>, linear array<double>, constant double")


def discriminant_probability(features: Sequence[str]) -> Column:
    """Probability of class 1 for a row joined with its group's coefficients."""
    width = len(features)
    odds = F.col("constant")
    for i, a in enumerate(features):
        inner = F.col("linear")[i]
        for j, b in enumerate(features):
            inner = inner + F.col("square")[i * width + j] * F.col(b)
        odds = odds + F.col(a) * inner
    return 1 / (1 + F.exp(-odds))
