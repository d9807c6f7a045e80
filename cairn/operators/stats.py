"""Distributed exact statistics: percentiles, correlation screens, kappa."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators.windows import running_totals


def collect_bounded(df: DataFrame, limit: int, what: str) -> list:
    """Collect a table whose size is bounded by a vocabulary, failing loudly otherwise."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} entries; refusing to collect it to the driver")
    return rows


def exact_percentiles(df: DataFrame, value: str, probs: Sequence[float]) -> list[float | None]:
    """Percentiles with linear interpolation between closest ranks (numpy's default).

    Values are first collapsed to (value, count); cumulative counts come from
    the skew-safe running totals, so no task holds the whole column. Only the
    handful of order statistics needed are brought back.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    cum = running_totals(counts, [], ["v"], {"before": ("sum", F.col("n"))})
    total = counts.agg(F.sum("n")).first()[0]
    if not total:
        return [None for _ in probs]
    wanted = set()
    for p in probs:
        pos = p * (total - 1)
        wanted.update({int(pos), min(int(pos) + 1, total - 1)})
    cond = None
    for k in wanted:
        c = (F.col("before") <= k) & (F.col("before") + F.col("n") > k)
        cond = c if cond is None else (cond | c)
    picked = sorted((r["before"], r["n"], r["v"]) for r in cum.filter(cond).collect())

    def at(k: int) -> float:
        for before, n, v in picked:
            if before <= k < before + n:
                return float(v)
        raise ValueError("order statistic not found")

    out = []
    for p in probs:
        pos = p * (total - 1)
        lo = int(pos)
        hi = min(lo + 1, total - 1)
        frac = pos - lo
        out.append(at(lo) + (at(hi) - at(lo)) * frac)
    return out


def quadratic_kappa(actual: Column, predicted: Column) -> list[Column]:
    """Aggregates giving quadratic weighted kappa of integer classes.

    With E the outer product of the marginals scaled to N, the weighted sums
    reduce to moments: sum (i-j)^2 E_ij = sum a^2 + sum p^2 - 2 sum a sum p / N.
    Null when there are no rows or every label and prediction is the same class.
    """
    a = actual.cast("double")
    p = predicted.cast("double")
    n = F.count(F.lit(1))
    observed = F.sum((a - p) * (a - p))
    expected = F.sum(a * a) + F.sum(p * p) - 2 * F.sum(a) * F.sum(p) / F.nullif(n, F.lit(0))
    return [n.alias("rows"), (F.lit(1.0) - F.try_divide(observed, expected)).alias("kappa")]


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> dict[tuple[str, str], float | None]:
    """Pearson r of every column pair, from one aggregate pass; null where a column is constant."""
    exprs = []
    names = []
    for i, a in enumerate(columns):
        for b in columns[i + 1 :]:
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            both = x.isNotNull() & y.isNotNull()
            spread = F.stddev_pop(F.when(both, x)) * F.stddev_pop(F.when(both, y))
            exprs.append(F.try_divide(F.covar_pop(x, y), spread))
            names.append((a, b))
    row = df.agg(*exprs).first()
    out: dict[tuple[str, str], float | None] = {}
    for (a, b), r in zip(names, row):
        out[(a, b)] = r
        out[(b, a)] = r
    return out
