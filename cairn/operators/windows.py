"""Skew-safe ordered operators: running totals, ranks and top-k per group.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task. When one key (a hot installation, a common category value, a single
label class) holds a large share of the rows, that task does the whole job.
The operators here split each ordered group across range partitions instead:

1. ``repartitionByRange`` on (group keys, order keys) cuts the sorted data into
   balanced chunks; a hot group spans many chunks.
2. Each chunk computes local running values with a window partitioned by
   (chunk, group), so no task holds more than one chunk.
3. Per (group, chunk) totals are tiny; an exclusive running total over them
   gives every chunk its offset, which is joined back and combined.

Supported combiners are associative: ``sum``, ``max`` and ``min`` (``max`` of
a struct picks the latest value by the struct's leading fields).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.session import materialize, shuffle_partitions

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def _combine(kind: str, local: Column, offset: Column) -> Column:
    if kind == "sum":
        return F.coalesce(local, F.lit(0)) + F.coalesce(offset, F.lit(0))
    if kind == "max":
        return F.greatest(local, offset)
    return F.least(local, offset)


def _as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    values: Mapping[str, tuple[str, Column]],
    *,
    inclusive: bool = False,
    chunks: int | None = None,
    checkpoint: bool = True,
) -> DataFrame:
    """Add running aggregates over earlier rows of each group.

    ``values`` maps an output column to ``(kind, expression)``. With
    ``inclusive=False`` each row sees only strictly earlier rows of its group
    (sums start at 0, max/min at null). ``order`` must be unique within a group
    for the result to be deterministic.
    """
    spark = df.sparkSession
    n = chunks or max(shuffle_partitions(spark), 1)
    order_cols = [_as_column(c) for c in order]
    by = list(by)
    tmp_names = {name: f"__v_{i}" for i, name in enumerate(values)}

    staged = df.select("*", *[expr.alias(tmp_names[name]) for name, (_, expr) in values.items()])
    ranged = staged.repartitionByRange(n, *[F.col(b) for b in by], *order_cols).withColumn(
        "__chunk", F.spark_partition_id()
    )
    if checkpoint:
        ranged = materialize(ranged)

    upper = Window.currentRow if inclusive else -1
    local_w = Window.partitionBy("__chunk", *by).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, upper)
    local = ranged.select(
        "*",
        *[
            _AGG[kind](F.col(tmp_names[name])).over(local_w).alias(f"__l_{tmp_names[name]}")
            for name, (kind, _) in values.items()
        ],
    )

    totals = ranged.groupBy("__chunk", *by).agg(
        *[_AGG[kind](F.col(tmp_names[name])).alias(tmp_names[name]) for name, (kind, _) in values.items()]
    )
    prev_w = Window.partitionBy(*by).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by,
        "__chunk",
        F.count(F.lit(1)).over(prev_w).alias("__earlier"),
        *[
            _AGG[kind](F.col(tmp_names[name])).over(prev_w).alias(f"__o_{tmp_names[name]}")
            for name, (kind, _) in values.items()
        ],
    )
    # Only a group that continues from an earlier chunk has an offset, and the
    # range cut lets at most one group straddle each chunk boundary: at most
    # n - 1 rows remain, so they are broadcast and the large side is not shuffled.
    offsets = offsets.filter(F.col("__earlier") > 0).drop("__earlier")
    cond = reduce(
        lambda a, b: a & b,
        [local[b].eqNullSafe(offsets[b]) for b in by] + [local["__chunk"] == offsets["__chunk"]],
    )
    joined = local.join(F.broadcast(offsets), cond, "left")
    out_cols = [local[c] for c in df.columns]
    result_cols = [
        _combine(kind, local[f"__l_{tmp_names[name]}"], offsets[f"__o_{tmp_names[name]}"]).alias(name)
        for name, (kind, _) in values.items()
    ]
    return joined.select(*out_cols, *result_cols)


def row_positions(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    name: str = "position",
    *,
    chunks: int | None = None,
) -> DataFrame:
    """0-based position of each row within its group under a unique order."""
    return running_totals(df, by, order, {name: ("sum", F.lit(1).cast("long"))}, chunks=chunks)


def dense_codes(
    values: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    name: str = "code",
) -> DataFrame:
    """Number distinct rows from 0 within each group, skew-safe.

    ``values`` must already hold one row per (group, order key).
    """
    return row_positions(values, by, order, name).withColumn(name, F.col(name).cast("int"))


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    k: int,
    rank_col: str = "rank",
    *,
    salt_buckets: int | None = 64,
) -> DataFrame:
    """Keep the first ``k`` rows of each group under a unique order, ranked 1..k.

    With ``salt_buckets`` set, a first pass keeps the top k inside each
    (group, hash bucket) so that one large group is spread over many tasks;
    the second pass ranks at most ``salt_buckets * k`` candidates per group.
    """
    order_cols = [_as_column(c) for c in order]
    by = list(by)
    candidates = df
    if salt_buckets:
        row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
        salted = df.withColumn("__salt", F.pmod(row_hash, F.lit(salt_buckets)))
        w1 = Window.partitionBy(*by, "__salt").orderBy(*order_cols)
        candidates = salted.withColumn("__r", F.row_number().over(w1)).filter(F.col("__r") <= k).drop("__r", "__salt")
    w2 = Window.partitionBy(*by).orderBy(*order_cols)
    return candidates.withColumn(rank_col, F.row_number().over(w2)).filter(F.col(rank_col) <= k)


def total_of(value: Column) -> Column:
    """Sum of ``value`` over the whole (small, already aggregated) table.

    Only for tables bounded by a vocabulary (classes, weekdays, titles): the
    window has no partition key, so Spark evaluates it in one task.
    """
    return F.sum(value).over(Window.partitionBy())
