"""Column null shares across the domain tables.

Each table costs one scan and one global aggregate: ``count(*)`` and a
``count(col)`` per column are combined map-side, so only one row per task
crosses the network whatever the table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.sources import SCHEMAS, load

PROFILED_TABLES = [
    "game_events",
    "store_info",
    "store_visits",
    "reservations",
    "basket_scans",
    "access_requests",
    "taxi_trips",
    "tweets",
    "question_pairs",
    "mask_runs",
]
DROP_SHARE = 0.8


def null_shares_of(table: str, df: DataFrame, threshold: float = DROP_SHARE) -> DataFrame:
    """One row per column: share of null rows and whether it reaches ``threshold``."""
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(f"`{c}`")).alias(c) for c in df.columns])
    stacked = counts.select(
        F.col("__rows"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").alias("filled")) for c in df.columns])).alias(
            "kv"
        ),
    )
    share = F.when(F.col("__rows") > 0, (F.col("__rows") - F.col("kv.filled")) / F.col("__rows")).cast("double")
    return stacked.select(
        F.lit(table).alias("table"),
        F.col("kv.column").alias("column"),
        share.alias("null_share"),
        (share >= F.lit(threshold)).alias("dropped"),
    )


def sparse_columns(spark: SparkSession, root: str) -> DataFrame:
    """Null share of every column of the domain tables; dropped at share 0.8 or more."""
    frames = [null_shares_of(t, load(spark, root, t)) for t in PROFILED_TABLES]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _sparse_sql() -> str:
    parts = []
    for table in PROFILED_TABLES:
        for field in SCHEMAS[table].fields:
            share = f"CASE WHEN count(*) > 0 THEN (count(*) - count({field.name}))::DOUBLE / count(*) END"
            parts.append(
                f"SELECT '{table}' AS \"table\", '{field.name}' AS \"column\", {share} AS null_share, "
                f"{share} >= {DROP_SHARE} AS dropped FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


SPARSE_COLUMNS_SQL = _sparse_sql()
