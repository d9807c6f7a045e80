"""Small DataFrame helpers: column selection by pattern, schema alignment,
keys missing from another table, class-column decoding and compact timestamps.

All are projections or a single anti join, so they add no shuffle beyond the
join itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_columns(df: DataFrame, names: Sequence[str] = (), contains: Sequence[str] = ()) -> DataFrame:
    """Drop columns named exactly in ``names`` or whose name contains any of ``contains``."""
    gone = {c for c in df.columns if c in set(names) or any(part in c for part in contains)}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in gone])


def align_schemas(left: DataFrame, right: DataFrame, label: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Both frames cut to their shared columns, in the left frame's order.

    The left frame also keeps ``label``, which the right one need not have.
    """
    shared = [c for c in left.columns if c in set(right.columns)]
    return left.select(*[c for c in left.columns if c in shared or c == label]), right.select(*shared)


def stack_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """All rows of both frames, columns matched by name and null where a frame lacks them.

    ``split`` says which frame a row is from. Equal rows stay separate rows.
    """
    marked = [df.select(F.lit(split).alias("split"), "*") for split, df in (("train", train), ("test", test))]
    return marked[0].unionByName(marked[1], allowMissingColumns=True)


def part_splits(stacked: DataFrame, train: Sequence[str], test: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Undo :func:`stack_splits`: each frame's rows with its own columns."""
    rows = [stacked.filter(F.col("split") == split) for split in ("train", "test")]
    return rows[0].select(*train), rows[1].select(*test)


def missing_keys(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Distinct keys of ``df`` that ``other`` does not hold."""
    return df.select(*key).distinct().join(other.select(*key).distinct(), list(key), "left_anti")


def one_hot_to_ordinal(columns: Sequence[str]) -> Column:
    """0-based index of the first largest of ``columns`` (null when all are null)."""
    values = F.array(*[F.col(f"`{c}`").cast("double") for c in columns])
    top = F.array_max(values)
    return (F.array_position(values, top) - 1).cast("int")


def top_k_labels(df: DataFrame, key: str, columns: dict[str, str], k: int, as_string: bool = False) -> DataFrame:
    """The ``k`` best labels per row from one score column per label.

    ``columns`` maps score column to label. Ties keep the label listed first.
    Returns one row per (key, rank, label, score), or with ``as_string`` one
    row per key with the labels joined by spaces.
    """
    entries = F.array(
        *[
            F.struct((-F.col(f"`{c}`")).alias("neg"), F.lit(i).alias("order"), F.lit(label).alias("label"), F.col(f"`{c}`").alias("score"))
            for i, (c, label) in enumerate(columns.items())
        ]
    )
    best = F.slice(F.array_sort(F.filter(entries, lambda e: e["score"].isNotNull())), 1, k)
    if as_string:
        return df.select(key, F.array_join(F.transform(best, lambda e: e["label"]), " ").alias("labels"))
    return df.select(key, F.posexplode(best).alias("pos", "e")).select(
        key, (F.col("pos") + 1).cast("int").alias("rank"), F.col("e.label").alias("label"), F.col("e.score").alias("score")
    )


def parse_compact_timestamp(text: Column, pattern: str = "yyyyMMddHHmmss") -> Column:
    """Timestamp from compact digits such as '20150127130824'; anything else is null."""
    digits = F.regexp_replace(text, r"\D", "")
    return F.when(F.length(digits) == len(pattern), F.try_to_timestamp(digits, F.lit(pattern)))
