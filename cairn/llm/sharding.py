"""Placing documents in shards by descending a weighted tree of regions, racks and shards.

At each level every child draws ``-log(u) / weight``, where ``u`` comes from a
hash of the document's key and the child's name, and the least draw wins. A
child is so chosen in proportion to its weight, and a changed weight moves rows
only into or out of the subtree that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from xxhash import xxh3_64_intdigest

from cairn.llm.words import mix
from cairn.operators.windows import row_positions
from cairn.sources.tables import load

#: region -> rack -> shard number -> weight
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]

SHARDS = 24
RACKS_PER_REGION = 3
SHARDS_PER_RACK = 4


def even_tree(shards: int = SHARDS) -> dict[str, dict[str, dict[int, float]]]:
    """Shards of equal weight, filled rack by rack and region by region."""
    tree: dict[str, dict[str, dict[int, float]]] = {}
    for shard in range(shards):
        rack = shard // SHARDS_PER_RACK
        region = tree.setdefault(f"region-{rack // RACKS_PER_REGION}", {})
        region.setdefault(f"rack-{rack}", {})[shard] = 1.0
    return tree


def with_region(tree: Tree, shard: int, weight: float = 1.0) -> dict:
    """The tree with one more shard in a region of its own.

    No existing weight changes, so rows move into the new shard and nowhere else.
    """
    return {**tree, f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, Mapping) else float(node)


def descend(keys: np.ndarray, tree, path: str = "") -> np.ndarray:
    """The shard of each 64-bit key. Children without weight take no rows."""
    children = [(name, child, _weight(child)) for name, child in tree.items() if _weight(child) > 0]
    if not children:
        raise ValueError("the shard tree has no weight")
    best, choice = np.full(len(keys), np.inf), np.zeros(len(keys), np.int32)
    for i, (name, _, weight) in enumerate(children):
        seed = np.uint64(xxh3_64_intdigest(f"{path}/{name}"))
        uniform = ((mix(keys ^ seed) >> np.uint64(11)) + np.uint64(1)) / 2.0**53
        draw = -np.log(uniform) / weight
        closer = draw < best
        best[closer], choice[closer] = draw[closer], i
    out = np.empty(len(keys), np.int32)
    for i, (name, child, _) in enumerate(children):
        mine = choice == i
        out[mine] = descend(keys[mine], child, f"{path}/{name}") if isinstance(child, Mapping) else name
    return out


def place(docs: DataFrame, trees: Mapping[str, Tree], key: str = "doc_id") -> DataFrame:
    """Add one int column per named tree with the shard of each row.

    Equal keys, nulls included, share a shard. A column of ``docs`` with the
    name of a tree is replaced.
    """
    docs = docs.drop(*trees).withColumn("_key", F.xxhash64(key))
    schema = StructType([*docs.schema, *(StructField(name, IntegerType()) for name in trees)])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("_key").to_numpy().view(np.uint64)
            found = [pa.array(descend(keys, tree), pa.int32()) for tree in trees.values()]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], names=[*batch.schema.names, *trees])

    return docs.mapInArrow(shards, schema).drop("_key")


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard, place within the shard and checksum of every document.

    ``grown_shard`` is where the document would lie with one more shard. Sizes
    count the UTF-8 bytes of the text, none for null, and 8 for the id.
    """
    docs = load(spark, sf_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    tree = even_tree()
    placed = place(docs, {"shard": tree, "grown_shard": with_region(tree, SHARDS)})
    order = ["doc_id", "text_crc32"]
    columns = ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    return row_positions(placed, ["shard"], order, "slot").select(*columns)
