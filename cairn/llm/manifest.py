"""A Merkle manifest: one hash for a whole table and, for every row, a proof that it belongs to it.

Rows are ranked within their group, and the rank is split into digits. Within a
block of ``ARITY ** DIGITS`` neighbouring rows one digit after another is grouped
away, so that every node holds its children as nested structs; one ``transform``
and ``explode`` then hands each row the hashes beside its way up, without a join.
The blocks' hashes form the next layer, treated alike, until one node is left.
Only block rows are joined with what lies above them, never the rows themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.windows import row_positions
from cairn.session import materialize
from cairn.sources.tables import load

ARITY = 2
#: A block holds ``ARITY ** DIGITS`` nodes; with their hashes about 200 KB.
DIGITS = 10
#: One document in so many is checked in a tampered form.
TAMPER_EVERY = 7


def field(value: Column) -> Column:
    """A value as ``-`` if null, else its length in UTF-8 bytes, a colon and itself."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def digest(*fields: Column) -> Column:
    """Lowercase hex SHA-256 of the joined inputs."""
    return F.sha2(F.concat(*fields).cast("binary"), 256)


def _blocks(nodes: DataFrame, group: str, depth: int) -> DataFrame:
    """One row ``(group, block, node)`` per ``ARITY ** depth`` of the ranked nodes ``(group, rank, hash, item)``.

    ``crown`` and ``height`` describe the highest node with more than one child:
    where a block is all there is of a group, the group's tree ends there.
    """
    digits = [f"digit_{k}" for k in range(depth)]
    leaf = F.struct("hash", F.col("hash").alias("crown"), F.lit(0).alias("height"), "item")
    split = [F.expr(f"rank div {ARITY**k} % {ARITY}").alias(name) for k, name in enumerate(digits)]
    level = nodes.select(group, F.expr(f"rank div {ARITY**depth}").alias("block"), leaf.alias("node"), *split)
    # Every grouping below has these two keys, so this is the only shuffle.
    level = level.repartition(group, "block")
    for k, digit in enumerate(digits):
        keys = [group, "block", *digits[k + 1 :]]
        run = F.sort_array(F.collect_list(F.struct(digit, "node")))
        level = level.groupBy(*keys).agg(run.alias("run")).select(*keys, F.col("run.node").alias("kids"))
        level = level.withColumn("hash", digest(F.array_join("kids.hash", "")))
        several, first = F.size("kids") > 1, F.col("kids")[0]
        crown = F.when(several, F.col("hash")).otherwise(first["crown"]).alias("crown")
        height = F.when(several, F.lit(k + 1)).otherwise(first["height"]).alias("height")
        level = level.select(*keys, F.struct("hash", crown, height, "kids").alias("node"))
    return level


def _leaves(node: Column, depth: int, path: list[Column]) -> Column:
    """The items below a node, each with its hash and the hashes beside its way up, lowest first."""
    if not depth:
        return F.array(F.struct(node["item"].alias("item"), node["hash"].alias("hash"), F.array(*path).alias("path")))

    def below(kid: Column, i: Column) -> Column:
        hashes = node["kids"]["hash"]
        before, after = F.slice(hashes, 1, i), F.slice(hashes, i + 2, ARITY)
        step = F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))
        return _leaves(kid, depth - 1, [step, *path])

    return F.flatten(F.transform(node["kids"], below))


def _climb(nodes: DataFrame, group: str, tops: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``(group, item, hash, path, top, root)`` for every node of all groups' trees.

    ``top`` is what remains of a group and ``path`` leads from the node to the
    root. ``tops`` takes ``(group, top)`` and adds ``root`` and ``above``, the
    way from each top to the root.
    """
    last = nodes.agg(F.max("rank")).first()[0] or 0
    depth = next((k for k in range(1, DIGITS) if ARITY**k > last), DIGITS)
    blocks = materialize(_blocks(nodes, group, depth))
    several = blocks.groupBy(F.col(group).alias("_group")).agg((F.max("block") > 0).alias("several"))
    light = blocks.select(group, "block", "node.hash", "node.crown").join(several, F.expr(f"{group} <=> _group"))
    if last < ARITY**depth:
        upper = tops(light.select(group, F.col("crown").alias("top")))
        upper = upper.select(group, F.expr("struct(0L as block, false as several) as item"), "above", "top", "root")
    else:
        # A group that fits into one block ends at the block's crown and has no further level.
        hashes = F.when(F.col("several"), F.col("hash")).otherwise(F.col("crown")).alias("hash")
        upper = _climb(light.select(group, F.col("block").alias("rank"), hashes, F.struct("block", "several").alias("item")), group, tops)
        upper = upper.select(group, "item", F.col("path").alias("above"), "top", "root")
    upper = upper.withColumnRenamed(group, "_group").withColumnRenamed("item", "_item")
    found = blocks.join(upper, F.expr(f"{group} <=> _group and block = _item.block"))
    height = F.when(F.col("_item.several"), depth).otherwise(F.col("node.height")).alias("height")
    leaves = F.explode(_leaves(F.col("node"), depth, [])).alias("leaf")
    found = found.select(group, "above", "top", "root", height, leaves)
    path = F.concat(F.slice("leaf.path", F.lit(1), F.col("height")), "above").alias("path")
    return found.select(group, "leaf.item", "leaf.hash", path, "top", "root")


def prove(leaves: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Hash the table ``leaves`` and add to each row ``subroot``, ``root`` and ``path``.

    ``leaves`` has a column ``hash``. The rows of a group, in the given order,
    become a tree whose last node is the subroot; the subroots, ordered by
    group with null first, become the root alike. ``path`` is an array of the
    joined hashes ``before`` and ``after`` the row's own node, from the row up.
    Rows that tie in ``order`` may swap places; add ``hash`` to settle ties.
    """

    def of_groups(tops: DataFrame) -> DataFrame:
        ranked = row_positions(tops, [], ["_label"], "rank")
        ranked = ranked.select(F.lit(0).alias("_all"), "rank", F.col("top").alias("hash"), F.struct("_label", "top").alias("item"))
        return _climb(ranked, "_all", of_all).select("item.*", F.col("path").alias("above"), "root")

    def of_all(tops: DataFrame) -> DataFrame:
        return tops.withColumns({"root": F.col("top"), "above": F.expr("cast(array() as array<struct<before:string,after:string>>)")})

    rows = leaves.select(F.col(group).alias("_label"), "hash", F.struct(*leaves.columns).alias("item"), *[F.col(c).alias(f"_by_{c}") for c in order])
    ranked = row_positions(rows, ["_label"], [f"_by_{c}" for c in order], "rank").select("_label", "rank", "hash", "item")
    return _climb(ranked, "_label", of_groups).select("item.*", F.col("top").alias("subroot"), "root", "path")


def siblings(path: Column) -> Column:
    """Hash of all hashes beside a row's way up, level by level."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a row's hash leads to along its path."""
    return F.aggregate(path, leaf, lambda own, step: digest(step["before"], own, step["after"]))


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's hash, proof and check against the root of its table.

    A leaf covers doc_id, source, lang, n_chars and text. About one document in
    seven is checked with a character count raised by one, which must fail
    unless the count is null. Null values, repeated rows and null ids are leaves
    like others; an empty table has no rows.
    """
    docs = load(spark, sf_dir, "documents")

    def leaf(n_chars: Column) -> Column:
        return digest(*map(field, [docs.doc_id, docs.source, docs.lang, n_chars, docs.text]))

    tampers = F.crc32(docs.doc_id.cast("string")) % TAMPER_EVERY == 0
    tampered = F.when(tampers, leaf(docs.n_chars.cast("decimal(20,0)") + 1)).alias("tampered")
    proved = prove(docs.select("doc_id", "lang", leaf(docs.n_chars).alias("hash"), tampered), "lang", ["doc_id", "hash"])
    folded = fold(F.coalesce("tampered", "hash"), F.col("path")).alias("folded_root")
    found = proved.select("doc_id", F.col("hash").alias("leaf"), "subroot", "root", siblings(F.col("path")).alias("proof_sha256"), folded)
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
