"""Groups of near-duplicate documents from a multi-index join of b-bit minhash signatures.

A signature has 64 symbols of 16 bits, each the low bits of the least hash of a
document's word shingles. It is cut into 16 chunks of 4 symbols. Two signatures
that differ in at most 31 symbols have, by the pigeonhole principle, a chunk with
at most one difference, so every document is indexed under each chunk with each
symbol left out in turn, and such a pair always shares a key. At a similarity of
0.75 a pair differs in 16 symbols on average and in 32 or more about once in
100,000 cases. Links are then confirmed on the full shingle sets.

Equal sets are folded first, so thousands of copies count as one document. No
key emits all its pairs: its members are compared with the smallest of them, and
only members that are still in different groups are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.words import mix, shingles
from cairn.operators.graph import connected_components
from cairn.session import materialize
from cairn.sources.tables import load

SHINGLE_WORDS = 5
#: Documents are linked from this share of common shingles on, in percent.
SIMILAR_PERCENT = 75
SYMBOLS, CHUNK = 64, 4
MOST_DIFFERENCES = 2 * (SYMBOLS // CHUNK) - 1

#: Bits of each symbol that are compared before any text is fetched.
PLANES = 4
#: 64-bit integers of the parity sketch. Up to about 400 shingles these rule out nearly all pairs under 73 percent.
PARITIES = 32

_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 2**32, (SYMBOLS, 1), dtype=np.uint32) | np.uint32(1)
_SALTS = _random.integers(0, 2**32, (SYMBOLS, 1), dtype=np.uint32)


def signature(shingle_set: np.ndarray) -> bytes:
    """The 64 symbols of a set; all sets without shingles have the same."""
    short = (shingle_set >> np.uint64(32)).astype(np.uint32)
    least = np.full(SYMBOLS, 2**32 - 1, np.uint32)
    for at in range(0, len(short), 4096):
        np.minimum(least, ((short[at : at + 4096] ^ _SALTS) * _FACTORS).min(axis=1), out=least)
    return (mix(least.astype(np.uint64)) & np.uint64(0xFFFF)).astype("<u2").tobytes()


def planes(signatures: list[bytes]) -> np.ndarray:
    """Bit ``j`` of all 64 symbols as one 64-bit integer, for the first bits ``j``, one row per signature."""
    symbols = np.frombuffer(b"".join(signatures), "<u2").reshape(-1, 1, SYMBOLS)
    bits = (symbols >> np.arange(PLANES, dtype=np.uint16)[:, None]) & np.uint16(1)
    return np.packbits(bits.astype(np.uint8), axis=2).view(np.int64).reshape(-1, PLANES)


def parities(shingle_set: np.ndarray) -> np.ndarray:
    """For each of ``64 * PARITIES`` places by hash, whether an odd number of shingles fall there."""
    count = np.bincount((shingle_set & np.uint64(64 * PARITIES - 1)).astype(np.int64), minlength=64 * PARITIES)
    return np.packbits((count & 1).astype(np.uint8)).view(np.int64)


#: Members of a key that are compared at once.
BLOCK = 256


def near(n_a: np.ndarray, sketch_a: np.ndarray, n_b: np.ndarray, sketch_b: np.ndarray) -> np.ndarray:
    """True for all rows ``a`` and ``b`` similar enough, by their sizes and sketches.

    Parities differ in no more places than the sets have shingles of their own,
    and compared bits differ in no more symbols than the signatures do. The
    arrays broadcast, so rows can be compared one by one or all with all.
    """
    differ = sketch_a ^ sketch_b
    own = np.bitwise_count(differ[..., :PARITIES]).sum(axis=-1, dtype=np.int64)
    symbols = np.bitwise_count(np.bitwise_or.reduce(differ[..., PARITIES:], axis=-1))
    sizes = 100 * np.minimum(n_a, n_b) >= SIMILAR_PERCENT * np.maximum(n_a, n_b)
    few = (100 + SIMILAR_PERCENT) * own <= (100 - SIMILAR_PERCENT) * (n_a + n_b)
    return sizes & few & (symbols <= MOST_DIFFERENCES)


def sketches(column: pa.Array) -> np.ndarray:
    """One row of integers per sketch."""
    return column.flatten().to_numpy(zero_copy_only=False).view(np.uint64).reshape(len(column), PARITIES + PLANES)


def describe(docs: DataFrame) -> DataFrame:
    """Per document: a hash of its text, the number of its shingles, a 128-bit name of the set and the signature."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text.as_py(), SHINGLE_WORDS) for text in batch.column(1)]
            names = [[int((s * k + (s >> k)).sum()) for s in sets] for k in (np.uint64(1), np.uint64(29))]
            columns = [
                batch.column(0),
                batch.column(2),
                pa.array([len(s) for s in sets], pa.int64()),
                *(pa.array(np.array(n, np.uint64).view(np.int64)) for n in names),
                pa.array(signatures := [signature(s) for s in sets], pa.binary()),
                pa.array([np.append(parities(s), p) for s, p in zip(sets, planes(signatures))], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names_out)

    names_out = ["doc_id", "text_hash", "n_shingles", "name_a", "name_b", "signature", "sketch"]
    schema = "doc_id long, text_hash long, n_shingles long, name_a long, name_b long, signature binary, sketch array<bigint>"
    return docs.select("doc_id", F.col("text").cast("binary"), F.xxhash64("text")).mapInArrow(rows, schema)


def index_keys(sets: DataFrame) -> DataFrame:
    """64 rows ``(key, id)`` per signature: every chunk with each of its symbols left out."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1024) for i in range(0, batch.num_rows, 1024)):
                ids, data = part.column(0).to_numpy(), b"".join(part.column(1).to_pylist())
                symbols = np.frombuffer(data, "<u2").reshape(len(ids), -1, CHUNK).astype(np.int64)
                place = np.arange(symbols.shape[1]) * CHUNK
                keys = []
                for out in range(CHUNK):
                    key = np.broadcast_to(place + out, symbols.shape[:2])
                    for k in range(CHUNK):
                        key = key if k == out else (key << 16) | symbols[:, :, k]
                    keys.append(key)
                flat = np.concatenate(keys, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(flat.ravel()), pa.array(np.repeat(ids, flat.shape[1]))], names=["key", "id"]
                )

    return sets.select("id", "signature").mapInArrow(rows, "key long, id long")


def confirm(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough.

    Set sizes and sketches rule most others out before any text is fetched.
    """

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_a, n_b = (batch.column(c).to_numpy() for c in ("n_a", "n_b"))
            keep = near(n_a, sketches(batch.column("sketch_a")), n_b, sketches(batch.column("sketch_b")))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    likely = pairs
    for end in "ab":
        likely = likely.join(sets.selectExpr(f"id as {end}", f"n as n_{end}", f"sketch as sketch_{end}"), end)
    likely = materialize(likely.mapInArrow(possible, "a long, b long"))
    needed = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = materialize(docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(needed, "doc_id", "left_semi"))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, one = None, None
        for batch in batches:
            keep = []
            for a, text, other in zip(batch.column("a").to_pylist(), batch.column("text_a"), batch.column("text_b")):
                if one is None or a != last:
                    last, one = a, shingles(text.as_py(), SHINGLE_WORDS)
                two = shingles(other.as_py(), SHINGLE_WORDS)
                common = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(100 * common >= SIMILAR_PERCENT * (len(one) + len(two) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    for end in "ba":
        likely = likely.join(texts.select(F.col("doc_id").alias(end), F.col("text").alias(f"text_{end}")), end)
    return materialize(likely.mapInArrow(similar, "a long, b long"))


def across_groups(members: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of a key's members in different groups that sizes and sketches allow.

    Takes ``(key, id, label, major, blocks)``, ``n`` and ``sketch``; members of
    the key's largest group are ``major`` and not compared with each other. A
    key's members are dealt into ``blocks`` blocks by their id, so no task holds
    a whole key, and two blocks are one row of the join however many pairs they hold.
    """
    block = F.expr("pmod(xxhash64(id), blocks)").alias("block")
    member = F.struct("id", "label", "n", "sketch")
    blocks = materialize(members.groupBy("key", "major", block).agg(F.collect_list(member).alias("members")))
    a = blocks.filter("not major").select("key", F.col("block").alias("block_a"), F.col("members").alias("a"))
    b = blocks.select("key", "major", "block", F.col("members").alias("b"))
    met = a.join(b, "key").filter("major or block_a <= block").select("a", "b")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty((2, 0), np.int64)]
            for row in range(batch.num_rows):
                sides = []
                for column in batch.columns:
                    values = column.slice(row, 1).flatten()
                    id_, label, n = (values.field(i).to_numpy() for i in range(3))
                    sides.append((id_, label, n, sketches(values.field(3))))
                (id_a, label_a, n_a, sketch_a), (id_b, label_b, n_b, sketch_b) = sides
                for at in range(0, len(id_a), 32):
                    part = slice(at, at + 32)
                    alike = near(n_a[part, None], sketch_a[part, None], n_b, sketch_b)
                    i, j = np.nonzero(alike & (label_a[part, None] != label_b))
                    found.append(np.sort([id_a[part][i], id_b[j]], axis=0))
            a, b = np.unique(np.concatenate(found, axis=1), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return met.mapInArrow(pairs, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept and text_hash, ``xxhash64`` of the text.

    The component is the smallest id that links lead to; only that document is
    kept. A text without words is linked with nothing. Rows without an id are
    kept and have no component. Rows with the same id count as one document.
    """
    described = materialize(describe(docs))
    filled = described.filter("n_shingles > 0 and doc_id is not null")
    folded = filled.groupBy("name_a", "name_b").agg(F.min(F.struct("doc_id", "n_shingles", "signature", "sketch")).alias("s"))
    sets = materialize(
        folded.select("name_a", "name_b", F.expr("s.doc_id as id"), F.expr("s.n_shingles as n"), "s.signature", "s.sketch")
    )

    keys = index_keys(sets)
    heads = keys.groupBy("key").agg(F.min("id").alias("head"), F.max("id").alias("last")).filter("head < last")
    shared = materialize(keys.join(heads.drop("last"), "key").filter("id > head"))
    stars = shared.select(F.col("head").alias("a"), F.col("id").alias("b")).distinct()
    links = confirm(stars, sets, docs)
    groups = materialize(connected_components(links))

    # Heads have met every member of their keys; what is left are members in different groups.
    label = F.coalesce("component", "id").alias("label")
    labelled = shared.join(groups, shared.id == groups.node, "left").select("key", "id", "head", label)
    # Most of a key's members are often in one group by now. Only the others are compared, with each other and with those.
    sizes = labelled.groupBy("key", "label").agg(F.count(F.lit(1)).alias("members"))
    mixed = sizes.groupBy("key").agg(
        F.max(F.struct("members", "label")).alias("m"),
        F.count(F.lit(1)).alias("groups"),
        F.ceil(F.sum("members") / BLOCK).alias("blocks"),
    )
    members = labelled.join(mixed.filter("groups > 1"), "key").withColumn("major", F.expr("label = m.label"))
    members = members.select("key", "id", "label", "major", "blocks").join(sets.select("id", "n", "sketch"), "id")
    rest = across_groups(members).join(stars, ["a", "b"], "left_anti")
    more = confirm(rest, sets, docs)
    if not more.isEmpty():
        groups = materialize(connected_components(links.unionByName(more)))

    named = sets.join(groups, sets.id == groups.node, "left").select("name_a", "name_b", F.coalesce("component", "id").alias("group"))
    component = F.when(F.col("n_shingles") > 0, F.col("group")).otherwise(F.col("doc_id"))
    return (
        described.drop("signature", "sketch")
        .join(named, ["name_a", "name_b"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"), "text_hash")
        .select("doc_id", "n_shingles", "component_id", F.expr("coalesce(doc_id = component_id, true) as kept"), "text_hash")
    )


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(load(spark, sf_dir, "documents"))
