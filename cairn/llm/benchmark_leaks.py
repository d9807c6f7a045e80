"""Documents that hold benchmark passages, found by spaced seeds.

A mask reads some of a few neighbouring words and ignores the others, so a passage
is still met where single words were replaced. The masks are chosen so that one
of them fits between the replaced words wherever a quarter of them may stand. Hits
of equal seeds line up a document with a benchmark item; the words are then
compared in line with every hit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.words import STEP, mix, word_hashes
from cairn.session import materialize
from cairn.sources.tables import load

#: Word positions that a seed reads: three of six neighbouring pairs, and one for the patterns of 16 and 17 words that these miss.
MASKS = (*((0, 1, 2 * a, 2 * a + 1, 2 * b, 2 * b + 1) for a, b in combinations(range(1, 6), 2)), (0, 2, 3, 5, 7, 9))
#: Items with fewer words have masks for their own length.
LEAST_WORDS = 10
#: Share of an item's words, in percent, that a document must hold in place.
LEAKED_PERCENT = 75
#: A stretch of so many words of a longer item counts like an item.
PASSAGE_WORDS = 25
#: Places of the filter that all tasks get, 2 MB for any benchmark.
FILTER_PLACES = 1 << 24
#: Neighbouring documents are searched together up to about this many words.
TOGETHER = 1 << 15
#: Each seed has one place for each of these shifts.
FILTER_SHIFTS = (0, 20, 40)


def masks_for(n: int) -> tuple[tuple[int, ...], ...]:
    """The masks for items of ``n`` words. Up to 4 words must be equal; from 5 on, a quarter may be replaced."""
    if n >= LEAST_WORDS:
        return MASKS
    size = min(n, 8)
    read = size - size // 4 if size > 4 else size
    return tuple(m for m in combinations(range(size), read) if m[0] == 0)


def seeds(words: np.ndarray, masks: tuple[tuple[int, ...], ...]) -> Iterator[np.ndarray]:
    """For each mask, one hash per position where it fits."""
    for mask in masks:
        n = max(len(words) - mask[-1], 0)
        total = np.full(n, sum(1 << k for k in mask), np.uint64)
        for k in mask:
            total = total * STEP + words[k : k + n]
        yield mix(total)


def _item_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for item, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = word_hashes(text.as_py())
            if len(words):
                places = [(int(s), p) for found in seeds(words, masks_for(len(words))) for p, s in enumerate(found.view(np.int64))]
                rows.append((item, words.tobytes(), [{"seed": s, "at": p} for s, p in places]))
        kinds = [pa.int64(), pa.binary(), pa.list_(pa.struct([("seed", pa.int64()), ("at", pa.int32())]))]
        columns = zip(*rows) if rows else [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["id", "words", "seeds"])


_SEEDED = "id long, words binary, seeds array<struct<seed: bigint, at: int>>"


def _filter(items: DataFrame) -> np.ndarray:
    """A bit for each place that some item's seed falls on."""
    shifted = F.array(*[F.shiftrightunsigned("s.seed", k).bitwiseAND(FILTER_PLACES - 1) for k in FILTER_SHIFTS])
    places = items.select(F.explode("seeds").alias("s")).select(F.explode(shifted).alias("place"))
    bits = places.select(F.shiftright("place", 6).alias("w"), (F.col("place") % 64).cast("int").alias("b"))
    rows = bits.groupBy("w").agg(F.bit_or(F.expr("shiftleft(1L, b)")).alias("bits")).collect()
    out = np.zeros(FILTER_PLACES // 64, np.int64)
    out[[r["w"] for r in rows]] = [r["bits"] for r in rows]
    return out


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds, whole or a long passage of it.

    ``benchmark`` has item_id and text. ``n_equal`` of the item's ``n_words``
    words stand in the document in line with a seed hit: three quarters at least, of
    the item or of some stretch of ``PASSAGE_WORDS``. Null and empty texts hold nothing.
    """
    items = materialize(benchmark.select("item_id", F.col("text").cast("binary")).mapInArrow(_item_rows, _SEEDED))
    lengths = items.select((F.octet_length("words") / 8).cast("int").alias("n")).filter(F.col("n") < LEAST_WORDS).distinct()
    masks = sorted({*MASKS, *(m for r in lengths.collect() for m in masks_for(r["n"]))})
    bits = docs.sparkSession.sparkContext.broadcast(_filter(items))

    def search(ids: list[int], texts: list[np.ndarray]) -> pa.RecordBatch:
        table, last = bits.value.view(np.uint64), np.uint64(FILTER_PLACES - 1)
        words = np.concatenate([np.empty(0, np.uint64), *texts])
        ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        places: dict[int, list[dict[str, int]]] = {}
        for mask, seed in zip(masks, seeds(words, masks)):
            at = None
            for shift in FILTER_SHIFTS:
                place = ((seed if at is None else seed[at]) >> np.uint64(shift)) & last
                met = np.flatnonzero((table[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1))
                at = met if at is None else at[met]
            docs_at = np.searchsorted(ends, at, "right")
            within = at + mask[-1] < ends[docs_at]
            for doc, p in zip(docs_at[within].tolist(), at[within].tolist()):
                places.setdefault(doc, []).append({"seed": int(seed[p].view(np.int64)), "at": p - int(ends[doc]) + len(texts[doc])})
        kinds = [pa.int64(), pa.binary(), pa.list_(pa.struct([("seed", pa.int64()), ("at", pa.int32())]))]
        columns = [ids[d] for d in places], [texts[d].tobytes() for d in places], list(places.values())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["id", "words", "seeds"])

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, size = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                texts.append(word_hashes(text.as_py()))
                size += len(texts[-1])
                if size >= TOGETHER:
                    yield search(ids, texts)
                    ids, texts, size = [], [], 0
            yield search(ids, texts)

    met = materialize(docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(hits, _SEEDED))
    a = met.select(F.col("id").alias("doc_id"), F.explode("seeds").alias("d")).select("doc_id", "d.seed", F.col("d.at").alias("at"))
    b = items.select(F.col("id").alias("item_id"), F.explode("seeds").alias("i")).select("item_id", "i.seed", F.col("i.at").alias("item_at"))
    lines = a.join(b, "seed").groupBy("doc_id", "item_id").agg(F.collect_set(F.col("at") - F.col("item_at")).alias("shifts"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, item_id, text, item, shifts in zip(*(batch.column(c) for c in ("doc_id", "item_id", "words", "item", "shifts"))):
                words, wanted = (np.frombuffer(x.as_py(), np.uint64) for x in (text, item))
                same, stretch = np.zeros(len(wanted), bool), 0
                for shift in shifts.as_py():
                    first, end = max(0, -shift), min(len(wanted), len(words) - shift)
                    line = np.zeros(len(wanted) + 1, np.int64)
                    line[first + 1 : end + 1] = wanted[first:end] == words[first + shift : end + shift]
                    same |= line[1:] > 0
                    upto = line.cumsum()
                    stretch = max(stretch, int((upto[PASSAGE_WORDS:] - upto[:-PASSAGE_WORDS]).max(initial=0)))
                equal = int(same.sum())
                if equal * 100 >= len(wanted) * LEAKED_PERCENT or stretch * 100 >= PASSAGE_WORDS * LEAKED_PERCENT:
                    rows.append((doc_id.as_py(), item_id.as_py(), len(wanted), equal))
            columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 4)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "n_words", "n_equal"])

    texts = met.select(F.col("id").alias("doc_id"), "words")
    wanted = items.select(F.col("id").alias("item_id"), F.col("words").alias("item"))
    return lines.join(texts, "doc_id").join(wanted, "item_id").mapInArrow(
        verify, "doc_id long, item_id long, n_words long, n_equal long"
    )


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage."""
    return benchmark_leaks(load(spark, sf_dir, "documents"), load(spark, sf_dir, "benchmark"))
