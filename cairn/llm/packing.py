"""Packing tokenised documents into training sequences of a fixed length.

The histogram of piece lengths has at most one entry per length, however many
documents there are. A linear program over configurations (sets of lengths that
fit one sequence) is solved on it by multiplicative weights: a knapsack finds
the most valuable filling under the current price of each length, and lengths
that lag behind the others grow dearer. Amounts are rounded down as they are
taken, and a last best-fit pass places what the rounding leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.tokens import default_vocabulary, encoder
from cairn.operators.windows import row_positions
from cairn.session import materialize
from cairn.sources.tables import load

SEQUENCE = 2048
END_ID = 0
ROUNDS = 20
#: How strongly a length's price follows its lag.
LEARNING_RATE = 0.3

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """One row per piece of each whole text, closed with ``end_id``.

    Only documents longer than ``capacity`` are cut, into full pieces and a
    rest. A null or empty text is the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode.encode(text.as_py()), np.uint32(end_id))
                for i, at in enumerate(range(0, len(ids), capacity)):
                    part = ids[at : at + capacity]
                    rows.append((doc_id, i, at, len(part), crc32(part)))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(cut, _PIECES)


def _knapsack(prices: np.ndarray, lengths: np.ndarray, capacity: int) -> list[int]:
    """For every room from 0 to ``capacity``, the first length of its most valuable filling; 0 if none."""
    best, first = np.zeros(capacity + 1), [0] * (capacity + 1)
    for room in range(int(lengths[0]), capacity + 1):
        fits = lengths[: np.searchsorted(lengths, room, "right")]
        value = best[room - fits] + prices[fits]
        i = int(value.argmax())
        best[room], first[room] = value[i], int(fits[i])
    return first


def configurations(counts: np.ndarray, rounds: int = ROUNDS) -> list[tuple[dict[int, int], int]]:
    """Fillings, as copies by length, and how many sequences take each.

    ``counts[n]`` is the number of pieces of length ``n``; the last entry is the
    capacity. Together the fillings hold every piece exactly once.
    """
    capacity, left = len(counts) - 1, counts.astype(np.int64).copy()
    left[0] = 0
    asked = np.maximum(left, 1)
    prices = np.arange(capacity + 1) / capacity
    plan: list[tuple[dict[int, int], int]] = []
    for turn in range(rounds):
        lengths = np.flatnonzero(left)
        if not len(lengths):
            break
        first = _knapsack(prices, lengths, capacity)
        for length in lengths[::-1].tolist():
            copies, room = {length: 1}, capacity - length
            while first[room]:
                copies[first[room]] = copies.get(first[room], 0) + 1
                room -= first[room]
            times = int(min(left[n] // k for n, k in copies.items())) // (rounds + 1 - turn)
            if times:
                plan.append((copies, times))
                for n, k in copies.items():
                    left[n] -= times * k
        lag = left / asked - left.sum() / asked.sum()
        prices = prices * np.exp(LEARNING_RATE * np.where(left > 0, lag, 0))
    return plan + _best_fit(left)


def _best_fit(left: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """Place the pieces the rounding left, longest first, each where least room remains.

    All pieces of a length that fit the same filling are placed at once, so the
    work depends on the number of lengths and not of pieces.
    """
    capacity = len(left) - 1
    rooms: dict[int, list[tuple[dict[int, int], int]]] = {}
    for length in np.flatnonzero(left)[::-1].tolist():
        todo = int(left[length])
        while todo:
            room = min((r for r in rooms if r >= length), default=0)
            copies, times = rooms[room].pop() if room else ({}, -(-todo // (capacity // length)))
            room = room or capacity
            if room in rooms and not rooms[room]:
                del rooms[room]
            each = min(room // length, max(todo // times, 1))
            used = min(times, todo // each)
            if used < times:
                rooms.setdefault(room, []).append((copies, times - used))
            more = {**copies, length: copies.get(length, 0) + each}
            rooms.setdefault(room - each * length, []).append((more, used))
            todo -= each * used
    return [filling for group in rooms.values() for filling in group if filling[0]]


def _intervals(plan: list[tuple[dict[int, int], int]]) -> np.ndarray:
    """Columns: length, first rank among its pieces, copies per sequence, first sequence, offset."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for copies, times in plan:
        offset = 0
        for length, each in copies.items():
            rows.append((length, taken.get(length, 0), each, sequence, offset))
            taken[length] = taken.get(length, 0) + each * times
            offset += each * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5).T


def pack(cut: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with doc_id, piece and a length of 1 to ``capacity``.

    Pieces are numbered within their length, and each number belongs to one
    interval of the plan. The plan has at most a few entries per length and
    round, so every task gets it whole.
    """
    cut = materialize(cut)
    counts = np.zeros(capacity + 1, np.int64)
    for row in cut.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    table = cut.sparkSession.sparkContext.broadcast(_intervals(configurations(counts)))
    ranked = row_positions(cut, ["length"], ["doc_id", "piece", "ids_crc32"], "_rank")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, first, each, sequence, offset = table.value
        keys = (lengths << 48) + first
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            at = np.searchsorted(keys, (length << 48) + rank, "right") - 1
            turn, copy = np.divmod(rank - first[at], each[at])
            found = [pa.array(sequence[at] + turn), pa.array(offset[at] + copy * length)]
            kept = batch.select([n for n in batch.schema.names if n != "_rank"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *found], names=[*kept.schema.names, "sequence_id", "offset"])

    return ranked.mapInArrow(place, f"{_PIECES}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The place of every piece of every document in sequences of 2,048 tokens."""
    return pack(pieces(load(spark, sf_dir, "documents"), vocabulary or default_vocabulary()))
