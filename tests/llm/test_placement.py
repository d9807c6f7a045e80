"""Shards, packed sequences and token files hold every document exactly once."""

from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from cairn.llm import packing, sharding, token_files
from cairn.llm.tokens import Encoder, default_vocabulary

# Made up for the test: nulls, empty, repeated and long texts, marks and letters that change when folded.
TEXTS = [None, "", "  \n", "One two, two. One!", "One two, two. One!", "İSTANBUL Σας é ½ a\x1cb <|endoftext|>.", "word " * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS * 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(4)


@pytest.fixture(scope="module")
def whole():
    tokenizer = Tokenizer.from_file(default_vocabulary())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False)


def test_word_memory_gives_the_ids_and_spans_of_whole_texts(whole):
    encoder = Encoder(default_vocabulary(), limit=8)
    for text in TEXTS:
        expected = whole(text)
        assert encoder.encode((text or "").encode()).tolist() == expected.ids
        ids, starts, ends = encoder.spans((text or "").encode())
        assert list(zip(ids, starts, ends)) == [(i, *o) for i, o in zip(expected.ids, expected.offsets)]


@pytest.mark.parametrize("width", [1, 7, 16, 17, 32])
def test_packed_ids_round_trip_from_any_place(width):
    ids = np.random.default_rng(width).integers(0, 2**width, 1001, dtype=np.uint64).astype("<u4")
    data = token_files.pack(ids, width)
    assert len(data) == -(-len(ids) * width // 8)
    assert (token_files.unpack(data, width, len(ids)) == ids).all()
    assert (token_files.unpack(data, width, 10, start=333) == ids[333:343]).all()
    assert len(token_files.unpack(b"", width, 0)) == 0


def test_token_files_hold_all_documents_in_order(spark, docs, whole, scratch_dir):
    token_files.write_token_files(docs, f"{scratch_dir}/ids", default_vocabulary())
    start = 0
    rows = sorted(token_files.read_documents(spark, f"{scratch_dir}/ids").collect())
    assert len(rows) == docs.count()
    for row, text in zip(rows, TEXTS * 3):
        ids = np.array([*whole(text).ids, token_files.END_ID], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), crc32(ids))
        start += len(ids)


def test_token_files_of_an_empty_table(spark, docs, scratch_dir):
    token_files.write_token_files(docs.limit(0), f"{scratch_dir}/none", default_vocabulary())
    assert token_files.read_documents(spark, f"{scratch_dir}/none").count() == 0


def test_a_new_region_takes_rows_only_into_itself(spark):
    keys = spark.range(20_000).withColumnRenamed("id", "doc_id")
    tree = sharding.even_tree()
    heavy = {**tree, "region-0": {**tree["region-0"], "rack-0": {0: 3.0, 1: 1.0, 2: 1.0, 3: 0.0}}}
    trees = {"old": tree, "grown": sharding.with_region(tree, 24), "heavy": heavy}
    rows = sharding.place(keys, trees).toPandas()
    moved = rows[rows.old != rows.grown]
    assert set(moved.grown) == {24} and 600 < len(moved) < 1000
    counts = rows.old.value_counts()
    assert len(counts) == 24 and counts.min() > 700 and counts.max() < 970
    outside = rows[(rows.old >= 12) & (rows.heavy >= 12)]
    assert (outside.old == outside.heavy).all() and not (rows.heavy == 3).any()
    assert rows.heavy.eq(0).sum() > 2 * rows.heavy.eq(1).sum()


def test_slots_are_gapless(spark, odd):
    rows = sharding.shard_documents(spark, odd).toPandas()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in rows.groupby("shard"))


@pytest.mark.parametrize(
    "lengths", [[], [5], [700] * 90, [1025] * 7 + [1023] * 3, list(range(1, 2049)), [2048] * 50 + [1] * 5000]
)
def test_configurations_hold_every_piece_once(lengths):
    counts = np.bincount(lengths or [0], minlength=2049)
    counts[0] = 0
    held = np.zeros(2049, int)
    plan = packing.configurations(counts)
    for copies, times in plan:
        assert times > 0 and sum(n * k for n, k in copies.items()) <= 2048
        for n, k in copies.items():
            held[n] += k * times
    assert (held == counts).all()
    fewest = max(-(-sum(lengths) // 2048), sum(n > 1024 for n in lengths))
    assert sum(t for _, t in plan) <= fewest * (1.01 if len(set(lengths)) > 2 else 1.5) + 1


def test_packed_pieces_fill_sequences_without_gaps(docs, whole):
    rows = packing.pack(packing.pieces(docs, default_vocabulary())).toPandas()
    for doc_id, pieces in rows.sort_values("piece").groupby("doc_id"):
        ids = np.array([*whole((TEXTS * 3)[doc_id]).ids, packing.END_ID], "<u4")
        assert pieces.piece.tolist() == list(range(len(pieces))) and pieces.length.sum() == len(ids)
        assert pieces.length.iloc[:-1].eq(2048).all()
        assert all(crc32(ids[p.start : p.start + p.length]) == p.ids_crc32 for p in pieces.itertuples())
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist()
        assert sequence.length.sum() <= 2048
    assert packing.pack(packing.pieces(docs.limit(0), default_vocabulary())).count() == 0
