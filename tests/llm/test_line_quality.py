"""The line-labelling field against sums over all labellings, and its held-out accuracy."""

from itertools import product

import numpy as np
import pytest

from cairn.llm import line_quality as q
from cairn.sources.tables import load, table_path


def test_passes_equal_sums_over_all_labellings():
    r = np.random.default_rng(5)
    sizes = np.array([1, 4, 6, 1, 3])
    score, links = r.normal(0, 2, sizes.sum()), r.normal(0, 1, (2, 2))
    good, pairs = q.passes(score, links, np.cumsum(sizes))
    at, pair = 0, 0
    for n in sizes:
        labellings = np.array(list(product([0, 1], repeat=n)))
        weight = np.exp([y @ score[at : at + n] + sum(links[a, b] for a, b in zip(y, y[1:])) for y in labellings])
        weight /= weight.sum()
        assert np.allclose(good[at : at + n], weight @ labellings)
        for t in range(n - 1):
            both = [[weight[(labellings[:, t] == a) & (labellings[:, t + 1] == b)].sum() for b in (0, 1)] for a in (0, 1)]
            assert np.allclose(pairs[pair], both)
            pair += 1
        at += n


def test_neighbours_stay_within_a_text():
    own = np.arange(1, 6)[:, None] * np.ones(len(q.FEATURES))
    table = q.with_neighbours(own, np.array([2, 5]))
    width = len(q.FEATURES)
    assert table[:, width].tolist() == [0, 1, 0, 3, 4]
    assert table[:, 2 * width].tolist() == [2, 0, 4, 5, 0]


def test_held_out_documents(spark, small):
    rows = q.document_line_quality(spark, small).collect()
    assert len(rows) == load(spark, small, "documents").count()
    labels = {r.doc_id: r.quality for r in spark.read.parquet(table_path(small, "labels")).collect()}
    found = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    good, bad = ([p for p, y in found if y == want] for want in (1, 0))
    assert np.mean(good) >= 0.95 and np.mean(bad) <= 0.2
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)


@pytest.mark.parametrize("trained", [True, False])
def test_odd_texts(spark, trained):
    # Made up for the test: good and bad lines in one text, blank, null and repeated texts.
    good, bad = "some quite ordinary words stand here", "### $$$ WIN WIN WIN !!!"
    texts = [good, bad, f"{good}\n\n{bad}\r\n{good}", "", None, " \n ", good, "\n".join([good] * 3000)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, bad)], "doc_id long, text string")
    known = [(0, 1), (1, 0), (1, 1), (6, 1), (7, None), (99, 1), (None, 0)] if trained else []
    model = q.train(docs, spark.createDataFrame(known, "doc_id long, quality int"))
    got = {r.doc_id: r.q for r in docs.select("doc_id", q.quality(docs.text, model).alias("q")).collect()}
    assert [len(got[i].good) for i in range(8)] == [1, 1, 3, 1, 1, 1, 1, 3000]
    assert got[3] == got[4] == got[5] and got[0] == got[6] and got[1] == got[None]
    assert (got[0].score > got[2].score > got[1].score) if trained else {x.score for x in got.values()} == {0.5}
    assert docs.filter("false").select(q.quality(docs.text, model)).collect() == []
