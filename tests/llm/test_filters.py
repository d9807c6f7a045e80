"""Quality, toxicity and url verdicts: exact counts, held-out accuracy and odd rows."""

import re
from collections import Counter

import numpy as np
import pytest

from cairn.llm import quality, toxicity, trees, url_filter


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_document_counts_match_a_plain_version(spark, odd):
    rows = quality.document_quality(spark, odd).toPandas().set_index("doc_id")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    for doc_id, row in rows.iterrows():
        n, _, _, _, repeated = expected = counts(texts[doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (n < 50 or 100 * repeated > 50 * n)
        assert not (row.base_failed and row.kept)


def test_quality_agrees_with_labels(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    held = labels.filter("doc_id % 2 = 0 and quality is not null")
    model = quality.train(docs, labels.filter("doc_id % 2 = 1"))
    judged = docs.select("doc_id", quality.verdict(docs.text, model).alias("v")).join(held, "doc_id")
    rows = judged.filter("not v.base_failed").select("quality", "v.kept").toPandas()
    assert (rows.kept == (rows.quality == 1)).mean() > 0.97


def test_trees_keep_their_constraints():
    random = np.random.default_rng(3)
    rows = random.normal(size=(3000, 3))
    labels = (np.sin(3 * rows[:, 0]) + rows[:, 1] + 0.5 * random.normal(size=3000) > 0).astype(float)
    model = trees.fit(rows, labels, [1, 0, -1], trees=40)
    for feature, sign in ((0, 1), (2, -1)):
        line = np.repeat(random.normal(size=(1, 3)), 200, axis=0)
        line[:, feature] = np.linspace(-4, 4, 200)
        assert (sign * np.diff(model.score(line)) >= -1e-12).all()
    free = trees.fit(rows, labels, [0, 0, 0], trees=40)
    assert ((free.score(rows) > 0.5) == labels).mean() > 0.8
    assert trees.fit(np.empty((0, 3)), np.empty(0), [0, 0, 0]).score(rows[:2]).tolist() == [0.5, 0.5]


def test_toxicity_finds_words_learned_elsewhere(spark):
    # Made up for the test: "zork" and "blat" stand for insults.
    random = np.random.default_rng(5)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(1500):
        text, toxic = list(random.choice(words, 60)), int(i % 5 == 0)
        if toxic:
            text[random.integers(60)] = random.choice(["Zork,", "blat"])
            text[random.integers(60)] = "zork"
        rows.append((i, " ".join(text), toxic))
    table = spark.createDataFrame(rows + [(2000, None, None), (2001, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.train(table, table.filter("doc_id < 1000").select("doc_id", "toxic"))
    assert len(model.places) < 1000
    scores = table.select("doc_id", "toxic", toxicity.toxicity(table.text, model).alias("score")).toPandas()
    tested = scores[scores.doc_id.between(1000, 1999)]
    assert ((tested.score >= 0.5) == (tested.toxic == 1)).mean() > 0.98
    assert scores[scores.doc_id >= 2000].score.between(0, 0.5).all()
    blank = toxicity.train(table, table.limit(0).select("doc_id", "toxic"))
    assert table.limit(3).select(toxicity.toxicity(table.text, blank).alias("s")).toPandas().s.eq(0.5).all()


@pytest.fixture(scope="module")
def verdicts(spark):
    urls = [
        "https://Blog.Example.COM/en/1?x#y", "http://www.example.com/en/2", "http://a.example.com/fr/", "http://x.net/es/1",
        "http://x.net", "no scheme", "", None, "http://a/b://c/d", "x://notcom/", "https://free-bets.shop.example.org/de/5",
        "https://www.garden-notes.example.org/de/5", "http://" + "a" * 50_000 + ".org/",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "1 as host", "2 as score")
    sites = [(f.format(s), b) for names, b in ((url_filter.BLOCKED_SITES, 1.0), (url_filter.ALLOWED_SITES, 0.0)) for s in names for f in url_filter.URL_FORMS]
    model = url_filter.train(spark.createDataFrame(sites, "url string, blocked double").coalesce(1))
    return url_filter.filter_urls(pages, model, url_filter.RULES)


def test_urls_by_rule_and_model(verdicts):
    rows = {r.page_id: r for r in verdicts.collect()}
    assert [(rows[i].host, rows[i].path, rows[i].rule, rows[i].verdict) for i in range(4)] == [
        ("blog.example.com", "/en/1", "example.com/en/", "block"),
        ("www.example.com", "/en/2", "www.example.com/en/", "allow"),
        ("a.example.com", "/fr/", "com/", "allow"),
        ("x.net", "/es/1", "net/es/", "block"),
    ]
    assert [(rows[i].host, rows[i].path, rows[i].rule) for i in (4, 5, 6, 7, 8, 9)] == [
        ("x.net", "", None), ("", "", None), ("", "", None), ("", "", None), ("a", "/b://c/d", None), ("notcom", "/", None),
    ]
    assert rows[10].verdict == "block" and rows[11].verdict == "allow" and rows[12].verdict in ("allow", "block")


def test_url_plan_has_no_python(verdicts):
    assert "Python" not in verdicts._jdf.queryExecution().toString()


def test_urls_are_not_judged_from_memory(spark, small):
    hosts = spark.read.parquet(f"{small}/pages.parquet").select(url_filter.host("url").alias("host")).distinct().collect()
    seen = {part for r in hosts for part in r.host.split(".")}
    assert not seen & {*url_filter.BLOCKED_SITES, *url_filter.ALLOWED_SITES}
