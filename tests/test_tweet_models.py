import pandas as pd
from pyspark.sql import functions as F

from cairn.plans import tweet_models as tm


def _tweets(spark, root):
    return spark.read.parquet(f"{root}/tweets.parquet")


def test_span_model_quality_and_substrings(spark, small):
    spans, report = tm.tweet_span_model_of(_tweets(spark, small))
    assert report["holdout_jaccard"] >= 0.6
    got = spans.toPandas().set_index("text_id")["selected_text"]
    posts = pd.read_parquet(f"{small}/tweets.parquet")
    todo = posts[posts["selected_text"].isna() & posts["text"].notna()].set_index("text_id")
    assert set(got.index) == set(todo.index)
    for text_id, span in got.items():
        text, sentiment = todo.loc[text_id, "text"], todo.loc[text_id, "sentiment"]
        assert span in text
        if sentiment == "neutral" or len(text.split()) <= 2:
            assert span == text


def test_best_run_matches_brute_force(spark):
    # made-up score rows: all negative, mixed, ties and a single value
    rows = [[-1.0, -2.0], [1.0, -3.0, 2.0, 2.0, -1.0], [0.5, -0.5, 0.5], [3.0], [-1.0, 2.0, -5.0, 2.0]]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "i int, ws array<double>")
    got = {r["i"]: (r["b"]["start"], r["b"]["end"]) for r in df.select("i", tm._best_run(F.col("ws")).alias("b")).collect()}
    for i, ws in enumerate(rows):
        best = max(((sum(ws[a : b + 1]), -a, -b) for a in range(len(ws)) for b in range(a, len(ws))))
        a, b = -best[1], -best[2]
        assert sum(ws[got[i][0] : got[i][1] + 1]) == sum(ws[a : b + 1])


def test_sentiment_classifier_beats_majority(spark, small):
    labels, report = tm.sentiment_classifier_of(_tweets(spark, small))
    assert report["holdout_accuracy"] >= 0.6
    assert report["holdout_accuracy"] > report["majority_share"]
    pdf = labels.toPandas()
    posts = pd.read_parquet(f"{small}/tweets.parquet")
    held = posts[posts["text"].notna() & posts["text_id"].str.endswith("0")]
    assert set(pdf["text_id"]) == set(held["text_id"])
    assert set(pdf["label"]) <= {"neutral", "positive", "negative"}


def test_word_vectors_learned_by_several_tasks(spark, small, monkeypatch):
    monkeypatch.setattr(tm, "POSTS_PER_TASK", 200)
    _, report = tm.sentiment_classifier_of(spark.read.parquet(f"{small}/tweets.parquet"))
    assert report["holdout_accuracy"] >= 0.6
    assert report["holdout_accuracy"] > report["majority_share"]
