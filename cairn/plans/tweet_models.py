"""Post models: sentiment-bearing span extraction and sentiment classification.

Span model: from labelled posts, each (sentiment, word) gets the log-odds of
sitting inside the labelled span rather than outside it. A post's predicted
span is its maximum-sum run of consecutive word scores (Kadane's scan as an
array ``aggregate``, JVM-side), cut back out of the original text so the span
is always a contiguous substring. Neutral posts and posts of at most two
words keep their whole text.

Sentiment model: each post is described by its average ``Word2Vec`` vector
and by the mean and maximum of supervised word vectors (per word, the log
ratio of each sentiment's share of the word's training posts to the uniform
share); a small multilayer perceptron classifies them.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler, Word2Vec
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions import text as tx
from cairn.operators.models import save_model, write_csv
from cairn.plans.tweets import labelled
from cairn.session import materialize, output_path
from cairn.sources import load

SMOOTHING = 1.0
WORD_DIM = 32
#: Posts from which one task learns word vectors; the tasks' vectors are averaged.
POSTS_PER_TASK = 100_000


def held_out() -> F.Column:
    return F.substring(F.col("text_id"), -1, 1) == "0"


def word_key(token: F.Column) -> F.Column:
    """Lower case with letter runs of three or more cut to one ('hurtttt' -> 'hurt')."""
    return F.regexp_replace(F.lower(token), r"(\p{L})\1{2,}", "$1")


def span_weights_of(train: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """Log-odds per (sentiment, word) of a word being inside the labelled span."""
    posts = labelled(train).filter(F.col("sentiment") != "neutral")
    start = F.instr(F.col("text"), F.col("selected_text"))
    before = F.substring(F.col("text"), F.lit(1), start - 1)
    # the word that the span begins in is inside, also where the span begins in its middle
    cut = (before.rlike(r"\S$") & F.col("selected_text").rlike(r"^\S")).cast("int")
    first = F.size(tx.lower_tokens(before)) - cut
    words = (
        posts.filter(start > 0)
        .select("sentiment", "selected_text", first.alias("first"), F.posexplode(tx.lower_tokens(F.col("text"))).alias("at", "token"))
        .withColumn("end", F.col("first") + F.size(tx.lower_tokens(F.col("selected_text"))))
        .select(
            "sentiment",
            word_key(F.col("token")).alias("word"),
            ((F.col("at") >= F.col("first")) & (F.col("at") < F.col("end"))).alias("in_span"),
        )
    )
    counts = words.groupBy("sentiment", "word").agg(
        F.sum(F.col("in_span").cast("long")).alias("inside"), F.sum((~F.col("in_span")).cast("long")).alias("outside")
    )
    weight = F.log((F.col("inside") + smoothing) / (F.col("outside") + smoothing))
    return counts.select("sentiment", "word", weight.alias("weight"))


def _best_run(scores: F.Column) -> F.Column:
    """(start, end) of the maximum-sum run of consecutive scores; ties keep the earliest."""
    init = F.struct(
        F.lit(0.0).alias("cur"),
        F.lit(0).alias("cur_start"),
        F.lit(float("-inf")).alias("best"),
        F.lit(0).alias("start"),
        F.lit(-1).alias("end"),
        F.lit(0).alias("i"),
    )

    def step(acc, x):
        extend = acc["cur"] > 0
        cur = F.when(extend, acc["cur"] + x).otherwise(x)
        cur_start = F.when(extend, acc["cur_start"]).otherwise(acc["i"])
        better = cur > acc["best"]
        return F.struct(
            cur.alias("cur"),
            cur_start.alias("cur_start"),
            F.when(better, cur).otherwise(acc["best"]).alias("best"),
            F.when(better, cur_start).otherwise(acc["start"]).alias("start"),
            F.when(better, acc["i"]).otherwise(acc["end"]).alias("end"),
            (acc["i"] + 1).alias("i"),
        )

    return F.aggregate(scores, init, step)


def predict_spans(posts: DataFrame, weights: DataFrame) -> DataFrame:
    """Predicted span of each post (text_id, text, sentiment)."""
    pieces = F.split(F.col("text"), " ")
    exploded = posts.select("text_id", "sentiment", F.posexplode(pieces).alias("k", "piece")).withColumn(
        "word", word_key(F.col("piece"))
    )
    table = weights.select("sentiment", "word", "weight")
    scored = exploded.join(table, ["sentiment", "word"], "left").select(
        "text_id", "k", F.when(F.col("piece") == "", None).otherwise(F.coalesce("weight", F.lit(0.0))).alias("w")
    )
    runs = scored.groupBy("text_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("k", "w"))), lambda x: x["w"]).alias("ws")
    )
    # empty pieces (from repeated spaces) are skipped by scoring them at -inf only inside a run
    runs = runs.withColumn("ws", F.transform("ws", lambda w: F.coalesce(w, F.lit(-1e-9))))
    best = runs.select("text_id", _best_run(F.col("ws")).alias("b"))
    joined = posts.join(best, "text_id", "left")
    whole = (F.col("sentiment") == "neutral") | (F.size(tx.whitespace_tokens(F.col("text"))) <= 2) | F.col("b").isNull()
    whole = whole | (F.col("b.best") <= 0)
    cut = F.array_join(F.slice(pieces, F.col("b.start") + 1, F.col("b.end") - F.col("b.start") + 1), " ")
    return joined.select("text_id", F.when(whole, F.col("text")).otherwise(cut).alias("selected_text"))


def tweet_span_model_of(tweets: DataFrame, out: str | None = None) -> tuple[DataFrame, dict]:
    """Spans for unlabelled posts; the report holds the holdout word Jaccard."""
    train = tweets.filter(~held_out())
    weights = materialize(span_weights_of(train))
    check = labelled(tweets).filter(held_out())
    guess = predict_spans(check.select("text_id", "text", "sentiment"), weights)
    judged = check.join(guess.withColumnRenamed("selected_text", "guess"), "text_id")
    jac = tx.token_jaccard(tx.lower_tokens(F.col("selected_text")), tx.lower_tokens(F.col("guess")))
    report = {"holdout_jaccard": judged.agg(F.avg(jac)).first()[0], "holdout_rows": judged.count()}
    full_weights = materialize(span_weights_of(tweets))
    todo = tweets.filter(F.col("selected_text").isNull() & F.col("text").isNotNull()).select("text_id", "text", "sentiment")
    spans = predict_spans(todo, full_weights)
    if out:
        write_csv(spans, f"{out}/spans")
        tweets.sparkSession.createDataFrame([(json.dumps(report),)], "report string").write.mode("overwrite").text(
            f"{out}/report"
        )
    return spans, report


CLASSES = ["negative", "neutral", "positive"]


def class_word_vectors(train: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """A supervised word vector per word: log-ratio of each class's share of the
    word's posts to the uniform share, smoothed."""
    words = train.select("sentiment", F.explode(F.array_distinct("words")).alias("word"))
    counts = words.groupBy("word").pivot("sentiment", CLASSES).count().na.fill(0, CLASSES)
    total = sum(F.col(c) for c in CLASSES) + F.lit(len(CLASSES) * smoothing)
    return counts.select(
        "word",
        *[F.log((F.col(c) + smoothing) / total * F.lit(float(len(CLASSES)))).alias(f"wv_{c}") for c in CLASSES],
    )


def _post_vectors(posts: DataFrame, table: DataFrame) -> DataFrame:
    """Mean and maximum of the supervised word vectors over each post's words."""
    cols = [f"wv_{c}" for c in CLASSES]
    words = posts.select("text_id", F.explode("words").alias("word")).join(table, "word")
    stats = words.groupBy("text_id").agg(
        *[F.avg(c).alias(f"mean_{c}") for c in cols], *[F.max(c).alias(f"max_{c}") for c in cols]
    )
    return posts.join(stats, "text_id", "left").na.fill(0.0)


def sentiment_classifier_of(tweets: DataFrame, out: str | None = None) -> tuple[DataFrame, dict]:
    """Word2Vec averages plus averaged class-word vectors, classified by a small network."""
    posts = tweets.filter(F.col("text").isNotNull()).select(
        "text_id", "sentiment", F.transform(tx.lower_tokens(F.col("text")), word_key).alias("words")
    )
    train_posts = posts.filter(~held_out() & F.col("sentiment").isNotNull())
    table = materialize(class_word_vectors(train_posts))
    supervised = [f"{k}_wv_{c}" for k in ("mean", "max") for c in CLASSES]
    train = materialize(_post_vectors(train_posts, table))
    label = StringIndexer(inputCol="sentiment", outputCol="label", stringOrderType="alphabetAsc").setHandleInvalid("skip")
    posts_seen = train.count()
    vectors = Word2Vec(inputCol="words", outputCol="w2v", vectorSize=WORD_DIM, minCount=1, windowSize=3, maxIter=5, seed=17)
    vectors.setNumPartitions(1 + posts_seen // POSTS_PER_TASK)
    assemble = VectorAssembler(inputCols=["w2v", *supervised], outputCol="features")
    network = MultilayerPerceptronClassifier(layers=[WORD_DIM + len(supervised), 24, len(CLASSES)], maxIter=300, seed=17)
    model = Pipeline(stages=[label, vectors, assemble, network]).fit(train)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=CLASSES)
    held = _post_vectors(posts.filter(held_out()), table)
    scored = to_label.transform(model.transform(held))
    judged = materialize(scored.select("text_id", "predicted", F.col("sentiment").alias("truth")))
    accuracy = judged.agg(F.avg((F.col("predicted") == F.col("truth")).cast("double"))).first()[0]
    top = train.groupBy("sentiment").count().agg(F.max("count")).first()[0]
    report = {"holdout_accuracy": accuracy, "majority_share": top / posts_seen}
    if out:
        save_model(model, f"{out}/model")
        tweets.sparkSession.createDataFrame([(json.dumps(report),)], "report string").write.mode("overwrite").text(
            f"{out}/report"
        )
    return judged.select("text_id", F.col("predicted").alias("label")), report


def tweet_span_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted sentiment span of every unlabelled post; spans and report saved."""
    out = output_path(spark, "tweet_span_model", root, "run")
    spans, _ = tweet_span_model_of(load(spark, root, "tweets"), out)
    return spans


def sentiment_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment of held-out posts from averaged word vectors and a small network."""
    out = output_path(spark, "sentiment_classifier", root, "run")
    labels, _ = sentiment_classifier_of(load(spark, root, "tweets"), out)
    return labels
