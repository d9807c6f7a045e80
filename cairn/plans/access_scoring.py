"""Approval scores for newly delivered requests, from saved files alone.

Training writes three things side by side: the encoding of every code, the
values for codes never seen, and the model. Scoring reads them back and needs
neither the training rows nor the delivery's other rows, so a request gets the
same score alone and among others.
"""

from __future__ import annotations

from math import log

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cairn.operators.encoders import to_long
from cairn.operators.models import assemble, class_probability, save_model, write_csv
from cairn.plans.access import LABEL, id_fold
from cairn.session import materialize
from cairn.sources import CATEGORICAL_ACCESS_COLUMNS

CODES = list(CATEGORICAL_ACCESS_COLUMNS)
FEATURES = [f"{c}_{part}" for c in CODES for part in ("odds", "rows")]
#: How many rows of the average approval each code starts with.
SMOOTHING = 5.0


def _encode(rows: DataFrame, encodings: DataFrame, unseen: Row, by: tuple[str, ...] = ()) -> DataFrame:
    """Add the model's features: each code's log odds of approval and log number of rows."""
    for code in CODES:
        table = encodings.filter(F.col("column") == code).select(
            F.col("value").alias(code), *by, F.col("odds").alias(f"{code}_odds"), F.col("rows").alias(f"{code}_rows")
        )
        rows = rows.join(table, [code, *by], "left")
    return assemble(rows.na.fill({f: unseen[f.rsplit("_", 1)[1]] for f in FEATURES}), FEATURES)


def save_approval_model(requests: DataFrame, path: str) -> None:
    """Fit on labelled requests; write encodings, values for unseen codes and the model under ``path``.

    Training rows are encoded from the other folds, so that none sees its own label.
    """
    share = requests.agg(F.avg(LABEL)).first()[0]
    prior = min(max(share, 0.001), 0.999)

    def odds(approved: F.Column, denied: F.Column) -> F.Column:
        return F.log(approved + SMOOTHING * prior) - F.log(denied + SMOOTHING * (1 - prior))

    rows = requests.select("id", LABEL, id_fold().alias("fold"), *CODES)
    long = to_long(rows, CODES, ["fold", LABEL])
    counts = [F.sum(LABEL).alias("s"), F.count(F.lit(1)).alias("n")]
    by_fold = materialize(long.groupBy("column", "value", "fold").agg(*counts))
    total = materialize(by_fold.groupBy("column", "value").agg(F.sum("s").alias("all_s"), F.sum("n").alias("all_n")))
    size = F.log1p("all_n").alias("rows")
    others = odds(F.col("all_s") - F.col("s"), F.col("all_n") - F.col("n") - F.col("all_s") + F.col("s"))
    fitting = by_fold.join(total, ["column", "value"]).select("column", "value", "fold", others.alias("odds"), size)

    saved = total.select("column", "value", odds(F.col("all_s"), F.col("all_n") - F.col("all_s")).alias("odds"), size)
    saved.write.mode("overwrite").parquet(f"{path}/encodings")
    unseen = requests.sparkSession.createDataFrame([(log(prior / (1 - prior)), 0.0)], "odds double, rows double")
    unseen.write.mode("overwrite").parquet(f"{path}/unseen")
    train = materialize(_encode(rows, fitting, unseen.first(), ("fold",)).select("features", F.col(LABEL).cast("double").alias("label")))
    save_model(LogisticRegression(maxIter=100, regParam=0.01).fit(train), f"{path}/model")


def score_delivery(delivery: DataFrame, path: str) -> DataFrame:
    """id and approval probability per delivered request; columns are found by name, others ignored."""
    spark = delivery.sparkSession
    unseen = spark.read.parquet(f"{path}/unseen").first()
    encoded = _encode(delivery.select("id", *CODES), spark.read.parquet(f"{path}/encodings"), unseen)
    return LogisticRegressionModel.load(f"{path}/model").transform(encoded).select("id", class_probability(1).alias("probability"))


def saved_model_scoring_of(requests: DataFrame, delivery: DataFrame, out: str) -> DataFrame:
    """Save a model of the labelled ``requests``, score ``delivery`` from the files and write the scores as CSV."""
    save_approval_model(requests, f"{out}/approval")
    scores = materialize(score_delivery(delivery, f"{out}/approval"))
    write_csv(scores, f"{out}/scores")
    return scores
