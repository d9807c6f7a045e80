"""Accuracy-group models on assessment history features.

The grading job fits five regressors out of fold (folds grouped by
installation, so a player's sessions never sit on both sides), cuts the
continuous scores into four groups at the label-share percentiles and scores
each installation's latest assessment with the five models' mean. The world
job fits one classifier per game world; worlds are a handful of values read
from the data, so the per-world loop is bounded.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.models import save_model, write_csv
from cairn.operators.stats import collect_bounded, exact_percentiles, quadratic_kappa
from cairn.plans.assessments import HISTORY_FEATURES, assessment_features_of
from cairn.session import materialize, output_path
from cairn.sources import load

FOLDS = 5


def _feature_pipeline() -> Pipeline:
    title = StringIndexer(inputCol="session_title", outputCol="title_idx", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=HISTORY_FEATURES + ["title_idx"], outputCol="features", handleInvalid="keep")
    return Pipeline(stages=[title, assembler])


def installation_fold(folds: int = FOLDS) -> F.Column:
    return F.pmod(F.xxhash64(F.col("installation_id")), F.lit(folds)).cast("int")


def cut_points(labelled: DataFrame, score: str) -> list[float]:
    """Score cuts at the cumulative shares of groups 0, 1 and 2."""
    shares = collect_bounded(labelled.groupBy("accuracy_group").count(), 100, "accuracy groups")
    total = sum(r["count"] for r in shares)
    cum = [sum(r["count"] for r in shares if r["accuracy_group"] <= g) / total for g in range(3)]
    return [float(x) for x in exact_percentiles(labelled, score, cum)]


def to_group(score: F.Column, cuts: list[float]) -> F.Column:
    b0, b1, b2 = cuts
    return F.when(score <= b0, 0).when(score <= b1, 1).when(score <= b2, 2).otherwise(3).cast("int")


def latest_assessments(features: DataFrame) -> DataFrame:
    """Each installation's last assessment row (latest start, ties by session id)."""
    latest = F.max_by(F.struct(*features.columns), F.struct("session_start", "game_session"))
    return features.groupBy("installation_id").agg(latest.alias("row")).select("row.*")


def assessment_grade_model_of(events: DataFrame, out: str | None = None) -> tuple[DataFrame, dict]:
    features = assessment_features_of(events).withColumn("fold", installation_fold())
    encoder = _feature_pipeline().fit(features)
    data = materialize(encoder.transform(features).withColumn("label", F.col("accuracy_group").cast("double")))
    last = materialize(encoder.transform(latest_assessments(data.drop("features", "title_idx"))))
    oof, last_scores, models = None, None, []
    for f in range(FOLDS):
        model = GBTRegressor(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4, seed=f).fit(
            data.filter(F.col("fold") != f)
        )
        models.append(model)
        held = model.transform(data.filter(F.col("fold") == f)).select("installation_id", "game_session", "accuracy_group", "acc_accuracy_group", "prediction")
        oof = held if oof is None else oof.unionByName(held)
        part = model.transform(last).select("installation_id", F.col("prediction").alias(f"p{f}"))
        last_scores = part if last_scores is None else last_scores.join(part, "installation_id")
    oof = materialize(oof)
    cuts = cut_points(oof, "prediction")
    judged = oof.select(
        "accuracy_group",
        to_group(F.col("prediction"), cuts).alias("predicted"),
        F.round(F.col("acc_accuracy_group")).cast("int").alias("previous"),
    )
    model_kappa = judged.agg(*quadratic_kappa(F.col("accuracy_group"), F.col("predicted"))).first()
    base_kappa = judged.agg(*quadratic_kappa(F.col("accuracy_group"), F.col("previous"))).first()
    report = {"oof_kappa": model_kappa["kappa"], "baseline_kappa": base_kappa["kappa"], "rows": model_kappa["rows"], "cuts": cuts}
    mean_score = sum(F.col(f"p{f}") for f in range(FOLDS)) / F.lit(float(FOLDS))
    predicted = last.select("installation_id", "game_session").join(last_scores, "installation_id").select(
        "installation_id", "game_session", to_group(mean_score, cuts).alias("accuracy_group")
    )
    if out:
        for f, m in enumerate(models):
            save_model(m, f"{out}/model_fold{f}")
        write_csv(predicted.select("installation_id", "accuracy_group"), f"{out}/predictions")
        spark = events.sparkSession
        spark.createDataFrame([(json.dumps(report),)], "report string").write.mode("overwrite").text(f"{out}/report")
    return predicted, report


def per_world_models_of(events: DataFrame) -> tuple[DataFrame, dict]:
    """One forest per world; installations ending in 0-b hex train, c-f are predicted."""
    worlds = events.select(F.col("title").alias("session_title"), "world").distinct()
    features = assessment_features_of(events).join(worlds, "session_title", "left")
    encoder = _feature_pipeline().fit(features)
    data = materialize(encoder.transform(features).withColumn("label", F.col("accuracy_group").cast("double")))
    held = F.lower(F.substring(F.col("installation_id"), -1, 1)).isin("c", "d", "e", "f")
    names = [r[0] for r in collect_bounded(data.select("world").distinct().orderBy("world"), 100, "worlds")]
    outputs, report = None, {}
    for world in names:
        rows = data.filter(F.col("world").eqNullSafe(F.lit(world)))
        train, test = rows.filter(~held), rows.filter(held)
        model = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=60, maxDepth=6, seed=11).fit(train)
        scored = model.transform(test).select(
            "installation_id", "game_session", "accuracy_group", F.col("prediction").cast("int").alias("predicted")
        )
        stats = scored.agg(
            F.avg((F.col("predicted") == F.col("accuracy_group")).cast("double")).alias("accuracy"), F.count(F.lit(1)).alias("n")
        ).first()
        top = test.groupBy("accuracy_group").count().agg(F.max("count")).first()[0]
        report[str(world)] = {"accuracy": stats["accuracy"], "majority_share": (top or 0) / stats["n"] if stats["n"] else None}
        part = scored.select("installation_id", "game_session", F.col("predicted").alias("accuracy_group"))
        outputs = part if outputs is None else outputs.unionByName(part)
    return outputs, report


def assessment_grade_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted group of each installation's latest assessment; models, CSV and kappa report saved."""
    out = output_path(spark, "assessment_grade_model", root, "run")
    predicted, _ = assessment_grade_model_of(load(spark, root, "game_events"), out)
    return predicted


def per_world_models(spark: SparkSession, root: str) -> DataFrame:
    """Per-world forest predictions for held-out installations."""
    predicted, _ = per_world_models_of(load(spark, root, "game_events"))
    return predicted
