"""Fare regressors on clean taxi trips: a held-out fare model, a cross-validated
grid search and routing of the riskiest trips to a second model.

Features are column expressions over one scan (distance, UTC calendar parts,
coordinates, passenger count); the training table is checkpointed once so the
iterative tree learners re-read it from shared storage, not from the source.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressionModel, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cairn.functions.calendar import calendar_parts
from cairn.operators.models import assemble, class_probability, save_model, write_csv
from cairn.plans.taxi import COORDINATES, clean_trips, trip_distance
from cairn.session import materialize, output_path, output_root
from cairn.sources import load

CALENDAR = ["year", "month", "day", "weekday", "hour"]
FEATURES = ["distance_km", *CALENDAR, *COORDINATES, "passenger_count"]
GRID_DEPTHS = [4, 6, 8]
GRID_TREES = [20, 50]


def with_fare_features(trips: DataFrame) -> DataFrame:
    """Distance and calendar parts next to the raw trip columns."""
    parts = calendar_parts(F.col("pickup_datetime"))
    if "distance_km" not in trips.columns:
        trips = trips.withColumn("distance_km", trip_distance())
    return trips.select("*", *[parts[c].alias(c) for c in CALENDAR])


def key_digit() -> F.Column:
    """The last character of the trip key as a number (null when not a digit)."""
    return F.expr("try_cast(substring(key, -1, 1) AS INT)")


def regression_report(df: DataFrame, actual: str, predicted: str) -> dict:
    """RMSE and R2 in one aggregate pass."""
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col(actual)).alias("mean"),
        F.sum((F.col(actual) - F.col(predicted)) ** 2).alias("sse"),
        F.sum(F.col(actual) ** 2).alias("s2"),
    ).first()
    if not row["n"]:
        return {"rows": 0, "rmse": None, "r2": None}
    sst = row["s2"] - row["n"] * row["mean"] ** 2
    return {
        "rows": row["n"],
        "rmse": (row["sse"] / row["n"]) ** 0.5,
        "r2": 1.0 - row["sse"] / sst if sst > 0 else None,
    }


def _fare_regressor(seed: int = 7) -> GBTRegressor:
    return GBTRegressor(featuresCol="features", labelCol="fare_amount", maxIter=40, maxDepth=5, stepSize=0.1, seed=seed)


def fare_model_of(trips: DataFrame, out: str | None = None) -> tuple[DataFrame, dict]:
    """Fit on clean trips whose key does not end in 0, score those that do."""
    clean = with_fare_features(clean_trips(trips))
    data = materialize(assemble(clean.select("key", "fare_amount", *FEATURES), FEATURES))
    held = key_digit() == 0
    train = data.filter(~held | key_digit().isNull())
    model = _fare_regressor().fit(train)
    scored = model.transform(data.filter(held)).select(
        "key", "fare_amount", F.col("prediction").alias("predicted_fare")
    )
    report = regression_report(scored, "fare_amount", "predicted_fare")
    mean_fare = train.agg(F.avg("fare_amount")).first()[0]
    baseline = scored.withColumn("mean_fare", F.lit(mean_fare))
    report["mean_rmse"] = regression_report(baseline, "fare_amount", "mean_fare")["rmse"]
    if out:
        save_model(model, f"{out}/model")
        write_csv(scored.select("key", F.col("predicted_fare").alias("fare_amount")), f"{out}/predictions")
        spark = trips.sparkSession
        spark.createDataFrame([(json.dumps(report),)], "report string").write.mode("overwrite").text(f"{out}/report")
    return scored, report


def cut_predictions(model: RandomForestRegressionModel, depth: int, nodes: list[Row]) -> np.ndarray:
    """What each leaf of each tree predicts once the trees are cut at ``depth``.

    A tree grows level by level, so one cut at a depth is the tree that the same
    seed grows to that depth. ``nodes`` are those of the saved model.
    """
    table = np.zeros((model.getNumTrees, 2 ** model.getMaxDepth()))
    by_place = {(n["treeID"], n["id"]): n for n in nodes}
    for tree in range(len(table)):
        leaves = []
        waiting = [(0, 0, None)]
        while waiting:
            place, level, cut = waiting.pop()
            node = by_place[tree, place]
            if level == depth:
                cut = node["prediction"]
            if node["leftChild"] < 0:
                leaves.append(node["prediction"] if cut is None else cut)
            else:
                waiting += [(node["rightChild"], level + 1, cut), (node["leftChild"], level + 1, cut)]
        table[tree, : len(leaves)] = leaves
    return table


def _squared_errors(tables: dict[int, np.ndarray]):
    trees = np.arange(len(next(iter(tables.values()))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fares = batch.column(0).to_numpy(zero_copy_only=False)
            leaves = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(fares), len(trees))
            errors = [float(((table[trees, leaves].mean(axis=1) - fares) ** 2).sum()) for table in tables.values()]
            columns = [pa.array(list(tables), pa.int32()), pa.array(errors, pa.float64()), pa.array([len(fares)] * len(errors), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["depth", "sse", "n"])

    return run


def rmse_by_depth(model: RandomForestRegressionModel, held: DataFrame, depths: list[int]) -> dict[int, float]:
    """RMSE on ``held`` of the forest cut at each depth, in one pass over the rows."""
    spark = held.sparkSession
    path = f"{output_root(spark)}/grid_search/{uuid.uuid4().hex}"
    model.write().save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    nodes = nodes.select("treeID", "id", "prediction", "leftChild", "rightChild").collect()
    tables = {depth: cut_predictions(model, depth, nodes) for depth in depths}
    leaves = model.copy().setLeafCol("leaves").transform(held).select("fare_amount", vector_to_array("leaves").alias("leaves"))
    errors = leaves.mapInArrow(_squared_errors(tables), "depth int, sse double, n long")
    rmse = F.sqrt(F.sum("sse") / F.sum("n"))
    return {row["depth"]: row["rmse"] for row in errors.groupBy("depth").agg(rmse.alias("rmse")).collect()}


def grid_search_of(trips: DataFrame, parallelism: int = 2) -> DataFrame:
    """Mean validation RMSE of a random forest per (depth, trees) grid point.

    Only the deepest forests are fitted; the shallower ones are cut from them.
    """
    clean = with_fare_features(clean_trips(trips))
    # keys without a final digit are dealt by a hash, so that every clean trip takes part
    fold = F.pmod(F.coalesce(key_digit().cast("long"), F.xxhash64("key")), F.lit(5)).cast("int")
    data = materialize(
        assemble(clean.select("fare_amount", *FEATURES, fold.alias("fold")), FEATURES)
    )
    *shallow, deepest = sorted(GRID_DEPTHS)
    forest = RandomForestRegressor(featuresCol="features", labelCol="fare_amount", maxDepth=deepest, seed=5)
    cv = CrossValidator(
        estimator=forest,
        estimatorParamMaps=ParamGridBuilder().addGrid(forest.numTrees, GRID_TREES).build(),
        evaluator=RegressionEvaluator(labelCol="fare_amount", metricName="rmse"),
        foldCol="fold",
        numFolds=5,
        parallelism=parallelism,
        collectSubModels=True,
    )
    fitted = cv.fit(data)
    rows = [(deepest, trees, float(score)) for trees, score in zip(GRID_TREES, fitted.avgMetrics)]
    for trees, models in zip(GRID_TREES, zip(*fitted.subModels)):
        scores = [rmse_by_depth(model, data.filter(F.col("fold") == i), shallow) for i, model in enumerate(models)]
        rows += [(depth, trees, float(np.mean([s[depth] for s in scores]))) for depth in shallow]
    rows.sort()
    best = min(rows, key=lambda r: (r[2], r[1], r[0]))
    spark = trips.sparkSession
    return spark.createDataFrame(
        [(d, t, s, (d, t) == best[:2]) for d, t, s in rows], "depth int, trees int, rmse double, chosen boolean"
    )


def route_outliers_of(trips: DataFrame, n: int = 100) -> DataFrame:
    """Score every complete trip with the clean-trip fare model; the ``n`` trips a
    classifier rates likeliest to be implausible take the score of a model fitted
    on all trips instead.

    The top ``n`` is a global ordered take (each task keeps its own ``n`` best,
    the driver merges them), and only those ``n`` ids are broadcast back.
    """
    complete = F.lit(True)
    for c in [*COORDINATES, "fare_amount", "passenger_count"]:
        complete = complete & F.col(c).isNotNull()
    base = with_fare_features(trips.filter(complete))
    clean_keys = clean_trips(trips).select("key", F.lit(1.0).alias("is_clean"))
    data = materialize(
        assemble(
            base.select("key", "fare_amount", *FEATURES)
            .join(clean_keys, "key", "left")
            .withColumn("outlier", F.when(F.col("is_clean").isNull(), 1.0).otherwise(0.0)),
            FEATURES,
        )
    )
    main = _fare_regressor(seed=7).fit(data.filter(F.col("outlier") == 0.0))
    other = _fare_regressor(seed=8).fit(data)
    risk = LogisticRegression(featuresCol="features", labelCol="outlier", maxIter=100, regParam=0.01).fit(data)
    scored = (
        risk.transform(data)
        .select("key", "features", class_probability(1).alias("risk"))
        .transform(lambda d: main.transform(d).withColumnRenamed("prediction", "main_score"))
        .transform(lambda d: other.transform(d).withColumnRenamed("prediction", "other_score"))
        .drop("features")
    )
    scored = materialize(scored)
    riskiest = scored.orderBy(F.col("risk").desc(), F.col("key")).limit(n).select("key", F.lit(True).alias("routed"))
    return (
        scored.join(F.broadcast(riskiest), "key", "left")
        .select(
            "key",
            "risk",
            "main_score",
            F.coalesce(F.col("routed"), F.lit(False)).alias("routed"),
            F.when(F.col("routed"), F.col("other_score")).otherwise(F.col("main_score")).alias("score"),
        )
    )


def fare_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out fare predictions of clean trips; model, CSV and report are saved."""
    out = output_path(spark, "fare_model", root, "run")
    scored, _ = fare_model_of(load(spark, root, "taxi_trips"), out)
    return scored


def grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated RMSE of every grid point, the best one marked chosen."""
    return grid_search_of(load(spark, root, "taxi_trips"))


def route_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Final fare score per trip, the hundred riskiest routed to the second model."""
    return route_outliers_of(load(spark, root, "taxi_trips"))
