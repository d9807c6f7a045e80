"""Trip-type classifiers on trip features and per-department line counts.

The department pivot uses the department vocabulary (a bounded list read from
the data), so the pivot does not need a second pass to discover its columns.
"""

from __future__ import annotations

import json

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.frames import top_k_labels
from cairn.operators.models import assemble, save_model, write_csv
from cairn.operators.stats import collect_bounded
from cairn.plans.baskets import department_lines_of, trip_features_of
from cairn.session import materialize, output_path
from cairn.sources import load

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
TRIP_NUMERIC = ["lines", "net_items", "bought", "returned", "has_return", "departments", "upcs", "mode_fineline"]
EPS = 1e-15
#: Every trip type; each has its probability column, also where the training rows lack it.
TRIP_TYPES = [*range(3, 10), 12, 14, 15, *range(18, 45), 999]


def trip_table(scans: DataFrame) -> tuple[DataFrame, list[str]]:
    """Trip features, weekday indicators and one line-count column per department."""
    departments = [
        r[0]
        for r in collect_bounded(
            scans.select("department_description").filter(F.col("department_description").isNotNull()).distinct().orderBy(1),
            5000,
            "departments",
        )
    ]
    trips = trip_features_of(scans)
    per_dept = department_lines_of(scans).groupBy("visit_number").pivot("department_description", departments).agg(
        F.first("lines")
    )
    dept_cols = [f"dept_{i}" for i in range(len(departments))]
    per_dept = per_dept.select("visit_number", *[F.col(f"`{d}`").alias(c) for d, c in zip(departments, dept_cols)])
    table = trips.join(per_dept, "visit_number", "left").select(
        "*", *[(F.col("weekday") == w).cast("int").alias(f"is_{w.lower()}") for w in WEEKDAYS]
    )
    features = TRIP_NUMERIC + [f"is_{w.lower()}" for w in WEEKDAYS] + dept_cols
    return table, features


def _class_index(labelled: DataFrame) -> list[int]:
    return [r[0] for r in labelled.select("trip_type").distinct().orderBy(1).collect()]


def _multiclass_log_loss(scored: DataFrame, classes: list[int]) -> float:
    index = F.create_map(*[x for i, c in enumerate(classes) for x in (F.lit(c), F.lit(i))])
    p = vector_to_array("probability")[index[F.col("trip_type")]]
    clipped = F.least(F.greatest(p, F.lit(EPS)), F.lit(1 - EPS))
    return scored.agg(F.avg(-F.log(clipped))).first()[0]


def trip_type_model_of(scans: DataFrame, out: str | None = None) -> tuple[DataFrame, dict]:
    table, features = trip_table(scans)
    data = materialize(assemble(table, features))
    labelled = data.filter(F.col("trip_type").isin(TRIP_TYPES))
    classes = _class_index(labelled)
    index = F.create_map(*[x for i, c in enumerate(classes) for x in (F.lit(c), F.lit(float(i)))])
    labelled = labelled.withColumn("label", index[F.col("trip_type")])
    is_holdout = F.pmod(F.xxhash64(F.lit(23), F.col("visit_number")), F.lit(5)) == 0
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial", maxIter=200, regParam=0.003)

    check = lr.fit(labelled.filter(~is_holdout))
    holdout = check.transform(labelled.filter(is_holdout))
    model_loss = _multiclass_log_loss(holdout, classes)
    shares = {r["trip_type"]: r["count"] for r in labelled.filter(~is_holdout).groupBy("trip_type").count().collect()}
    total = sum(shares.values())
    prior = F.create_map(*[x for c in classes for x in (F.lit(c), F.lit(max(shares.get(c, 0) / total, EPS)))])
    prior_loss = labelled.filter(is_holdout).agg(F.avg(-F.log(prior[F.col("trip_type")]))).first()[0]
    report = {"holdout_log_loss": model_loss, "prior_log_loss": prior_loss}

    model = lr.fit(labelled)
    probs = vector_to_array("probability")
    scored = model.transform(data.filter(F.col("trip_type").isNull())).select(
        "visit_number",
        *[(probs[classes.index(c)] if c in classes else F.lit(0.0)).alias(f"TripType_{c}") for c in TRIP_TYPES],
    )
    if out:
        save_model(model, f"{out}/model")
        write_csv(scored, f"{out}/predictions")
        spark = scans.sparkSession
        spark.createDataFrame([(json.dumps(report),)], "report string").write.mode("overwrite").text(f"{out}/report")
    return scored, report


def forest_trip_types_of(scans: DataFrame, out: str | None = None) -> tuple[DataFrame, list[tuple[str, float]]]:
    table, features = trip_table(scans)
    data = materialize(assemble(table, features))
    labelled = data.filter(F.col("trip_type").isNotNull())
    classes = _class_index(labelled)
    index = F.create_map(*[x for i, c in enumerate(classes) for x in (F.lit(c), F.lit(float(i)))])
    code = F.array(*[F.lit(c) for c in classes])
    labelled = labelled.withColumn("label", index[F.col("trip_type")])
    held = F.pmod(F.col("visit_number"), F.lit(5)) == 0
    rf = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=100, maxDepth=12, seed=13)
    model = rf.fit(labelled.filter(~held))
    importances = sorted(zip(features, model.featureImportances.toArray().tolist()), key=lambda kv: -kv[1])
    if out:
        save_model(model, f"{out}/model")
        spark = scans.sparkSession
        spark.createDataFrame(importances, "feature string, importance double").write.mode("overwrite").parquet(
            f"{out}/importances"
        )
    pred = model.transform(labelled.filter(held)).select(
        "visit_number", code[F.col("prediction").cast("int")].alias("trip_type")
    )
    return pred, importances


def trip_type_model(spark: SparkSession, root: str) -> DataFrame:
    """Class probabilities of every unlabelled trip, one column per trip type."""
    out = output_path(spark, "trip_type_model", root, "run")
    scored, _ = trip_type_model_of(load(spark, root, "basket_scans"), out)
    return scored


def forest_trip_types(spark: SparkSession, root: str) -> DataFrame:
    """Random-forest trip types of held-out labelled trips; importances are saved."""
    out = output_path(spark, "forest_trip_types", root, "run")
    pred, _ = forest_trip_types_of(load(spark, root, "basket_scans"), out)
    return pred


def trip_type_top5(spark: SparkSession, root: str) -> DataFrame:
    """The five likeliest trip types of every unlabelled trip, best first."""
    scored, _ = trip_type_model_of(load(spark, root, "basket_scans"))
    classes = {c: c.split("_", 1)[1] for c in scored.columns if c.startswith("TripType_")}
    return top_k_labels(scored, "visit_number", classes, 5).withColumnRenamed("label", "trip_type")
