"""Boosted trees over all trip types in which rare types count as much as common ones."""

from __future__ import annotations

import uuid

from pyspark.ml.classification import GBTClassifier, OneVsRest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.models import assemble, save_model, write_csv
from cairn.plans.basket_models import trip_table
from cairn.session import materialize, output_root
from cairn.sources import load

TREES, DEPTH = 10, 4
#: Models of different types that are trained at the same time.
PARALLEL = 8


def trip_labels(scans: DataFrame) -> DataFrame:
    """The one type of each trip, null where no line has any; trips with several types are left out."""
    types = scans.groupBy("visit_number").agg(F.min("trip_type").alias("trip_type"), F.max("trip_type").alias("other"))
    return types.filter("trip_type is null or trip_type = other").drop("other")


def confusion_and_f1(scored: DataFrame) -> tuple[DataFrame, float | None]:
    """Counts per true and predicted type, and the plain mean of F1 over the types that occur among either."""
    confusion = materialize(scored.groupBy("trip_type", "predicted").agg(F.count(F.lit(1)).alias("trips")))
    hit = F.when(F.col("trip_type") == F.col("predicted"), F.col("trips")).otherwise(0)
    sides = F.explode(F.array("trip_type", "predicted")).alias("type")
    per_type = confusion.select(sides, "trips", hit.alias("hit")).groupBy("type").agg((F.sum("hit") / F.sum("trips")).alias("f1"))
    return confusion, per_type.agg(F.avg("f1")).first()[0]


def balanced_trip_types_of(scans: DataFrame, out: str) -> tuple[DataFrame, float | None]:
    """Predicted types of held-out and untyped trips, and macro F1 on the held-out ones.

    One boosted model per type tells it from all others, and the surest wins.
    Typed trips train unless their number is divisible by 5. ``out`` receives
    the model, the confusion counts, macro F1 and the untyped trips' types.
    Without a typed trip to train on there are no predictions.
    """
    table, features = trip_table(scans)
    data = assemble(table.select("visit_number", *features), features).select("visit_number", "features")
    data = materialize(data.join(trip_labels(scans), "visit_number"))
    held = F.col("trip_type").isNotNull() & (F.col("visit_number") % 5 == 0)
    train = data.filter(F.col("trip_type").isNotNull() & ~held)
    counts = {r["trip_type"]: r["count"] for r in train.groupBy("trip_type").count().orderBy("trip_type").collect()}
    if not counts:
        return data.limit(0).select("visit_number", "trip_type", held.alias("held_out")), None

    codes = F.array(*[F.lit(c) for c in counts])
    mean = sum(counts.values()) / len(counts)
    weights = F.create_map(*[F.lit(x) for c, n in counts.items() for x in (c, mean / n)])
    label = (F.array_position(codes, F.col("trip_type")) - 1).cast("double")
    train = train.select("features", label.alias("label"), weights[F.col("trip_type")].alias("weight"))
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=11)
    model = OneVsRest(classifier=trees, weightCol="weight", parallelism=PARALLEL).fit(materialize(train))

    wanted = data.filter(F.col("trip_type").isNull() | held)
    scored = model.transform(wanted).withColumn("predicted", codes[F.col("prediction").cast("int")])
    scored = materialize(scored.select("visit_number", "trip_type", "predicted"))
    confusion, f1 = confusion_and_f1(scored.filter("trip_type is not null"))
    save_model(model, f"{out}/model")
    confusion.write.parquet(f"{out}/confusion")
    scans.sparkSession.createDataFrame([(f1,)], "macro_f1 double").write.parquet(f"{out}/macro_f1")
    result = scored.select("visit_number", F.col("predicted").alias("trip_type"), F.col("trip_type").isNotNull().alias("held_out"))
    write_csv(result.filter("not held_out").drop("held_out"), f"{out}/predictions")
    return result, f1


def balanced_trip_types(spark: SparkSession, root: str) -> DataFrame:
    """Trip types of held-out and untyped trips from class-weighted boosted trees."""
    out = f"{output_root(spark)}/balanced_trip_types/{uuid.uuid4().hex}"
    return balanced_trip_types_of(load(spark, root, "basket_scans"), out)[0]
