"""Title propensity: for every title, a logistic model of whether an
installation plays it, from the other titles it plays.

Holdings are built once in long form and turned into one sparse vector per
installation; each title's model drops its own column with a
``VectorSlicer``. Titles are a bounded catalogue read from the data, and the
per-title fits run as concurrent Spark jobs over the same cached table.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.metrics import roc_auc
from cairn.operators.models import class_probability, long_to_vector
from cairn.operators.stats import collect_bounded
from cairn.session import materialize, output_path
from cairn.sources import load

MAX_TITLES = 1000


def held_out() -> F.Column:
    """Installations whose id ends in hex 0-3 are kept for evaluation."""
    return F.lower(F.substring(F.col("installation_id"), -1, 1)).isin("0", "1", "2", "3")


def holdings_of(events: DataFrame) -> tuple[DataFrame, list[str]]:
    """One row per installation: played title codes and their indicator vector."""
    pairs = events.select("installation_id", "title").filter(F.col("title").isNotNull()).distinct()
    titles = [r[0] for r in collect_bounded(pairs.select("title").distinct().orderBy("title"), MAX_TITLES, "titles")]
    codes = F.create_map(*[x for i, t in enumerate(titles) for x in (F.lit(t), F.lit(i))])
    coded = pairs.select("installation_id", codes[F.col("title")].alias("t"), F.lit(1.0).alias("x"))
    vectors = long_to_vector(coded, "installation_id", "t", "x", len(titles), "all_titles")
    played = coded.groupBy("installation_id").agg(F.collect_set("t").alias("played"))
    return played.join(vectors, "installation_id"), titles


def title_propensity_of(events: DataFrame, threads: int = 4) -> tuple[DataFrame, dict]:
    holdings, titles = holdings_of(events)
    data = materialize(holdings.withColumn("held", held_out()))

    def fit(j: int):
        others = [i for i in range(len(titles)) if i != j]
        rows = VectorSlicer(inputCol="all_titles", outputCol="features", indices=others).transform(data)
        rows = rows.withColumn("label", F.array_contains("played", j).cast("double"))
        model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01).fit(
            rows.filter(~F.col("held"))
        )
        scored = model.transform(rows).select(
            "installation_id", "held", "label", F.lit(titles[j]).alias("title"), class_probability(1).alias("probability")
        )
        return materialize(scored)

    with ThreadPoolExecutor(max_workers=threads) as pool:
        parts = list(pool.map(fit, range(len(titles))))
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    aucs = roc_auc(scored.filter("held"), "label", "probability", ["title"]).select("title", "auc").collect()
    values = [r["auc"] for r in aucs if r["auc"] is not None]
    report = {"mean_auc": sum(values) / len(values) if values else None, "titles": len(titles)}
    return scored.select("installation_id", "title", "probability"), report


def title_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each installation plays each title; AUC report saved."""
    out = output_path(spark, "title_propensity", root, "run")
    scored, report = title_propensity_of(load(spark, root, "game_events"))
    spark.createDataFrame([(json.dumps(report),)], "report string").write.mode("overwrite").text(f"{out}/report")
    return scored
