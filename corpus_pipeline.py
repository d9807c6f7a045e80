"""The corpus pipeline: from raw documents to packed training sequences.

Each stage gets what the stage before it kept and decides on all of it. All but
the last return the columns of ``documents``. Null, empty and very short texts go
in the first stage; repeated rows count once from the third on; an empty table
gives an empty result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import benchmark_leaks, near_duplicates, packing, quality, toxicity
from cairn.llm.tokens import default_vocabulary
from cairn.session import materialize, output_root
from cairn.sources.tables import load


def _keep(docs: DataFrame, verdict: Column, condition: str) -> DataFrame:
    """The rows whose verdict, held in a column of a name no table has, meets the condition."""
    return docs.withColumn("_pipeline_verdict", verdict).filter(condition).drop("_pipeline_verdict")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that the quality rules or the quality model reject."""
    model = quality.train(docs, quality.labelled(spark, sf_dir))
    return _keep(docs, quality.verdict(docs.text, model), "_pipeline_verdict.kept")


def civil_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents more likely toxic than not."""
    model = toxicity.train(docs, toxicity.labelled(spark, sf_dir))
    return _keep(docs, toxicity.toxicity(docs.text, model), f"_pipeline_verdict < {toxicity.TOXIC_FROM}")


def _without_repeats(docs: DataFrame) -> DataFrame:
    """Rows with the same id and text once. Only rows whose id is repeated are shuffled."""
    ids = docs.groupBy(F.col("doc_id").alias("_repeated")).count().filter("count > 1").select("_repeated")
    ids = materialize(ids)
    if ids.isEmpty():
        return docs
    same = F.col("doc_id").eqNullSafe(F.col("_repeated"))
    again = docs.join(ids, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(ids, same, "left_anti").unionByName(again)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Repeated rows count once. Where one id stands on several texts, each is judged by itself.
    """
    docs = _without_repeats(docs)
    dropped = near_duplicates.near_duplicate_groups(docs).filter("not kept").select(F.col("doc_id").alias("_id"), "text_hash")
    same = (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("text_hash"))
    return docs.join(dropped, same, "left_anti").select(docs.columns)


def unseen_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that hold a benchmark passage."""
    leaks = benchmark_leaks.benchmark_leaks(docs, load(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every remaining document in training sequences."""
    return packing.pack(packing.pieces(docs, default_vocabulary()))


STAGES = [
    ("quality", good_documents),
    ("toxicity", civil_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", unseen_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet and read again by the next."""
    folder = f"{output_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
