"""Scoring embeddings with a neural network that was trained elsewhere and delivered as a weight file."""

from __future__ import annotations

import io
from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from cairn.operators.models import write_csv

BATCH_ROWS = 4096


def read_weights(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """The arrays ``hidden`` (inputs x units) and ``output`` (units x classes) of an ``.npz`` file in any store Spark reads."""
    data = spark.read.format("binaryFile").load(path).first()["content"]
    with np.load(io.BytesIO(bytes(data)), allow_pickle=False) as arrays:
        return {name: arrays[name].astype(np.float64) for name in ("hidden", "output")}


def _times(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A matrix product that adds up each row in the same order however many rows there are."""
    total = np.zeros((len(rows), weights.shape[1]))
    for i, weight in enumerate(weights):
        total += rows[:, i : i + 1] * weight
    return total


def shares(rows: np.ndarray, weights: dict[str, np.ndarray]) -> np.ndarray:
    """One hidden layer with rectified units, then outputs turned into shares."""
    out = _times(np.maximum(_times(rows.astype(np.float64), weights["hidden"]), 0), weights["output"])
    powers = np.exp(out - out.max(axis=1, keepdims=True))
    return powers / _times(powers, np.ones((powers.shape[1], 1)))


def network_scores_of(vectors: DataFrame, weights_path: str, out: str | None = None) -> DataFrame:
    """``(vec_id, scores, label)``; both are null for a vector of another length or with a null, NaN or infinite value.

    ``label`` is the place of the greatest score, the first on ties. With ``out``,
    ids and labels are also written there as CSV.
    """
    weights = read_weights(vectors.sparkSession, weights_path)
    width = len(weights["hidden"])

    def load_network() -> Callable[[np.ndarray], np.ndarray]:
        return lambda batch: shares(batch, weights)

    score = predict_batch_udf(load_network, return_type=ArrayType(DoubleType()), batch_size=BATCH_ROWS, input_tensor_shapes=[[width]])
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.coalesce((F.size("embedding") == width) & finite, F.lit(False))
    # Python gets a full vector for every row; what it makes of the stand-ins is dropped.
    rows = vectors.select("vec_id", whole.alias("whole"), F.when(whole, F.col("embedding")).otherwise(F.array_repeat(F.lit(0.0), width)).alias("input"))
    scored = rows.select("vec_id", "whole", score("input").alias("found")).select("vec_id", F.when(F.col("whole"), F.col("found")).alias("scores"))
    label = F.array_position("scores", F.array_max("scores")).cast("int") - 1
    scored = scored.withColumn("label", label)
    if out:
        write_csv(scored.select("vec_id", "label"), out)
    return scored
