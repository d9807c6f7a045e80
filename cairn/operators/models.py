"""Model helpers around ``pyspark.ml``: assembly, probabilities, sinks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assemble(df: DataFrame, columns: Sequence[str], out: str = "features") -> DataFrame:
    """Stack numeric columns into one vector; nulls become NaN-free zeros."""
    filled = df.na.fill(0.0, list(columns))
    return VectorAssembler(inputCols=list(columns), outputCol=out, handleInvalid="keep").transform(filled)


def class_probability(index: int, col: str = "probability") -> Column:
    return vector_to_array(F.col(col)).getItem(index)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a result as CSV part files with a header (one folder, many writers)."""
    df.write.mode("overwrite").option("header", True).csv(path)


def save_model(model, path: str) -> None:
    model.write().overwrite().save(path)


def seeded_uniform(key: Column, seed: int) -> Column:
    """A uniform draw in [0, 1) that depends only on (key, seed)."""
    h = F.xxhash64(F.lit(seed), key)
    return F.pmod(h, F.lit(1 << 52)).cast("double") / F.lit(float(1 << 52))


def long_to_vector(long: DataFrame, key: str, index: str, value: str, size: int, out: str = "features") -> DataFrame:
    """Sparse feature vectors from long (key, index, value) rows.

    Entries are gathered per key (bounded by that row's non-zero features) and
    sorted JVM-side; a small Python helper only wraps the two arrays into a
    ``SparseVector``.
    """
    from pyspark.ml.linalg import SparseVector, VectorUDT

    entries = long.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(F.col(index).cast("int").alias("i"), F.col(value).cast("double").alias("v")))).alias(
            "e"
        )
    )
    to_vector = F.udf(lambda idx, vals: SparseVector(size, idx, vals), VectorUDT())
    return entries.select(key, to_vector(F.col("e.i"), F.col("e.v")).alias(out))


def score_with_saved_model(rows: DataFrame, model_path: str, keep: Sequence[str], positive: int | None = 1) -> DataFrame:
    """Score rows with a saved Spark ML pipeline (for example a trained network).

    The fitted stages run inside each task over that task's rows, so scoring
    scales with the partitions of ``rows``; only the model's parameters are
    shipped to executors. With ``positive`` set, that class's probability is
    returned next to the predicted class.
    """
    from pyspark.ml import PipelineModel

    model = PipelineModel.load(model_path)
    scored = model.transform(rows)
    cols = [*keep, F.col("prediction").alias("prediction")]
    if positive is not None and "probability" in scored.columns:
        cols.append(class_probability(positive).alias("probability"))
    return scored.select(*cols)
