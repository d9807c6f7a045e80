"""Choosing how strongly target encodings are smoothed, by cross-validation of the whole pipeline."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import product

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.metrics import roc_auc
from cairn.operators.models import class_probability, save_model, write_csv
from cairn.operators.target_encoder import TargetEncoder
from cairn.plans.access import LABEL, id_fold
from cairn.session import materialize, output_path
from cairn.sources import CATEGORICAL_ACCESS_COLUMNS, load

GRID = [(k, f) for k, f in product((3, 10, 30), (1.5, 5.0))]
FOLDS = 5
#: Models fitted at the same time; each is a series of small jobs.
PARALLEL = 4


def approval_pipeline(k: float, f: float) -> Pipeline:
    """Target encodings of all nine codes, then a logistic model."""
    codes = list(CATEGORICAL_ACCESS_COLUMNS)
    means = [f"{c}_mean" for c in codes]
    encoder = TargetEncoder(inputCols=codes, outputCols=means, labelCol=LABEL, k=float(k), f=float(f))
    model = LogisticRegression(labelCol=LABEL, maxIter=15, regParam=0.01)
    return Pipeline(stages=[encoder, VectorAssembler(inputCols=means, outputCol="features"), model])


def tuned_encoding_of(requests: DataFrame, out: str | None = None, grid: Sequence[tuple[int, float]] = GRID) -> DataFrame:
    """``(k, f, auc, chosen)`` per grid point: the mean AUC of held-out folds that have both actions.

    Encoder and model are fitted on the other folds each time. With ``out``, the
    best point is fitted on all labelled requests, saved there as one pipeline and
    read back to score the unlabelled ones as CSV. Without any fold to measure, all
    aucs are null and the first point is chosen.
    """
    rows = materialize(requests.select("id", LABEL, id_fold().alias("fold"), *CATEGORICAL_ACCESS_COLUMNS))
    known = rows.filter(F.col(LABEL).isNotNull())
    actions = {r.fold: r.n for r in known.groupBy("fold").agg(F.countDistinct(LABEL).alias("n")).collect()}
    usable = [fold for fold in range(FOLDS) if actions.get(fold) == 2 and len(actions) > 1]

    def held_out(task: tuple[int, int]) -> DataFrame:
        point, fold = task
        model = approval_pipeline(*grid[point]).fit(known.filter(F.col("fold") != fold))
        scored = model.transform(known.filter(F.col("fold") == fold))
        return materialize(scored.select(LABEL, "fold", F.lit(point).alias("point"), class_probability(1).alias("score")))

    mean = {point: None for point in grid}
    if usable:
        with ThreadPoolExecutor(PARALLEL) as pool:
            scored = reduce(DataFrame.unionByName, pool.map(held_out, product(range(len(grid)), usable)))
        by_fold = roc_auc(scored, LABEL, "score", ["point", "fold"])
        mean |= {grid[r.point]: r.auc for r in by_fold.groupBy("point").agg(F.avg("auc").alias("auc")).collect()}
    best = min(grid, key=lambda point: (-(mean[point] or 0), point))
    if out and actions:
        save_model(approval_pipeline(*best).fit(known), f"{out}/approval")
        scores = PipelineModel.load(f"{out}/approval").transform(rows.filter(F.col(LABEL).isNull()))
        write_csv(scores.select("id", class_probability(1).alias("probability")), f"{out}/scores")
    report = [(k, float(f), mean[k, f], (k, f) == best) for k, f in grid]
    return requests.sparkSession.createDataFrame(report, "k int, f double, auc double, chosen boolean")


def tuned_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated smoothing of the access encodings; the best pipeline and its scores are saved."""
    return tuned_encoding_of(load(spark, root, "access_requests"), output_path(spark, "tuned_encoding", root, "run"))
