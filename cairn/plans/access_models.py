"""Access-request models: cross-validated scoring on leakage-free encodings.

Features for the model of fold ``f`` never read labels of fold ``f``. A
training row of fold ``g`` is encoded from labelled rows outside both ``f``
and ``g`` (out-of-fold inside the training set), while held-out and
unlabelled rows are encoded from every labelled row outside ``f``. All five
models' features come from one statistics table with per-fold label sums, so
the encoders cost one aggregate and one join regardless of the fold count.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.encoders import fold_stats, smoothing_weight, to_long
from cairn.operators.metrics import roc_auc
from cairn.operators.models import assemble, class_probability, save_model, seeded_uniform, write_csv
from cairn.plans.access import FOLDS, LABEL, id_fold
from cairn.session import materialize, output_path
from cairn.sources import CATEGORICAL_ACCESS_COLUMNS, load

# role_title maps one to one onto role_code, so it adds nothing.
MODEL_COLUMNS = [c for c in CATEGORICAL_ACCESS_COLUMNS if c != "role_title"]
# Crossed categories encoded as their own columns.
PAIRS = [("resource", "mgr_id"), ("resource", "role_code")]
PAIR_COLUMNS = [f"{a}+{b}" for a, b in PAIRS]
ENCODED = MODEL_COLUMNS + PAIR_COLUMNS


def stack(requests: DataFrame) -> DataFrame:
    """Labelled and unlabelled rows in one table, each with its fold."""
    return requests.withColumn("fold", id_fold())


def _categories_long(stacked: DataFrame) -> DataFrame:
    singles = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in MODEL_COLUMNS]
    pairs = [
        F.struct(
            F.lit(f"{a}+{b}").alias("column"),
            F.concat_ws("_", F.col(a).cast("string"), F.col(b).cast("string")).alias("value"),
        )
        for a, b in PAIRS
    ]
    return stacked.select("id", LABEL, "fold", F.explode(F.array(*singles, *pairs)).alias("kv")).select(
        "id", LABEL, "fold", "kv.column", "kv.value"
    )


def fold_features(stacked: DataFrame, models: list[int], k: float = 3.0, f: float = 1.5) -> DataFrame:
    """One row per (id, model fold) with smoothed target encodings and log frequencies."""
    totals = {
        r["fold"]: (r["s"], r["n"])
        for r in stacked.filter(F.col(LABEL).isNotNull())
        .groupBy("fold")
        .agg(F.sum(F.col(LABEL).cast("double")).alias("s"), F.count(F.lit(1)).alias("n"))
        .collect()
    }
    fold_s = F.array(*[F.lit(float(totals.get(i, (0.0, 0))[0])) for i in range(FOLDS)])
    fold_n = F.array(*[F.lit(int(totals.get(i, (0.0, 0))[1])) for i in range(FOLDS)])
    all_s = float(sum(v[0] for v in totals.values()))
    all_n = int(sum(v[1] for v in totals.values()))

    long = _categories_long(stacked)
    stats = fold_stats(long, LABEL, "fold", FOLDS)
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("freq"))
    joined = long.join(stats, ["column", "value"], "left").join(counts, ["column", "value"], "left")

    m = F.col("model")
    own = F.col(LABEL).isNotNull() & (F.col("fold") != m)
    zero_d, zero_l = F.lit(0.0), F.lit(0).cast("long")
    s_val = F.coalesce(F.aggregate("s_by_fold", zero_d, lambda a, x: a + x), zero_d)
    n_val = F.coalesce(F.aggregate("n_by_fold", zero_l, lambda a, x: a + x), zero_l)
    s_val = s_val - F.coalesce(F.get(F.col("s_by_fold"), m), zero_d)
    n_val = n_val - F.coalesce(F.get(F.col("n_by_fold"), m), zero_l)
    s_val = s_val - F.when(own, F.coalesce(F.get(F.col("s_by_fold"), F.col("fold")), zero_d)).otherwise(zero_d)
    n_val = n_val - F.when(own, F.coalesce(F.get(F.col("n_by_fold"), F.col("fold")), zero_l)).otherwise(zero_l)
    prior_s = F.lit(all_s) - F.get(fold_s, m) - F.when(own, F.get(fold_s, F.col("fold"))).otherwise(zero_d)
    prior_n = F.lit(all_n) - F.get(fold_n, m) - F.when(own, F.get(fold_n, F.col("fold"))).otherwise(zero_l)
    prior = F.when(prior_n > 0, prior_s / prior_n).otherwise(F.lit(all_s / all_n if all_n else 0.5))
    a = smoothing_weight(n_val.cast("double"), k, f)
    enc = F.when(n_val > 0, a * (s_val / n_val) + (F.lit(1.0) - a) * prior).otherwise(prior)

    per_model = joined.select(
        "id",
        LABEL,
        "fold",
        "column",
        "freq",
        "s_by_fold",
        "n_by_fold",
        F.explode(F.array(*[F.lit(x) for x in models])).alias("model"),
    )
    encoded = per_model.select("id", LABEL, "fold", "model", "column", enc.alias("enc"), F.log1p(F.col("freq")).alias("lf"))
    wide = encoded.groupBy("id", LABEL, "fold", "model").pivot("column", ENCODED).agg(F.first("enc"))
    freq = (
        encoded.filter(F.col("column").isin(MODEL_COLUMNS))
        .groupBy("id")
        .pivot("column", MODEL_COLUMNS)
        .agg(F.first("lf"))
    )
    freq = freq.select("id", *[F.col(c).alias(f"{c}__lf") for c in MODEL_COLUMNS])
    return wide.join(freq, "id")


# Chosen by cross-validated AUC: the strongest encodings plus the log frequencies
# of the two highest-cardinality columns; the other encodings added noise.
FEATURE_COLUMNS = ["resource", "mgr_id", "role_code", "resource+mgr_id", "resource__lf", "mgr_id__lf"]


def _cv_scores(requests: DataFrame, models: list[int], out: str | None) -> tuple[DataFrame, list]:
    stacked = stack(requests)
    feats = materialize(assemble(fold_features(stacked, models), FEATURE_COLUMNS))
    fitted = []
    scored = []
    for f in models:
        mine = feats.filter(F.col("model") == f)
        train = mine.filter(F.col(LABEL).isNotNull() & (F.col("fold") != f)).withColumn("label", F.col(LABEL).cast("double"))
        lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
        model = lr.fit(train)
        fitted.append(model)
        if out:
            save_model(model, f"{out}/model_fold_{f}")
        rest = mine.filter(F.col(LABEL).isNull() | (F.col("fold") == f))
        scored.append(model.transform(rest).select("id", LABEL, "fold", "model", class_probability(1).alias("score")))
    all_scores = scored[0]
    for s in scored[1:]:
        all_scores = all_scores.unionByName(s)
    return all_scores, fitted


def oof_scores(requests: DataFrame, out: str | None = None) -> DataFrame:
    """Held-out score for every labelled row, fold-averaged score for unlabelled rows."""
    scores, _ = _cv_scores(requests, list(range(FOLDS)), out)
    oof = scores.filter(F.col(LABEL).isNotNull()).select("id", LABEL, "fold", "score", F.lit("oof").alias("source"))
    test = (
        scores.filter(F.col(LABEL).isNull())
        .groupBy("id", "fold")
        .agg(F.avg("score").alias("score"))
        .select("id", F.lit(None).cast("int").alias(LABEL), "fold", "score", F.lit("test").alias("source"))
    )
    return oof.unionByName(test)


def access_model_cv_of(requests: DataFrame, out: str | None = None) -> DataFrame:
    scores = materialize(oof_scores(requests, out))
    if out:
        write_csv(
            scores.filter(F.col("source") == "test").select("id", F.col("score").alias(LABEL)), f"{out}/predictions"
        )
    labelled = scores.filter(F.col("source") == "oof")
    per_fold = roc_auc(labelled, LABEL, "score", ["fold"]).select(
        F.col("fold").cast("int").alias("fold"), (F.col("positives") + F.col("negatives")).alias("rows"), "auc"
    )
    unlabelled = scores.filter(F.col("source") == "test").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(-1).alias("fold"), "rows", F.lit(None).cast("double").alias("auc")
    )
    return per_fold.unionByName(unlabelled)


def boosted_access_of(requests: DataFrame, out: str | None = None) -> DataFrame:
    """Boosted trees, class-weighted, early-stopped on fold 1; scores fold 0."""
    stacked = stack(requests)
    feats = materialize(assemble(fold_features(stacked, [0]), FEATURE_COLUMNS))
    labelled = feats.filter(F.col(LABEL).isNotNull())
    train = labelled.filter(F.col("fold") != 0)
    counts = {r[LABEL]: r["count"] for r in train.groupBy(LABEL).count().collect()}
    total = sum(counts.values())
    weight = F.create_map(*[x for cls, n in counts.items() for x in (F.lit(cls), F.lit(total / (2.0 * n)))])
    train = train.select(
        "*",
        F.col(LABEL).cast("double").alias("label"),
        weight[F.col(LABEL)].alias("weight"),
        (F.col("fold") == 1).alias("is_validation"),
    )
    gbt = GBTClassifier(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        validationIndicatorCol="is_validation",
        validationTol=0.001,
        maxIter=100,
        maxDepth=3,
        stepSize=0.1,
        seed=7,
    )
    model = gbt.fit(train)
    if out:
        save_model(model, f"{out}/model")
    held = labelled.filter(F.col("fold") == 0)
    return model.transform(held).select("id", class_probability(1).alias("probability"))


def pseudo_label_of(requests: DataFrame, seed: int = 11, out: str | None = None) -> tuple[DataFrame, dict]:
    """Label unlabelled rows by sampling model scores, refit on both; fold 0 judges."""
    stacked = stack(requests)
    feats = materialize(assemble(fold_features(stacked, [0]), FEATURE_COLUMNS))
    labelled = feats.filter(F.col(LABEL).isNotNull())
    train = labelled.filter(F.col("fold") != 0).withColumn("label", F.col(LABEL).cast("double"))
    held = labelled.filter(F.col("fold") == 0)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
    first = lr.fit(train)
    unl = feats.filter(F.col(LABEL).isNull())
    drawn = first.transform(unl).select(
        "id",
        "features",
        (seeded_uniform(F.col("id"), seed) < class_probability(1)).cast("int").alias("pseudo_action"),
    )
    drawn = materialize(drawn)
    refit = lr.fit(train.select("features", "label").unionByName(drawn.select("features", F.col("pseudo_action").cast("double").alias("label"))))
    if out:
        save_model(refit, f"{out}/model")

    def held_auc(model) -> float | None:
        s = model.transform(held).select(LABEL, class_probability(1).alias("score"))
        return roc_auc(s, LABEL, "score").first()["auc"]

    report = {"first_auc": held_auc(first), "refit_auc": held_auc(refit)}
    return drawn.select("id", "pseudo_action"), report


# ---------------------------------------------------------------------- jobs


def access_model_cv(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold logistic model on leakage-free encodings: AUC per fold, scored unlabelled rows."""
    out = output_path(spark, "access_model_cv", root, "run")
    return access_model_cv_of(load(spark, root, "access_requests"), out)


def oof_predict(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold scores for labelled rows and fold-averaged scores for the rest."""
    return oof_scores(load(spark, root, "access_requests")).select("id", "score", "source")


def boosted_access(spark: SparkSession, root: str) -> DataFrame:
    """Class-weighted boosted trees with early stopping; approval probability of held-out rows."""
    out = output_path(spark, "boosted_access", root, "run")
    return boosted_access_of(load(spark, root, "access_requests"), out)


def pseudo_label(spark: SparkSession, root: str) -> DataFrame:
    """Sampled pseudo labels for unlabelled requests from a first model's scores."""
    out = output_path(spark, "pseudo_label", root, "run")
    labels, _ = pseudo_label_of(load(spark, root, "access_requests"), out=out)
    return labels
