"""Access requests: leakage-safe categorical encoders, folds and ranking metrics.

Labelled rows carry ``action``; the others are to be scored. Encoders that
read labels are fitted only on the rows they are allowed to see (other folds,
or strictly earlier rows); encoders that do not read labels use every row.
Category values follow a heavy-headed distribution, so every per-value
statistic is a partially aggregated ``groupBy`` joined back adaptively.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import frames
from cairn.operators.encoders import (
    cross_values,
    expanding_means,
    fold_stats,
    frequency_wide,
    label_codes,
    random_codes,
    smoothing_weight,
    target_stats,
    to_long,
    value_counts,
)
from cairn.operators.metrics import precision_recall_points, roc_auc_from_counts, score_counts
from cairn.operators.windows import row_positions
from cairn.sources import CATEGORICAL_ACCESS_COLUMNS as CATS
from cairn.sources import load

FOLDS = 5
LABEL = "action"


def id_fold(col: str = "id", folds: int = FOLDS) -> F.Column:
    return F.pmod(F.col(col), F.lit(folds)).cast("int")


def labelled_prior(requests: DataFrame) -> float:
    return requests.filter(F.col(LABEL).isNotNull()).agg(F.avg(F.col(LABEL).cast("double"))).first()[0]


# ----------------------------------------------------------------- operators


def label_encode_of(requests: DataFrame) -> DataFrame:
    return label_codes(requests, CATS)


def random_label_encode_of(requests: DataFrame, times: int = 5) -> DataFrame:
    return random_codes(requests, CATS, list(range(times)))


def frequency_encode_of(requests: DataFrame) -> DataFrame:
    return frequency_wide(requests, CATS)


def cross_features_of(requests: DataFrame) -> DataFrame:
    return cross_values(requests, CATS)


def target_encode_of(requests: DataFrame) -> DataFrame:
    prior = labelled_prior(requests)
    long = to_long(requests, CATS, ["id", LABEL])
    stats = target_stats(long, LABEL)
    return long.join(stats, ["column", "value"], "left").select(
        "id", "column", F.coalesce(F.col("s") / F.col("n"), F.lit(prior)).alias("encoding")
    )


def smoothed_target_encode_of(requests: DataFrame, k: float = 3.0, f: float = 1.5) -> DataFrame:
    prior = labelled_prior(requests)
    long = to_long(requests, CATS, ["id", LABEL])
    stats = target_stats(long, LABEL)
    a = smoothing_weight(F.col("n"), k, f)
    enc = F.when(F.col("n") > 0, a * (F.col("s") / F.col("n")) + (F.lit(1.0) - a) * F.lit(prior)).otherwise(F.lit(prior))
    return long.join(stats, ["column", "value"], "left").select("id", "column", enc.alias("encoding"))


def oof_target_encode_of(requests: DataFrame) -> DataFrame:
    """Each labelled row's encoding uses only the other folds, the prior included."""
    with_fold = requests.withColumn("fold", id_fold())
    totals = (
        with_fold.filter(F.col(LABEL).isNotNull())
        .groupBy("fold")
        .agg(F.sum(F.col(LABEL).cast("double")).alias("s"), F.count(F.lit(1)).alias("n"))
        .collect()
    )
    fold_s = {r["fold"]: r["s"] for r in totals}
    fold_n = {r["fold"]: r["n"] for r in totals}
    all_s, all_n = sum(fold_s.values()), sum(fold_n.values())
    long = to_long(with_fold, CATS, ["id", LABEL, "fold"])
    stats = fold_stats(long, LABEL, "fold", FOLDS)
    joined = long.join(stats, ["column", "value"], "left")
    labelled = F.col(LABEL).isNotNull()
    s_tot = F.aggregate("s_by_fold", F.lit(0.0), lambda acc, x: acc + x)
    n_tot = F.aggregate("n_by_fold", F.lit(0).cast("long"), lambda acc, x: acc + x)
    own_s = F.when(labelled, F.get(F.col("s_by_fold"), F.col("fold"))).otherwise(F.lit(0.0))
    own_n = F.when(labelled, F.get(F.col("n_by_fold"), F.col("fold"))).otherwise(F.lit(0))
    s_out = s_tot - F.coalesce(own_s, F.lit(0.0))
    n_out = n_tot - F.coalesce(own_n, F.lit(0))
    prior_by_fold = F.create_map(
        *[
            x
            for f in range(FOLDS)
            for x in (F.lit(f), F.lit((all_s - fold_s.get(f, 0.0)) / max(all_n - fold_n.get(f, 0), 1)))
        ]
    )
    prior = F.when(labelled, prior_by_fold[F.col("fold")]).otherwise(F.lit(all_s / all_n if all_n else None))
    enc = F.when(F.coalesce(n_out, F.lit(0)) > 0, s_out / n_out).otherwise(prior)
    return joined.select("id", "column", "fold", enc.alias("encoding"))


def expanding_target_encode_of(requests: DataFrame) -> DataFrame:
    prior = labelled_prior(requests)
    long = to_long(requests, CATS, ["id", LABEL])
    return expanding_means(long, LABEL, "id", prior).select("id", "column", "encoding")


def functional_dependency_of(requests: DataFrame) -> DataFrame:
    singles = to_long(requests, CATS, []).filter(F.col("value").isNotNull()).distinct()
    distinct_a = singles.groupBy(F.col("column").alias("a")).agg(F.count(F.lit(1)).alias("distinct_a"))
    pair_structs = [
        F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), F.col(a).alias("va"), F.col(b).alias("vb"))
        for a, b in combinations(CATS, 2)
    ]
    pairs = (
        requests.select(F.explode(F.array(*pair_structs)).alias("p"))
        .select("p.*")
        .filter(F.col("va").isNotNull() & F.col("vb").isNotNull())
        .distinct()
        .groupBy("x", "y")
        .agg(F.count(F.lit(1)).alias("distinct_pairs"))
    )
    both_ways = pairs.select(F.col("x").alias("a"), F.col("y").alias("b"), "distinct_pairs").unionByName(
        pairs.select(F.col("y").alias("a"), F.col("x").alias("b"), "distinct_pairs")
    )
    return both_ways.join(distinct_a, "a").select(
        "a", "b", "distinct_a", "distinct_pairs", (F.col("distinct_pairs") == F.col("distinct_a")).alias("determines")
    )


def collapse_unshared_of(requests: DataFrame) -> DataFrame:
    long = to_long(requests, CATS, [LABEL]).filter(F.col("value").isNotNull())
    seen = long.groupBy("column", "value").agg(
        F.max(F.col(LABEL).isNotNull().cast("int")).alias("in_l"), F.max(F.col(LABEL).isNull().cast("int")).alias("in_u")
    )
    side = F.when((F.col("in_l") == 1) & (F.col("in_u") == 1), "both").when(F.col("in_l") == 1, "labelled").otherwise("unlabelled")
    return seen.select(
        "column", "value", side.alias("side"), F.when(side == "both", F.col("value")).otherwise(F.lit(-1)).cast("long").alias("collapsed")
    )


def one_hot_of(requests: DataFrame) -> DataFrame:
    mins = requests.agg(*[F.min(c).alias(c) for c in CATS]).first()
    long = to_long(requests, CATS, ["id"]).filter(F.col("value").isNotNull())
    dropped = F.create_map(*[x for c in CATS for x in (F.lit(c), F.lit(mins[c]))])
    return long.filter(F.col("value") != dropped[F.col("column")]).select(
        "id", F.concat(F.col("column"), F.lit("="), F.col("value").cast("string")).alias("feature")
    )


def assign_folds_of(requests: DataFrame, folds: int = FOLDS, seed: int = 17) -> DataFrame:
    """Stratified folds: within each label, rows in hashed order are dealt round-robin."""
    labelled = requests.filter(F.col(LABEL).isNotNull()).select("id", LABEL)
    shuffled = labelled.withColumn("h", F.xxhash64(F.lit(seed), F.col("id")))
    pos = row_positions(shuffled, [LABEL], ["h", "id"])
    return pos.select("id", LABEL, F.pmod(F.col("position"), F.lit(folds)).cast("int").alias("fold"))


def resource_frequency(requests: DataFrame) -> DataFrame:
    """Per request: how many requests (all rows) share its resource."""
    counts = requests.groupBy("resource").agg(F.count(F.lit(1)).alias("score"))
    return requests.join(counts, "resource")


def frequency_auc_of(requests: DataFrame) -> DataFrame:
    scored = resource_frequency(requests).filter(F.col(LABEL).isNotNull()).withColumn("fold", id_fold())
    counts = score_counts(scored, F.col(LABEL) == 1, F.col("score"), ["fold"])
    overall = counts.groupBy("score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")).withColumn("fold", F.lit(-1))
    both = counts.unionByName(overall)
    return roc_auc_from_counts(both, ["fold"]).select(
        F.col("fold").cast("int").alias("fold"), "positives", "negatives", "auc"
    )


def _labelled_resource_scores(requests: DataFrame) -> DataFrame:
    return resource_frequency(requests).filter(F.col(LABEL).isNotNull())


def pr_auc_of(requests: DataFrame) -> DataFrame:
    from cairn.operators.metrics import pr_auc_from_counts

    scored = _labelled_resource_scores(requests)
    pos1 = pr_auc_from_counts(score_counts(scored, F.col(LABEL) == 1, F.col("score")))
    pos0 = pr_auc_from_counts(score_counts(scored, F.col(LABEL) == 0, -F.col("score")))
    macro = None if pos1 is None or pos0 is None else (pos1 + pos0) / 2
    return requests.sparkSession.createDataFrame(
        [("1", pos1), ("0", pos0), ("macro", macro)], "cls string, pr_auc double"
    )


def pick_thresholds_of(requests: DataFrame, recall: float = 0.95, precision: float = 0.94) -> DataFrame:
    scored = _labelled_resource_scores(requests)
    pts = precision_recall_points(score_counts(scored, F.col(LABEL) == 1, F.col("score")))
    return pts.agg(
        F.max(F.when(F.col("recall") >= recall, F.col("score"))).cast("long").alias("recall_cut"),
        F.min(F.when(F.col("precision") >= precision, F.col("score"))).cast("long").alias("precision_cut"),
    )


def score_blend_of(requests: DataFrame, weights: tuple[float, float, float] = (0.35, 0.10, 0.55)) -> DataFrame:
    cols = ["resource", "mgr_id", "role_family_desc"]
    freq = frequency_wide(requests, cols)
    ext = freq.agg(*[x for c in cols for x in (F.min(f"{c}_freq").alias(f"{c}_lo"), F.max(f"{c}_freq").alias(f"{c}_hi"))]).first()

    def scaled(c: str) -> F.Column:
        lo, hi = ext[f"{c}_lo"], ext[f"{c}_hi"]
        if lo is None or hi == lo:
            return F.lit(0.0)
        return (F.col(f"{c}_freq") - F.lit(lo)) / F.lit(hi - lo)

    blend = sum(F.lit(w) * scaled(c) for w, c in zip(weights, cols))
    return freq.select("id", blend.alias("blend"))


def cooccurrence_svd_of(
    requests: DataFrame, a: str = "resource", b: str = "mgr_id", max_iter: int = 300, tol: float = 1e-13
) -> DataFrame:
    """First singular component of the TF-IDF matrix of ``b`` values per ``a`` value.

    Power iteration on X^T X with joins: the matrix stays in long form
    (document, term, weight), vectors are small tables, and every iteration is
    a join plus an aggregate. Lineage is cut periodically with checkpoints.
    """
    from cairn.session import materialize

    pairs = requests.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
    tf = pairs.groupBy(F.col(a).alias("doc"), F.col(b).alias("term")).agg(F.count(F.lit(1)).alias("tf"))
    docs = tf.select("doc").distinct().count()
    df_ = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    w = tf.join(df_, "term").withColumn(
        "w", F.col("tf") * (F.log((F.lit(1.0) + docs) / (F.lit(1.0) + F.col("df"))) + 1.0)
    )
    norms = w.groupBy("doc").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    x = materialize(w.join(norms, "doc").select("doc", "term", (F.col("w") / F.col("norm")).alias("x")))

    v = x.select("term").distinct().withColumn("v", F.lit(1.0))
    norm_v = v.agg(F.sqrt(F.sum(F.col("v") * F.col("v")))).first()[0]
    v = v.withColumn("v", F.col("v") / F.lit(norm_v))
    previous = None
    for i in range(max_iter):
        u = x.join(v, "term").groupBy("doc").agg(F.sum(F.col("x") * F.col("v")).alias("u"))
        nv = x.join(u, "doc").groupBy("term").agg(F.sum(F.col("x") * F.col("u")).alias("v"))
        nv = materialize(nv) if i % 10 == 9 else nv.cache()
        # ||X^T X v|| converges to the top eigenvalue; its change bounds the
        # remaining error of v, so one action per iteration suffices
        length = nv.agg(F.sqrt(F.sum(F.col("v") * F.col("v")))).first()[0]
        v = nv.withColumn("v", F.col("v") / F.lit(length))
        if previous is not None and abs(length - previous) <= tol * length:
            break
        previous = length
    component = x.join(v, "term").groupBy("doc").agg(F.sum(F.col("x") * F.col("v")).alias("component"))
    return component.select(F.col("doc").alias("value"), "component")


# ---------------------------------------------------------------------- jobs


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "access_requests")


def label_encode(spark: SparkSession, root: str) -> DataFrame:
    """Sorted integer codes of each categorical column's values."""
    return label_encode_of(_requests(spark, root))


def random_label_encode(spark: SparkSession, root: str) -> DataFrame:
    """Five seeded random codings of each categorical column."""
    return random_label_encode_of(_requests(spark, root))


def frequency_encode(spark: SparkSession, root: str) -> DataFrame:
    """Per request: how many requests share each of its categorical values."""
    return frequency_encode_of(_requests(spark, root))


def cross_features(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of categorical values of a request as one new category."""
    return cross_features_of(_requests(spark, root))


def target_encode(spark: SparkSession, root: str) -> DataFrame:
    """Mean approval of each categorical value, the prior for unseen values."""
    return target_encode_of(_requests(spark, root))


def smoothed_target_encode(spark: SparkSession, root: str) -> DataFrame:
    """Category mean blended with the prior by a sigmoid of the category count."""
    return smoothed_target_encode_of(_requests(spark, root))


def oof_target_encode(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold target encoding."""
    return oof_target_encode_of(_requests(spark, root))


def expanding_target_encode(spark: SparkSession, root: str) -> DataFrame:
    """Mean approval of earlier requests with the same value."""
    return expanding_target_encode_of(_requests(spark, root))


def functional_dependency(spark: SparkSession, root: str) -> DataFrame:
    """Whether each categorical column determines each other one."""
    return functional_dependency_of(_requests(spark, root))


def collapse_unshared(spark: SparkSession, root: str) -> DataFrame:
    """Values seen on one side only (labelled or unlabelled) collapse to one token."""
    return collapse_unshared_of(_requests(spark, root))


def one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Sparse indicator features with each column's first level dropped."""
    return one_hot_of(_requests(spark, root))


def assign_folds(spark: SparkSession, root: str) -> DataFrame:
    """Stratified, partition-independent five-fold assignment."""
    return assign_folds_of(_requests(spark, root))


def frequency_auc(spark: SparkSession, root: str) -> DataFrame:
    """ROC AUC of resource frequency as an approval score, per fold and overall."""
    return frequency_auc_of(_requests(spark, root))


def pr_auc(spark: SparkSession, root: str) -> DataFrame:
    """Precision-recall area of resource frequency for both classes and their mean."""
    return pr_auc_of(_requests(spark, root))


def pick_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Score cuts meeting a recall and a precision target."""
    return pick_thresholds_of(_requests(spark, root))


def score_blend(spark: SparkSession, root: str) -> DataFrame:
    """Weighted blend of three min-max scaled frequency scores."""
    return score_blend_of(_requests(spark, root))


def cooccurrence_svd(spark: SparkSession, root: str) -> DataFrame:
    """First singular component of manager TF-IDF per resource."""
    return cooccurrence_svd_of(_requests(spark, root))


def drop_columns(spark: SparkSession, root: str) -> DataFrame:
    """Requests without the title, which repeats the role code, and without the roll-ups."""
    return frames.drop_columns(_requests(spark, root), names=["role_title", "role_name"], contains=["rollup"])


# ------------------------------------------------------------ reference SQL

DROP_COLUMNS_SQL = """
SELECT id, action, resource, mgr_id, role_deptname, role_family_desc, role_family, role_code FROM access_requests
"""

_LONG_SQL = "SELECT id, action, column_name AS \"column\", value FROM (UNPIVOT access_requests ON " + ", ".join(CATS) + " INTO NAME column_name VALUE value)"
_LONG_ALL_SQL = " UNION ALL ".join(
    f"SELECT id, action, '{c}' AS \"column\", {c} AS value FROM access_requests" for c in CATS
)

LABEL_ENCODE_SQL = f"""
SELECT "column", value, (dense_rank() OVER (PARTITION BY "column" ORDER BY value) - 1)::INTEGER AS code
FROM (SELECT DISTINCT "column", value FROM ({_LONG_SQL}))
"""

FREQUENCY_ENCODE_SQL = "SELECT id, " + ", ".join(
    f"count(*) OVER (PARTITION BY {c}) AS {c}_freq" for c in CATS
) + " FROM access_requests"

CROSS_FEATURES_SQL = " UNION ALL ".join(
    f"SELECT id, '{a}+{b}' AS pair, {a}::VARCHAR || '_' || {b}::VARCHAR AS value FROM access_requests"
    for a, b in combinations(CATS, 2)
)

TARGET_ENCODE_SQL = f"""
WITH l AS ({_LONG_ALL_SQL}),
p AS (SELECT avg(action) AS prior FROM access_requests WHERE action IS NOT NULL),
s AS (SELECT "column", value, avg(action) AS m FROM l WHERE action IS NOT NULL GROUP BY 1, 2)
SELECT l.id, l."column", coalesce(s.m, p.prior) AS encoding
FROM l LEFT JOIN s ON s."column" = l."column" AND s.value = l.value CROSS JOIN p
"""

SMOOTHED_TARGET_ENCODE_SQL = f"""
WITH l AS ({_LONG_ALL_SQL}),
p AS (SELECT avg(action) AS prior FROM access_requests WHERE action IS NOT NULL),
s AS (SELECT "column", value, count(*) AS n, avg(action) AS m FROM l WHERE action IS NOT NULL GROUP BY 1, 2)
SELECT l.id, l."column",
  CASE WHEN s.n > 0 THEN (1 / (1 + exp(-(s.n - 3) / 1.5))) * s.m + (1 - 1 / (1 + exp(-(s.n - 3) / 1.5))) * p.prior
       ELSE p.prior END AS encoding
FROM l LEFT JOIN s ON s."column" = l."column" AND s.value = l.value CROSS JOIN p
"""

OOF_TARGET_ENCODE_SQL = f"""
WITH l AS (SELECT *, (id % 5)::INTEGER AS fold FROM ({_LONG_ALL_SQL})),
lab AS (SELECT * FROM l WHERE action IS NOT NULL)
SELECT l.id, l."column", l.fold,
  CASE WHEN l.action IS NOT NULL THEN
    coalesce((SELECT avg(x.action) FROM lab x WHERE x."column" = l."column" AND x.value = l.value AND x.fold <> l.fold),
             (SELECT avg(action) FROM access_requests WHERE action IS NOT NULL AND id % 5 <> l.fold))
  ELSE
    coalesce((SELECT avg(x.action) FROM lab x WHERE x."column" = l."column" AND x.value = l.value),
             (SELECT avg(action) FROM access_requests WHERE action IS NOT NULL))
  END AS encoding
FROM l
"""

EXPANDING_TARGET_ENCODE_SQL = f"""
WITH l AS ({_LONG_ALL_SQL})
SELECT id, "column",
  coalesce(avg(action) OVER (PARTITION BY "column", value ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           (SELECT avg(action) FROM access_requests WHERE action IS NOT NULL)) AS encoding
FROM l
"""

FUNCTIONAL_DEPENDENCY_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS a, '{b}' AS b, (SELECT count(DISTINCT {a}) FROM access_requests) AS distinct_a,
       (SELECT count(*) FROM (SELECT DISTINCT {a}, {b} FROM access_requests WHERE {a} IS NOT NULL AND {b} IS NOT NULL))
         AS distinct_pairs,
       (SELECT count(*) FROM (SELECT DISTINCT {a}, {b} FROM access_requests WHERE {a} IS NOT NULL AND {b} IS NOT NULL))
         = (SELECT count(DISTINCT {a}) FROM access_requests) AS determines"""
    for a in CATS
    for b in CATS
    if a != b
)

COLLAPSE_UNSHARED_SQL = f"""
WITH l AS ({_LONG_SQL}),
s AS (SELECT "column", value, bool_or(action IS NOT NULL) AS in_l, bool_or(action IS NULL) AS in_u FROM l GROUP BY 1, 2)
SELECT "column", value,
  CASE WHEN in_l AND in_u THEN 'both' WHEN in_l THEN 'labelled' ELSE 'unlabelled' END AS side,
  CASE WHEN in_l AND in_u THEN value ELSE -1 END AS collapsed
FROM s
"""

ONE_HOT_SQL = f"""
WITH l AS ({_LONG_SQL}),
m AS (SELECT "column", min(value) AS lo FROM l GROUP BY 1)
SELECT id, "column" || '=' || value::VARCHAR AS feature FROM l JOIN m USING ("column") WHERE value <> lo
"""

FREQUENCY_AUC_SQL = """
WITH s AS (SELECT id, action, count(*) OVER (PARTITION BY resource) AS score FROM access_requests),
lab AS (SELECT (id % 5)::INTEGER AS fold, action, score FROM s WHERE action IS NOT NULL
        UNION ALL SELECT -1, action, score FROM s WHERE action IS NOT NULL),
pairs AS (
  SELECT p.fold, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS wins
  FROM lab p JOIN lab n ON p.fold = n.fold AND p.action = 1 AND n.action = 0 GROUP BY 1),
c AS (SELECT fold, sum(CASE WHEN action = 1 THEN 1 ELSE 0 END) AS positives,
             sum(CASE WHEN action = 0 THEN 1 ELSE 0 END) AS negatives FROM lab GROUP BY 1)
SELECT c.fold, c.positives::BIGINT AS positives, c.negatives::BIGINT AS negatives,
       CASE WHEN c.positives > 0 AND c.negatives > 0 THEN coalesce(pairs.wins, 0) / (c.positives * c.negatives) END AS auc
FROM c LEFT JOIN pairs USING (fold)
"""

PICK_THRESHOLDS_SQL = """
WITH s AS (SELECT action, count(*) OVER (PARTITION BY resource) AS score FROM access_requests),
lab AS (SELECT * FROM s WHERE action IS NOT NULL),
t AS (SELECT DISTINCT score AS t FROM lab),
pr AS (SELECT t,
         (SELECT count(*) FROM lab WHERE score >= t AND action = 1) AS tp,
         (SELECT count(*) FROM lab WHERE score >= t) AS k,
         (SELECT count(*) FROM lab WHERE action = 1) AS p FROM t)
SELECT max(CASE WHEN tp / p >= 0.95 THEN t END)::BIGINT AS recall_cut,
       min(CASE WHEN tp / k >= 0.94 THEN t END)::BIGINT AS precision_cut
FROM pr
"""

SCORE_BLEND_SQL = """
WITH f AS (SELECT id, count(*) OVER (PARTITION BY resource) AS a, count(*) OVER (PARTITION BY mgr_id) AS b,
                  count(*) OVER (PARTITION BY role_family_desc) AS c FROM access_requests),
m AS (SELECT min(a) AS alo, max(a) AS ahi, min(b) AS blo, max(b) AS bhi, min(c) AS clo, max(c) AS chi FROM f)
SELECT id,
  0.35 * CASE WHEN ahi = alo THEN 0 ELSE (a - alo) / (ahi - alo) END
  + 0.10 * CASE WHEN bhi = blo THEN 0 ELSE (b - blo) / (bhi - blo) END
  + 0.55 * CASE WHEN chi = clo THEN 0 ELSE (c - clo) / (chi - clo) END AS blend
FROM f, m
"""
