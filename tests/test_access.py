import numpy as np
import pytest

from cairn.plans import access as a
from tests.oracle import check_against_sql, duckdb_frame

CASES = [
    (a.label_encode, a.LABEL_ENCODE_SQL, ["column", "value"]),
    (a.frequency_encode, a.FREQUENCY_ENCODE_SQL, ["id"]),
    (a.cross_features, a.CROSS_FEATURES_SQL, ["id", "pair"]),
    (a.target_encode, a.TARGET_ENCODE_SQL, ["id", "column"]),
    (a.smoothed_target_encode, a.SMOOTHED_TARGET_ENCODE_SQL, ["id", "column"]),
    (a.oof_target_encode, a.OOF_TARGET_ENCODE_SQL, ["id", "column"]),
    (a.expanding_target_encode, a.EXPANDING_TARGET_ENCODE_SQL, ["id", "column"]),
    (a.functional_dependency, a.FUNCTIONAL_DEPENDENCY_SQL, ["a", "b"]),
    (a.collapse_unshared, a.COLLAPSE_UNSHARED_SQL, ["column", "value"]),
    (a.one_hot, a.ONE_HOT_SQL, ["id", "feature"]),
    (a.frequency_auc, a.FREQUENCY_AUC_SQL, ["fold"]),
    (a.pick_thresholds, a.PICK_THRESHOLDS_SQL, None),
    (a.score_blend, a.SCORE_BLEND_SQL, ["id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "small"])
def test_access_queries_match_sql(spark, request, job, sql, key, which):
    root = request.getfixturevalue(which)
    check_against_sql(job(spark, root), root, sql, key, rel=1e-9, abs_tol=1e-9)


def test_random_codes_are_stable_permutations(spark, small):
    first = a.random_label_encode(spark, small).toPandas()
    again = a.random_label_encode_of(
        a.load(spark, small, "access_requests").repartition(7)
    ).toPandas()
    key = ["seed", "column", "value"]
    merged = first.merge(again, on=key, suffixes=("", "_again"))
    assert len(merged) == len(first) == len(again)
    assert (merged["code"] == merged["code_again"]).all()
    for (_, _), g in first.groupby(["seed", "column"]):
        assert sorted(g["code"]) == list(range(len(g)))
    seeds = first.pivot_table(index=["column", "value"], columns="seed", values="code")
    assert (seeds[0] != seeds[1]).any()


def test_assign_folds_balanced_and_stable(spark, small):
    out = a.assign_folds(spark, small).toPandas()
    for _, g in out.groupby("action"):
        sizes = g["fold"].value_counts().reindex(range(5), fill_value=0)
        assert sizes.max() - sizes.min() <= 1
    again = a.assign_folds_of(a.load(spark, small, "access_requests").repartition(3)).toPandas()
    merged = out.merge(again, on="id")
    assert (merged["fold_x"] == merged["fold_y"]).all()


def _pr_area(labels, scores):
    pts = [(0.0, 1.0)]
    total = labels.sum()
    for t in sorted(set(scores), reverse=True):
        sel = scores >= t
        tp = (labels[sel] == 1).sum()
        pts.append((tp / total, tp / sel.sum()))
    pts.sort(key=lambda p: p[0])
    return sum((r1 - r0) * (p1 + p0) / 2 for (r0, p0), (r1, p1) in zip(pts, pts[1:]))


def test_pr_auc_matches_brute_force(spark, small):
    got = {r["cls"]: r["pr_auc"] for r in a.pr_auc(spark, small).collect()}
    df = duckdb_frame(small, "SELECT action, count(*) OVER (PARTITION BY resource) AS s FROM access_requests")
    df = df[df["action"].notna()]
    y = df["action"].to_numpy().astype(int)
    s = df["s"].to_numpy().astype(float)
    assert got["1"] == pytest.approx(_pr_area(y, s))
    assert got["0"] == pytest.approx(_pr_area(1 - y, -s))
    assert got["macro"] == pytest.approx((got["1"] + got["0"]) / 2)


def test_cooccurrence_svd_matches_numpy(spark, small):
    got = a.cooccurrence_svd(spark, small).toPandas().set_index("value")["component"]
    df = duckdb_frame(small, "SELECT resource, mgr_id, count(*) AS tf FROM access_requests GROUP BY 1, 2")
    docs = sorted(df["resource"].unique())
    terms = sorted(df["mgr_id"].unique())
    m = np.zeros((len(docs), len(terms)))
    di = {d: i for i, d in enumerate(docs)}
    ti = {t: i for i, t in enumerate(terms)}
    for r in df.itertuples():
        m[di[r.resource], ti[r.mgr_id]] = r.tf
    dfreq = (m > 0).sum(axis=0)
    w = m * (np.log((1 + len(docs)) / (1 + dfreq)) + 1)
    w = w / np.linalg.norm(w, axis=1, keepdims=True)
    u, s, _ = np.linalg.svd(w, full_matrices=False)
    expected = u[:, 0] * s[0]
    actual = np.array([got[d] for d in docs])
    if np.dot(actual, expected) < 0:
        expected = -expected
    np.testing.assert_allclose(actual, expected, atol=1e-6)
