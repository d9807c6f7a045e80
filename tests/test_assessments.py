import pytest

from cairn.plans import assessments as a
from tests.oracle import check_against_sql

CASES = [
    (a.session_outcomes, a.SESSION_OUTCOMES_SQL, ["installation_id", "game_session"]),
    (a.attempt_flags, a.ATTEMPT_FLAGS_SQL, ["game_session", "event_count"]),
    (a.history_counts, a.HISTORY_COUNTS_SQL, ["installation_id", "game_session"]),
    (a.history_stats, a.HISTORY_STATS_SQL, ["installation_id", "game_session"]),
    (a.assessment_features, a.ASSESSMENT_FEATURES_SQL, ["installation_id", "game_session"]),
    (a.last_outcome, a.LAST_OUTCOME_SQL, ["installation_id", "game_session", "assess_title"]),
    (a.title_event_vocabulary, a.TITLE_EVENT_VOCABULARY_SQL, ["name"]),
    (a.recommend_unplayed, a.RECOMMEND_UNPLAYED_SQL, ["installation_id", "rank"]),
    (a.grade_kappa, a.GRADE_KAPPA_SQL, None),
    (a.group_variance_screen, a.GROUP_VARIANCE_SCREEN_SQL, ["session_title", "feature"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "small"])
def test_event_queries_match_sql(spark, request, job, sql, key, which):
    root = request.getfixturevalue(which)
    check_against_sql(job(spark, root), root, sql, key, rel=1e-7, abs_tol=1e-7)


def _drift_by_hand(rows, cutoff):
    import numpy as np

    def is_early(t):
        return t is not None and t < cutoff

    early = [x for t, x in rows if is_early(t) and x is not None]
    p95 = float(np.percentile(np.array(early, dtype=float), 95)) if early else 0.0
    width = p95 / 10.0

    def bin_of(x):
        if width == 0:
            return 0
        return int(min(np.floor(min(max(x, 0.0), p95) / width), 9))

    shares = {}
    for flag in (True, False):
        part = [x for t, x in rows if is_early(t) == flag and x is not None]
        hist = [0] * 10
        for x in part:
            hist[bin_of(float(x))] += 1
        shares[flag] = [h / len(part) if part else 0.0 for h in hist]
    mse = sum((e - l) ** 2 for e, l in zip(shares[True], shares[False])) / 10.0
    return p95, mse


def test_period_drift_matches_brute_force(spark):
    from datetime import datetime, timezone

    def ts(month, day):
        return datetime(2025, month, day, 12, tzinfo=timezone.utc)

    # small built rows: a null start, null values, negatives, repeats and a
    # value far above the early p95 (clipped into the top bin)
    rows = [(ts(1, d % 28 + 1), float(d * 7 % 53)) for d in range(60)]
    rows += [(ts(5, d % 28 + 1), float(d * 11 % 71)) for d in range(45)]
    rows += [(None, 5.0), (ts(2, 3), None), (ts(6, 1), None), (ts(6, 2), -4.0), (ts(6, 3), 1e6), (ts(1, 9), 0.0)] * 2
    frame = spark.createDataFrame(rows, "session_start timestamp, prior_events double")
    got = a.period_drift_of(frame).collect()[0]
    cutoff = datetime(2025, 4, 1, tzinfo=timezone.utc)
    p95, mse = _drift_by_hand(rows, cutoff)
    assert got["p95"] == pytest.approx(p95, rel=1e-9)
    assert got["mse"] == pytest.approx(mse, rel=1e-9, abs=1e-12)


def test_period_drift_with_one_empty_period(spark):
    from datetime import datetime, timezone

    rows = [(datetime(2025, 1, d, tzinfo=timezone.utc), float(d)) for d in range(1, 21)]
    frame = spark.createDataFrame(rows, "session_start timestamp, prior_events double")
    got = a.period_drift_of(frame).collect()[0]
    p95, mse = _drift_by_hand(rows, datetime(2025, 4, 1, tzinfo=timezone.utc))
    assert got["p95"] == pytest.approx(p95)
    assert got["mse"] == pytest.approx(mse)


def test_mean_shift_adjust_matches_brute_force(spark):
    from datetime import datetime, timezone

    import pandas as pd

    feats = a.HISTORY_FEATURES
    cutoff = datetime(2025, 4, 1, tzinfo=timezone.utc)
    starts = [datetime(2025, m, 10, tzinfo=timezone.utc) for m in (1, 2, 3, 5, 6)] + [None]
    rows = []
    for i, t in enumerate(starts * 3):
        values = [float((i * (k + 3)) % 7) if (i + k) % 5 else None for k in range(len(feats))]
        # the first feature is zero in the late period, so its ratio is null
        if t is None or t >= cutoff:
            values[0] = 0.0
        rows.append((t, *values))
    schema = "session_start timestamp, " + ", ".join(f"{c} double" for c in feats)
    got = {r["feature"]: r for r in a.mean_shift_adjust_of(spark.createDataFrame(rows, schema)).collect()}
    frame = pd.DataFrame(rows, columns=["session_start", *feats])
    early = frame["session_start"].apply(lambda t: t is not None and t < cutoff)
    assert set(got) == set(feats)
    for c in feats:
        e, l = frame.loc[early, c].mean(), frame.loc[~early, c].mean()
        ratio = None if pd.isna(l) or l == 0 else e / l
        if ratio is None:
            assert got[c]["ratio"] is None and got[c]["adjusted"] is False
        else:
            assert got[c]["ratio"] == pytest.approx(ratio)
            assert got[c]["adjusted"] == (0.1 <= ratio <= 10.0)


def _features_by_sql(root):
    from tests.oracle import duckdb_frame

    return duckdb_frame(root, a.ASSESSMENT_FEATURES_SQL)


@pytest.mark.parametrize("which", ["odd", "small"])
def test_quantile_classes_match_numpy(spark, request, which):
    import numpy as np

    root = request.getfixturevalue(which)
    feats = _features_by_sql(root)
    labels = feats["accuracy_group"]
    cum = [float((labels <= g).sum()) / len(labels) for g in range(3)]
    scores = feats["acc_accuracy_group"].dropna().to_numpy(dtype=float)
    b = [float(np.percentile(scores, 100 * c)) for c in cum]
    got = {(r.installation_id, r.game_session): r for r in a.quantile_classes(spark, root).collect()}
    assert len(got) == len(feats)
    for row in feats.itertuples():
        r = got[(row.installation_id, row.game_session)]
        score = row.acc_accuracy_group
        expected = 0 if score <= b[0] else 1 if score <= b[1] else 2 if score <= b[2] else 3
        assert r.score == pytest.approx(score)
        assert r["class"] == expected


@pytest.mark.parametrize("which", ["odd", "small"])
def test_correlated_features_match_pandas(spark, request, which):
    root = request.getfixturevalue(which)
    corr = _features_by_sql(root)[a.HISTORY_FEATURES].astype(float).corr()
    kept, expected = [], {}
    for c in a.HISTORY_FEATURES:
        rs = [float(corr.loc[c, k]) for k in kept if corr.loc[c, k] == corr.loc[c, k]]
        r_max = max(rs) if rs else None
        dropped = bool(r_max is not None and r_max > 0.995)
        if not dropped:
            kept.append(c)
        expected[c] = (r_max, dropped)
    got = {r.feature: r for r in a.correlated_features(spark, root).collect()}
    assert set(got) == set(expected)
    for c, (r_max, dropped) in expected.items():
        if r_max is None:
            assert got[c].r_max is None
        else:
            assert got[c].r_max == pytest.approx(r_max, abs=1e-9)
        assert got[c].dropped is dropped
