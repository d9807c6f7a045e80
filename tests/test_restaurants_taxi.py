import numpy as np
import pytest
from cairn.plans import taxi as t
from tests.oracle import duckdb_frame

# the law of cosines is ill-conditioned for short trips, so math libraries differ in late digits
LOOSE = {"fare_per_km": 1e-5}


def test_coordinate_pca_matches_numpy(spark, small):
    got = t.coordinate_pca(spark, small).toPandas().sort_values("key").reset_index(drop=True)
    clean = duckdb_frame(small, "SELECT key, " + ", ".join(t.COORDINATES) + " FROM (" + t._CLEAN_SQL + ") ORDER BY key")
    x = clean[t.COORDINATES].to_numpy()
    xc = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(xc, rowvar=False, bias=True))
    order = np.argsort(vals)[::-1]
    for out, idx in zip(["pc1", "pc2"], order[:2]):
        v = vecs[:, idx]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        np.testing.assert_allclose(got[out].to_numpy(), xc @ v, rtol=1e-6, atol=1e-6)


def test_table_profile_counts(spark, odd):
    prof = {row["column"]: row for row in t.table_profile(spark, odd).collect()}
    ref = duckdb_frame(odd, "SELECT count(*) n, count(dropoff_latitude) d, count(DISTINCT passenger_count) p, "
                            "stddev_samp(fare_amount) s FROM taxi_trips").iloc[0]
    assert prof["dropoff_latitude"]["nulls"] == ref["n"] - ref["d"]
    assert prof["passenger_count"]["distinct"] == ref["p"]
    assert prof["fare_amount"]["stddev"] == pytest.approx(ref["s"])
    assert prof["key"]["mean"] is None


def test_table_profile_holds_single_values_and_not_rows(spark, capsys):
    trips = spark.createDataFrame([("a", 1.5), ("b", 1.5), ("c", None)], "key string, fare double")
    profile = t.table_profile_of(trips)
    got = {r["column"]: (r["rows"], r["nulls"], r["distinct"], r["mean"]) for r in profile.collect()}
    assert got == {"key": (3, 0, 3, None), "fare": (3, 1, 1, 1.5)}
    profile.explain()
    assert "Expand" not in capsys.readouterr().out
