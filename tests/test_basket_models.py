import numpy as np
import pandas as pd

from cairn.plans import basket_models as bm


def _trips(root):
    scans = pd.read_parquet(f"{root}/basket_scans.parquet", columns=["visit_number", "trip_type"])
    return scans.drop_duplicates("visit_number")


def test_trip_type_model_scores_every_unlabelled_trip(spark, small, scratch_dir):
    scored, report = bm.trip_type_model_of(spark.read.parquet(f"{small}/basket_scans.parquet"), scratch_dir)
    pdf = scored.toPandas()
    trips = _trips(small)
    unlabelled = set(trips.loc[trips["trip_type"].isna(), "visit_number"])
    assert set(pdf["visit_number"]) == unlabelled and not pdf["visit_number"].duplicated().any()
    probs = pdf[[c for c in pdf.columns if c.startswith("TripType_")]].to_numpy()
    assert probs.shape[1] == trips["trip_type"].dropna().nunique()
    assert ((probs >= 0) & (probs <= 1)).all()
    assert np.allclose(probs.sum(axis=1), 1.0)
    assert report["holdout_log_loss"] <= 0.8 * report["prior_log_loss"]


def test_forest_trip_types_beats_the_majority_class(spark, small):
    pred, importances = bm.forest_trip_types_of(spark.read.parquet(f"{small}/basket_scans.parquet"))
    trips = _trips(small).dropna(subset=["trip_type"])
    held = trips[trips["visit_number"] % 5 == 0]
    got = pred.toPandas().merge(held, on="visit_number", suffixes=("_pred", ""))
    assert len(got) == len(held) and len(pred.toPandas()) == len(held)
    accuracy = (got["trip_type_pred"] == got["trip_type"]).mean()
    majority = trips.loc[trips["visit_number"] % 5 != 0, "trip_type"].value_counts(normalize=True).max()
    assert accuracy >= majority + 0.1
    assert importances and abs(sum(v for _, v in importances) - 1.0) < 1e-6
