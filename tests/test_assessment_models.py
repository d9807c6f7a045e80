import pandas as pd

from cairn.plans import assessment_models as am
from cairn.plans.assessments import assessment_features_of


def _events(spark, root):
    return spark.read.parquet(f"{root}/game_events.parquet")


def test_grade_model_scores_each_installation_latest_assessment(spark, small):
    events = _events(spark, small)
    predicted, report = am.assessment_grade_model_of(events)
    pdf = predicted.toPandas()
    feats = assessment_features_of(events).toPandas()
    latest = feats.sort_values(["session_start", "game_session"]).groupby("installation_id").tail(1)
    assert dict(zip(pdf["installation_id"], pdf["game_session"])) == dict(
        zip(latest["installation_id"], latest["game_session"])
    )
    assert set(pdf["accuracy_group"]) <= {0, 1, 2, 3}
    assert report["rows"] == len(feats)
    assert report["cuts"] == sorted(report["cuts"])
    assert -1.0 <= report["oof_kappa"] <= 1.0


def test_folds_keep_installations_together(spark, small):
    feats = assessment_features_of(_events(spark, small)).withColumn("fold", am.installation_fold()).toPandas()
    assert (feats.groupby("installation_id")["fold"].nunique() == 1).all()


def test_per_world_models_predict_held_out_installations(spark, small):
    predicted, report = am.per_world_models_of(_events(spark, small))
    pdf = predicted.toPandas()
    feats = assessment_features_of(_events(spark, small)).toPandas()
    held = feats[feats["installation_id"].str[-1].str.lower().isin(list("cdef"))]
    assert set(zip(pdf["installation_id"], pdf["game_session"])) == set(zip(held["installation_id"], held["game_session"]))
    assert set(pdf["accuracy_group"]) <= {0, 1, 2, 3}
    assert len(report) >= 1
    assert isinstance(pdf, pd.DataFrame)
