from pyspark.sql import functions as F

from cairn.plans import access_models as m
from cairn.sources import load


def test_own_label_never_reaches_own_features(spark, odd):
    req = load(spark, odd, "access_requests")
    target = req.filter(F.col("action").isNotNull()).orderBy("id").first()["id"]
    flipped = req.withColumn(
        "action", F.when(F.col("id") == target, 1 - F.col("action")).otherwise(F.col("action"))
    )
    cols = m.ENCODED

    def features(df):
        rows = m.fold_features(m.stack(df), list(range(5))).filter(F.col("id") == target).collect()
        return {r["model"]: [r[c] for c in cols] for r in rows}

    before, after = features(req), features(flipped)
    assert set(before) == set(range(5))
    for model in range(5):
        assert before[model] == after[model]


def test_oof_predict_scores_every_request_once(spark, small):
    out = m.oof_predict(spark, small).toPandas()
    req = load(spark, small, "access_requests").toPandas()
    assert sorted(out["id"]) == sorted(req["id"])
    labelled = set(req.loc[req["action"].notna(), "id"])
    assert set(out.loc[out["source"] == "oof", "id"]) == labelled
    assert out["score"].between(0, 1).all()


def test_access_model_cv_reports_every_fold(spark, small):
    out = {r["fold"]: r for r in m.access_model_cv(spark, small).collect()}
    assert sorted(out) == [-1, 0, 1, 2, 3, 4]
    assert out[-1]["auc"] is None
    assert all(0 <= out[f]["auc"] <= 1 for f in range(5))


def test_boosted_access_scores_every_held_out_row(spark, small):
    import pandas as pd

    got = m.boosted_access_of(spark.read.parquet(f"{small}/access_requests.parquet")).toPandas()
    raw = pd.read_parquet(f"{small}/access_requests.parquet").drop_duplicates("id")
    held = raw[raw["action"].notna() & (raw["id"] % 5 == 0)]
    assert sorted(got["id"]) == sorted(held["id"])
    assert got["probability"].between(0, 1).all()


def test_pseudo_labels_cover_unlabelled_rows_and_keep_holdout_quality(spark, data_dir):
    import os

    import pandas as pd

    root = os.path.join(data_dir, "sf0.1")
    requests = spark.read.parquet(f"{root}/access_requests.parquet")
    labels, report = m.pseudo_label_of(requests)
    got = labels.toPandas()
    raw = pd.read_parquet(f"{root}/access_requests.parquet").drop_duplicates("id")
    assert sorted(got["id"]) == sorted(raw.loc[raw["action"].isna(), "id"])
    assert set(got["pseudo_action"]) <= {0, 1}
    assert report["refit_auc"] >= report["first_auc"] - 0.02
    again, _ = m.pseudo_label_of(requests)
    assert again.toPandas().sort_values("id").reset_index(drop=True).equals(got.sort_values("id").reset_index(drop=True))
