import pandas as pd

from cairn.plans import title_models as tm


def test_title_propensity_quality_and_coverage(spark, small):
    scored, report = tm.title_propensity_of(spark.read.parquet(f"{small}/game_events.parquet"))
    pdf = scored.toPandas()
    events = pd.read_parquet(f"{small}/game_events.parquet")
    installs, titles = events["installation_id"].nunique(), events["title"].nunique()
    assert len(pdf) == installs * titles
    assert not pdf.duplicated(["installation_id", "title"]).any()
    assert pdf["probability"].between(0, 1).all()
    assert report["mean_auc"] >= 0.6


def test_holdings_match_brute_force(spark, odd):
    holdings, titles = tm.holdings_of(spark.read.parquet(f"{odd}/game_events.parquet"))
    got = {r["installation_id"]: {titles[i] for i in r["played"]} for r in holdings.collect()}
    events = pd.read_parquet(f"{odd}/game_events.parquet").dropna(subset=["title"])
    want = events.groupby("installation_id")["title"].agg(set).to_dict()
    assert got == want
