import pandas as pd
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import RandomForestRegressor

from cairn.operators.models import assemble
from cairn.plans import profiling, taxi_models
from tests.oracle import check_against_sql


def test_sparse_columns_match_sql(spark, odd, small):
    for root in (odd, small):
        check_against_sql(profiling.sparse_columns(spark, root), root, profiling.SPARSE_COLUMNS_SQL, ["table", "column"])


def test_fare_model_beats_mean_fare(spark, small):
    scored, report = taxi_models.fare_model_of(spark.read.parquet(f"{small}/taxi_trips.parquet"))
    pdf = scored.toPandas()
    assert len(pdf) == report["rows"] > 0
    assert pdf["key"].str.endswith("0").all()
    assert report["rmse"] <= 0.8 * report["mean_rmse"]


def test_grid_search_marks_lowest_rmse(spark, small):
    pdf = taxi_models.grid_search_of(spark.read.parquet(f"{small}/taxi_trips.parquet")).toPandas()
    assert sorted(zip(pdf["depth"], pdf["trees"])) == [(d, t) for d in (4, 6, 8) for t in (20, 50)]
    assert pdf["chosen"].sum() == 1
    best = pdf.sort_values(["rmse", "trees", "depth"]).iloc[0]
    assert bool(pdf.loc[(pdf["depth"] == best["depth"]) & (pdf["trees"] == best["trees"]), "chosen"].iloc[0])


def test_forest_cut_at_a_depth_scores_like_one_grown_to_it(spark, small):
    clean = taxi_models.with_fare_features(taxi_models.clean_trips(spark.read.parquet(f"{small}/taxi_trips.parquet")))
    data = assemble(clean.select("fare_amount", *taxi_models.FEATURES), taxi_models.FEATURES).cache()
    forest = RandomForestRegressor(featuresCol="features", labelCol="fare_amount", numTrees=5, seed=5)
    evaluator = RegressionEvaluator(labelCol="fare_amount", metricName="rmse")
    cut = taxi_models.rmse_by_depth(forest.copy({forest.maxDepth: 8}).fit(data), data, [2, 4, 8])
    for depth, rmse in cut.items():
        grown = forest.copy({forest.maxDepth: depth}).fit(data)
        assert abs(evaluator.evaluate(grown.transform(data)) - rmse) < 1e-9


def test_route_outliers_routes_exactly_the_riskiest(spark, odd):
    pdf = taxi_models.route_outliers_of(spark.read.parquet(f"{odd}/taxi_trips.parquet"), n=5).toPandas()
    expected = set(pdf.sort_values(["risk", "key"], ascending=[False, True]).head(5)["key"])
    assert set(pdf.loc[pdf["routed"], "key"]) == expected
    kept = pdf.loc[~pdf["routed"]]
    assert (kept["score"] == kept["main_score"]).all()
    assert pdf["key"].is_unique
    assert isinstance(pdf, pd.DataFrame)
