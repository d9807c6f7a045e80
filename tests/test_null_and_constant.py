"""Results that must be null, checked against fixed values, and passages planted in documents."""

import pytest
from pyspark.sql import functions as F

from cairn.functions.geo import great_circle_km
from cairn.operators.stats import pairwise_correlations, quadratic_kappa
from cairn.plans.assessments import recommend_unplayed_of
from cairn.plans.taxi import fare_per_km_of


def test_distance_needs_all_coordinates(spark):
    rows = [(0.0, 0.0, 0.0, 90.0), (10.0, 10.0, 10.0, 10.0), (10.0, 10.0, None, 10.0), (None, None, None, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(great_circle_km(*map(F.col, "abcd"))).collect()]
    assert got == [pytest.approx(10007.559), 0.0, None, None]


def test_fare_per_km_without_a_dropoff_is_zero(spark):
    point = "pickup_latitude double, pickup_longitude double, dropoff_latitude double, dropoff_longitude double"
    rows = [("a", 10.0, 0.0, 0.0, 0.0, 90.0), ("b", 10.0, 1.0, 1.0, None, None), ("c", 5.0, 1.0, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, f"key string, fare_amount double, {point}")
    got = dict(map(tuple, fare_per_km_of(df).collect()))
    assert got == {"a": pytest.approx(10 / 10007.559), "b": 0.0, "c": pytest.approx(10 / 10007.559)}


def test_one_class_and_constant_features_have_no_statistic(spark):
    df = spark.createDataFrame([(1, 1, 2.0), (1, 1, 3.0), (1, 1, 5.0)], "a int, b int, x double")
    assert df.agg(*quadratic_kappa(F.col("a"), F.col("b"))).first()["kappa"] is None
    found = pairwise_correlations(df.withColumn("y", -F.col("x")), ["a", "x", "y"])
    assert found["a", "x"] is None and found["x", "y"] == pytest.approx(-1)


def test_recommendations_skip_what_was_played(spark):
    plays = [(p, t) for t, players in {"a": "123", "b": "12", "c": "45", "d": "4"}.items() for p in players]
    events = spark.createDataFrame(plays, "installation_id string, title string")
    got = sorted(map(tuple, recommend_unplayed_of(events, 2).collect()))
    assert got == [("1", 1, "c"), ("1", 2, "d"), ("2", 1, "c"), ("2", 2, "d"), ("3", 1, "b"), ("3", 2, "c"), ("4", 1, "a"), ("4", 2, "b"), ("5", 1, "a"), ("5", 2, "b")]
