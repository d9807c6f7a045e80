import pandas as pd
import pytest

from cairn.plans import balanced_trips as b


def test_macro_f1_counts_types_that_are_only_predicted(spark):
    rows = [(1, 1), (1, 1), (1, 2), (2, 2), (3, 4)]
    confusion, f1 = b.confusion_and_f1(spark.createDataFrame(rows, "trip_type int, predicted int"))
    assert {tuple(r) for r in confusion.collect()} == {(1, 1, 2), (1, 2, 1), (2, 2, 1), (3, 4, 1)}
    assert f1 == pytest.approx((4 / 5 + 2 / 3 + 0 + 0) / 4)


def test_held_out_and_untyped_trips_get_a_known_type(spark, small, scratch_dir):
    result, f1 = b.balanced_trip_types_of(spark.read.parquet(f"{small}/basket_scans.parquet"), scratch_dir + "/out")
    got = result.toPandas().set_index("visit_number")
    types = pd.read_parquet(f"{small}/basket_scans.parquet").groupby("visit_number")["trip_type"].agg(["min", "max"])
    typed = types[types["min"] == types["max"]]["min"]
    held = typed[typed.index % 5 == 0]
    train = typed[typed.index % 5 != 0]
    assert set(got.index[got["held_out"]]) == set(held.index)
    assert set(got.index[~got["held_out"]]) == set(types.index[types["min"].isna()])
    assert got.index.is_unique and set(got["trip_type"]) <= set(train)
    accuracy = (got.loc[held.index, "trip_type"] == held).mean()
    assert accuracy >= train.value_counts(normalize=True).max() + 0.1 and f1 > 0.3


def test_without_typed_trips_there_are_no_predictions(spark, small, scratch_dir):
    scans = spark.read.parquet(f"{small}/basket_scans.parquet").filter("trip_type is null")
    result, f1 = b.balanced_trip_types_of(scans, scratch_dir + "/none")
    assert result.count() == 0 and f1 is None
