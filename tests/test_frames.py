import datetime as dt

from pyspark.sql import functions as F

from cairn.operators import frames
from cairn.plans import images


def test_drop_and_align(spark):
    left = spark.createDataFrame([(1, 2, 3, 4)], "id int, a_raw int, b int, note int")
    right = spark.createDataFrame([(5, 6)], "b int, id int")
    assert frames.drop_columns(left, names=["note"], contains=["_raw"]).columns == ["id", "b"]
    l2, r2 = frames.align_schemas(left, right)
    assert l2.columns == r2.columns == ["id", "b"]


def test_missing_keys(spark):
    # made-up image ids: two annotated, one repeated, one without annotation
    images_df = spark.createDataFrame([("a",), ("b",), ("b",), ("c",)], "image_id string")
    notes = spark.createDataFrame([("a", 1), ("b", 2), ("z", 3)], "image_id string, class_id int")
    assert [r[0] for r in frames.missing_keys(images_df, notes, ["image_id"]).collect()] == ["c"]


def test_one_hot_to_ordinal_and_top_k(spark):
    df = spark.createDataFrame(
        [(1, 0.1, 0.7, 0.2), (2, 0.5, 0.5, None), (3, None, None, None)], "id int, p0 double, p1 double, p2 double"
    )
    got = {r["id"]: r["o"] for r in df.select("id", frames.one_hot_to_ordinal(["p0", "p1", "p2"]).alias("o")).collect()}
    assert got == {1: 1, 2: 0, 3: None}
    cols = {"p0": "zero", "p1": "one", "p2": "two"}
    rows = frames.top_k_labels(df, "id", cols, 2).collect()
    assert [(r["id"], r["rank"], r["label"]) for r in rows] == [(1, 1, "one"), (1, 2, "two"), (2, 1, "zero"), (2, 2, "one")]
    joined = {r["id"]: r["labels"] for r in frames.top_k_labels(df, "id", cols, 5, as_string=True).collect()}
    assert joined == {1: "one two zero", 2: "zero one", 3: ""}


def test_parse_compact_timestamp(spark):
    df = spark.createDataFrame([("20150127130824",), ("2015-01-27 13:08:24",), ("2015012713",), ("20151327130824",), (None,)], "t string")
    got = [r[0] for r in df.select(frames.parse_compact_timestamp(F.col("t"))).collect()]
    assert got[0] == got[1] == dt.datetime(2015, 1, 27, 13, 8, 24)
    assert got[2:] == [None, None, None]


def test_pixels_to_rows(spark):
    # a made-up 2 x 3 image with two channels
    pixels = [float(v) for v in range(12)]
    df = spark.createDataFrame([("img", 2, 3, 2, pixels)], images.PREPARED_SCHEMA)
    got = {r["id"]: r["value"] for r in images.pixels_to_rows(df).collect()}
    assert got == {"img_1_1": 0.5, "img_1_2": 2.5, "img_1_3": 4.5, "img_2_1": 6.5, "img_2_2": 8.5, "img_2_3": 10.5}


def test_trip_type_top5_ranks_model_probabilities(spark, odd):
    from cairn.plans import basket_models

    got = basket_models.trip_type_top5(spark, odd).toPandas()
    assert (got.groupby("visit_number")["rank"].max() <= 5).all()
    for _, g in got.groupby("visit_number"):
        assert list(g.sort_values("rank")["score"]) == sorted(g["score"], reverse=True)
