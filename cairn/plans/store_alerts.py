"""Which days are busier than usual for a store, from one small model per store."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.operators.discriminant import discriminant_probability, fit_discriminants
from cairn.sources import load

LAST_TRAINING_DAY = datetime.date(2025, 3, 14)
VARIANCE_FLOOR = 0.01
FEATURES = ["last_day", "last_weekday"]


def busy_days_of(visits: DataFrame, last_training_day: datetime.date = LAST_TRAINING_DAY) -> DataFrame:
    """``(air_store_id, visit_date, busy, probability)`` for every later day of a store.

    A day is described by the log visitors of the store's last open day and of its
    last open day on the same weekday; days without either are left out. It is busy
    above the median of the store's training days. Exact repeats count once, rows
    with negative or missing visitors not at all. A store needs two training days of
    each kind.
    """
    days = visits.filter("visitors >= 0").select("air_store_id", "visit_date", "visitors").distinct()
    size, weekday = F.log1p("visitors"), F.dayofweek("visit_date")
    # A store has at most one row per day, so its window stays small.
    before, same = (Window.partitionBy("air_store_id", *by).orderBy("visit_date", "visitors") for by in ([], [weekday]))
    days = days.withColumns({"last_day": F.lag(size).over(before), "last_weekday": F.lag(size).over(same)}).dropna(subset=FEATURES)
    trains = F.col("visit_date") <= F.lit(last_training_day)
    usual = F.median(F.when(trains, F.col("visitors"))).over(Window.partitionBy("air_store_id"))
    days = days.withColumn("busy", F.col("visitors") > usual)
    models = fit_discriminants(days.filter(trains), "air_store_id", F.col("busy"), FEATURES, VARIANCE_FLOOR)
    later = days.filter(~trains).join(models, "air_store_id")
    return later.select("air_store_id", "visit_date", "busy", discriminant_probability(FEATURES).alias("probability"))


def store_busy_days(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each later day is a busy one for its store."""
    return busy_days_of(load(spark, root, "store_visits"))
