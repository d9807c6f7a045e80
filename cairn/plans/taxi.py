"""Taxi trips: cleaning, distance and calendar features, profiling, scaling,
principal components and a fare baseline.

Every per-trip feature is a column expression (no shuffle); global statistics
(means, extremes, covariance) are one aggregate pass whose handful of scalars
are folded back into the projection as literals.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.functions.calendar import calendar_parts, parse_utc
from cairn.functions.geo import great_circle_km
from cairn.session import materialize
from cairn.sources import load

COORDINATES = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]

# Plausible trips: strict bounds on fare, passenger count and distance.
FARE_BOUNDS = (0.0, 100.0)
PASSENGER_BOUNDS = (0, 5)
DISTANCE_BOUNDS_KM = (0.3, 40.0)
#: More means than this are not copied to every task.
MOST_BROADCAST_MEANS = 10_000


def trip_distance() -> F.Column:
    return great_circle_km(
        F.col("pickup_latitude"), F.col("pickup_longitude"), F.col("dropoff_latitude"), F.col("dropoff_longitude")
    )


# ----------------------------------------------------------------- operators


def great_circle_of(trips: DataFrame) -> DataFrame:
    return trips.select("key", trip_distance().alias("distance_km"))


def clean_trips(trips: DataFrame) -> DataFrame:
    """Trips inside the strict bounds, with their distance."""
    d = trip_distance()
    complete = F.lit(True)
    for c in COORDINATES:
        complete = complete & F.col(c).isNotNull()
    fare, pax = F.col("fare_amount"), F.col("passenger_count")
    keep = (
        complete
        & (fare > FARE_BOUNDS[0])
        & (fare < FARE_BOUNDS[1])
        & (pax > PASSENGER_BOUNDS[0])
        & (pax < PASSENGER_BOUNDS[1])
        & (d > DISTANCE_BOUNDS_KM[0])
        & (d < DISTANCE_BOUNDS_KM[1])
    )
    return trips.withColumn("distance_km", d).filter(keep)


def trip_clean_of(trips: DataFrame) -> DataFrame:
    return clean_trips(trips).select("key", "fare_amount", "passenger_count", "distance_km")


def trip_calendar_of(trips: DataFrame) -> DataFrame:
    parts = calendar_parts(F.col("pickup_datetime"))
    return trips.select("key", *[c.alias(n) for n, c in parts.items()])


def key_timestamp_of(trips: DataFrame) -> DataFrame:
    parsed = parse_utc(F.substring(F.col("key"), 1, 19))
    return trips.select("key", parsed.alias("parsed"), (parsed == F.col("pickup_datetime")).alias("agrees"))


def fare_baseline_report_of(trips: DataFrame) -> DataFrame:
    clean = clean_trips(trips)
    means = clean.groupBy("passenger_count").agg(F.avg("fare_amount").alias("pred"))
    overall = clean.agg(F.avg("fare_amount")).first()[0]
    # one row per passenger count: bounded by the strict passenger bounds
    scored = clean.join(F.broadcast(means), "passenger_count")
    err = F.col("fare_amount") - F.col("pred")
    dev = F.col("fare_amount") - F.lit(overall)
    return scored.agg(
        F.count(F.lit(1)).alias("trips"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.lit(1.0) - F.sum(err * err) / F.sum(dev * dev)).alias("r2"),
    )


def table_profile_of(trips: DataFrame) -> DataFrame:
    """One row per column. Distinct values are counted column by column, so tasks hold
    single values and never whole rows for each of them."""
    numeric = {f.name for f in trips.schema.fields if isinstance(f.dataType, T.NumericType)}
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in trips.columns:
        aggs.append(F.count(F.col(c)).alias(f"{c}__n"))
        if c in numeric:
            x = F.col(c).cast("double")
            aggs += [F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"), F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__sd")]
    wide = trips.agg(*aggs)
    for c in trips.columns:
        wide = wide.crossJoin(F.broadcast(trips.agg(F.countDistinct(F.col(c)).alias(f"{c}__d"))))
    rows = []
    for c in trips.columns:
        stats = [F.col(f"{c}__{s}") if c in numeric else F.lit(None).cast("double") for s in ("min", "max", "mean", "sd")]
        rows.append(
            F.struct(
                F.lit(c).alias("column"),
                F.col("__rows").alias("rows"),
                (F.col("__rows") - F.col(f"{c}__n")).alias("nulls"),
                F.col(f"{c}__d").alias("distinct"),
                stats[0].alias("min"),
                stats[1].alias("max"),
                stats[2].alias("mean"),
                stats[3].alias("stddev"),
            )
        )
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def fare_per_km_of(trips: DataFrame) -> DataFrame:
    d = trip_distance()
    fare = F.col("fare_amount")
    raw = (
        F.when(d.isNull() | fare.isNull(), F.lit(None).cast("double"))
        .when(d == 0, F.when(fare > 0, F.lit(float("inf"))).when(fare < 0, F.lit(float("-inf"))))
        .otherwise(fare / d)
    )
    with_raw = trips.select("key", raw.alias("raw"))
    finite = F.when(~F.col("raw").isin(float("inf"), float("-inf")) & ~F.isnan("raw"), F.col("raw"))
    lo, hi = with_raw.agg(F.min(finite), F.max(finite)).first()
    value = (
        F.when(F.col("raw").isNull() | F.isnan("raw"), F.lit(0.0))
        .when(F.col("raw") == float("inf"), F.lit(hi))
        .when(F.col("raw") == float("-inf"), F.lit(lo))
        .otherwise(F.col("raw"))
    )
    return with_raw.select("key", value.cast("double").alias("value"))


def passenger_outliers_of(trips: DataFrame) -> DataFrame:
    pax = F.col("passenger_count")
    return trips.withColumn("passenger_count", F.when(pax.between(1, 6), pax))


def top_fares_of(trips: DataFrame, n: int = 100) -> DataFrame:
    top = trips.select("key", "fare_amount").orderBy(F.col("fare_amount").desc(), F.col("key")).limit(n)
    # at most n rows after the limit
    w = Window.orderBy(F.col("fare_amount").desc(), F.col("key"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "key", "fare_amount")


def dropoff_impute_of(trips: DataFrame) -> DataFrame:
    means = trips.groupBy("passenger_count").agg(
        F.avg("dropoff_longitude").alias("m_lon"), F.avg("dropoff_latitude").alias("m_lat")
    )
    means = materialize(means)
    # few passenger counts occur, so trips need no shuffle; with more values than that they are joined by them
    few = means.count() <= MOST_BROADCAST_MEANS
    joined = trips.join(F.broadcast(means) if few else means, trips["passenger_count"].eqNullSafe(means["passenger_count"]), "left")
    lon, lat = trips["dropoff_longitude"], trips["dropoff_latitude"]
    return joined.select(
        trips["key"],
        F.coalesce(lon, F.col("m_lon")).alias("dropoff_longitude"),
        F.coalesce(lat, F.col("m_lat")).alias("dropoff_latitude"),
        ((lon.isNull() & F.col("m_lon").isNotNull()) | (lat.isNull() & F.col("m_lat").isNotNull())).alias("imputed"),
    )


def zscore_scale_of(trips: DataFrame) -> DataFrame:
    clean = clean_trips(trips)
    s = clean.agg(
        *[
            f(F.col(c)).alias(f"{c}_{name}")
            for c in ("fare_amount", "distance_km")
            for name, f in (("mean", F.avg), ("std", F.stddev_pop), ("min", F.min), ("max", F.max))
        ]
    ).first()

    def z(c: str) -> F.Column:
        std = s[f"{c}_std"]
        return (F.col(c) - F.lit(s[f"{c}_mean"])) / F.lit(std) if std else F.lit(None).cast("double")

    def mm(c: str) -> F.Column:
        span = (s[f"{c}_max"] or 0.0) - (s[f"{c}_min"] or 0.0)
        return (F.col(c) - F.lit(s[f"{c}_min"])) / F.lit(span) if span else F.lit(None).cast("double")

    return clean.select(
        "key",
        z("fare_amount").alias("fare_z"),
        z("distance_km").alias("distance_z"),
        mm("fare_amount").alias("fare_mm"),
        mm("distance_km").alias("distance_mm"),
    )


def coordinate_pca_of(trips: DataFrame, k: int = 2) -> DataFrame:
    """Projections on the leading eigenvectors of the population covariance.

    The 4x4 covariance is one distributed aggregate; only it reaches the driver.
    """
    clean = clean_trips(trips)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m{i}") for i, c in enumerate(COORDINATES)]
    for i, a in enumerate(COORDINATES):
        for j, b in enumerate(COORDINATES):
            if j >= i:
                aggs.append(F.covar_pop(a, b).alias(f"c{i}{j}"))
    row = clean.agg(*aggs).first()
    dim = len(COORDINATES)
    cov = np.zeros((dim, dim))
    for i in range(dim):
        for j in range(i, dim):
            cov[i, j] = cov[j, i] = row[f"c{i}{j}"] or 0.0
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    cols = []
    for out_idx, idx in enumerate(order, start=1):
        v = vecs[:, idx]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        proj = sum(F.lit(float(v[i])) * (F.col(c) - F.lit(float(row[f"m{i}"]))) for i, c in enumerate(COORDINATES))
        cols.append(proj.alias(f"pc{out_idx}"))
    return clean.select("key", *cols)


# ---------------------------------------------------------------------- jobs


def _trips(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "taxi_trips")


def great_circle(spark: SparkSession, root: str) -> DataFrame:
    """Great-circle distance of every trip."""
    return great_circle_of(_trips(spark, root))


def trip_clean(spark: SparkSession, root: str) -> DataFrame:
    """Trips inside strict bounds on fare, passengers and distance."""
    return trip_clean_of(_trips(spark, root))


def trip_calendar(spark: SparkSession, root: str) -> DataFrame:
    """UTC calendar parts of each pickup time."""
    return trip_calendar_of(_trips(spark, root))


def key_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """The timestamp text at the head of each key, parsed, and whether it agrees."""
    return key_timestamp_of(_trips(spark, root))


def fare_baseline_report(spark: SparkSession, root: str) -> DataFrame:
    """RMSE and R2 of a per-passenger-count mean fare on clean trips."""
    return fare_baseline_report_of(_trips(spark, root))


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, nulls, distinct values and numeric summary per column of the trips table."""
    return table_profile_of(_trips(spark, root))


def fare_per_km(spark: SparkSession, root: str) -> DataFrame:
    """Fare per kilometre with infinities and gaps replaced."""
    return fare_per_km_of(_trips(spark, root))


def passenger_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Trips with implausible passenger counts nulled."""
    return passenger_outliers_of(_trips(spark, root))


def top_fares(spark: SparkSession, root: str) -> DataFrame:
    """The hundred highest fares."""
    return top_fares_of(_trips(spark, root))


def dropoff_impute(spark: SparkSession, root: str) -> DataFrame:
    """Missing dropoff coordinates filled by the mean of the same passenger count."""
    return dropoff_impute_of(_trips(spark, root))


def zscore_scale(spark: SparkSession, root: str) -> DataFrame:
    """Z-score and min-max scaled fare and distance of clean trips."""
    return zscore_scale_of(_trips(spark, root))


def coordinate_pca(spark: SparkSession, root: str) -> DataFrame:
    """First two principal components of the clean trips' coordinates."""
    return coordinate_pca_of(_trips(spark, root))


# ------------------------------------------------------------ reference SQL

_DIST_SQL = """CASE WHEN pickup_latitude = dropoff_latitude AND pickup_longitude = dropoff_longitude THEN 0.0
  WHEN pickup_latitude + dropoff_latitude + pickup_longitude + dropoff_longitude IS NULL THEN NULL
  ELSE 6371.01 * acos(least(greatest(
    sin(radians(pickup_latitude)) * sin(radians(dropoff_latitude))
    + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
      * cos(radians(dropoff_longitude) - radians(pickup_longitude)), -1.0), 1.0)) END"""

_CLEAN_SQL = f"""
SELECT *, {_DIST_SQL} AS distance_km FROM taxi_trips
WHERE pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
  AND dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL
  AND fare_amount > 0 AND fare_amount < 100 AND passenger_count > 0 AND passenger_count < 5
  AND {_DIST_SQL} > 0.3 AND {_DIST_SQL} < 40
"""

GREAT_CIRCLE_SQL = f"SELECT key, {_DIST_SQL} AS distance_km FROM taxi_trips"

TRIP_CLEAN_SQL = f"SELECT key, fare_amount, passenger_count, distance_km FROM ({_CLEAN_SQL})"

TRIP_CALENDAR_SQL = """
SELECT key, year(pickup_datetime)::INTEGER AS year, month(pickup_datetime)::INTEGER AS month,
       day(pickup_datetime)::INTEGER AS day, ((dayofweek(pickup_datetime) + 6) % 7)::INTEGER AS weekday,
       quarter(pickup_datetime)::INTEGER AS quarter, dayofyear(pickup_datetime)::INTEGER AS day_of_year,
       weekofyear(pickup_datetime)::INTEGER AS week_of_year, hour(pickup_datetime)::INTEGER AS hour
FROM taxi_trips
"""

KEY_TIMESTAMP_SQL = """
SELECT key, timezone('UTC', try_strptime(substr(key, 1, 19), '%Y-%m-%d %H:%M:%S')) AS parsed,
       timezone('UTC', try_strptime(substr(key, 1, 19), '%Y-%m-%d %H:%M:%S')) = pickup_datetime AS agrees
FROM taxi_trips
"""

FARE_BASELINE_REPORT_SQL = f"""
WITH c AS ({_CLEAN_SQL}),
m AS (SELECT passenger_count, avg(fare_amount) AS pred FROM c GROUP BY 1)
SELECT count(*) AS trips, sqrt(avg((fare_amount - pred) ^ 2)) AS rmse,
       1 - sum((fare_amount - pred) ^ 2) / sum((fare_amount - (SELECT avg(fare_amount) FROM c)) ^ 2) AS r2
FROM c JOIN m USING (passenger_count)
"""

PASSENGER_OUTLIERS_SQL = """
SELECT key, fare_amount, pickup_datetime, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
       CASE WHEN passenger_count BETWEEN 1 AND 6 THEN passenger_count END AS passenger_count
FROM taxi_trips
"""

TOP_FARES_SQL = """
SELECT (row_number() OVER (ORDER BY fare_amount DESC, key))::INTEGER AS rank, key, fare_amount
FROM taxi_trips ORDER BY fare_amount DESC, key LIMIT 100
"""

DROPOFF_IMPUTE_SQL = """
WITH m AS (SELECT passenger_count, avg(dropoff_longitude) AS m_lon, avg(dropoff_latitude) AS m_lat
           FROM taxi_trips GROUP BY 1)
SELECT key, coalesce(dropoff_longitude, m_lon) AS dropoff_longitude, coalesce(dropoff_latitude, m_lat) AS dropoff_latitude,
       (dropoff_longitude IS NULL AND m_lon IS NOT NULL) OR (dropoff_latitude IS NULL AND m_lat IS NOT NULL) AS imputed
FROM taxi_trips t LEFT JOIN m USING (passenger_count)
"""

ZSCORE_SCALE_SQL = f"""
WITH c AS ({_CLEAN_SQL})
SELECT key,
  (fare_amount - avg(fare_amount) OVER ()) / stddev_pop(fare_amount) OVER () AS fare_z,
  (distance_km - avg(distance_km) OVER ()) / stddev_pop(distance_km) OVER () AS distance_z,
  (fare_amount - min(fare_amount) OVER ()) / (max(fare_amount) OVER () - min(fare_amount) OVER ()) AS fare_mm,
  (distance_km - min(distance_km) OVER ()) / (max(distance_km) OVER () - min(distance_km) OVER ()) AS distance_mm
FROM c
"""

FARE_PER_KM_SQL = f"""
WITH r AS (
  SELECT key, CASE WHEN {_DIST_SQL} IS NULL THEN NULL
                   WHEN {_DIST_SQL} = 0 THEN CASE WHEN fare_amount > 0 THEN 'inf'::DOUBLE
                                                  WHEN fare_amount < 0 THEN '-inf'::DOUBLE END
                   ELSE fare_amount / {_DIST_SQL} END AS raw
  FROM taxi_trips),
e AS (SELECT min(raw) FILTER (WHERE isfinite(raw)) AS lo, max(raw) FILTER (WHERE isfinite(raw)) AS hi FROM r)
SELECT key, CASE WHEN raw IS NULL OR isnan(raw) THEN 0.0 WHEN raw = 'inf'::DOUBLE THEN hi
                 WHEN raw = '-inf'::DOUBLE THEN lo ELSE raw END AS value
FROM r, e
"""
