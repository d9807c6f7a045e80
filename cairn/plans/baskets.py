"""Shopping-basket jobs: scanned lines to trip features, department views,
trip-type statistics and a weekday baseline.

Statistics per trip are aggregated before the shuffle, so repeated lines and
long trips cost little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.windows import top_k_per_group, total_of
from cairn.session import materialize, write_table
from cairn.sources import load

# ---------------------------------------------------------------- operators


def labelled_trips(scans: DataFrame) -> DataFrame:
    """One row per labelled trip: visit_number, trip_type, weekday."""
    return (
        scans.filter(F.col("trip_type").isNotNull())
        .groupBy("visit_number")
        .agg(F.max("trip_type").alias("trip_type"), F.max("weekday").alias("weekday"))
    )


def trip_features_of(scans: DataFrame) -> DataFrame:
    # no up-front repartition by trip: each aggregate combines map-side first,
    # so a trip holding a large share of the lines never lands whole in one task
    lines = scans
    sc = F.col("scan_count")
    totals = lines.groupBy("visit_number").agg(
        F.max("trip_type").alias("trip_type"),
        F.max("weekday").alias("weekday"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(sc).cast("long").alias("net_items"),
        F.sum(F.when(sc > 0, sc).otherwise(0)).cast("long").alias("bought"),
        F.sum(F.when(sc < 0, sc).otherwise(0)).cast("long").alias("returned"),
        F.max(F.when(sc < 0, 1).otherwise(0)).cast("int").alias("has_return"),
        F.countDistinct("department_description").alias("departments"),
        F.countDistinct("upc").alias("upcs"),
    )
    mode = (
        lines.filter(F.col("fineline_number").isNotNull())
        .groupBy("visit_number", "fineline_number")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("visit_number")
        .agg(F.min(F.struct(-F.col("n"), F.col("fineline_number"))).alias("m"))
        .select("visit_number", F.col("m.fineline_number").alias("mode_fineline"))
    )
    return totals.join(mode, "visit_number", "left")


def department_lines_of(scans: DataFrame) -> DataFrame:
    return (
        scans.filter(F.col("department_description").isNotNull())
        .groupBy("visit_number", "department_description")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("scan_count").cast("long").alias("items"))
    )


def trip_mode_department_of(scans: DataFrame) -> DataFrame:
    lines = scans
    per_dept = department_lines_of(lines)
    mode = per_dept.groupBy("visit_number").agg(
        F.min(F.struct((-F.col("lines")).alias("neg_lines"), F.col("department_description"))).alias("m")
    )
    visits = lines.select("visit_number").distinct()
    return visits.join(mode, "visit_number", "left").select(
        "visit_number",
        F.col("m.department_description").alias("mode_department"),
        F.coalesce(-F.col("m.neg_lines"), F.lit(0)).cast("long").alias("mode_lines"),
    )


def trip_top_departments_of(scans: DataFrame, k: int = 5) -> DataFrame:
    per_dept = department_lines_of(scans)
    ranked = top_k_per_group(
        per_dept,
        ["visit_number"],
        [F.col("lines").desc(), F.col("department_description")],
        k,
        salt_buckets=None,
    )
    return ranked.select(
        "visit_number", F.col("rank").cast("int").alias("rank"), "department_description", "lines"
    )


def upc_company_of(scans: DataFrame) -> DataFrame:
    upc = F.col("upc")
    head = F.substring(upc, 1, 6)
    company = F.when(head == F.lit("000000"), F.substring(upc, -5, 1)).otherwise(head)
    return (
        scans.filter(upc.isNotNull())
        .groupBy("upc")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("upc", company.alias("company"), "lines")
    )


def weekday_trip_crosstab_of(scans: DataFrame) -> DataFrame:
    counts = labelled_trips(scans).groupBy("weekday", "trip_type").agg(F.count(F.lit(1)).alias("trips"))
    by_day = counts.groupBy("weekday").agg(F.sum("trips").alias("day_trips"))
    by_type = counts.groupBy("trip_type").agg(F.sum("trips").alias("type_trips"))
    return (
        counts.join(by_day, "weekday")
        .join(by_type, "trip_type")
        .select(
            "weekday",
            "trip_type",
            "trips",
            (F.col("trips") / F.col("day_trips")).alias("row_share"),
            (F.col("trips") / F.col("type_trips")).alias("col_share"),
        )
    )


def trip_type_shares_of(scans: DataFrame) -> DataFrame:
    counts = labelled_trips(scans).groupBy("trip_type").agg(F.count(F.lit(1)).alias("trips"))
    return counts.select("trip_type", "trips", (F.col("trips") / total_of(F.col("trips"))).alias("share"))


def top_trip_types_of(scans: DataFrame, n: int = 10) -> DataFrame:
    trips = labelled_trips(scans)
    classes = top_k_per_group(
        trips.groupBy("trip_type").agg(F.count(F.lit(1)).alias("trips")).withColumn("all", F.lit(0)),
        ["all"],
        [F.col("trips").desc(), F.col("trip_type")],
        n,
        rank_col="class_rank",
        salt_buckets=None,
    ).select("trip_type", F.col("class_rank").cast("int").alias("class_rank"))
    # at most n rows by construction, so broadcasting is bounded
    return trips.join(F.broadcast(classes), "trip_type").select("visit_number", "trip_type", "class_rank")


def prior_log_loss_of(scans: DataFrame, eps: float = 1e-15) -> DataFrame:
    counts = labelled_trips(scans).groupBy("trip_type").agg(F.count(F.lit(1)).alias("n"))
    clipped = counts.select(
        "n",
        total_of(F.col("n")).alias("trips"),
        total_of(F.lit(1)).alias("classes"),
    ).withColumn("q", F.least(F.greatest(F.col("n") / F.col("trips"), F.lit(eps)), F.lit(1 - eps)))
    return clipped.agg(
        F.first("trips").alias("trips"),
        F.first("classes").alias("classes"),
        (F.sum(F.col("n") * -F.log(F.col("q"))) / F.first("trips") + F.log(F.sum("q"))).alias("log_loss"),
    )


def fill_constant_of(scans: DataFrame) -> DataFrame:
    return scans.na.fill({"upc": "unknown", "department_description": "UNKNOWN", "fineline_number": -1})


DEPARTMENT_RULES = [
    ("health", ["PHARMACY"]),
    ("apparel", ["WEAR", "APPAREL"]),
    ("food", ["FOOD", "GROCERY", "PRODUCE", "DAIRY", "MEAT", "BAKERY", "DELI"]),
]


def department_group(name) -> F.Column:
    """Coarse department group: the first rule whose word the name contains."""
    expr = None
    for group, words in DEPARTMENT_RULES:
        cond = None
        for w in words:
            c = F.instr(name, w) > 0
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, group) if expr is None else expr.when(cond, group)
    return expr.otherwise("other")


def department_groups_of(scans: DataFrame) -> DataFrame:
    return (
        scans.select("department_description")
        .filter(F.col("department_description").isNotNull())
        .distinct()
        .select("department_description", department_group(F.col("department_description")).alias("group"))
    )


def weekday_report_of(scans: DataFrame) -> DataFrame:
    trips = labelled_trips(scans)
    per_day = trips.groupBy("weekday", "trip_type").agg(F.count(F.lit(1)).alias("n"))
    prediction = per_day.groupBy("weekday").agg(
        F.min(F.struct(-F.col("n"), F.col("trip_type"))).getField("trip_type").alias("predicted")
    )
    # one row per weekday: bounded by the calendar
    scored = trips.join(F.broadcast(prediction), "weekday")
    pairs = scored.groupBy("trip_type", "predicted").agg(F.count(F.lit(1)).alias("n"))
    actual = pairs.groupBy(F.col("trip_type").alias("cls")).agg(F.sum("n").alias("actual"))
    predicted = pairs.groupBy(F.col("predicted").alias("cls")).agg(F.sum("n").alias("predicted_n"))
    hits = pairs.filter(F.col("trip_type") == F.col("predicted")).select(
        F.col("trip_type").alias("cls"), F.col("n").alias("tp")
    )
    per_class = (
        actual.join(predicted, "cls", "full")
        .join(hits, "cls", "left")
        .na.fill(0, ["actual", "predicted_n", "tp"])
        .withColumn(
            "f1",
            F.when(
                F.col("actual") + F.col("predicted_n") > 0,
                2 * F.col("tp") / (F.col("actual") + F.col("predicted_n")),
            ).otherwise(0.0),
        )
    )
    return per_class.agg(
        F.sum("actual").alias("trips"),
        (F.sum("tp") / F.sum("actual")).alias("accuracy"),
        F.avg("f1").alias("macro_f1"),
    )


def bought_together_of(scans: DataFrame, k: int = 5) -> DataFrame:
    """For each product the ``k`` others that share most trips with it, best first.

    Every pair of products of a trip is counted once, before the shuffle, and
    then read in both directions.
    """
    bought = scans.filter(F.col("upc").isNotNull() & (F.col("scan_count") > 0)).select("visit_number", "upc").distinct()
    bought = materialize(bought)
    others = bought.select("visit_number", F.col("upc").alias("other_upc"))
    pairs = bought.join(others, "visit_number").filter("upc < other_upc")
    pairs = materialize(pairs.groupBy("upc", "other_upc").agg(F.count(F.lit(1)).alias("trips_both")))
    mirrored = pairs.select(F.col("other_upc").alias("upc"), F.col("upc").alias("other_upc"), "trips_both")
    best = top_k_per_group(pairs.unionByName(mirrored), ["upc"], [F.col("trips_both").desc(), F.col("other_upc")], k)
    trips = bought.groupBy("upc").agg(F.count(F.lit(1)).alias("trips"))
    return best.join(trips, "upc").select(
        "upc", F.col("rank").cast("int").alias("rank"), "other_upc", "trips_both", (F.col("trips_both") / F.col("trips")).alias("share")
    )


# --------------------------------------------------------------------- jobs


def trip_features(spark: SparkSession, root: str) -> DataFrame:
    """One feature row per trip: items bought, returned and net, variety, commonest fineline; written as a table."""
    return write_table(trip_features_of(load(spark, root, "basket_scans")), "trip_features")


def department_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines and items per trip and department (long form of a trip x department pivot)."""
    return department_lines_of(load(spark, root, "basket_scans"))


def trip_mode_department(spark: SparkSession, root: str) -> DataFrame:
    """Each trip's commonest department, ties to the smallest name."""
    return trip_mode_department_of(load(spark, root, "basket_scans"))


def trip_top_departments(spark: SparkSession, root: str) -> DataFrame:
    """Each trip's five leading departments by lines."""
    return trip_top_departments_of(load(spark, root, "basket_scans"))


def upc_company(spark: SparkSession, root: str) -> DataFrame:
    """Company prefix of each product code and its line count."""
    return upc_company_of(load(spark, root, "basket_scans"))


def weekday_trip_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Labelled trips by weekday and type, normalised both ways."""
    return weekday_trip_crosstab_of(load(spark, root, "basket_scans"))


def trip_type_shares(spark: SparkSession, root: str) -> DataFrame:
    """Share of labelled trips in each trip type."""
    return trip_type_shares_of(load(spark, root, "basket_scans"))


def top_trip_types(spark: SparkSession, root: str) -> DataFrame:
    """Labelled trips of the ten commonest trip types with the class rank."""
    return top_trip_types_of(load(spark, root, "basket_scans"))


def prior_log_loss(spark: SparkSession, root: str) -> DataFrame:
    """Log loss of predicting every labelled trip by the class shares."""
    return prior_log_loss_of(load(spark, root, "basket_scans"))


def fill_constant(spark: SparkSession, root: str) -> DataFrame:
    """Basket lines with missing codes filled by per-column defaults."""
    return fill_constant_of(load(spark, root, "basket_scans"))


def department_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each department name recoded into a coarse group."""
    return department_groups_of(load(spark, root, "basket_scans"))


def weekday_report(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and macro F1 of predicting a trip's type by its weekday's commonest type."""
    return weekday_report_of(load(spark, root, "basket_scans"))


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """The five products most often bought in the same trips as each product."""
    return bought_together_of(load(spark, root, "basket_scans"))


# ---------------------------------------------------------- reference SQL

BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT visit_number, upc FROM basket_scans WHERE upc IS NOT NULL AND scan_count > 0),
t AS (SELECT upc, count(*) AS trips FROM b GROUP BY 1),
p AS (SELECT b.upc, o.upc AS other_upc, count(*) AS trips_both
      FROM b JOIN b AS o ON b.visit_number = o.visit_number AND b.upc <> o.upc GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY upc ORDER BY trips_both DESC, other_upc) AS rank FROM p)
SELECT upc, rank::INTEGER AS rank, other_upc, trips_both, trips_both / trips AS share
FROM r JOIN t USING (upc) WHERE rank <= 5
"""

LABELLED_TRIPS_SQL = """
  SELECT visit_number, max(trip_type) AS trip_type, max(weekday) AS weekday
  FROM basket_scans WHERE trip_type IS NOT NULL GROUP BY visit_number
"""

TRIP_FEATURES_SQL = """
WITH t AS (
  SELECT visit_number, max(trip_type) AS trip_type, max(weekday) AS weekday,
         count(*) AS lines, sum(scan_count) AS net_items,
         sum(CASE WHEN scan_count > 0 THEN scan_count ELSE 0 END) AS bought,
         sum(CASE WHEN scan_count < 0 THEN scan_count ELSE 0 END) AS returned,
         max(CASE WHEN scan_count < 0 THEN 1 ELSE 0 END)::INTEGER AS has_return,
         count(DISTINCT department_description) AS departments,
         count(DISTINCT upc) AS upcs
  FROM basket_scans GROUP BY visit_number),
f AS (
  SELECT visit_number, fineline_number, count(*) AS n FROM basket_scans
  WHERE fineline_number IS NOT NULL GROUP BY 1, 2),
m AS (
  SELECT visit_number, arg_min(fineline_number, (-n, fineline_number)) AS mode_fineline
  FROM f GROUP BY 1)
SELECT t.*, m.mode_fineline FROM t LEFT JOIN m USING (visit_number)
"""

DEPARTMENT_LINES_SQL = """
SELECT visit_number, department_description, count(*) AS lines, sum(scan_count)::BIGINT AS items
FROM basket_scans WHERE department_description IS NOT NULL GROUP BY 1, 2
"""

TRIP_MODE_DEPARTMENT_SQL = """
WITH d AS (
  SELECT visit_number, department_description, count(*) AS n FROM basket_scans
  WHERE department_description IS NOT NULL GROUP BY 1, 2),
m AS (
  SELECT visit_number, arg_min(department_description, (-n, department_description)) AS mode_department,
         max(n) AS mode_lines FROM d GROUP BY 1),
v AS (SELECT DISTINCT visit_number FROM basket_scans)
SELECT v.visit_number, m.mode_department, coalesce(m.mode_lines, 0) AS mode_lines
FROM v LEFT JOIN m USING (visit_number)
"""

TRIP_TOP_DEPARTMENTS_SQL = """
WITH d AS (
  SELECT visit_number, department_description, count(*) AS lines FROM basket_scans
  WHERE department_description IS NOT NULL GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY visit_number ORDER BY lines DESC, department_description) AS rank
  FROM d)
SELECT visit_number, rank::INTEGER AS rank, department_description, lines FROM r WHERE rank <= 5
"""

UPC_COMPANY_SQL = """
SELECT upc,
       CASE WHEN substr(upc, 1, 6) = '000000' THEN substr(upc, length(upc) - 4, 1) ELSE substr(upc, 1, 6) END
         AS company,
       count(*) AS lines
FROM basket_scans WHERE upc IS NOT NULL GROUP BY upc
"""

WEEKDAY_TRIP_CROSSTAB_SQL = f"""
WITH t AS ({LABELLED_TRIPS_SQL}),
c AS (SELECT weekday, trip_type, count(*) AS trips FROM t GROUP BY 1, 2)
SELECT weekday, trip_type, trips,
       trips / sum(trips) OVER (PARTITION BY weekday) AS row_share,
       trips / sum(trips) OVER (PARTITION BY trip_type) AS col_share
FROM c
"""

TRIP_TYPE_SHARES_SQL = f"""
WITH t AS ({LABELLED_TRIPS_SQL}),
c AS (SELECT trip_type, count(*) AS trips FROM t GROUP BY 1)
SELECT trip_type, trips, trips / sum(trips) OVER () AS share FROM c
"""

TOP_TRIP_TYPES_SQL = f"""
WITH t AS ({LABELLED_TRIPS_SQL}),
c AS (SELECT trip_type, count(*) AS n FROM t GROUP BY 1),
r AS (SELECT trip_type, row_number() OVER (ORDER BY n DESC, trip_type) AS class_rank FROM c)
SELECT t.visit_number, t.trip_type, r.class_rank::INTEGER AS class_rank
FROM t JOIN r USING (trip_type) WHERE r.class_rank <= 10
"""

PRIOR_LOG_LOSS_SQL = f"""
WITH t AS ({LABELLED_TRIPS_SQL}),
c AS (SELECT trip_type, count(*) AS n FROM t GROUP BY 1),
q AS (SELECT n, least(greatest(n / sum(n) OVER (), 1e-15), 1 - 1e-15) AS q FROM c)
SELECT sum(n) AS trips, count(*) AS classes,
       sum(n * -ln(q / (SELECT sum(q) FROM q))) / sum(n) AS log_loss
FROM q
"""

FILL_CONSTANT_SQL = """
SELECT trip_type, visit_number, weekday, coalesce(upc, 'unknown') AS upc, scan_count,
       coalesce(department_description, 'UNKNOWN') AS department_description,
       coalesce(fineline_number, -1) AS fineline_number
FROM basket_scans
"""

DEPARTMENT_GROUPS_SQL = """
SELECT DISTINCT department_description,
  CASE WHEN department_description LIKE '%PHARMACY%' THEN 'health'
       WHEN department_description LIKE '%WEAR%' OR department_description LIKE '%APPAREL%' THEN 'apparel'
       WHEN regexp_matches(department_description, 'FOOD|GROCERY|PRODUCE|DAIRY|MEAT|BAKERY|DELI') THEN 'food'
       ELSE 'other' END AS "group"
FROM basket_scans WHERE department_description IS NOT NULL
"""

WEEKDAY_REPORT_SQL = f"""
WITH t AS ({LABELLED_TRIPS_SQL}),
d AS (SELECT weekday, trip_type, count(*) AS n FROM t GROUP BY 1, 2),
p AS (SELECT weekday, arg_min(trip_type, (-n, trip_type)) AS predicted FROM d GROUP BY 1),
s AS (SELECT t.trip_type, p.predicted FROM t JOIN p USING (weekday)),
classes AS (SELECT trip_type AS cls FROM s UNION SELECT predicted FROM s),
f AS (
  SELECT cls,
         (SELECT count(*) FROM s WHERE trip_type = cls AND predicted = cls) AS tp,
         (SELECT count(*) FROM s WHERE trip_type = cls) AS a,
         (SELECT count(*) FROM s WHERE predicted = cls) AS b
  FROM classes)
SELECT (SELECT count(*) FROM s) AS trips,
       (SELECT avg(CASE WHEN trip_type = predicted THEN 1.0 ELSE 0.0 END) FROM s) AS accuracy,
       avg(CASE WHEN a + b > 0 THEN 2.0 * tp / (a + b) ELSE 0.0 END) AS macro_f1
FROM f
"""
