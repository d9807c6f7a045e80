"""Family visit schedule: preference penalties, daily occupancy and its cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.sources import load

DAYS = 100
MIN_OCCUPANCY, MAX_OCCUPANCY = 125, 300
INVALID_PENALTY = 100_000_000

# Preference penalty by the rank of the assigned day among a family's choices
# (10 = not a choice): a fixed amount plus an amount per family member.
PENALTY_BY_RANK = [
    (0, 0),
    (50, 0),
    (50, 9),
    (100, 9),
    (200, 9),
    (200, 18),
    (300, 18),
    (300, 36),
    (400, 36),
    (500, 235),
    (500, 434),
]


def _ranked(families: DataFrame) -> DataFrame:
    choices = F.array(*[F.col(f"choice_{i}") for i in range(10)])
    pos = F.array_position(choices, F.col("assigned_day"))
    rank = F.when(pos > 0, pos - 1).otherwise(10).cast("int")
    fixed = F.array(*[F.lit(a) for a, _ in PENALTY_BY_RANK])
    per_person = F.array(*[F.lit(b) for _, b in PENALTY_BY_RANK])
    penalty = F.get(fixed, rank) + F.get(per_person, rank) * F.col("n_people")
    return families.select(
        "family_id", "assigned_day", "n_people", rank.alias("rank"), penalty.cast("long").alias("penalty")
    )


def assignment_cost_of(families: DataFrame) -> DataFrame:
    return _ranked(families).select("family_id", "rank", "penalty")


def _term(people: Column, nxt: Column) -> Column:
    n = people.cast("double")
    return F.greatest(
        F.lit(0.0),
        (n - F.lit(float(MIN_OCCUPANCY))) / F.lit(400.0) * F.pow(n, F.lit(0.5) + F.abs(n - nxt) / F.lit(50.0)),
    )


def _calendar(per_day: DataFrame) -> DataFrame:
    """Per-day rows (day, ...) onto the 100-day calendar, keeping days outside it.

    ``people`` is 0 on calendar days nobody is assigned to and null outside
    the calendar, where no accounting term applies.
    """
    days = per_day.sparkSession.range(1, DAYS + 1).select(
        F.col("id").cast("int").alias("day"), F.lit(True).alias("in_calendar")
    )
    joined = days.join(per_day, "day", "full")
    in_cal = F.coalesce(F.col("in_calendar"), F.lit(False))
    people = F.when(in_cal, F.coalesce(F.col("people"), F.lit(0)))
    rest = [c for c in joined.columns if c not in ("in_calendar", "people")]
    filled = joined.select(*rest, people.alias("people"), in_cal.alias("on_calendar"))
    # the calendar has a fixed 100 days and the rest are distinct assigned
    # days, so this ordered pass is bounded
    nxt = F.coalesce(F.lead("people").over(Window.partitionBy("on_calendar").orderBy("day")), F.col("people"))
    return filled.select(
        "*",
        F.col("people").between(MIN_OCCUPANCY, MAX_OCCUPANCY).alias("within"),
        _term(F.col("people"), nxt).alias("term"),
    )


def occupancy_cost_of(families: DataFrame) -> DataFrame:
    people = families.groupBy(F.col("assigned_day").alias("day")).agg(F.sum("n_people").cast("long").alias("people"))
    return _calendar(people).filter("on_calendar").select("day", F.col("people").cast("long"), "within", "term")


def schedule_cost_of(families: DataFrame) -> DataFrame:
    # One scan: penalties and people are summed per assigned day (map-side
    # partial aggregation, at most one row per distinct day), and the per-day
    # rows meet the calendar on the day key, so no global rows are paired.
    per_day = _ranked(families).groupBy(F.col("assigned_day").alias("day")).agg(
        F.sum("penalty").alias("penalty"), F.sum("n_people").cast("long").alias("people")
    )
    summed = _calendar(per_day).agg(
        F.coalesce(F.sum("penalty"), F.lit(0)).cast("long").alias("preference_cost"),
        F.sum("term").alias("accounting_cost"),
        F.min(F.col("within").cast("int")).cast("boolean").alias("valid"),
    )
    total = F.col("preference_cost") + F.col("accounting_cost") + F.when(F.col("valid"), 0).otherwise(INVALID_PENALTY)
    return summed.select("preference_cost", "accounting_cost", "valid", total.cast("double").alias("total"))


def assignment_cost(spark: SparkSession, root: str) -> DataFrame:
    """Rank of each family's assigned day among its choices and the penalty."""
    return assignment_cost_of(load(spark, root, "family_choices"))


def occupancy_cost(spark: SparkSession, root: str) -> DataFrame:
    """People per day, whether within the limits, and the day's accounting term."""
    return occupancy_cost_of(load(spark, root, "family_choices"))


def schedule_cost(spark: SparkSession, root: str) -> DataFrame:
    """Preference cost, accounting cost and validity of the proposed schedule."""
    return schedule_cost_of(load(spark, root, "family_choices"))


ASSIGNMENT_COST_SQL = """
WITH r AS (
  SELECT family_id, n_people,
    coalesce(list_position([choice_0, choice_1, choice_2, choice_3, choice_4, choice_5, choice_6, choice_7,
                            choice_8, choice_9], assigned_day) - 1, 10) AS rank
  FROM family_choices)
SELECT family_id, rank::INTEGER AS rank,
  (CASE rank WHEN 0 THEN 0 WHEN 1 THEN 50 WHEN 2 THEN 50 + 9 * n_people WHEN 3 THEN 100 + 9 * n_people
             WHEN 4 THEN 200 + 9 * n_people WHEN 5 THEN 200 + 18 * n_people WHEN 6 THEN 300 + 18 * n_people
             WHEN 7 THEN 300 + 36 * n_people WHEN 8 THEN 400 + 36 * n_people WHEN 9 THEN 500 + 235 * n_people
             ELSE 500 + 434 * n_people END)::BIGINT AS penalty
FROM r
"""

OCCUPANCY_COST_SQL = """
WITH d AS (SELECT range::INTEGER AS day FROM range(1, 101)),
p AS (SELECT assigned_day AS day, sum(n_people) AS people FROM family_choices GROUP BY 1),
n AS (SELECT d.day, coalesce(p.people, 0)::BIGINT AS people FROM d LEFT JOIN p USING (day)),
x AS (SELECT day, people, coalesce(lead(people) OVER (ORDER BY day), people) AS nxt FROM n)
SELECT day, people, people BETWEEN 125 AND 300 AS within,
  greatest(0.0, (people - 125.0) / 400.0 * pow(people::DOUBLE, 0.5 + abs(people - nxt) / 50.0)) AS term
FROM x
"""

SCHEDULE_COST_SQL = f"""
WITH a AS ({ASSIGNMENT_COST_SQL}), o AS ({OCCUPANCY_COST_SQL})
SELECT (SELECT sum(penalty) FROM a)::BIGINT AS preference_cost, (SELECT sum(term) FROM o) AS accounting_cost,
       (SELECT bool_and(within) FROM o) AS valid,
       (SELECT sum(penalty) FROM a) + (SELECT sum(term) FROM o)
         + CASE WHEN (SELECT bool_and(within) FROM o) THEN 0 ELSE 100000000 END AS total
"""
