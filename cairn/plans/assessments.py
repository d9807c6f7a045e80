"""Learning-game event log: sessions, attempts, per-player history features.

The raw log is large and one installation may hold a big share of it, so the
jobs follow one pattern:

* Exact repeats are removed with one shuffle by ``game_session``; the session
  aggregate then reuses that distribution (a session is one sitting, so it is
  a bounded unit).
* Everything per player is computed on the session table, never on raw
  events, with the skew-safe running totals of ``operators.windows``: a hot
  installation's history is split across range chunks instead of one task.
* Distinct-count history ("how many titles had the player seen before") is a
  running sum of first occurrences: each (player, value) pair is attributed
  to the session that introduced it with a partially aggregated ``min``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.operators.stats import collect_bounded, exact_percentiles, pairwise_correlations, quadratic_kappa
from cairn.operators.windows import row_positions, running_totals
from cairn.session import materialize, write_table
from cairn.sources import load

# The one assessment whose attempts are logged under code 4110; all others use 4100.
ROPE_MEASURER = "Rope Measurer (Assessment)"
SESSION_TYPES = [("Clip", "prior_clips"), ("Activity", "prior_activities"), ("Game", "prior_games"), ("Assessment", "prior_assessments")]

HISTORY_FEATURES = [
    "prior_sessions",
    "prior_clips",
    "prior_activities",
    "prior_games",
    "prior_assessments",
    "prior_events",
    "acc_correct",
    "acc_incorrect",
    "acc_accuracy",
    "acc_accuracy_group",
    "duration_mean",
    "duration_std",
]

SESSION_ORDER = ["first_ts", "game_session"]

# ------------------------------------------------------------ column helpers


def is_attempt(title: Column, kind: Column, code: Column) -> Column:
    return (kind == "Assessment") & F.when(title == ROPE_MEASURER, code == 4110).otherwise(code == 4100)


def correct_flag(event_data: Column) -> Column:
    """The payload's top-level boolean ``correct`` field; null if absent or not boolean."""
    return F.from_json(event_data, "correct BOOLEAN").getField("correct")


def accuracy_group(accuracy: Column) -> Column:
    return (
        F.when(accuracy == 0, 0).when(accuracy == 1, 3).when(accuracy == 0.5, 2).otherwise(1).cast("int")
    )


def whole_seconds(start: Column, end: Column) -> Column:
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000)).cast("long")


# ----------------------------------------------------------------- operators


def unique_events(events: DataFrame) -> DataFrame:
    """Drop exact repeats; rows equal in (game_session, event_count) are copies."""
    return events.dropDuplicates(["game_session", "event_count"])


def session_summary(events: DataFrame, with_codes: bool = False) -> DataFrame:
    """One row per session: kind, times, event and attempt counts, accuracy."""
    # the payload is read before copies are removed, so its text never crosses the shuffle
    attempted = is_attempt(F.col("title"), F.col("type"), F.col("event_code"))
    flagged = events.withColumn("__flag", F.when(attempted, correct_flag(F.col("event_data")))).drop("event_data")
    ev = unique_events(flagged)
    attempt, flag = attempted, F.col("__flag")
    aggs = [
        F.max("title").alias("title"),
        F.max("type").alias("type"),
        F.max("world").alias("world"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        F.sum(attempt.cast("long")).alias("attempts"),
        F.sum(F.when(flag, 1).otherwise(0)).cast("long").alias("correct"),
        F.sum(F.when(~flag, 1).otherwise(0)).cast("long").alias("incorrect"),
    ]
    if with_codes:
        aggs.append(F.collect_set("event_code").alias("codes"))
    sessions = ev.groupBy("installation_id", "game_session").agg(*aggs)
    return with_accuracy(sessions)


def with_accuracy(sessions: DataFrame) -> DataFrame:
    """Add the share of correct attempts, 0 without any, and its group."""
    graded = F.col("correct") + F.col("incorrect")
    return sessions.withColumn(
        "accuracy", F.when(graded > 0, F.col("correct") / graded).otherwise(F.lit(0.0))
    ).withColumn("accuracy_group", accuracy_group(F.col("accuracy")))


def attempt_flags_of(events: DataFrame) -> DataFrame:
    attempts = events.filter(is_attempt(F.col("title"), F.col("type"), F.col("event_code"))).select(
        "game_session", "event_count", "installation_id", "event_code", correct_flag(F.col("event_data")).alias("correct")
    )
    return unique_events(attempts)


def session_outcomes_of(events: DataFrame) -> DataFrame:
    s = session_summary(events)
    return s.filter((F.col("type") == "Assessment") & (F.col("attempts") > 0)).select(
        "installation_id",
        "game_session",
        "title",
        F.col("correct").alias("num_correct"),
        F.col("incorrect").alias("num_incorrect"),
        "accuracy",
        "accuracy_group",
    )


def _first_occurrences(sessions: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Per session: how many (player, key) values it was the first to show."""
    first = sessions.groupBy("installation_id", *keys).agg(
        F.min(F.struct(*[F.col(c) for c in SESSION_ORDER])).getField("game_session").alias("game_session")
    )
    return first.groupBy("installation_id", "game_session").agg(F.count(F.lit(1)).alias(name))


def history_counts_of(events: DataFrame) -> DataFrame:
    sessions = materialize(session_summary(events, with_codes=True))
    per_code = sessions.select(
        "installation_id", "game_session", "title", "first_ts", F.explode("codes").alias("event_code")
    )
    new_titles = _first_occurrences(sessions, ["title"], "new_titles")
    new_codes = _first_occurrences(per_code, ["event_code"], "new_codes")
    new_pairs = _first_occurrences(per_code, ["title", "event_code"], "new_pairs")
    keys = ["installation_id", "game_session"]
    marked = (
        sessions.select(*keys, "first_ts", "events")
        .join(new_titles, keys, "left")
        .join(new_codes, keys, "left")
        .join(new_pairs, keys, "left")
        .na.fill(0, ["new_titles", "new_codes", "new_pairs"])
    )
    hist = running_totals(
        marked,
        ["installation_id"],
        SESSION_ORDER,
        {
            "prior_events": ("sum", F.col("events")),
            "prior_titles": ("sum", F.col("new_titles")),
            "prior_event_codes": ("sum", F.col("new_codes")),
            "prior_title_event_codes": ("sum", F.col("new_pairs")),
        },
    )
    return hist.select(
        *keys, *[F.col(c).cast("long").alias(c) for c in ["prior_events", "prior_titles", "prior_event_codes", "prior_title_event_codes"]]
    )


def _pop_std(n: Column, s1: Column, s2: Column) -> Column:
    """Population deviation from exact integer sums (no cancellation)."""
    nd, s1d, s2d = (c.cast("decimal(20,0)") for c in (n, s1, s2))
    var = (nd * s2d - s1d * s1d).cast("double") / (n.cast("double") * n.cast("double"))
    return F.when(n > 0, F.sqrt(F.greatest(var, F.lit(0.0)))).otherwise(F.lit(0.0))


def history_stats_of(events: DataFrame) -> DataFrame:
    sessions = session_summary(events).filter(F.col("type") == "Assessment")
    d = whole_seconds(F.col("first_ts"), F.col("last_ts"))
    hist = running_totals(
        sessions.withColumn("duration", d),
        ["installation_id"],
        SESSION_ORDER,
        {
            "prior_count": ("sum", F.lit(1).cast("long")),
            "s1": ("sum", F.col("duration")),
            "s2": ("sum", F.col("duration") * F.col("duration")),
        },
    )
    n = F.col("prior_count")
    return hist.select(
        "installation_id",
        "game_session",
        n.cast("long").alias("prior_count"),
        F.when(n > 0, F.col("s1") / n).otherwise(F.lit(0.0)).alias("prior_mean"),
        _pop_std(n, F.col("s1"), F.col("s2")).alias("prior_std"),
    )


def history_values() -> dict[str, tuple[str, Column]]:
    """What a player's sessions add up to before an assessment: output name to kind of total and expression."""
    kind = F.col("type")
    in_hist = (kind == "Assessment") & (F.col("events") > 1)
    duration = whole_seconds(F.col("first_ts"), F.col("last_ts"))

    def when_hist(c: Column) -> Column:
        return F.when(in_hist, c)

    return {
        "prior_sessions": ("sum", F.lit(1).cast("long")),
        **{name: ("sum", (kind == k).cast("long")) for k, name in SESSION_TYPES},
        "prior_events": ("sum", F.col("events")),
        "acc_correct": ("sum", when_hist(F.col("correct"))),
        "acc_incorrect": ("sum", when_hist(F.col("incorrect"))),
        "h_n": ("sum", in_hist.cast("long")),
        "h_acc": ("sum", when_hist(F.col("accuracy"))),
        "h_group": ("sum", when_hist(F.col("accuracy_group").cast("long"))),
        "h_d1": ("sum", when_hist(duration)),
        "h_d2": ("sum", when_hist(duration * duration)),
    }


def history_columns() -> list[Column]:
    """The history features from the totals of ``history_values``."""
    hn = F.col("h_n")
    means = {"acc_accuracy": "h_acc", "acc_accuracy_group": "h_group", "duration_mean": "h_d1"}
    return [
        *[F.col(c).cast("long").alias(c) for c in HISTORY_FEATURES[:8]],
        *[F.when(hn > 0, F.col(total) / hn).otherwise(F.lit(0.0)).alias(name) for name, total in means.items()],
        _pop_std(hn, F.col("h_d1"), F.col("h_d2")).alias("duration_std"),
    ]


def assessment_features_of(events: DataFrame) -> DataFrame:
    hist = running_totals(session_summary(events), ["installation_id"], SESSION_ORDER, history_values())
    rows = hist.filter((F.col("type") == "Assessment") & (F.col("events") > 1) & (F.col("attempts") > 0))
    return rows.select(
        "installation_id",
        "game_session",
        F.col("title").alias("session_title"),
        F.col("first_ts").alias("session_start"),
        *history_columns(),
        F.col("accuracy_group").cast("int").alias("accuracy_group"),
    )


def last_outcome_of(events: DataFrame) -> DataFrame:
    assessments = materialize(session_summary(events).filter(F.col("type") == "Assessment"))
    titles = [r[0] for r in collect_bounded(assessments.select("title").distinct().orderBy("title"), 1000, "assessment titles")]
    sessions = assessments.filter(F.col("attempts") > 0)
    latest = F.struct(*[F.col(c) for c in SESSION_ORDER], F.col("accuracy"))
    values = {f"last_{i}": ("max", F.when(F.col("title") == t, latest)) for i, t in enumerate(titles)}
    hist = running_totals(sessions, ["installation_id"], SESSION_ORDER, values)
    per_title = F.array(
        *[
            F.struct(F.lit(t).alias("assess_title"), F.coalesce(F.col(f"last_{i}.accuracy"), F.lit(-1.0)).alias("last_accuracy"))
            for i, t in enumerate(titles)
        ]
    )
    return hist.select("installation_id", "game_session", F.explode(per_title).alias("x")).select(
        "installation_id", "game_session", "x.assess_title", "x.last_accuracy"
    )


def title_event_vocabulary_of(events: DataFrame) -> DataFrame:
    ev = unique_events(events)
    vocab = ev.groupBy("title", "event_code").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("installation_id").alias("installations")
    )
    named = vocab.withColumn("name", F.concat_ws("_", F.col("title"), F.col("event_code").cast("string")))
    # the vocabulary is bounded by titles x event codes, so one ordered pass is cheap
    return named.select(
        "name",
        "title",
        "event_code",
        (F.row_number().over(Window.orderBy("name")) - 1).cast("int").alias("code"),
        "events",
        "installations",
    )


def recommend_unplayed_of(events: DataFrame, k: int = 8) -> DataFrame:
    played = events.select("installation_id", "title").distinct()
    popularity = played.groupBy("title").agg(F.count(F.lit(1)).alias("installs"))
    ranked = row_positions(popularity, [], [F.col("installs").desc(), F.col("title")], "place").select("title", "place")
    # Who has played n titles finds k others among the k + n most popular.
    per_player = played.groupBy("installation_id").agg(F.count(F.lit(1)).alias("n"))
    places = per_player.select("installation_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") + k - 1)).alias("place"))
    open_titles = places.join(ranked, "place").join(played, ["installation_id", "title"], "left_anti")
    best = Window.partitionBy("installation_id").orderBy("place")
    picks = open_titles.withColumn("rank", F.row_number().over(best).cast("int"))
    return picks.filter(F.col("rank") <= k).select("installation_id", "rank", "title")


def quantile_classes_of(features: DataFrame) -> DataFrame:
    shares = collect_bounded(features.groupBy("accuracy_group").count(), 100, "accuracy groups")
    total = sum(r["count"] for r in shares)
    cum = [sum(r["count"] for r in shares if r["accuracy_group"] <= g) / total for g in range(3)]
    b0, b1, b2 = exact_percentiles(features, "acc_accuracy_group", cum)
    score = F.col("acc_accuracy_group")
    cls = F.when(score <= b0, 0).when(score <= b1, 1).when(score <= b2, 2).otherwise(3).cast("int")
    return features.select("installation_id", "game_session", score.alias("score"), cls.alias("class"))


def grade_kappa_of(features: DataFrame) -> DataFrame:
    prev = running_totals(
        features,
        ["installation_id"],
        ["session_start", "game_session"],
        {"prev": ("max", F.struct("session_start", "game_session", "accuracy_group"))},
    )
    scored = prev.filter(F.col("prev").isNotNull())
    return scored.agg(*quadratic_kappa(F.col("accuracy_group"), F.col("prev.accuracy_group")))


def correlated_features_of(features: DataFrame, threshold: float = 0.995) -> DataFrame:
    corr = pairwise_correlations(features, HISTORY_FEATURES)
    kept: list[str] = []
    rows = []
    for name in HISTORY_FEATURES:
        rs = [corr[(name, k)] for k in kept if corr[(name, k)] is not None]
        r_max = max(rs) if rs else None
        dropped = r_max is not None and r_max > threshold
        if not dropped:
            kept.append(name)
        rows.append((name, r_max, dropped))
    return features.sparkSession.createDataFrame(rows, "feature string, r_max double, dropped boolean")


def _is_early(cutoff: str) -> Column:
    """Sessions starting before the cutoff; the late period is all the rest."""
    start = F.to_timestamp(F.lit(f"{cutoff} 00:00:00+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
    return F.coalesce(F.col("session_start") < start, F.lit(False))


def period_drift_of(features: DataFrame, cutoff: str = "2025-04-01", feature: str = "prior_events") -> DataFrame:
    # late is everything not early, unknown starts included; a null value has
    # no bin and is left out of both periods' shares
    early_flag = _is_early(cutoff)
    # the feature plan is long; the two columns needed are written once and
    # both passes (the early p95, then the histogram) read them back
    tagged = materialize(
        features.select(early_flag.alias("early"), F.col(feature).cast("double").alias("x")).filter(
            F.col("x").isNotNull()
        )
    )
    (p95,) = exact_percentiles(tagged.filter("early"), "x", [0.95])
    p95 = float(p95 or 0.0)
    clipped = F.least(F.greatest(F.col("x"), F.lit(0.0)), F.lit(p95))
    width = p95 / 10.0
    bin_ = F.lit(0) if width == 0 else F.least(F.floor(clipped / F.lit(width)), F.lit(9)).cast("int")
    counts = tagged.groupBy(bin_.alias("bin")).agg(
        F.count(F.when(F.col("early"), 1)).alias("n_early"), F.count(F.when(~F.col("early"), 1)).alias("n_late")
    )
    # at most ten bins, so the whole-frame totals are bounded
    everything = Window.partitionBy()
    share_early = F.coalesce(F.try_divide(F.col("n_early"), F.sum("n_early").over(everything)), F.lit(0.0))
    share_late = F.coalesce(F.try_divide(F.col("n_late"), F.sum("n_late").over(everything)), F.lit(0.0))
    diff = counts.select("bin", (share_early - share_late).alias("d"))
    # bins with no rows in either period add zero to the mean over all ten
    return diff.agg(F.lit(p95).alias("p95"), (F.coalesce(F.sum(F.col("d") * F.col("d")), F.lit(0.0)) / 10.0).alias("mse"))


def mean_shift_adjust_of(features: DataFrame, cutoff: str = "2025-04-01") -> DataFrame:
    early = _is_early(cutoff)
    # one pass: each feature's early and late means as conditional averages
    means = features.agg(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.avg(F.when(early, F.col(c).cast("double"))).alias("e"),
                F.avg(F.when(~early, F.col(c).cast("double"))).alias("l"),
            ).alias(c)
            for c in HISTORY_FEATURES
        ]
    )
    long = means.select(F.explode(F.array(*[F.col(c) for c in HISTORY_FEATURES])).alias("m")).select("m.*")
    ratio = F.when(F.col("l") != 0, F.col("e") / F.col("l"))
    return long.select(
        "feature",
        ratio.alias("ratio"),
        F.coalesce((ratio >= 0.1) & (ratio <= 10.0), F.lit(False)).alias("adjusted"),
    )


def group_variance_screen_of(features: DataFrame, threshold: float = 1.5) -> DataFrame:
    long = features.select(
        "session_title",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in HISTORY_FEATURES])
        ).alias("v"),
    ).select("session_title", "v.feature", "v.x")
    std = long.groupBy("session_title", "feature").agg(F.stddev_pop("x").alias("std"))
    return std.select("session_title", "feature", "std", (F.col("std") > threshold).alias("useful"))


# ---------------------------------------------------------------------- jobs


def _events(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "game_events")


def assessment_features(spark: SparkSession, root: str) -> DataFrame:
    """Raw events to one history-feature row per graded assessment; written as a table."""
    return write_table(assessment_features_of(_events(spark, root)), "assessment_features")


def session_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Correct and incorrect attempts, accuracy and accuracy group per assessment session."""
    return session_outcomes_of(_events(spark, root))


def attempt_flags(spark: SparkSession, root: str) -> DataFrame:
    """Success flag of every attempt event, read from its JSON payload."""
    return attempt_flags_of(_events(spark, root))


def history_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events and variety of each player's earlier sessions, per session."""
    return history_counts_of(_events(spark, root))


def history_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean and deviation of durations of earlier assessment sessions."""
    return history_stats_of(_events(spark, root))


def last_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the latest earlier session of every assessment title, -1 if none."""
    return last_outcome_of(_events(spark, root))


def title_event_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Title and event-code vocabulary with dense codes and counts."""
    return title_event_vocabulary_of(_events(spark, root))


def recommend_unplayed(spark: SparkSession, root: str) -> DataFrame:
    """Eight most popular titles each installation has not played."""
    return recommend_unplayed_of(_events(spark, root))


def quantile_classes(spark: SparkSession, root: str) -> DataFrame:
    """Cut the history accuracy-group score into classes matching label shares."""
    return quantile_classes_of(assessment_features_of(_events(spark, root)))


def grade_kappa(spark: SparkSession, root: str) -> DataFrame:
    """Quadratic weighted kappa of predicting an assessment by the player's previous group."""
    return grade_kappa_of(assessment_features_of(_events(spark, root)))


def correlated_features(spark: SparkSession, root: str) -> DataFrame:
    """Greedy pruning of history features correlated above 0.995."""
    return correlated_features_of(assessment_features_of(_events(spark, root)))


def period_drift(spark: SparkSession, root: str) -> DataFrame:
    """Histogram drift of prior_events between an early and a late period."""
    return period_drift_of(assessment_features_of(_events(spark, root)))


def mean_shift_adjust(spark: SparkSession, root: str) -> DataFrame:
    """Early-over-late mean ratio of each history feature and whether it is applied."""
    return mean_shift_adjust_of(assessment_features_of(_events(spark, root)))


def group_variance_screen(spark: SparkSession, root: str) -> DataFrame:
    """Per assessment title, history features whose population deviation exceeds 1.5."""
    return group_variance_screen_of(assessment_features_of(_events(spark, root)))


# ------------------------------------------------------------ reference SQL

SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT ON (game_session, event_count) * FROM game_events),
a AS (
  SELECT *,
    type = 'Assessment' AND CASE WHEN title = 'Rope Measurer (Assessment)' THEN event_code = 4110
                                 ELSE event_code = 4100 END AS is_attempt,
    CASE json_extract(event_data, '$.correct')::VARCHAR WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS flag
  FROM e),
s AS (
  SELECT installation_id, game_session, max(title) AS title, max(type) AS type,
         min(timestamp) AS first_ts, max(timestamp) AS last_ts, count(*) AS events,
         sum(CASE WHEN is_attempt THEN 1 ELSE 0 END) AS attempts,
         sum(CASE WHEN is_attempt AND flag THEN 1 ELSE 0 END) AS correct,
         sum(CASE WHEN is_attempt AND NOT flag THEN 1 ELSE 0 END) AS incorrect
  FROM a GROUP BY 1, 2),
s2 AS (SELECT *, CASE WHEN correct + incorrect > 0 THEN correct / (correct + incorrect) ELSE 0.0 END AS accuracy FROM s),
sessions AS (
  SELECT *, CASE WHEN accuracy = 0 THEN 0 WHEN accuracy = 1 THEN 3 WHEN accuracy = 0.5 THEN 2 ELSE 1 END
              AS accuracy_group,
         (epoch_us(last_ts) - epoch_us(first_ts)) // 1000000 AS duration,
         row_number() OVER (PARTITION BY installation_id ORDER BY first_ts, game_session) AS pos
  FROM s2)
"""

SESSION_OUTCOMES_SQL = SESSIONS_SQL + """
SELECT installation_id, game_session, title, correct AS num_correct, incorrect AS num_incorrect,
       accuracy, accuracy_group::INTEGER AS accuracy_group
FROM sessions WHERE type = 'Assessment' AND attempts > 0
"""

ATTEMPT_FLAGS_SQL = """
WITH e AS (SELECT DISTINCT ON (game_session, event_count) * FROM game_events)
SELECT game_session, event_count, installation_id, event_code,
       CASE json_extract(event_data, '$.correct')::VARCHAR WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS correct
FROM e
WHERE type = 'Assessment'
  AND CASE WHEN title = 'Rope Measurer (Assessment)' THEN event_code = 4110 ELSE event_code = 4100 END
"""

HISTORY_COUNTS_SQL = SESSIONS_SQL + """,
ev AS (SELECT DISTINCT installation_id, game_session, title, event_code FROM game_events),
ep AS (SELECT ev.*, s.pos FROM ev JOIN sessions s USING (installation_id, game_session)),
ft AS (SELECT installation_id, title, min(pos) AS fp FROM ep GROUP BY 1, 2),
fc AS (SELECT installation_id, event_code, min(pos) AS fp FROM ep GROUP BY 1, 2),
fp AS (SELECT installation_id, title, event_code, min(pos) AS fp FROM ep GROUP BY 1, 2, 3)
SELECT s.installation_id, s.game_session,
  coalesce(sum(events) OVER (PARTITION BY installation_id ORDER BY pos
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS prior_events,
  (SELECT count(*) FROM ft WHERE ft.installation_id = s.installation_id AND ft.fp < s.pos) AS prior_titles,
  (SELECT count(*) FROM fc WHERE fc.installation_id = s.installation_id AND fc.fp < s.pos) AS prior_event_codes,
  (SELECT count(*) FROM fp WHERE fp.installation_id = s.installation_id AND fp.fp < s.pos) AS prior_title_event_codes
FROM sessions s
"""

HISTORY_STATS_SQL = SESSIONS_SQL + """
SELECT installation_id, game_session,
  count(duration) OVER w AS prior_count,
  coalesce(avg(duration) OVER w, 0) AS prior_mean,
  coalesce(stddev_pop(duration) OVER w, 0) AS prior_std
FROM sessions WHERE type = 'Assessment'
WINDOW w AS (PARTITION BY installation_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

ASSESSMENT_FEATURES_SQL = SESSIONS_SQL + """,
h AS (
  SELECT *, type = 'Assessment' AND events > 1 AS in_hist FROM sessions),
f AS (
  SELECT installation_id, game_session, title AS session_title, first_ts AS session_start, in_hist, attempts,
    count(*) OVER w AS prior_sessions,
    coalesce(sum(CASE WHEN type = 'Clip' THEN 1 ELSE 0 END) OVER w, 0) AS prior_clips,
    coalesce(sum(CASE WHEN type = 'Activity' THEN 1 ELSE 0 END) OVER w, 0) AS prior_activities,
    coalesce(sum(CASE WHEN type = 'Game' THEN 1 ELSE 0 END) OVER w, 0) AS prior_games,
    coalesce(sum(CASE WHEN type = 'Assessment' THEN 1 ELSE 0 END) OVER w, 0) AS prior_assessments,
    coalesce(sum(events) OVER w, 0) AS prior_events,
    coalesce(sum(CASE WHEN in_hist THEN correct END) OVER w, 0) AS acc_correct,
    coalesce(sum(CASE WHEN in_hist THEN incorrect END) OVER w, 0) AS acc_incorrect,
    coalesce(avg(CASE WHEN in_hist THEN accuracy END) OVER w, 0) AS acc_accuracy,
    coalesce(avg(CASE WHEN in_hist THEN accuracy_group END) OVER w, 0) AS acc_accuracy_group,
    coalesce(avg(CASE WHEN in_hist THEN duration END) OVER w, 0) AS duration_mean,
    coalesce(stddev_pop(CASE WHEN in_hist THEN duration END) OVER w, 0) AS duration_std,
    accuracy_group::INTEGER AS accuracy_group
  FROM h
  WINDOW w AS (PARTITION BY installation_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT installation_id, game_session, session_title, session_start,
  prior_sessions::BIGINT AS prior_sessions, prior_clips::BIGINT AS prior_clips,
  prior_activities::BIGINT AS prior_activities, prior_games::BIGINT AS prior_games,
  prior_assessments::BIGINT AS prior_assessments, prior_events::BIGINT AS prior_events,
  acc_correct::BIGINT AS acc_correct, acc_incorrect::BIGINT AS acc_incorrect,
  acc_accuracy, acc_accuracy_group, duration_mean, duration_std, accuracy_group
FROM f WHERE in_hist AND attempts > 0
"""

LAST_OUTCOME_SQL = SESSIONS_SQL + """,
att AS (SELECT * FROM sessions WHERE type = 'Assessment' AND attempts > 0),
titles AS (SELECT DISTINCT title AS assess_title FROM sessions WHERE type = 'Assessment')
SELECT a.installation_id, a.game_session, t.assess_title,
  coalesce((SELECT arg_max(b.accuracy, b.pos) FROM att b
            WHERE b.installation_id = a.installation_id AND b.title = t.assess_title AND b.pos < a.pos),
           -1.0) AS last_accuracy
FROM att a CROSS JOIN titles t
"""

TITLE_EVENT_VOCABULARY_SQL = """
WITH e AS (SELECT DISTINCT ON (game_session, event_count) * FROM game_events),
v AS (SELECT title, event_code, count(*) AS events, count(DISTINCT installation_id) AS installations
      FROM e GROUP BY 1, 2)
SELECT title || '_' || event_code::VARCHAR AS name, title, event_code,
       (row_number() OVER (ORDER BY title || '_' || event_code::VARCHAR) - 1)::INTEGER AS code,
       events, installations
FROM v
"""

RECOMMEND_UNPLAYED_SQL = """
WITH p AS (SELECT DISTINCT installation_id, title FROM game_events),
pop AS (SELECT title, count(*) AS n FROM p GROUP BY 1),
i AS (SELECT DISTINCT installation_id FROM game_events),
c AS (SELECT i.installation_id, pop.title, pop.n FROM i CROSS JOIN pop
      WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.installation_id = i.installation_id AND p.title = pop.title)),
r AS (SELECT installation_id, title,
             row_number() OVER (PARTITION BY installation_id ORDER BY n DESC, title) AS rank FROM c)
SELECT installation_id, rank::INTEGER AS rank, title FROM r WHERE rank <= 8
"""

GRADE_KAPPA_SQL = "WITH feats AS (" + ASSESSMENT_FEATURES_SQL.strip() + """),
x AS (SELECT accuracy_group AS a,
             lag(accuracy_group) OVER (PARTITION BY installation_id ORDER BY session_start, game_session) AS p
      FROM feats),
y AS (SELECT * FROM x WHERE p IS NOT NULL),
o AS (SELECT a, p, count(*) AS n FROM y GROUP BY 1, 2),
ra AS (SELECT a AS i, count(*) AS n FROM y GROUP BY 1),
rp AS (SELECT p AS j, count(*) AS n FROM y GROUP BY 1)
SELECT (SELECT count(*) FROM y) AS "rows",
       1 - (SELECT sum((a - p) * (a - p) / 9.0 * n) FROM o)
         / (SELECT sum((i - j) * (i - j) / 9.0 * ra.n * rp.n / (SELECT count(*) FROM y)) FROM ra, rp) AS kappa
"""

GROUP_VARIANCE_SCREEN_SQL = "WITH feats AS (" + ASSESSMENT_FEATURES_SQL.strip() + """),
d AS (SELECT session_title, """ + ", ".join(f"{c}::DOUBLE AS {c}" for c in HISTORY_FEATURES) + """ FROM feats),
u AS (UNPIVOT d ON """ + ", ".join(HISTORY_FEATURES) + """ INTO NAME feature VALUE x)
SELECT session_title, feature, stddev_pop(x) AS std, stddev_pop(x) > 1.5 AS useful FROM u GROUP BY 1, 2
"""
