"""Player histories kept up to date from the event stream.

The stream keeps one row per session in a keyed table, and a player's history
is a grouped total over those rows. Sessions are sums and extremes of their
events, so batches can be cut anywhere and events may arrive in any order. A
player with very many events is combined before the shuffle and never sits in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.plans.assessments import (
    SESSION_ORDER,
    SESSIONS_SQL,
    history_columns,
    history_values,
    session_summary,
    with_accuracy,
)
from cairn.session import output_path
from cairn.sources import stream, table_path
from cairn.sources.tables import SCHEMAS
from cairn.streaming.jobs import run_stream
from cairn.streaming.upsert import SnapshotTable, merge_sums

KEY = ["installation_id", "game_session"]
COUNTS = ["events", "attempts", "correct", "incorrect"]
SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in [*KEY, "title", "type"]]
    + [T.StructField(c, T.TimestampType()) for c in ["first_ts", "last_ts"]]
    + [T.StructField(c, T.LongType()) for c in COUNTS]
)


def player_sessions(path: str) -> SnapshotTable:
    merge = merge_sums(KEY, sums=COUNTS, mins=["first_ts"], maxes=["last_ts", "title", "type"])
    return SnapshotTable(path, KEY, SCHEMA, merge)


def start_player_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    once: bool = True,
    max_files: int | None = None,
    interval: str = "1 minute",
):
    """Start keeping the players' sessions; returns the running query.

    Repeated rows are recognised by session and event number across batches
    and restarts. Rows are never too late.
    """
    events = stream(spark, source, SCHEMAS["game_events"], max_files).dropDuplicates(["game_session", "event_count"])
    sessions = player_sessions(table)
    return run_stream(events, lambda batch, batch_id: sessions.upsert(session_summary(batch), batch_id), checkpoint, once, interval)


def player_profiles(sessions: DataFrame) -> DataFrame:
    """One row per player: the history features of an assessment that starts now, the latest session and
    the accuracy of the latest assessment with an attempt (-1 if there is none)."""
    place = [F.col(c) for c in SESSION_ORDER]
    attempted = (F.col("type") == "Assessment") & (F.col("attempts") > 0)
    totals = with_accuracy(sessions).groupBy("installation_id").agg(
        *[F.coalesce(F.sum(value), F.lit(0)).alias(name) for name, (_, value) in history_values().items()],
        F.max(F.struct(*place)).getField("game_session").alias("last_session"),
        F.max(F.when(attempted, F.struct(*place, "accuracy"))).getField("accuracy").alias("last_accuracy"),
    )
    return totals.select(
        "installation_id", *history_columns(), "last_session", F.coalesce("last_accuracy", F.lit(-1.0)).alias("last_accuracy")
    )


def player_profile_stream(spark: SparkSession, root: str) -> DataFrame:
    """Read the game events as a stream until caught up; return every player's history."""
    out = output_path(spark, "player_profile_stream", root, "run")
    start_player_stream(spark, table_path(root, "game_events"), f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return player_profiles(player_sessions(f"{out}/table").read(spark))


PLAYER_PROFILE_SQL = SESSIONS_SQL + """,
h AS (SELECT *, type = 'Assessment' AND events > 1 AS in_hist FROM sessions)
SELECT installation_id, count(*) AS prior_sessions,
  count(*) FILTER (type = 'Clip') AS prior_clips, count(*) FILTER (type = 'Activity') AS prior_activities,
  count(*) FILTER (type = 'Game') AS prior_games, count(*) FILTER (type = 'Assessment') AS prior_assessments,
  sum(events)::BIGINT AS prior_events,
  coalesce(sum(correct) FILTER (in_hist), 0)::BIGINT AS acc_correct,
  coalesce(sum(incorrect) FILTER (in_hist), 0)::BIGINT AS acc_incorrect,
  coalesce(avg(accuracy) FILTER (in_hist), 0) AS acc_accuracy,
  coalesce(avg(accuracy_group) FILTER (in_hist), 0) AS acc_accuracy_group,
  coalesce(avg(duration) FILTER (in_hist), 0) AS duration_mean,
  coalesce(stddev_pop(duration) FILTER (in_hist), 0) AS duration_std,
  arg_max(game_session, pos) AS last_session,
  coalesce(arg_max(accuracy, pos) FILTER (type = 'Assessment' AND attempts > 0), -1.0) AS last_accuracy
FROM h GROUP BY installation_id
"""
