"""Structured Streaming jobs: per-session game summaries and per store-and-day
booking totals, both upserted into keyed snapshot tables.

Each job reads its table as a file stream with a declared schema, so new files
dropped into the source folder are picked up by the next trigger. Progress
(source offsets, de-duplication state, batch commits) lives in the checkpoint
folder; restarting the same job on the same checkpoint resumes exactly where
the last committed batch ended.

Late rows: neither job drops rows by event time. Session summaries are
min/max/count merges, so a row arriving long after its session ended still
lands in the right row. The cost is that the de-duplication state for game
events keeps every (session, event_count) key seen; on a cluster run it with
the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``), which keeps that state on
executor disks and checkpoints it incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.plans.assessments import correct_flag, is_attempt
from cairn.plans.restaurants import lead_time_totals_of
from cairn.session import output_path
from cairn.sources import stream, table_path
from cairn.sources.tables import SCHEMAS
from cairn.streaming.upsert import SnapshotTable, merge_sums

SESSION_KEY = ["game_session"]
SESSION_SCHEMA = T.StructType(
    [
        T.StructField("game_session", T.StringType()),
        T.StructField("installation_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("first_ts", T.TimestampType()),
        T.StructField("last_ts", T.TimestampType()),
        T.StructField("events", T.LongType()),
        T.StructField("attempts", T.LongType()),
        T.StructField("correct", T.LongType()),
    ]
)
BOOKING_KEY = ["air_store_id", "visit_date"]
BOOKING_SCHEMA = T.StructType(
    [
        T.StructField("air_store_id", T.StringType()),
        T.StructField("visit_date", T.DateType()),
        T.StructField("reserve_visitors", T.LongType()),
        T.StructField("reserve_lead_days", T.LongType()),
        T.StructField("bookings", T.LongType()),
    ]
)


def session_table(path: str) -> SnapshotTable:
    merge = merge_sums(
        SESSION_KEY,
        sums=["events", "attempts", "correct"],
        mins=["first_ts"],
        maxes=["last_ts"],
        firsts=["installation_id", "title", "type"],
    )
    return SnapshotTable(path, SESSION_KEY, SESSION_SCHEMA, merge)


def booking_table(path: str) -> SnapshotTable:
    merge = merge_sums(BOOKING_KEY, sums=["reserve_visitors", "reserve_lead_days", "bookings"])
    return SnapshotTable(path, BOOKING_KEY, BOOKING_SCHEMA, merge)


def session_rows(events: DataFrame) -> DataFrame:
    """Per-session partial summary of already de-duplicated events."""
    attempt = is_attempt(F.col("title"), F.col("type"), F.col("event_code"))
    correct = attempt & F.coalesce(correct_flag(F.col("event_data")), F.lit(False))
    return events.groupBy("game_session").agg(
        F.min("installation_id").alias("installation_id"),
        F.min("title").alias("title"),
        F.min("type").alias("type"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        F.sum(attempt.cast("long")).alias("attempts"),
        F.sum(correct.cast("long")).alias("correct"),
    )


def run_stream(query_stream: DataFrame, sink, checkpoint: str, once: bool, interval: str):
    writer = query_stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    return writer.start()


def start_session_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    once: bool = True,
    max_files: int | None = None,
    interval: str = "1 minute",
):
    """Start the session summary stream; returns the running query.

    Repeats are dropped with streaming de-duplication on (game_session,
    event_count), whose state is checkpointed, so a copy arriving in a later
    batch or after a restart is recognised. Each batch's rows are summarised
    per session and merged into the snapshot table.
    """
    events = stream(spark, source, SCHEMAS["game_events"], max_files).dropDuplicates(["game_session", "event_count"])
    sessions = session_table(table)
    return run_stream(events, lambda df, bid: sessions.upsert(session_rows(df), bid), checkpoint, once, interval)


def start_booking_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    once: bool = True,
    max_files: int | None = None,
    interval: str = "1 minute",
):
    """Start the booking totals stream; returns the running query.

    Every booking row counts (bookings have no copy rule), so the batch is
    aggregated per store and UTC visit day and added to the stored totals.
    """
    bookings = stream(spark, source, SCHEMAS["reservations"], max_files)
    totals = booking_table(table)
    return run_stream(bookings, lambda df, bid: totals.upsert(lead_time_totals_of(df), bid), checkpoint, once, interval)


def session_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the session stream over the game events until caught up; return the table."""
    out = output_path(spark, "session_stream", root, "run")
    start_session_stream(spark, table_path(root, "game_events"), f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return session_table(f"{out}/table").read(spark)


def booking_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Run the booking stream over the reservations until caught up; return the totals."""
    out = output_path(spark, "booking_stream_upsert", root, "run")
    start_booking_stream(spark, table_path(root, "reservations"), f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return booking_table(f"{out}/table").read(spark)


SESSION_STREAM_SQL = """
WITH e AS (SELECT DISTINCT ON (game_session, event_count) * FROM game_events),
a AS (
  SELECT *, type = 'Assessment'
         AND CASE WHEN title = 'Rope Measurer (Assessment)' THEN event_code = 4110 ELSE event_code = 4100 END AS att
  FROM e
)
SELECT game_session, min(installation_id) AS installation_id, min(title) AS title, min(type) AS type,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts, count(*) AS events,
       sum(CASE WHEN att THEN 1 ELSE 0 END)::BIGINT AS attempts,
       sum(CASE WHEN att AND json_extract(event_data, '$.correct')::VARCHAR = 'true' THEN 1 ELSE 0 END)::BIGINT AS correct
FROM a GROUP BY game_session
"""

BOOKING_STREAM_UPSERT_SQL = """
SELECT air_store_id, CAST(visit_datetime AS DATE) AS visit_date,
       sum(reserve_visitors)::BIGINT AS reserve_visitors,
       sum(date_diff('day', CAST(reserve_datetime AS DATE), CAST(visit_datetime AS DATE)))::BIGINT AS reserve_lead_days,
       count(*) AS bookings
FROM reservations GROUP BY 1, 2
"""
