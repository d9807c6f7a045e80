import os
import shutil

import pyarrow.parquet as pq

from cairn.streaming import jobs, players
from tests.oracle import check_against_sql


def _split(src_file: str, out_dir: str, parts: int) -> list[str]:
    """Write the table as ``parts`` files, rows dealt round-robin so copies land in different files."""
    table = pq.read_table(src_file)
    os.makedirs(out_dir, exist_ok=True)
    paths = []
    for i in range(parts):
        idx = list(range(i, table.num_rows, parts))
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.take(idx), path)
        paths.append(path)
    return paths


def _stream_in_stages(spark, start, table_name, root, scratch, parts=4, first=2):
    staged = _split(os.path.join(root, f"{table_name}.parquet"), os.path.join(scratch, "all"), parts)
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "checkpoint")
    for path in staged[:first]:
        shutil.copy(path, source)
    start(spark, source, table, checkpoint, max_files=1).awaitTermination()
    # restart on the same checkpoint after more files arrive
    for path in staged[first:]:
        shutil.copy(path, source)
    start(spark, source, table, checkpoint, max_files=1).awaitTermination()
    return table, checkpoint


def test_session_stream_matches_sql(spark, odd):
    check_against_sql(jobs.session_stream(spark, odd), odd, jobs.SESSION_STREAM_SQL, ["game_session"])


def test_booking_stream_matches_sql(spark, small):
    check_against_sql(jobs.booking_stream_upsert(spark, small), small, jobs.BOOKING_STREAM_UPSERT_SQL, jobs.BOOKING_KEY)


def test_session_stream_restart_counts_copies_once(spark, odd, scratch_dir):
    table, _ = _stream_in_stages(spark, jobs.start_session_stream, "game_events", odd, scratch_dir)
    check_against_sql(jobs.session_table(table).read(spark), odd, jobs.SESSION_STREAM_SQL, ["game_session"])


def test_booking_stream_replayed_batch_counts_once(spark, odd, scratch_dir):
    table, checkpoint = _stream_in_stages(spark, jobs.start_booking_stream, "reservations", odd, scratch_dir)
    # forget the last commit, as if the driver died after the sink wrote: the batch is replayed
    commits = sorted(os.listdir(os.path.join(checkpoint, "commits")))
    last = [c for c in commits if c.isdigit()][-1]
    os.remove(os.path.join(checkpoint, "commits", last))
    crc = os.path.join(checkpoint, "commits", f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    source = os.path.join(scratch_dir, "source")
    jobs.start_booking_stream(spark, source, table, checkpoint, max_files=1).awaitTermination()
    check_against_sql(jobs.booking_table(table).read(spark), odd, jobs.BOOKING_STREAM_UPSERT_SQL, jobs.BOOKING_KEY)


def test_upsert_inserts_and_updates(spark, scratch_dir):
    totals = jobs.booking_table(os.path.join(scratch_dir, "t"))
    schema = jobs.BOOKING_SCHEMA
    import datetime as dt

    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    totals.upsert(spark.createDataFrame([("a", d1, 2, 1, 1)], schema), 0)
    totals.upsert(spark.createDataFrame([("a", d1, 3, 0, 1), ("b", d2, 1, 5, 1)], schema), 1)
    # replaying batch 1 rebuilds the same snapshot from batch 0
    totals.upsert(spark.createDataFrame([("a", d1, 3, 0, 1), ("b", d2, 1, 5, 1)], schema), 1)
    rows = sorted(tuple(r) for r in totals.read(spark).collect())
    assert rows == [("a", d1, 5, 1, 2), ("b", d2, 1, 5, 1)]


def test_player_profiles_match_sql_in_one_go_and_after_a_restart(spark, odd, scratch_dir):
    check_against_sql(players.player_profile_stream(spark, odd), odd, players.PLAYER_PROFILE_SQL, ["installation_id"])
    table, _ = _stream_in_stages(spark, players.start_player_stream, "game_events", odd, scratch_dir)
    profiles = players.player_profiles(players.player_sessions(table).read(spark))
    check_against_sql(profiles, odd, players.PLAYER_PROFILE_SQL, ["installation_id"])
