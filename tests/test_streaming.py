"""Streaming jobs end equal to their batch counterparts, whatever the delivery order, and a
restart on the same checkpoint changes nothing."""

from pyspark.sql import functions as F

from compare import spark_rows
from pitwall.plans.features import gap_to_leader, session_ranks
from pitwall.plans.ingest import lap_table
from pitwall.plans.standings import constructor_standings_frame, driver_standings_frame
from pitwall.session import new_work_path
from pitwall.sources.standings import quarantine_snapshots
from pitwall.sources.tables import read_table
from pitwall.streaming.laps import LiveLaps, run_lap_stream
from pitwall.streaming.standings import LiveStandings, run_standings_stream


def write_in_pieces(spark, df, time_col, pieces):
    """Write ``df`` as ``pieces`` files by ``time_col``, oldest first; returns the folder."""
    folder = new_work_path(spark, "feed")
    ordered = df.withColumn("_t", F.unix_micros(time_col))
    cuts = ordered.approxQuantile("_t", [i / pieces for i in range(1, pieces)], 0.0)
    edges = [None] + cuts + [None]
    for lo, hi in zip(edges, edges[1:]):
        part = ordered
        if lo is not None:
            part = part.filter(F.col("_t") > lo)
        if hi is not None:
            part = part.filter(F.col("_t") <= hi)
        part.drop("_t").coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_lap_stream_with_late_rows_equals_batch_and_restart_is_a_no_op(spark, small_dir):
    records = read_table(spark, small_dir, "lap_records")
    feed = write_in_pieces(spark, records, "ingested_at", 4)
    live = LiveLaps(spark, new_work_path(spark, "live"), read_table(spark, small_dir, "event_calendar"),
                    read_table(spark, small_dir, "weather_samples"), ranks=True)
    checkpoint = f"{live.root}/_checkpoint"
    run_lap_stream(spark, feed, live, checkpoint, max_files_per_trigger=1)
    first = spark_rows(live.laps())
    assert first == spark_rows(lap_table(spark, small_dir))
    assert spark_rows(live.session_ranks()) == spark_rows(
        session_ranks(spark, small_dir).join(gap_to_leader(spark, small_dir),
                                             ["series_id", "Year", "EventName", "SessionType", "Driver"]))
    run_lap_stream(spark, feed, live, checkpoint, max_files_per_trigger=1)
    assert spark_rows(live.laps()) == first


def test_standings_stream_equals_batch(spark, small_dir):
    snaps = read_table(spark, small_dir, "standings_snapshots")
    feed = write_in_pieces(spark, snaps, "fetched_at", 3)
    live = LiveStandings(spark, new_work_path(spark, "live_standings"))
    run_standings_stream(spark, feed, live, f"{live.root}/_checkpoint", max_files_per_trigger=1)
    drivers = driver_standings_frame(snaps).select(F.lit("driver").alias("kind"), "series_id", "season", "round_after",
                                                   F.col("Driver").alias("code"), "position", "points", "wins")
    teams = constructor_standings_frame(snaps).select(F.lit("constructor").alias("kind"), "series_id", "season",
                                                      "round_after", F.col("TeamName").alias("code"), "position",
                                                      "points", "wins")
    assert spark_rows(live.standings()) == spark_rows(drivers.unionByName(teams))
    assert spark_rows(live.rejected()) == spark_rows(quarantine_snapshots(snaps))
