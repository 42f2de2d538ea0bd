"""The stored feature table follows deliveries and equals a full rebuild."""

import os

from compare import spark_rows
from pyspark.sql import functions as F

from pitwall.plans.feature_store import FeatureStore, refresh_feature_table
from pitwall.plans.features import build_feature_table
from pitwall.session import local_path, new_work_path
from pitwall.sources.tables import read_table


def test_refreshed_table_equals_a_rebuild(spark, odd_dir):
    assert spark_rows(refresh_feature_table(spark, odd_dir)) == spark_rows(build_feature_table(spark, odd_dir))


def test_a_late_correction_reaches_what_depends_on_it_and_no_stored_season_before_it(spark, small_dir):
    laps, snapshots, weather, calendar, tracks, teams = (read_table(spark, small_dir, name) for name in (
        "lap_records", "standings_snapshots", "weather_samples", "event_calendar", "track_types", "team_map"))
    store = FeatureStore(spark, new_work_path(spark, "features"), tracks, teams)
    store.merge(laps, snapshots, weather, calendar)
    first = spark_rows(store.features())

    # A made-up correction: the slowest driver of a 2024 qualifying session turns out fastest.
    lap = laps.where("season = 2024 and session_type = 'Q' and lap_time_ms is not null").orderBy(
        F.desc("lap_time_ms"), "series_id", "event_name", "driver", "lap_number").limit(1)
    late = (lap.withColumn("lap_time_ms", F.lit(60000).cast("long"))
            .withColumn("ingested_at", F.lit("2030-01-01 00:00:00").cast("timestamp"))).checkpoint()

    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(local_path(store.table.path)) for f in names if "/rows/" in d}

    before = files()
    store.merge(late, snapshots.limit(0), weather, calendar)
    new = files() - before
    assert before <= files() and new and all("Year=2024" in f or "Year=2025" in f for f in new if f.endswith(".parquet"))
    merged = spark_rows(store.features())
    assert merged != first

    whole = FeatureStore(spark, new_work_path(spark, "features"), tracks, teams)
    whole.merge(laps.unionByName(late), snapshots, weather, calendar)
    assert merged == spark_rows(whole.features())
    store.merge(late, snapshots.limit(0), weather, calendar)
    assert merged == spark_rows(store.features())
