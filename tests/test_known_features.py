"""Point-in-time features equal the features over tables cut at each weekend's qualifying."""

import pytest
from compare import spark_rows
from pyspark.sql import functions as F

from pitwall.plans.features import pre_qualifying_frame
from pitwall.plans.ingest import ingest_laps_frame
from pitwall.plans.known_features import known_features_frame
from pitwall.plans.standings import standings_frames
from pitwall.sources.tables import read_table

TABLES = ("lap_records", "weather_samples", "event_calendar", "standings_snapshots", "track_types", "team_map")


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_equals_features_over_tables_cut_at_qualifying(spark, request, folder):
    base = request.getfixturevalue(folder)
    laps, weather, calendar, snapshots, tracks, teams = (read_table(spark, base, name) for name in TABLES)
    found = known_features_frame(laps, weather, calendar, snapshots, tracks, teams).checkpoint()
    assert found.count() > 0
    # The weekends with the most rows delivered late have the most to get wrong.
    late = laps.withColumnsRenamed({"season": "Year", "event_name": "EventName"}).join(
        found.select("series_id", "Year", "EventName", "KnownAt").distinct(), ["series_id", "Year"])
    worst = late.where("ingested_at >= KnownAt and lap_end < KnownAt").groupBy(
        "series_id", "Year", found["EventName"], "KnownAt").count().orderBy(F.desc("count"), "Year").limit(2).collect()
    assert worst
    for weekend in worst:
        at = weekend.KnownAt
        known = ingest_laps_frame(laps.where(F.col("ingested_at") < at), weather.where(F.col("sample_time") < at), calendar)
        cut = pre_qualifying_frame(known, *standings_frames(snapshots.where(F.col("fetched_at") < at)), tracks, teams)
        own = ((F.col("series_id") == weekend.series_id) & (F.col("Year") == weekend.Year)
               & (F.col("EventName") == weekend.EventName))
        expected = cut.where(own).drop("SessionRank_Q")
        assert expected.count() > 0
        assert spark_rows(found.where(own).select(expected.columns)) == spark_rows(expected)
