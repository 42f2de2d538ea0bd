"""Features as they were known when each weekend's qualifying began.

A model that trains on today's tables learns from corrections and standings that no forecast
had at the time. Here each weekend is a view of its own, which sees only what had been
delivered by then. Views are computed side by side by the same steps as the features of
weekends yet to qualify, with the view in place of the series.

Most sessions had received their last row long before a later weekend: they are summed up once
and the sums are handed to the later views. Only the weekend's own sessions, and the few that
were still being corrected, are resolved for a view from the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.config import DEFAULT, DRIVER_SESSION, SESSION, WEEKEND, RacingConfig
from pitwall.operators.session_metrics import session_pivot, team_session_summary, with_session_metrics
from pitwall.plans.features import pre_qualifying_columns, pre_qualifying_frame
from pitwall.plans.ingest import FEATURE_LAP_COLUMNS, RAW_SESSION, ingest_laps_frame
from pitwall.plans.standings import standings_frames
from pitwall.session import materialize_table
from pitwall.sources.tables import read_table

RAW_WEEKEND = ("series_id", "season", "event_name")


def weekend_views(calendar: DataFrame, weather: DataFrame) -> DataFrame:
    """(view, series_id, season, event_name, round_number, known_at) of every race weekend.

    ``known_at`` is when the first weather sample of qualifying was taken, else the start of
    the event's earliest date (UTC).
    """
    started = weather.where("session_type = 'Q'").groupBy(*RAW_WEEKEND).agg(F.min("sample_time").alias("started"))
    events = calendar.where("round_number > 0").groupBy(*RAW_WEEKEND).agg(
        F.min("round_number").alias("round_number"), F.min("event_date").alias("date"))
    midnight = F.timestamp_seconds(F.unix_date("date").cast("long") * 86400)
    views = events.join(started, list(RAW_WEEKEND), "left").select(
        F.monotonically_increasing_id().alias("view"), *RAW_WEEKEND, "round_number",
        F.coalesce("started", midnight).alias("known_at"))
    return materialize_table(views, "weekend-views")


def as_series(rows: DataFrame) -> DataFrame:
    """Rows of views with the view in place of the series."""
    return rows.drop("series_id", "known_at").withColumnRenamed("view", "series_id")


def known_laps(records: DataFrame, weather: DataFrame, views: DataFrame, summary: DataFrame,
               config: RacingConfig = DEFAULT) -> DataFrame:
    """The lap table of each view, with all that its features read.

    ``summary`` is the team-grain summary of the whole lap table. Of earlier weekends a view
    needs the qualifying results, and of its own season also which rounds had laps.
    """
    sessions = records.groupBy(*RAW_SESSION).agg(F.max("ingested_at").alias("last")).join(
        views.drop("view", "known_at"), list(RAW_WEEKEND))
    own = sessions.join(views.select("view", *RAW_WEEKEND, "known_at"), list(RAW_WEEKEND))
    later = views.select("view", "series_id", F.col("season").alias("_season"), F.col("round_number").alias("_round"), "known_at")
    earlier = sessions.join(later, "series_id").where(
        "(season < _season and session_type = 'Q') or (season = _season and round_number < _round)").drop("_season", "_round")
    pairs = materialize_table(
        own.withColumn("settled", F.lit(False)).unionByName(earlier.withColumn("settled", F.col("last") < F.col("known_at"))),
        "view-sessions")

    open_ = pairs.where("not settled")
    raw = as_series(records.join(open_.select("view", *RAW_SESSION, "known_at"), list(RAW_SESSION)).where("ingested_at < known_at"))
    samples = as_series(weather.join(views.select("view", *RAW_WEEKEND, "known_at"), list(RAW_WEEKEND)).where("sample_time < known_at"))
    calendar = as_series(open_.select("view", "series_id", "season", "event_name", "round_number").distinct())
    resolved = ingest_laps_frame(raw, samples, calendar, config, columns=FEATURE_LAP_COLUMNS)

    results = summary.where("SessionType = 'Q'").groupBy(*DRIVER_SESSION, "RoundNumber").agg(F.min("best_lap").alias("LapTime"))
    rounds = summary.where("SessionType <> 'Q'").groupBy(*SESSION, "RoundNumber").agg(F.min("Driver").alias("Driver"))
    settled = pairs.where("settled").select(
        "view", "series_id", F.col("season").alias("Year"), F.col("event_name").alias("EventName"),
        F.col("session_type").alias("SessionType"))
    sums = results.unionByName(rounds, allowMissingColumns=True).join(settled, list(SESSION))
    return resolved.unionByName(as_series(sums), allowMissingColumns=True)


def known_features_frame(records: DataFrame, weather: DataFrame, calendar: DataFrame, snapshots: DataFrame,
                         track_types: DataFrame, team_map: DataFrame, config: RacingConfig = DEFAULT) -> DataFrame:
    """The features of each weekend from what had been delivered when its qualifying began.

    One row per (series, weekend, driver, team name) with a lap known by then, with KnownAt.
    Only the label SessionRank_Q comes from all deliveries; it is null where there is none.
    """
    views = weekend_views(calendar, weather)
    laps = ingest_laps_frame(records, weather, calendar, config, with_weather=False, columns=FEATURE_LAP_COLUMNS)
    summary = materialize_table(team_session_summary(laps), "lap-summary")
    labels = session_pivot(with_session_metrics(summary.where("SessionType = 'Q'")), config).select(
        *WEEKEND, "Driver", "TeamName", "SessionRank_Q")
    fetched = as_series(snapshots.join(views.select("view", "series_id", "season", "known_at"), ["series_id", "season"])
                        .where("fetched_at < known_at"))
    rows = pre_qualifying_frame(known_laps(records, weather, views, summary, config), *standings_frames(fetched),
                                track_types, team_map, config)
    weekends = views.select("view", "series_id", F.col("season").alias("Year"), F.col("event_name").alias("EventName"),
                            F.col("known_at").alias("KnownAt"))
    own = rows.drop("SessionRank_Q").withColumnRenamed("series_id", "view").join(weekends, ["view", "Year", "EventName"])
    key = [*WEEKEND, "Driver", "TeamName"]
    return own.join(labels, key, "left").select(
        *key, "KnownAt", *[c for c in pre_qualifying_columns(config) if c not in key])


def point_in_time_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each weekend's features as they were known when its qualifying began."""
    return known_features_frame(*[read_table(spark, base_dir, name) for name in (
        "lap_records", "weather_samples", "event_calendar", "standings_snapshots", "track_types", "team_map")])
