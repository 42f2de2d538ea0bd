"""The stored feature table, kept up to date delivery by delivery.

A late lap changes its session's ranks and gaps, and through them the form of later weekends
and next year's last-year columns; a late snapshot changes the momentum of the rest of its
season. None of this reaches an earlier season or another series. So a merge takes, for each
series in the delivery, the first season that the delivery touches, builds the features anew
from there on, and leaves everything else as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.config import DEFAULT, RacingConfig
from pitwall.plans.features import build_feature_table_frame
from pitwall.plans.ingest import FEATURE_LAP_COLUMNS
from pitwall.plans.lap_store import LapStore
from pitwall.plans.standings import split_standings
from pitwall.session import new_work_path
from pitwall.sources.keyed_table import KeyedTable
from pitwall.sources.tables import read_table
from pitwall.streaming.standings import LiveStandings


class FeatureStore:
    """Laps, standings and features under ``root``; ``track_types`` and ``team_map`` are the
    lookups of the feature table."""

    def __init__(self, spark: SparkSession, root: str, track_types: DataFrame, team_map: DataFrame,
                 config: RacingConfig = DEFAULT):
        self.config, self.lookups = config, (track_types, team_map)
        self.laps = LapStore(spark, f"{root}/laps", config)
        self.standings = LiveStandings(spark, f"{root}/standings")
        self.table = KeyedTable(spark, f"{root}/features", ("series_id", "Year"), "Year")

    def features(self) -> DataFrame:
        """The stored feature table."""
        return self.table.read()

    def merge(self, lap_records: DataFrame, snapshots: DataFrame, weather: DataFrame, calendar: DataFrame) -> None:
        """Merge a delivery of raw laps and standings snapshots; the first one fills the store.

        Merging the same rows again leaves the same features. A merge that was stopped is
        completed by running it again.
        """
        since = (
            lap_records.select("series_id", "season").unionByName(snapshots.select("series_id", "season"))
            .groupBy("series_id").agg(F.min("season").alias("since")).checkpoint()
        )
        if since.isEmpty() and self.table.exists():
            return
        self.laps.merge(lap_records, weather, calendar)
        self.standings.apply(snapshots)
        # Form and last year's result look back at qualifying; nothing else of earlier seasons counts.
        laps = (
            self.laps.laps().select(*FEATURE_LAP_COLUMNS).join(since, "series_id")
            .where("Year >= since or SessionType = 'Q'").drop("since")
        )
        standings = self.standings.standings().join(since, "series_id").where("season >= since").drop("since")
        built = build_feature_table_frame(laps, *split_standings(standings), *self.lookups, self.config)
        rows = built.join(since, "series_id").where("Year >= since").select(*built.columns).checkpoint()
        touched = rows.select("series_id", "Year")
        if self.table.exists():
            stored = self.table.current_keys().join(since, "series_id").where("Year >= since")
            touched = touched.unionByName(stored.select("series_id", "Year"))
        self.table.replace(rows, touched)


def refresh_feature_table(spark: SparkSession, base_dir: str, cutoff: str = "2025-06-01 00:00:00") -> DataFrame:
    """Store the features of all laps and snapshots delivered before ``cutoff`` (UTC), merge
    the later deliveries, and return the stored feature table."""
    cut = F.lit(f"{cutoff}+00:00").cast("timestamp")
    laps, snapshots = read_table(spark, base_dir, "lap_records"), read_table(spark, base_dir, "standings_snapshots")
    weather, calendar = read_table(spark, base_dir, "weather_samples"), read_table(spark, base_dir, "event_calendar")
    store = FeatureStore(spark, new_work_path(spark, "feature_store"), read_table(spark, base_dir, "track_types"),
                         read_table(spark, base_dir, "team_map"))
    for delivered in (lambda at: at < cut, lambda at: at >= cut):
        store.merge(laps.where(delivered(F.col("ingested_at"))), snapshots.where(delivered(F.col("fetched_at"))),
                    weather, calendar)
    return store.features()
