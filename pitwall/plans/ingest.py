"""Lap ingest: landed lap and weather feeds to the lap table.

Steps (all lazy, one Spark plan): latest version of every lap, race events only, quick laps
only, one weather sample per lap, renamed and converted to seconds. ``write_lap_table``
stores the result partitioned by season; ``run_lap_ingest`` also reports what each planned
session contributed, so sessions that failed to land are visible while the others load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.config import DEFAULT, RacingConfig
from pitwall.functions.columns import ms_to_seconds
from pitwall.operators.laps import WEATHER_FIELDS, attach_weather as attach_weather_op
from pitwall.operators.laps import quick_laps as quick_laps_op
from pitwall.operators.laps import race_laps
from pitwall.operators.versions import latest_versions
from pitwall.session import checkpoint_dir, materialize_table
from pitwall.sources.tables import read_table

RAW_SESSION = ("series_id", "season", "event_name", "session_type")
RAW_LAP_KEY = RAW_SESSION + ("driver", "lap_number")

LAP_TABLE_COLUMNS = (
    "series_id", "Year", "RoundNumber", "EventName", "SessionType", "Driver", "TeamName",
    "lap_number", "LapTime", "Sector1Time", "Sector2Time", "Sector3Time", "Compound",
    "TyreLife", "FreshTyre", "SpeedST", "TrackTemp", "Humidity", "AirTemp", "WindSpeed",
    "WindDirection", "Rainfall", "AirPressure",
)
WEATHER_COLUMNS = tuple(name for name, _, _ in WEATHER_FIELDS)


def lap_versions_frame(lap_records: DataFrame) -> DataFrame:
    """Latest delivery of every lap key; a later NULL time (a deleted lap) wins too."""
    return latest_versions(lap_records, RAW_LAP_KEY, "ingested_at")


# Lap-table column -> raw feed column, for the columns copied or converted from the feed.
RAW_SOURCE = {
    "TeamName": "team", "Sector1Time": "sector1_ms", "Sector2Time": "sector2_ms", "Sector3Time": "sector3_ms",
    "Compound": "compound", "TyreLife": "tyre_life", "FreshTyre": "fresh_tyre", "SpeedST": "speed_st",
}
# Columns the feature jobs read from the lap table.
FEATURE_LAP_COLUMNS = ("series_id", "Year", "RoundNumber", "EventName", "SessionType", "Driver", "TeamName",
                       "lap_number", "LapTime", "Sector1Time", "Sector2Time", "Sector3Time", "SpeedST",
                       "TrackTemp", "Rainfall")


def to_lap_table(df: DataFrame, columns=LAP_TABLE_COLUMNS) -> DataFrame:
    """Rename and convert matched race laps to lap-table ``columns`` (in table order)."""
    exprs = {
        "series_id": F.col("series_id"), "Year": F.col("season"), "RoundNumber": F.col("round_number"),
        "EventName": F.col("event_name"), "SessionType": F.col("session_type"), "Driver": F.col("driver"),
        "TeamName": F.col("team"), "lap_number": F.col("lap_number"), "LapTime": F.col("LapTime"),
        "Sector1Time": ms_to_seconds("sector1_ms"), "Sector2Time": ms_to_seconds("sector2_ms"),
        "Sector3Time": ms_to_seconds("sector3_ms"), "Compound": F.col("compound"), "TyreLife": F.col("tyre_life"),
        "FreshTyre": F.col("fresh_tyre").cast("int"), "SpeedST": F.col("speed_st"),
    }
    exprs.update({c: F.col(c) for c in WEATHER_COLUMNS})
    return df.select(*[exprs[c].alias(c) for c in LAP_TABLE_COLUMNS if c in columns])


def raw_columns_for(columns) -> list[str]:
    """Raw feed columns needed to produce lap-table ``columns`` (keys and times always)."""
    needed = list(RAW_LAP_KEY) + ["lap_start", "lap_end", "lap_time_ms", "ingested_at"]
    needed += [RAW_SOURCE[c] for c in LAP_TABLE_COLUMNS if c in columns and c in RAW_SOURCE]
    return needed


RACE_LAP_COLUMNS = RAW_LAP_KEY + (
    "team", "lap_start", "lap_end", "lap_time_ms", "sector1_ms", "sector2_ms", "sector3_ms",
    "compound", "tyre_life", "fresh_tyre", "speed_st", "round_number")


def race_lap_versions(lap_records: DataFrame, calendar: DataFrame, materialize: bool = True,
                      columns=LAP_TABLE_COLUMNS) -> DataFrame:
    """Latest lap versions of race events, with their round number.

    Only the raw columns that ``columns`` need are carried: the latest-version aggregate
    packs a row into one value, which hides unused fields from Catalyst's column pruning,
    so they are dropped before it. The quick-lap threshold and the weather match both read
    these rows more than once, so by default they are checkpointed (written once to the
    shared checkpoint folder as Parquet, lineage cut) instead of deduplicating the raw feed
    again for every reader; each reader then scans only the columns it uses.
    """
    raw = raw_columns_for(columns)
    versions = lap_versions_frame(lap_records.select(*raw))
    keep = [c for c in RACE_LAP_COLUMNS if c in raw or c == "round_number"]
    races = race_laps(versions, calendar).select(*keep)
    return materialize_table(races, "race_lap_versions") if materialize else races


def ingest_laps_frame(lap_records: DataFrame, weather_samples: DataFrame, calendar: DataFrame,
                      config: RacingConfig = DEFAULT, with_weather: bool = True,
                      materialize: bool = True, columns=LAP_TABLE_COLUMNS) -> DataFrame:
    """The lap table from the landed feeds (see module doc), restricted to ``columns``.

    ``with_weather=False`` leaves out the weather columns and the as-of match; every other
    column and the set of rows are the same, so feature steps that never read the weather
    skip that work. ``materialize`` checkpoints the deduplicated race laps (see
    :func:`race_lap_versions`); the checkpoint folder must then be set or settable.
    """
    columns = [c for c in columns if with_weather or c not in WEATHER_COLUMNS]
    if materialize:
        checkpoint_dir(lap_records.sparkSession)
    races = race_lap_versions(lap_records, calendar, materialize, columns)
    quick = quick_laps_op(races, RAW_SESSION, "lap_time_ms", config.quick_factor, materialize=materialize)
    fields = [f for f in WEATHER_FIELDS if f[0] in columns]
    if with_weather and fields:
        quick = attach_weather_op(quick, weather_samples, RAW_SESSION, config.weather_bucket_seconds, fields=fields)
    return to_lap_table(quick, columns)


def lap_table(spark: SparkSession, base_dir: str, config: RacingConfig = DEFAULT,
              with_weather: bool = True, materialize: bool = True, columns=LAP_TABLE_COLUMNS,
              session_types=None) -> DataFrame:
    """The lap table computed from the landed tables in ``base_dir`` (``columns`` only).

    ``session_types`` keeps laps of these session types only. The type is part of a lap's
    key, so the filter comes first, at the scan.
    """
    records = read_table(spark, base_dir, "lap_records")
    if session_types is not None:
        records = records.filter(F.col("session_type").isin(list(session_types)))
    return ingest_laps_frame(records,
                             read_table(spark, base_dir, "weather_samples"),
                             read_table(spark, base_dir, "event_calendar"), config, with_weather, materialize,
                             columns)


# ---------------------------------------------------------------- jobs


def latest_lap_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest version of each lap key, all columns unchanged."""
    return lap_versions_frame(read_table(spark, base_dir, "lap_records"))


def quick_laps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quick laps of every session (testing included) with their session's fastest lap."""
    records = read_table(spark, base_dir, "lap_records").select(*RAW_LAP_KEY, "lap_time_ms", "ingested_at")
    versions = materialize_table(lap_versions_frame(records), "lap_versions")
    quick = quick_laps_op(versions, RAW_SESSION, "lap_time_ms", DEFAULT.quick_factor, materialize=True)
    return quick.select(*RAW_LAP_KEY, "LapTime", "MinLapTime")


def attach_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every latest lap version with its as-of weather sample."""
    records = read_table(spark, base_dir, "lap_records").select(*RAW_LAP_KEY, "lap_start", "lap_end", "lap_time_ms",
                                                                "ingested_at")
    versions = materialize_table(lap_versions_frame(records).drop("ingested_at"), "lap_versions")
    matched = attach_weather_op(versions,
                                read_table(spark, base_dir, "weather_samples"), RAW_SESSION,
                                DEFAULT.weather_bucket_seconds, keep_sample_time=True)
    return matched.select(*RAW_LAP_KEY, "sample_time", *WEATHER_COLUMNS)
