"""Typed reads of the landed timing tables.

Each table is read with a fixed schema, so a file written with a wider or reordered schema
still gives the columns the jobs expect, and Catalyst can prune columns and push filters
into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_STANDINGS_ENTRY = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("points", T.StringType()),
    T.StructField("wins", T.IntegerType()),
    T.StructField("code", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "event_calendar": T.StructType([
        T.StructField("series_id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("round_number", T.IntegerType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_format", T.StringType()),
        T.StructField("event_date", T.DateType()),
    ]),
    "lap_records": T.StructType([
        T.StructField("series_id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("session_type", T.StringType()),
        T.StructField("driver", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("lap_number", T.IntegerType()),
        T.StructField("lap_start", T.TimestampType()),
        T.StructField("lap_end", T.TimestampType()),
        T.StructField("lap_time_ms", T.LongType()),
        T.StructField("sector1_ms", T.LongType()),
        T.StructField("sector2_ms", T.LongType()),
        T.StructField("sector3_ms", T.LongType()),
        T.StructField("compound", T.StringType()),
        T.StructField("tyre_life", T.DoubleType()),
        T.StructField("fresh_tyre", T.BooleanType()),
        T.StructField("speed_st", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]),
    "weather_samples": T.StructType([
        T.StructField("series_id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("session_type", T.StringType()),
        T.StructField("sample_time", T.TimestampType()),
        T.StructField("air_temp", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("pressure", T.DoubleType()),
        T.StructField("rainfall", T.BooleanType()),
        T.StructField("track_temp", T.DoubleType()),
        T.StructField("wind_direction", T.IntegerType()),
        T.StructField("wind_speed", T.DoubleType()),
    ]),
    "standings_snapshots": T.StructType([
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("series_id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("round_after", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("content", T.ArrayType(T.ArrayType(_STANDINGS_ENTRY))),
    ]),
    "track_types": T.StructType([
        T.StructField("event_name", T.StringType()),
        T.StructField("track_type", T.StringType()),
    ]),
    "team_map": T.StructType([
        T.StructField("team_name", T.StringType()),
        T.StructField("team_slug", T.StringType()),
    ]),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of a landed table: ``<base_dir>/<name>.parquet`` (a file or a folder)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table with its fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the files of a landed table as a stream: new files arrive as micro-batches.

    ``path`` is a folder of Parquet files, or a single file (then its folder is watched
    for that file name only).
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.rstrip("/").endswith(".parquet") and os.path.isfile(path):
        folder, file_name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)
