"""The feature table as a scheduled run builds it: from stored tables, not from the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.plans.features import feature_table_from_store
from pitwall.plans.lap_store import run_lap_ingest
from pitwall.plans.standings import run_standings_ingest
from pitwall.session import new_work_path


def store_and_build_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the lap table and both standings tables, then build the features from them."""
    root = new_work_path(spark, "stored-features")
    run_lap_ingest(spark, base_dir, f"{root}/laps")
    run_standings_ingest(spark, base_dir, f"{root}/drivers", f"{root}/constructors")
    return feature_table_from_store(spark, f"{root}/laps", f"{root}/drivers", f"{root}/constructors", base_dir)
