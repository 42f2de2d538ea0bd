"""Entrant names that arrive missing or misspelt, repaired from the other laps of the season.

A misspelt name splits a driver's weekend into several feature rows and has no slug, so the
team's points are lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.config import DRIVER_SESSION, ENTRY
from pitwall.operators.lookup import map_lookup
from pitwall.plans.ingest import lap_table
from pitwall.session import materialize_table
from pitwall.sources.tables import read_table

SEASON = ("series_id", "Year")


def entrant_key(name: Column) -> Column:
    """What all spellings of an entrant share: lower case, single spaces, none outside. NULL if
    nothing is left of the name."""
    text = F.trim(F.regexp_replace(name, r"(?U)\s+", " "))
    return F.lower(F.when(text != "", text))


def most_laps(seen: DataFrame, keys: Sequence[str], name: str, out: str) -> DataFrame:
    """Per ``keys``, the ``name`` with the most laps; ties go to the first by code point."""
    totals = seen.groupBy(*keys, name).agg(F.sum("_laps").alias("_laps"))
    return totals.groupBy(*keys).agg(F.min(F.struct(-F.col("_laps"), F.col(name)))[name].alias(out))


def repaired_names_frame(laps: DataFrame, team_map: DataFrame) -> DataFrame:
    """RepairedName and its TeamSlug for every name under which a driver's session has laps.

    Names of a season that differ only in case and white space take their most frequent
    spelling. A missing name is that of the driver's most frequent entrant on the weekend, else
    in the season.
    """
    seen = laps.groupBy(*DRIVER_SESSION, "TeamName").agg(F.count(F.lit(1)).alias("_laps"))
    seen = materialize_table(seen.withColumn("_entrant", entrant_key(F.col("TeamName"))), "entrant-names")
    spelling = most_laps(seen.where("_entrant is not null"), [*SEASON, "_entrant"], "TeamName", "_spelling")
    spelled = seen.join(spelling, [*SEASON, "_entrant"], "left")
    known = spelled.where("_spelling is not null")
    driver = [*SEASON, "Driver"]
    repaired = (spelled.join(most_laps(known, ENTRY, "_spelling", "_on_weekend"), list(ENTRY), "left")
                .join(most_laps(known, driver, "_spelling", "_in_season"), driver, "left")
                .withColumn("RepairedName", F.coalesce("_spelling", "_on_weekend", "_in_season")))
    return map_lookup(repaired, "RepairedName", team_map, "team_name", "team_slug", "TeamSlug").select(
        *DRIVER_SESSION, "TeamName", "RepairedName", "TeamSlug")


def with_repaired_names(laps: DataFrame, names: DataFrame) -> DataFrame:
    """``laps`` with each TeamName replaced by its repaired one."""
    keys = [*DRIVER_SESSION, "TeamName"]
    repaired = names.select(*[F.col(k).alias(f"_{k}") for k in keys], "RepairedName")
    joined = laps.join(repaired, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left")
    return joined.withColumn("TeamName", F.col("RepairedName")).select(*laps.columns)


def repair_team_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """The repaired name of every entrant name in the lap table."""
    laps = lap_table(spark, base_dir, with_weather=False, columns=[*DRIVER_SESSION, "TeamName"])
    return repaired_names_frame(laps, read_table(spark, base_dir, "team_map"))
