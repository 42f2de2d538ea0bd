"""Standings and calendar jobs: load per-round standings from snapshots, and derive the
per-round points history that the momentum features read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.config import DEFAULT, RacingConfig
from pitwall.operators.history import clean_rounds, points_history
from pitwall.session import new_work_path
from pitwall.sources import calendar as cal
from pitwall.sources.standings import flatten_snapshots, quarantine_snapshots, standings_rows
from pitwall.sources.tables import read_table

DRIVER_STANDINGS_COLUMNS = ("series_id", "season", "round_after", "position", "points", "wins", "Driver")
CONSTRUCTOR_STANDINGS_COLUMNS = ("series_id", "season", "round_after", "position", "points", "wins", "TeamName")


def driver_standings_frame(snapshots: DataFrame) -> DataFrame:
    """Driver standings per round: one row per driver code of the chosen snapshot."""
    return standings_rows(snapshots, "driver", "Driver").select(*DRIVER_STANDINGS_COLUMNS)


def constructor_standings_frame(snapshots: DataFrame) -> DataFrame:
    """Constructor standings per round; TeamName holds the team slug."""
    return standings_rows(snapshots, "constructor", "TeamName").select(*CONSTRUCTOR_STANDINGS_COLUMNS)


def standings_frames(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(driver standings, constructor standings) from one resolution of both kinds, so the
    two share their shuffles instead of each scanning and aggregating the snapshots."""
    return split_standings(standings_rows(snapshots, None))


def split_standings(both: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(driver standings, constructor standings) from rows of both kinds."""
    drivers = both.filter(F.col("kind") == "driver").withColumnRenamed("code", "Driver")
    teams = both.filter(F.col("kind") == "constructor").withColumnRenamed("code", "TeamName")
    return drivers.select(*DRIVER_STANDINGS_COLUMNS), teams.select(*CONSTRUCTOR_STANDINGS_COLUMNS)


def driver_points_frame(driver_standings: DataFrame, config: RacingConfig = DEFAULT) -> DataFrame:
    """Driver standings with points_in_round, driver_points_last_3 and the table's CleanRound."""
    hist = points_history(driver_standings, "Driver", "driver_points_last_3", config.points_window)
    rounds = clean_rounds(driver_standings, ["series_id", "season"], "round_after")
    return hist.join(rounds, ["series_id", "season", "round_after"], "left")


def team_points_frame(constructor_standings: DataFrame, config: RacingConfig = DEFAULT) -> DataFrame:
    """Constructor standings with points_in_round, team_points_last_3 and the table's CleanRound."""
    hist = points_history(constructor_standings, "TeamName", "team_points_last_3", config.points_window)
    rounds = clean_rounds(constructor_standings, ["series_id", "season"], "round_after")
    return hist.join(rounds, ["series_id", "season", "round_after"], "left")


def _snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "standings_snapshots")


# ---------------------------------------------------------------- jobs


def _stored(spark: SparkSession, base_dir: str, kind: str, rows: DataFrame, fail_when_empty: bool) -> DataFrame:
    path = new_work_path(spark, f"{kind}_standings")
    quarantine_snapshots(_snapshots(spark, base_dir)).where(F.col("kind") == kind).write.parquet(f"{path}-rejected")
    written = write_standings(rows, path, fail_when_empty)
    return spark.read.schema(rows.schema).parquet(path) if written else rows


def ingest_driver_standings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the driver standings of the latest valid snapshot of every round in a new table
    and return it; the rejected snapshots are stored beside it."""
    return _stored(spark, base_dir, "driver", driver_standings_frame(_snapshots(spark, base_dir)), True)


def ingest_constructor_standings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the constructor standings of the latest valid snapshot of every round in a new
    table and return it; the rejected snapshots are stored beside it."""
    return _stored(spark, base_dir, "constructor", constructor_standings_frame(_snapshots(spark, base_dir)), False)


def flatten_standings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every entry of every snapshot's first table, points as text."""
    return flatten_snapshots(_snapshots(spark, base_dir))


def quarantine_standings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshots a load rejects, with the reason."""
    return quarantine_snapshots(_snapshots(spark, base_dir))


def standings_clean_rounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rounds of each standings table renumbered 1, 2, 3... per series and season."""
    snaps = _snapshots(spark, base_dir)
    driver = clean_rounds(driver_standings_frame(snaps), ["series_id", "season"], "round_after")
    team = clean_rounds(constructor_standings_frame(snaps), ["series_id", "season"], "round_after")
    cols = ["kind", "series_id", "season", "round_after", "CleanRound"]
    return (driver.withColumn("kind", F.lit("driver")).select(*cols)
            .unionByName(team.withColumn("kind", F.lit("constructor")).select(*cols)))


def driver_points_per_round(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points each driver scored in each round, from cumulative standings."""
    df = driver_points_frame(driver_standings_frame(_snapshots(spark, base_dir)))
    return df.select("series_id", "season", "round_after", "Driver", "points", "points_in_round")


def team_points_per_round(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points each constructor scored in each round, from cumulative standings."""
    df = team_points_frame(constructor_standings_frame(_snapshots(spark, base_dir)))
    return df.select("series_id", "season", "round_after", "TeamName", "points", "points_in_round")


def driver_points_last_3(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling points of each driver over the last three standings rows of the season."""
    df = driver_points_frame(driver_standings_frame(_snapshots(spark, base_dir)))
    return df.select("series_id", "season", "round_after", "Driver", "driver_points_last_3")


def team_points_last_3(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling points of each constructor over the last three standings rows of the season."""
    df = team_points_frame(constructor_standings_frame(_snapshots(spark, base_dir)))
    return df.select("series_id", "season", "round_after", "TeamName", "team_points_last_3")


def race_rounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Race events of the calendar, testing rounds left out, repeated rows once."""
    return cal.race_rounds(read_table(spark, base_dir, "event_calendar"))


def session_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions an ingest run attempts: every race event times the six session types."""
    return cal.session_plan(read_table(spark, base_dir, "event_calendar"))


def standings_round_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standings rounds an ingest run fetches: 1 to the last calendar round of each season."""
    return cal.standings_round_plan(read_table(spark, base_dir, "event_calendar"))


# ---------------------------------------------------------------- stored tables


class EmptyStandingsError(RuntimeError):
    """A standings load produced no rows; the stored table was left as it was."""


def write_standings(rows: DataFrame, path: str, fail_when_empty: bool) -> bool:
    """Replace the standings table at ``path`` with ``rows``.

    With no rows the old table is kept: the load raises :class:`EmptyStandingsError` when
    ``fail_when_empty`` (driver standings) and otherwise returns False (constructor
    standings). Returns True when the table was replaced.
    """
    if rows.isEmpty():
        if fail_when_empty:
            raise EmptyStandingsError(f"no standings rows to write to {path}")
        return False
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return True


def run_standings_ingest(spark: SparkSession, base_dir: str, driver_path: str, constructor_path: str) -> DataFrame:
    """Load both standings tables from the snapshots in ``base_dir`` and return the rejected
    snapshots with their reasons. Driver standings must produce rows, else the load fails
    after the constructors are stored; constructor standings are left untouched when none
    result."""
    snaps = _snapshots(spark, base_dir)
    write_standings(constructor_standings_frame(snaps), constructor_path, fail_when_empty=False)
    write_standings(driver_standings_frame(snaps), driver_path, fail_when_empty=True)
    return quarantine_snapshots(snaps)
