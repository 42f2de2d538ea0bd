"""Event calendar: race events, the sessions an ingest attempts and the standings rounds
to fetch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.config import SESSION_TYPES

CALENDAR_COLUMNS = ("series_id", "season", "round_number", "event_name", "event_format", "event_date")


def race_rounds(calendar: DataFrame) -> DataFrame:
    """Distinct calendar rows with round_number > 0 (testing rounds are 0)."""
    return calendar.filter(F.col("round_number") > 0).select(*CALENDAR_COLUMNS).distinct()


def session_plan(calendar: DataFrame, session_types: Sequence[str] = SESSION_TYPES) -> DataFrame:
    """Every race event crossed with the session types (a generated array, not a join)."""
    events = race_rounds(calendar).select("series_id", "season", "round_number", "event_name").distinct()
    return events.withColumn("session_type", F.explode(F.array(*[F.lit(s) for s in session_types])))


def standings_round_plan(calendar: DataFrame) -> DataFrame:
    """Rounds 1..n per series and season, n being the largest calendar round; none when n < 1."""
    last = calendar.groupBy("series_id", "season").agg(F.max("round_number").alias("_n"))
    return (last.filter(F.col("_n") >= 1)
            .select("series_id", "season", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("round_after")))
