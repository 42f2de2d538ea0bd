"""Ordinal history: round renumbering, de-cumulated and rolling points, momentum joins,
qualifying form and last year's result.

Every window here runs over a small per-entity series (one row per round of a driver's or
team's season, or per qualifying weekend of a driver), never over lap rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def clean_rounds(df: DataFrame, group: Sequence[str], round_col: str, out: str = "CleanRound") -> DataFrame:
    """Distinct (group, round) pairs numbered 1, 2, 3... within each group, closing gaps:
    rounds 1, 2, 4, 7 become 1, 2, 3, 4."""
    w = Window.partitionBy(*group).orderBy(F.col(round_col).asc())
    return (df.select(*group, round_col).filter(F.col(round_col).isNotNull()).distinct()
            .withColumn(out, F.dense_rank().over(w)))


def decumulate(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str) -> DataFrame:
    """Per-row increment of a cumulative value: the value minus the previous row's value in
    ``order`` within ``keys``; the value itself on the first row."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    return df.withColumn(out, F.coalesce(F.col(value) - F.lag(value).over(w), F.col(value)))


def rolling_sum(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str, n: int = 3) -> DataFrame:
    """Sum of ``value`` over this row and the ``n - 1`` rows before it (rows, not rounds)."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc()).rowsBetween(-(n - 1), 0)
    return df.withColumn(out, F.sum(value).over(w))


def lagged_mean(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str, n: int = 3) -> DataFrame:
    """Mean of ``value`` over up to ``n`` preceding rows, excluding the current one; NULL on
    a key's first row."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order]).rowsBetween(-n, -1)
    return df.withColumn(out, F.avg(value).over(w))


def earlier_mean(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str) -> DataFrame:
    """Mean of ``value`` over all rows with the same ``keys`` that come strictly before in
    ``order``; NULL when none do. Rows at the same place never count for each other.

    Rows are summed up by place first, so the window runs over one row per place.
    """
    before = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    places = df.groupBy(*keys, *order).agg(F.sum(value).alias("_sum"), F.count(value).alias("_n"))
    mean = F.try_divide(F.sum("_sum").over(before), F.sum("_n").over(before))
    return df.join(places.select(*keys, *order, mean.alias(out)), [*keys, *order], "left")


def points_history(standings: DataFrame, entity: str, out: str, n: int = 3,
                   series: str = "series_id", season: str = "season", round_col: str = "round_after",
                   points: str = "points") -> DataFrame:
    """Standings rows with ``points_in_round`` and the rolling ``out`` over ``n`` rows,
    within (series, season, entity) in round order."""
    keys = [series, season, entity]
    per_round = decumulate(standings, keys, round_col, points, "points_in_round")
    return rolling_sum(per_round, keys, round_col, "points_in_round", out, n)


def momentum(entries: DataFrame, entry_round: str, history: DataFrame, value: str,
             join_entity: tuple[str, str], series: str = "series_id", year: str = "Year",
             season: str = "season", fill: float = 0.0) -> DataFrame:
    """Attach to each entry the ``value`` of the history row of the same series, season and
    entity whose clean round is the entry's clean round minus one; ``fill`` when none.

    ``entries`` carries ``entry_round`` (its clean round in its own table) and
    ``history`` carries ``CleanRound`` (renumbered within the history table alone), so a
    round missing from one table shifts the match, as the two tables are renumbered apart.
    ``join_entity`` is (entity column in entries, entity column in history).
    """
    ent_col, hist_col = join_entity
    h = history.select(F.col(series).alias("_h_series"), F.col(season).alias("_h_season"),
                       F.col(hist_col).alias("_h_entity"), (F.col("CleanRound") + 1).alias("_h_next"),
                       F.col(value).alias("_h_value"))
    cond = ((F.col(series) == F.col("_h_series")) & (F.col(year) == F.col("_h_season"))
            & (F.col(ent_col) == F.col("_h_entity")) & (F.col(entry_round) == F.col("_h_next")))
    joined = entries.join(h, cond, "left")
    return (joined.withColumn(value, F.coalesce(F.col("_h_value"), F.lit(fill)).cast("double"))
            .drop("_h_series", "_h_season", "_h_entity", "_h_next", "_h_value"))


def prior_year(entries: DataFrame, results: DataFrame, keys: Sequence[str], year: str,
               values: dict[str, str]) -> DataFrame:
    """Attach last year's ``values`` (result column -> output name) of the same ``keys``
    (year excluded). Only the previous year matches; older years never fill a gap."""
    shifted = results.select(*keys, (F.col(year) + 1).alias(year),
                             *[F.col(src).alias(dst) for src, dst in values.items()])
    return entries.join(shifted, list(keys) + [year], "left")
