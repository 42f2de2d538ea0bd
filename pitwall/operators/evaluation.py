"""Scoring of predicted qualifying orders.

Every step takes a long predictions table with one row per model and entry:
``model, series_id, Year, EventName, Driver, TeamName, True_Rank, Raw_Prediction``.
An event is (series_id, EventName). Windows are per model and event (a few dozen rows);
the per-model summaries are single grouped aggregates over all models at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EVENT = ("series_id", "EventName")


def rank_predictions(pred: DataFrame, score: str = "Raw_Prediction", out: str = "Predicted_Rank") -> DataFrame:
    """Number each model's rows of an event 1, 2, 3... by ascending score, ties broken by
    Driver then TeamName, so no rank is shared."""
    w = Window.partitionBy("model", *EVENT).orderBy(F.col(score).asc_nulls_last(), F.col("Driver").asc_nulls_last(),
                                                    F.col("TeamName").asc_nulls_last())
    return pred.withColumn(out, F.row_number().over(w))


def pole_picks(ranked: DataFrame, rank: str = "Predicted_Rank") -> DataFrame:
    """Each model's predicted pole sitter per event (Catalyst limits the window per group)."""
    return ranked.filter(F.col(rank) == 1)


def pick_outcomes(picks: DataFrame) -> DataFrame:
    """Pole_Hit: the pick truly took pole. P1_Error: how many places from pole it really was."""
    return picks.select("model", *EVENT, "Driver", "True_Rank",
                        (F.col("True_Rank") == 1).alias("Pole_Hit"),
                        F.abs(F.lit(1.0) - F.col("True_Rank")).alias("P1_Error"))


def overall_mae(pred: DataFrame) -> DataFrame:
    """Mean absolute error of the raw scores against the true rank, over every row."""
    return pred.groupBy("model").agg(F.avg(F.abs(F.col("True_Rank") - F.col("Raw_Prediction"))).alias("overall_mae"))


def pole_accuracy(picks: DataFrame) -> DataFrame:
    """Events picked, pole hits and hits as a percentage of events, per model."""
    agg = picks.groupBy("model").agg(F.countDistinct(*EVENT).alias("events"),
                                     F.count_if(F.col("True_Rank") == 1).alias("pole_hits"))
    return agg.withColumn("pole_accuracy", F.try_divide(F.lit(100.0) * F.col("pole_hits"), F.col("events")))


def pick_mae(picks: DataFrame) -> DataFrame:
    """Mean distance of each model's pick from pole."""
    return picks.groupBy("model").agg(F.avg(F.abs(F.lit(1.0) - F.col("True_Rank"))).alias("pick_mae"))


def top_n_accuracy(picks: DataFrame, n: int = 3, out: str = "top3_accuracy") -> DataFrame:
    """Percentage of picks that truly qualified ``n``-th or better."""
    return picks.groupBy("model").agg((F.lit(100.0) * F.avg((F.col("True_Rank") <= n).cast("double"))).alias(out))


def leaderboard(ranked: DataFrame, rank: str = "Predicted_Rank") -> DataFrame:
    """One row per model with overall_mae (all rows), pick_mae, pole_hits, pole_accuracy and
    top3_accuracy (picks only), from a single grouped aggregate; best pole accuracy first."""
    is_pick = F.col(rank) == 1
    y = F.col("True_Rank")
    agg = ranked.groupBy("model").agg(
        F.avg(F.abs(y - F.col("Raw_Prediction"))).alias("overall_mae"),
        F.avg(F.when(is_pick, F.abs(F.lit(1.0) - y))).alias("pick_mae"),
        F.count_if(is_pick & (y == 1)).alias("pole_hits"),
        F.count_distinct(F.when(is_pick, F.struct(*EVENT))).alias("_events"),
        F.count_if(is_pick).alias("_picks"),
        F.count_if(is_pick & (y <= 3)).alias("_top3"))
    return (agg.select("model", "overall_mae", "pick_mae", "pole_hits",
                       F.try_divide(F.lit(100.0) * F.col("pole_hits"), F.col("_events")).alias("pole_accuracy"),
                       F.try_divide(F.lit(100.0) * F.col("_top3"), F.col("_picks")).alias("top3_accuracy"))
            .orderBy(F.col("pole_accuracy").desc_nulls_last(), F.col("model").asc()))


def actual_pole_sitters(features: DataFrame, year: int, target: str = "SessionRank_Q") -> DataFrame:
    """Per event of ``year`` with a rank-1 row: the smallest Driver among those rows."""
    return (features.filter((F.col("Year") == year) & (F.col(target) == 1))
            .groupBy(*EVENT).agg(F.min("Driver").alias("Driver")))


def event_report(picks: DataFrame, winners: DataFrame) -> DataFrame:
    """Per event with a real pole sitter and per model: the pole sitter, the pick, where the
    pick really qualified and whether it hit. Events without a rank-1 row are skipped."""
    w = winners.select(*EVENT, F.col("Driver").alias("Actual_Driver"))
    return (picks.join(w, list(EVENT), "inner")
            .select(*EVENT, "model", "Actual_Driver", F.col("Driver").alias("Pick_Driver"),
                    F.col("True_Rank").cast("int").alias("Pick_Position"),
                    (F.col("True_Rank").cast("int") == 1).alias("Hit")))


def hit_matrix(report: DataFrame, models: Sequence[str]) -> DataFrame:
    """Event-by-model grid: 1 for a hit, 0 for a miss. Models are passed in, so the columns
    do not depend on the data."""
    return report.groupBy(*EVENT).agg(
        *[F.coalesce(F.max(F.when(F.col("model") == m, F.col("Hit").cast("int"))), F.lit(0)).alias(m) for m in models])


def position_label_matrix(report: DataFrame, models: Sequence[str]) -> DataFrame:
    """Event-by-model grid of ``P<n>`` labels of where each pick truly qualified."""
    return report.groupBy(*EVENT).agg(
        *[F.max(F.when(F.col("model") == m, F.concat(F.lit("P"), F.col("Pick_Position").cast("string")))).alias(m)
          for m in models])


def feature_shares(importances: DataFrame) -> DataFrame:
    """Each model's importances divided by the model's total (NULL when the total is 0)."""
    total = F.sum("importance").over(Window.partitionBy("model"))
    return importances.withColumn("importance", F.try_divide(F.col("importance"), F.when(total != 0, total)))


def top_k_features(shares: DataFrame, k: int = 10) -> DataFrame:
    """Per model, the ``k`` largest shares; rank 1 is the largest, equal shares by name."""
    w = Window.partitionBy("model").orderBy(F.col("importance").desc_nulls_last(), F.col("feature").asc())
    return (shares.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("model", "rank", "feature", "importance"))


def formatted_report(report: DataFrame) -> DataFrame:
    """The per-event report as text for people: upper-cased event, ``P<n>`` position and
    HIT or MISS."""
    return report.select(*EVENT, F.upper(F.col("EventName")).alias("Event"), "model", "Actual_Driver", "Pick_Driver",
                         F.concat(F.lit("P"), F.col("Pick_Position").cast("string")).alias("Pick_Label"),
                         F.when(F.col("Hit"), F.lit("HIT")).otherwise(F.lit("MISS")).alias("Status"))


def formatted_leaderboard(board: DataFrame) -> DataFrame:
    """Leaderboard with display rounding: errors to 2 decimals, accuracies to 1."""
    return board.select("model", F.round("overall_mae", 2).alias("overall_mae"), F.round("pick_mae", 2).alias("pick_mae"),
                        "pole_hits", F.round("pole_accuracy", 1).alias("pole_accuracy"),
                        F.round("top3_accuracy", 1).alias("top3_accuracy"))
