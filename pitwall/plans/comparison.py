"""How sure the models' scores are: the leaderboard over many random draws of the test events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.evaluation import EVENT, leaderboard, rank_predictions
from pitwall.operators.lookup import sorted_codes
from pitwall.plans.evaluation import RANKED_COLUMNS, stand_in_scores_frame
from pitwall.plans.training import fit_all, materialized_inputs
from pitwall.session import materialize_table

RESAMPLES = 4000

# Each measure, and whether a lower value is better.
MEASURES = {"overall_mae": True, "pick_mae": True, "pole_accuracy": False, "top3_accuracy": False}


def event_sums(ranked: DataFrame) -> DataFrame:
    """Per model and event, the sums and counts that the measures divide."""
    pick, rank = F.col("Predicted_Rank") == 1, F.col("True_Rank")
    error, pick_error = F.abs(rank - F.col("Raw_Prediction")), F.when(pick, F.abs(1 - rank))
    return ranked.groupBy("model", *EVENT).agg(
        F.sum(error).alias("error"), F.count(error).alias("scored"),
        F.sum(pick_error).alias("pick_error"), F.count(pick_error).alias("placed"), F.count_if(pick).alias("picks"),
        F.count_if(pick & (rank == 1)).alias("poles"), F.count_if(pick & (rank <= 3)).alias("top3"))


def event_draws(events: DataFrame, resamples: int) -> DataFrame:
    """(resample, event, times): as many events drawn for each resample as there are, with
    replacement; the same on every run."""
    numbered = materialize_table(sorted_codes(events.select(F.lit(0).alias("all"), "event"), "all", "event"), "drawn-events")
    n = numbered.count()
    draws = events.sparkSession.range(resamples * n).select(
        F.floor(F.col("id") / max(n, 1)).alias("resample"), F.pmod(F.xxhash64(F.lit("draw"), "id"), F.lit(max(n, 1))).alias("code"))
    return draws.groupBy("resample", "code").agg(F.count(F.lit(1)).alias("times")).join(numbered, "code").select("resample", "event", "times")


def measures_by_resample(ranked: DataFrame, resamples: int) -> DataFrame:
    """(resample, model, measure, value); all models share the drawn events."""
    sums = materialize_table(event_sums(ranked).withColumn("event", F.struct(*EVENT)), "event-sums")
    drawn = event_draws(sums.select("event").distinct(), resamples).join(sums, "event")

    def total(column: str):
        return F.sum(F.col("times") * F.col(column))

    values = {"overall_mae": F.try_divide(total("error"), total("scored")),
              "pick_mae": F.try_divide(total("pick_error"), total("placed")),
              "pole_accuracy": F.try_divide(100.0 * total("poles"), total("picks")),
              "top3_accuracy": F.try_divide(100.0 * total("top3"), total("picks"))}
    board = drawn.groupBy("resample", "model").agg(*[value.alias(name) for name, value in values.items()])
    return board.unpivot(["resample", "model"], list(MEASURES), "measure", "value")


def compare_models_frame(ranked: DataFrame, baseline: str = "fp1", resamples: int = RESAMPLES) -> DataFrame:
    """Per model and measure of the leaderboard: its value, the range that holds it in 95 % of the
    resamples, and the share of resamples in which it is better than the ``baseline`` model's."""
    drawn = materialize_table(measures_by_resample(ranked, resamples), "resampled-measures")
    base = drawn.where(F.col("model") == baseline).select("resample", "measure", F.col("value").alias("_base"))
    lower = F.col("measure").isin([m for m, is_lower in MEASURES.items() if is_lower])
    better = F.when(lower, F.col("value") < F.col("_base")).otherwise(F.col("value") > F.col("_base"))
    ranges = drawn.join(base, ["resample", "measure"], "left").groupBy("model", "measure").agg(
        F.percentile("value", F.array(F.lit(0.025), F.lit(0.975))).alias("_range"),
        F.avg(F.coalesce(better, F.lit(False)).cast("double")).alias(f"better_than_{baseline}"))
    estimates = leaderboard(ranked).unpivot(["model"], list(MEASURES), "measure", "estimate")
    return estimates.join(ranges, ["model", "measure"]).select(
        "model", "measure", "estimate", F.col("_range")[0].alias("low"), F.col("_range")[1].alias("high"), f"better_than_{baseline}")


def compare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four ensembles and the two stand-in models, each compared with first practice."""
    features, inputs = materialized_inputs(spark, base_dir)
    scores = fit_all(inputs)[1].unionByName(stand_in_scores_frame(features))
    return compare_models_frame(materialize_table(rank_predictions(scores).select(*RANKED_COLUMNS), "compared-scores"))
