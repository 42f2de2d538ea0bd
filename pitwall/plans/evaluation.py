"""Evaluation jobs: turn scores into a predicted order per event, pick the pole sitter and
score each model.

The same steps serve the fitted ensembles and two deterministic stand-in models built from
the feature table ('form': the driver's recent qualifying form; 'fp1': the first practice
rank, 99 when the driver has none), which make the scoring checkable on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.config import DEFAULT, RacingConfig
from pitwall.operators import evaluation as ev
from pitwall.plans.features import feature_table
from pitwall.plans.training import (MODEL_NAMES, fit_all, importances_frame, materialized_inputs,
                                    model_feature_list)
from pitwall.session import new_work_path

STAND_IN_MODELS = ("form", "fp1")
RANKED_COLUMNS = ("model", "series_id", "Year", "EventName", "Driver", "TeamName", "True_Rank", "Raw_Prediction",
                  "Predicted_Rank")


def stand_in_scores_frame(features: DataFrame, config: RacingConfig = DEFAULT) -> DataFrame:
    """Two score rows per labelled test-season row: 'form' (RecentQForm) and 'fp1'
    (SessionRank_FP1, 99 when NULL)."""
    test = features.filter((F.col("Year") == config.holdout_year) & F.col(config.target).isNotNull())
    base = ["series_id", "Year", "EventName", "Driver", "TeamName"]
    scores = F.array(
        F.struct(F.lit("form").alias("model"), F.col("RecentQForm").cast("double").alias("Raw_Prediction")),
        F.struct(F.lit("fp1").alias("model"), F.coalesce(F.col("SessionRank_FP1"), F.lit(99.0)).alias("Raw_Prediction")))
    return (test.select(*base, F.col(config.target).alias("True_Rank"), F.explode(scores).alias("s"))
            .select("s.model", *base, "True_Rank", "s.Raw_Prediction"))


def _stand_in_ranked(spark: SparkSession, base_dir: str) -> DataFrame:
    features = feature_table(spark, base_dir)
    return ev.rank_predictions(stand_in_scores_frame(features)).select(*RANKED_COLUMNS)


def _stand_in_report(spark: SparkSession, base_dir: str) -> DataFrame:
    features = feature_table(spark, base_dir)
    picks = ev.pole_picks(ev.rank_predictions(stand_in_scores_frame(features)))
    return ev.event_report(picks, ev.actual_pole_sitters(features, DEFAULT.holdout_year))


# ---------------------------------------------------------------- stand-in jobs


def stand_in_ranked_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stand-in scores ranked into a predicted order per event."""
    return _stand_in_ranked(spark, base_dir)


def stand_in_pole_picks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stand-in model's predicted pole sitter per test event."""
    return ev.pole_picks(_stand_in_ranked(spark, base_dir))


def pick_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each stand-in pick truly took pole, and its distance from pole."""
    return ev.pick_outcomes(ev.pole_picks(_stand_in_ranked(spark, base_dir)))


def overall_mae(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean absolute error of each stand-in model over all test rows."""
    return ev.overall_mae(_stand_in_ranked(spark, base_dir))


def pole_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events, pole hits and pole accuracy of each stand-in model."""
    return ev.pole_accuracy(ev.pole_picks(_stand_in_ranked(spark, base_dir)))


def pick_mae(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean distance from pole of each stand-in model's picks."""
    return ev.pick_mae(ev.pole_picks(_stand_in_ranked(spark, base_dir)))


def top3_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of events whose stand-in pick truly qualified third or better."""
    return ev.top_n_accuracy(ev.pole_picks(_stand_in_ranked(spark, base_dir)), 3)


def model_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """All five scores per stand-in model, best pole accuracy first."""
    return ev.leaderboard(_stand_in_ranked(spark, base_dir))


def actual_pole_sitters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The real pole sitter of every test event that has one."""
    return ev.actual_pole_sitters(feature_table(spark, base_dir), DEFAULT.holdout_year)


def event_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per test event and stand-in model: pole sitter, pick, pick's real position, hit."""
    return _stand_in_report(spark, base_dir)


def hit_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event-by-model grid of stand-in pole hits."""
    return ev.hit_matrix(_stand_in_report(spark, base_dir), STAND_IN_MODELS)


def position_label_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event-by-model grid of where each stand-in pick truly qualified, as P<n>."""
    return ev.position_label_matrix(_stand_in_report(spark, base_dir), STAND_IN_MODELS)


# ---------------------------------------------------------------- fitted-model jobs


def predicted_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ensemble's test scores ranked into a predicted order per event."""
    _, inputs = materialized_inputs(spark, base_dir)
    return ev.rank_predictions(fit_all(inputs)[1]).select(*RANKED_COLUMNS)


def predicted_pole_picks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ensemble's predicted pole sitter for every test event."""
    return ev.pole_picks(predicted_ranks(spark, base_dir))


def train_and_evaluate_frame(spark: SparkSession, features: DataFrame, inputs: DataFrame, out_dir: str,
                             config: RacingConfig = DEFAULT) -> DataFrame:
    """Fit the four ensembles, store predictions, importances, the per-event report and the
    hit matrix under ``out_dir``, and return the leaderboard.

    Predictions are written once and read back, so the ranking, the report and the
    leaderboard score the same stored numbers without re-running the models.
    """
    fitted, preds = fit_all(inputs, config)
    ranked = ev.rank_predictions(preds).select(*RANKED_COLUMNS)
    ranked.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    stored = spark.read.parquet(f"{out_dir}/predictions")
    importances_frame(spark, fitted, model_feature_list(features.columns, config)) \
        .write.mode("overwrite").parquet(f"{out_dir}/feature_importance")
    report = ev.event_report(ev.pole_picks(stored), ev.actual_pole_sitters(features, config.holdout_year))
    report.write.mode("overwrite").parquet(f"{out_dir}/event_report")
    stored_report = spark.read.parquet(f"{out_dir}/event_report")
    ev.hit_matrix(stored_report, MODEL_NAMES).write.mode("overwrite").parquet(f"{out_dir}/hit_matrix")
    ev.position_label_matrix(stored_report, MODEL_NAMES).write.mode("overwrite").parquet(f"{out_dir}/position_labels")
    ev.formatted_report(stored_report).write.mode("overwrite").parquet(f"{out_dir}/event_report_text")
    board = ev.leaderboard(stored)
    ev.formatted_leaderboard(board).write.mode("overwrite").parquet(f"{out_dir}/leaderboard_text")
    return board


def train_and_evaluate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build features, train the four ensembles on seasons before the holdout and score how
    well each picks the holdout season's pole sitters. Outputs go to a fresh folder under
    the checkpoint folder."""
    features, inputs = materialized_inputs(spark, base_dir)
    return train_and_evaluate_frame(spark, features, inputs, new_work_path(spark, "train_and_evaluate"))
