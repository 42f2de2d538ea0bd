"""Every deterministic job equals its DuckDB statement on the landed tables."""

import pytest

from compare import assert_same
from pitwall.plans import (evaluation, evaluation_sql, features, features_sql, ingest, ingest_sql,
                           standings, standings_sql, training, training_sql)

INGEST = ["latest_lap_versions", "quick_laps", "attach_weather"]
STANDINGS = ["ingest_driver_standings", "ingest_constructor_standings", "race_rounds", "session_plan",
             "standings_round_plan", "flatten_standings", "quarantine_standings", "standings_clean_rounds",
             "driver_points_per_round", "team_points_per_round", "driver_points_last_3", "team_points_last_3"]
FEATURES = ["driver_best_laps", "session_ranks", "gap_to_leader", "gap_to_teammate", "theoretical_best_laps",
            "theoretical_gaps", "driver_session_metrics", "session_metric_pivot", "driver_session_rows",
            "qualifying_results", "sprint_weekends", "weekend_top_speed", "weekend_rain_flag", "pre_quali_laps",
            "pre_quali_track_temp", "lap_clean_rounds", "driver_momentum", "team_momentum", "recent_q_form",
            "prior_year_qualifying", "event_track_types", "team_slugs", "track_type_one_hot", "build_feature_table",
            "pre_qualifying_features"]
TRAINING = ["model_feature_columns", "temporal_split", "category_codes", "model_inputs", "name_label_means"]
EVALUATION = ["stand_in_ranked_predictions", "stand_in_pole_picks", "pick_outcomes", "overall_mae", "pole_accuracy",
              "pick_mae", "top3_accuracy", "model_leaderboard", "actual_pole_sitters", "event_report", "hit_matrix",
              "position_label_matrix"]

CASES = ([(ingest, ingest_sql, n) for n in INGEST] + [(standings, standings_sql, n) for n in STANDINGS]
         + [(features, features_sql, n) for n in FEATURES] + [(training, training_sql, n) for n in TRAINING]
         + [(evaluation, evaluation_sql, n) for n in EVALUATION])


@pytest.mark.parametrize("module,sql_module,name", CASES, ids=[c[2] for c in CASES])
def test_job_matches_sql(spark, small_dir, module, sql_module, name):
    assert_same(getattr(module, name)(spark, small_dir), getattr(sql_module, name.upper()), small_dir)


ODD = [(ingest, ingest_sql, n) for n in INGEST] + [(standings, standings_sql, n) for n in STANDINGS] + \
      [(features, features_sql, n) for n in ["driver_session_metrics", "session_metric_pivot", "driver_session_rows",
                                             "pre_quali_track_temp", "driver_momentum", "team_momentum",
                                             "recent_q_form", "build_feature_table",
                                             "pre_qualifying_features"]]


@pytest.mark.parametrize("module,sql_module,name", ODD, ids=[c[2] for c in ODD])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, module, sql_module, name):
    assert_same(getattr(module, name)(spark, odd_dir), getattr(sql_module, name.upper()), odd_dir)
