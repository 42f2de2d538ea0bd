"""Repaired names, feature drift, compared models and the order learned from pairs."""

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same
from pitwall.plans import comparison, drift, entrants, entrants_sql, training_sql
from pitwall.plans.features import feature_columns
from pitwall.plans.pair_ranking import rank_by_pairs_frame
from pitwall.plans.training import KEY, materialized_inputs, model_feature_list


@pytest.fixture(scope="module")
def prepared(spark):
    return materialized_inputs(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_repaired_names_match_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same(entrants.repair_team_names(spark, base), entrants_sql.REPAIR_TEAM_NAMES, base)


def test_names_take_the_most_frequent_spelling_and_stay_repaired(spark):
    # Made-up entrants; each row is a number of laps.
    cases = [("E1", "Q", "A", "Red Cars", 3), ("E1", "FP1", "A", "red  cars ", 2), ("E1", "FP2", "A", None, 1),
             ("E2", "Q", "A", "  ", 1), ("E2", "Q", "B", "Écurie", 1), ("E2", "FP1", "B", "Ecurie", 1),
             ("E3", "Q", "B", None, 4), ("E3", "Q", "C", None, 1)]
    laps = spark.createDataFrame([(1, 2024, *case) for case in cases],
                                 "series_id long, Year int, EventName string, SessionType string, Driver string, TeamName string, n int")
    laps = laps.withColumn("lap", F.explode(F.sequence(F.lit(1), "n"))).drop("n")
    teams = spark.createDataFrame([("Red Cars", "red"), ("red cars", "other")], "team_name string, team_slug string")
    names = entrants.repaired_names_frame(laps, teams)
    found = {(r.EventName, r.SessionType, r.Driver): (r.RepairedName, r.TeamSlug) for r in names.collect()}
    red = ("Red Cars", "red")
    assert found == {("E1", "Q", "A"): red, ("E1", "FP1", "A"): red, ("E1", "FP2", "A"): red, ("E2", "Q", "A"): red,
                     ("E2", "Q", "B"): ("Écurie", None), ("E2", "FP1", "B"): ("Ecurie", None),
                     ("E3", "Q", "B"): ("Ecurie", None), ("E3", "Q", "C"): (None, None)}
    repaired = entrants.with_repaired_names(laps, names)
    assert repaired.count() == laps.count()
    again = entrants.repaired_names_frame(repaired, teams)
    assert again.where("not (TeamName <=> RepairedName)").count() == 0


def test_drift_matches_sql(spark, small_dir):
    assert_same(drift.feature_drift(spark, small_dir), training_sql.FEATURE_DRIFT, small_dir)


def test_drift_is_0_for_equal_and_1_for_separate_values(spark):
    names = ["Driver", "same", "apart", "never", "once"]
    rows = [(s, [0.0, float(i % 3), i + 100.0 * (s == "test"), None, 1.0 if s == "train" else None])
            for s in ("train", "test") for i in range(6)]
    inputs = spark.createDataFrame(rows, "split string, features array<double>")
    found = {r.feature: tuple(r)[1:] for r in drift.feature_drift_frame(inputs, names).collect()}
    assert found == {"same": (0, 0, 0), "apart": (0, 0, 1), "never": (1, 1, None), "once": (0, 1, None)}
    none = drift.feature_drift_frame(inputs.where("split = 'none'"), names).collect()
    assert len(none) == 4 and all(tuple(r)[1:] == (None, None, None) for r in none)


def test_compared_models_match_a_plain_resampling(spark):
    rng = np.random.default_rng(3)
    events, drivers = 15, 6
    truth = np.array([rng.permutation(drivers) + 1.0 for _ in range(events)])
    scores = {"fp1": truth + rng.normal(0, 2.5, truth.shape), "good": truth + rng.normal(0, 1, truth.shape)}
    rows = [(m, 1, 2025, f"E{e}", f"D{d}", "T", float(truth[e, d]), float(s[e, d]), int((s[e] < s[e, d]).sum()) + 1)
            for m, s in scores.items() for e in range(events) for d in range(drivers)]
    ranked = spark.createDataFrame(rows, "model string, series_id long, Year int, EventName string, Driver string, TeamName string, "
                                         "True_Rank double, Raw_Prediction double, Predicted_Rank int")
    found = {(r.model, r.measure): r for r in comparison.compare_models_frame(ranked).collect()}
    draws = rng.integers(0, events, (40_000, events))
    plain = {}
    for model, s in scores.items():
        picked = truth[np.arange(events), s.argmin(1)]
        by_event = {"overall_mae": np.abs(s - truth).mean(1), "pick_mae": picked - 1, "pole_accuracy": 100.0 * (picked == 1),
                    "top3_accuracy": 100.0 * (picked <= 3)}
        for measure, values in by_event.items():
            plain[model, measure] = values[draws].mean(1)
            assert found[model, measure].estimate == pytest.approx(values.mean())
    assert found.keys() == plain.keys()
    for (model, measure), values in plain.items():
        row, base = found[model, measure], plain["fp1", measure]
        (a, b), (c, d) = np.quantile(values, [0.01, 0.04]), np.quantile(values, [0.96, 0.99])
        assert a - 1e-9 <= row.low <= b + 1e-9 and c - 1e-9 <= row.high <= d + 1e-9
        better = values < base - 1e-9 if measure.endswith("mae") else values > base + 1e-9
        assert row.better_than_fp1 == pytest.approx(better.mean(), abs=0.05)
    assert all(found["fp1", m].better_than_fp1 == 0 for m in comparison.MEASURES)


def right_pairs(rows, score):
    """Share of the pairs of one event with different labels that ``score`` puts in the right order."""
    right = total = 0
    for _, event in itertools.groupby(sorted(rows, key=lambda r: (r.series_id, r.EventName)), lambda r: (r.series_id, r.EventName)):
        for a, b in itertools.combinations(list(event), 2):
            if a.True_Rank != b.True_Rank and score(a) is not None and score(b) is not None:
                total += 1
                right += (score(a) - score(b)) * (a.True_Rank - b.True_Rank) > 0
    return right / total


def test_order_from_pairs_beats_recent_form_and_ignores_test_labels(spark, prepared):
    inputs = prepared[1]
    form = model_feature_list(feature_columns()).index("RecentQForm")
    ranked = rank_by_pairs_frame(inputs)
    rows = ranked.join(inputs.select(*KEY, F.col("features")[form].alias("form")), list(KEY)).collect()
    assert len(rows) == inputs.where("split = 'test'").count() == ranked.count()
    ours = right_pairs(rows, lambda r: r.Raw_Prediction)
    assert ours > 0.5 and ours > right_pairs(rows, lambda r: r.form)
    # Other labels in the test season, and one training event with all labels moved.
    moved = inputs.withColumn("label", F.when(F.col("split") == "test", 30 - F.col("label")).when(
        F.col("EventName") == rows[0].EventName, F.col("label") + 5).otherwise(F.col("label")))
    again = {tuple(r)[:5]: r.Raw_Prediction for r in rank_by_pairs_frame(moved).collect()}
    assert all(again[tuple(r)[:5]] == pytest.approx(r.Raw_Prediction, abs=1e-6) for r in rows)
