"""Model training laws: scores have no fixed expected values, so check the rows, the split, the
inputs, the importances and held-out accuracy against predicting the training mean."""

import math

import pytest
from pyspark.sql import functions as F

from pitwall.plans.features import feature_columns
from pitwall.plans.training import (MODELS, ModelSpec, fit_model, importances_frame, in_few_parts, materialized_inputs,
                                    model_by_name, model_feature_list)


@pytest.fixture(scope="module")
def prepared(spark):
    import os
    return materialized_inputs(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def test_inputs_have_no_qualifying_leak_and_disjoint_years(prepared):
    features, inputs = prepared
    names = model_feature_list(features.columns)
    assert len(names) == 36 and not any(n.endswith("_Q") for n in names) and "Year" not in names
    years = {r["split"]: (r["lo"], r["hi"]) for r in
             inputs.groupBy("split").agg(F.min("Year").alias("lo"), F.max("Year").alias("hi")).collect()}
    assert years["train"][1] < 2025 and years["test"] == (2025, 2025)
    assert inputs.select(F.size("features").alias("n")).distinct().collect()[0]["n"] == 36


@pytest.mark.parametrize("name", ["Random Forest", "LightGBM"])
def test_model_scores_every_test_row_and_beats_the_mean(spark, prepared, name):
    features, inputs = prepared
    model, pred = fit_model(inputs, model_by_name(name))
    test = inputs.filter(F.col("split") == "test")
    rows = pred.collect()
    assert len(rows) == test.count()
    assert len({(r["series_id"], r["EventName"], r["Driver"], r["TeamName"]) for r in rows}) == len(rows)
    assert all(r["Raw_Prediction"] is not None and math.isfinite(r["Raw_Prediction"]) for r in rows)
    train = inputs.filter(F.col("split") == "train").agg(F.avg("label").alias("m"), F.min("label").alias("lo"),
                                                         F.max("label").alias("hi")).first()
    if name == "Random Forest":
        assert all(train["lo"] <= r["Raw_Prediction"] <= train["hi"] for r in rows)
    mae = sum(abs(r["True_Rank"] - r["Raw_Prediction"]) for r in rows) / len(rows)
    baseline = sum(abs(r["True_Rank"] - train["m"]) for r in rows) / len(rows)
    assert mae < baseline
    shares = importances_frame(spark, {name: model}, model_feature_list(features.columns))
    values = [r["importance"] for r in shares.collect()]
    assert len(values) == 36 and all(v >= 0 for v in values) and abs(sum(values) - 1) < 1e-9


def test_all_presets_are_registered():
    assert [m.name for m in MODELS] == ["Random Forest", "XGBoost", "LightGBM", "CatBoost"]
    for m in MODELS[1:]:
        params = dict(m.params)
        assert (params["maxIter"], params["stepSize"], params["maxDepth"]) == (150, 0.05, 4)


def test_one_split_can_group_missing_with_high_values(spark):
    names = model_feature_list(feature_columns())
    rows = []
    for i in range(60):
        gap = (None, 0.1, 5.0)[i % 3]
        values = [gap if n == "DeltaToLeader_FP1" else 0.0 for n in names]
        rows.append((1, 2024, f"E{i}", "D", "T", "train" if i < 30 else "test", 1.0 if gap == 0.1 else 9.0, values))
    inputs = spark.createDataFrame(rows, "series_id long, Year int, EventName string, Driver string, TeamName string, "
                                         "split string, label double, features array<double>")
    model, pred = fit_model(inputs, ModelSpec("Stump", "forest", (("numTrees", 1), ("maxDepth", 1), ("seed", 1))))
    assert all(r["Raw_Prediction"] == r["True_Rank"] for r in pred.collect())
    shares = {r["feature"]: r["importance"] for r in importances_frame(spark, {"Stump": model}, names).collect()}
    assert len(shares) == 36 and shares["DeltaToLeader_FP1"] == 1


def test_fits_are_reproducible(prepared):
    _, inputs = prepared
    spec = model_by_name("Random Forest")
    first = {tuple(r[:6]): r["Raw_Prediction"] for r in fit_model(inputs, spec)[1].collect()}
    second = {tuple(r[:6]): r["Raw_Prediction"] for r in fit_model(inputs, spec)[1].collect()}
    assert first == second


def test_fits_send_no_more_over_the_network_when_rows_come_in_more_partitions(spark, prepared):
    _, inputs = prepared
    scattered = inputs.repartition(64).checkpoint()
    assert in_few_parts(scattered, 4).rdd.getNumPartitions() == 4
    assert in_few_parts(scattered, 4, part_rows=inputs.count() // 10).rdd.getNumPartitions() >= 10
    assert in_few_parts(scattered, 4).count() == inputs.count()
    stages = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("few-parts", "boosted fit")
    try:
        fit_model(scattered, ModelSpec("m", "boosted", (("maxIter", 2), ("maxDepth", 2), ("seed", 1))), parts=4)
        jobs = sorted(stages.getJobIdsForGroup("few-parts"))
        tasks = stages.getStageInfo(max(stages.getJobInfo(jobs[-1]).stageIds)).numTasks
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert tasks <= 4
