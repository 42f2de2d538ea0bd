"""A qualifying order learned from comparisons of two drivers at the same event.

What all drivers of an event share (weather, track, the event's own level) cancels out in a
comparison, so the model learns only what tells drivers apart.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.config import DEFAULT, WEEKEND, RacingConfig
from pitwall.operators.evaluation import rank_predictions
from pitwall.plans.features import feature_columns
from pitwall.plans.training import CODED_COLUMNS, KEY, materialized_inputs, model_feature_list, optional_inputs
from pitwall.session import materialize_table


def with_traits(inputs: DataFrame, config: RacingConfig = DEFAULT) -> DataFrame:
    """Adds ``traits``: the features without name codes, large values drawn in by a logarithm, then
    one flag for each feature that can be missing."""
    names = model_feature_list(feature_columns(config), config)
    values = [F.col("features")[i] for i, n in enumerate(names) if n not in CODED_COLUMNS]
    flags = [F.col("features")[i].isNull().cast("double") for i in optional_inputs(config)]
    drawn_in = [F.coalesce(F.signum(v) * F.log1p(F.abs(v)), F.lit(0.0)) for v in values]
    return inputs.withColumn("traits", F.array(*drawn_in, *flags))


def training_pairs(rows: DataFrame) -> DataFrame:
    """Every pair of 'train' rows of one event with different labels, once: the difference of their
    traits, and whether the first is the better one. A hash decides which is first."""
    train = rows.where("split = 'train'").select(*WEEKEND, "label", "traits", F.xxhash64(*KEY).alias("row"))
    worse = train.select(*WEEKEND, F.col("label").alias("_label"), F.col("traits").alias("_traits"), F.col("row").alias("_row"))
    pairs = train.join(worse, list(WEEKEND)).where(F.col("label") < F.col("_label"))
    first = F.xxhash64("row", "_row") % 2 == 0
    difference = F.zip_with("traits", "_traits", lambda a, b: F.when(first, a - b).otherwise(b - a))
    return pairs.select(array_to_vector(difference).alias("features"), first.cast("double").alias("label"))


def fit_pairs(rows: DataFrame) -> LogisticRegressionModel:
    """The weights of the traits that best tell the better driver of a pair."""
    pairs = materialize_table(training_pairs(rows), "driver-pairs")
    return LogisticRegression(fitIntercept=False, regParam=0.001, maxIter=100).fit(pairs)


def rank_by_pairs_frame(inputs: DataFrame, config: RacingConfig = DEFAULT) -> DataFrame:
    """Score and predicted rank of every 'test' row. The score is the weighted sum of the row's
    traits, lower for better."""
    rows = with_traits(inputs, config)
    model = fit_pairs(rows)
    test = rows.where("split = 'test'").select(*KEY, F.col("label").alias("True_Rank"), array_to_vector("traits").alias("features"))
    scored = model.transform(test).withColumn("Raw_Prediction", -vector_to_array("rawPrediction")[1]).withColumn("model", F.lit("pairs"))
    return rank_predictions(scored).select(*KEY, "True_Rank", "Raw_Prediction", "Predicted_Rank")


def rank_by_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order of every event of the test season, learned from pairs of drivers."""
    return rank_by_pairs_frame(materialized_inputs(spark, base_dir)[1])
