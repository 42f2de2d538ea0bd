"""Which model features are distributed differently in the test season than in the seasons that
the models learn from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.plans.training import CODED_COLUMNS, materialized_inputs, model_feature_list
from pitwall.session import checkpoint_dir

SPLITS = ("train", "test")


def running_totals(df: DataFrame, group: str, order: str, columns: Sequence[str]) -> DataFrame:
    """Totals of ``columns`` over all rows of the ``group`` up to each row's ``order`` value.

    A group can hold any number of rows: they are summed in ranges of ``order``, and each range
    adds the totals of the ranges before it.
    """
    checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(group, order).withColumn("_range", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy("_range", group).orderBy(order)
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("_range", group).agg(*[F.sum(c).alias(c) for c in columns])
    sums = sums.select("_range", group, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_before_{c}") for c in columns])
    rows = ranged.select("_range", group, order, *[F.sum(c).over(inside).alias(c) for c in columns])
    return rows.join(sums, ["_range", group]).select(group, order, *[(F.col(c) + F.col(f"_before_{c}")).alias(c) for c in columns])


def feature_drift_frame(inputs: DataFrame, names: Sequence[str]) -> DataFrame:
    """Per feature of ``inputs`` (split, features), without the name codes: the share of rows of
    each split that miss it, and the greatest difference between the shares of the splits' values
    that are at most v, over all v. NULL where a split has no rows, or no values."""
    values = inputs.select("split", F.posexplode("features").alias("place", "value"))
    counts = values.groupBy("place", F.round("value", 6).alias("value")).agg(
        *[F.count_if(F.col("split") == s).alias(s) for s in SPLITS]).checkpoint()
    totals = counts.groupBy("place").agg(
        *[F.sum(s).alias(f"{s}_rows") for s in SPLITS],
        *[F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col(s))), F.lit(0)).alias(f"{s}_values") for s in SPLITS])
    upto = running_totals(counts.where("value is not null"), "place", "value", SPLITS).join(totals, "place")
    share = {s: F.try_divide(F.col(s), F.col(f"{s}_values")) for s in SPLITS}
    distances = upto.groupBy("place").agg(F.max(F.abs(share["train"] - share["test"])).alias("distance"))
    features = inputs.sparkSession.createDataFrame(
        [(i, n) for i, n in enumerate(names) if n not in CODED_COLUMNS], "place int, feature string")
    missing = [F.try_divide(F.col(f"{s}_rows") - F.col(f"{s}_values"), F.col(f"{s}_rows")).alias(f"{s}_missing") for s in SPLITS]
    return features.join(totals, "place", "left").join(distances, "place", "left").select("feature", *missing, "distance")


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drift of every model feature between the training seasons and the test season."""
    features, inputs = materialized_inputs(spark, base_dir)
    return feature_drift_frame(inputs, model_feature_list(features.columns))
