"""Lookups against small dimension tables and one-hot encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def map_lookup(df: DataFrame, col: str, lookup: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the lookup's ``value`` for exactly the same text in ``col`` (case,
    accents and spaces count), NULL when absent. The lookup must hold each key once."""
    table = lookup.select(F.col(key).alias("_lk"), F.col(value).alias(out))
    return (df.join(table, F.col(col) == F.col("_lk"), "left").drop("_lk"))


def one_hot(df: DataFrame, col: str, categories: Sequence[str], prefix: str, drop: bool = True) -> DataFrame:
    """One int column ``<prefix>_<category>`` per category: 1 when ``col`` equals it, else 0
    (NULL or unlisted values give all zeros). Categories are passed in, so the columns exist
    whatever the data holds."""
    out = df.select("*", *[F.coalesce((F.col(col) == F.lit(c)).cast("int"), F.lit(0)).alias(f"{prefix}_{c}")
                           for c in categories])
    return out.drop(col) if drop else out


def sorted_codes(df: DataFrame, group: str, value: str, out: str = "code") -> DataFrame:
    """0-based position of each distinct ``value`` among the distinct values of its
    ``group``, in ascending (binary, i.e. code-point) order.

    A window over a whole group would sort every distinct value in one task. Instead the
    distinct values are range-partitioned and checkpointed (fixing which partition holds
    which value), numbered inside each partition, and shifted by the number of values in
    the earlier partitions of the same group, taken from a table of one row per partition.
    """
    distinct = df.select(group, value).filter(F.col(value).isNotNull()).distinct()
    ranged = (distinct.repartitionByRange(F.col(group), F.col(value))
              .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True))
    local = ranged.withColumn("_i", F.row_number().over(Window.partitionBy("_pid", group).orderBy(F.col(value))))
    sizes = ranged.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.partitionBy(group).orderBy("_pid")
                                            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(offsets.select("_pid", group, "_off"), ["_pid", group], "inner")
            .select(group, value, (F.col("_off") + F.col("_i") - 1).cast("int").alias(out)))


def decode_codes(df: DataFrame, col: str, codes: DataFrame, column_name: str, out: str) -> DataFrame:
    """Replace the numeric code in ``col`` by its name, using a table from
    :func:`sorted_codes` (``column_name, value, code``); NULL for an unknown code."""
    names = codes.filter(F.col("column_name") == column_name).select(F.col("code").alias("_code"),
                                                                     F.col("value").alias(out))
    return df.join(names, F.col(col).cast("int") == F.col("_code"), "left").drop("_code")
