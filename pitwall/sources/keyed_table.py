"""Parquet tables whose rows are replaced key by key.

A replacement writes only the rows of the keys that it touches, into a folder of its own, and
then notes these keys beside the rows. Readers take for each key the rows of its latest noted
folder. So the files of all other keys stay as they are, a stopped write leaves a folder that
nobody reads, and a table has as many files as its deliveries need, not one for every key.
Replaced rows stay on disk; load the table anew under another path to shed them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.session import copied_if_small, path_exists

DELIVERY = "_delivery"


class KeyedTable:
    """The table under ``path``, replaced by ``keys``.

    ``partition_col`` is one of the keys with few values, such as the season; filters on it
    reach the folders. Keys must not be null.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], partition_col: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.keys, self.partition_col = list(keys), partition_col

    def exists(self) -> bool:
        return path_exists(self.spark, f"{self.path}/keys")

    def _noted(self) -> DataFrame:
        """Each key with its latest delivery."""
        noted = self.spark.read.parquet(f"{self.path}/keys")
        return noted.groupBy(*self.keys).agg(F.max(DELIVERY).alias(DELIVERY))

    def current_keys(self) -> DataFrame:
        """The keys ever replaced, those left without rows included."""
        return self._noted().select(*self.keys)

    def read(self, touched: DataFrame | None = None) -> DataFrame:
        """The current rows, or those of the ``touched`` keys only."""
        schema = T.StructType.fromJson(json.loads(self.spark.read.text(f"{self.path}/schema").first()["value"]))
        stored = T.StructType([*schema, T.StructField(DELIVERY, T.StringType())])
        noted, rows = self._noted(), self.spark.read.schema(stored).parquet(f"{self.path}/rows")
        if touched is not None:
            touched = touched.select(*self.keys).distinct()
            noted = noted.join(touched, self.keys, "left_semi")
            # The few values of the partition column are looked up, so that other folders are skipped.
            values = [r[0] for r in touched.select(self.partition_col).distinct().collect()]
            rows = rows.where(F.col(self.partition_col).isin(values))
        return rows.join(copied_if_small(noted), [*self.keys, DELIVERY], "left_semi").select(*schema.fieldNames())

    def _write(self, rows: DataFrame) -> tuple[str, DataFrame]:
        """Write ``rows`` as a delivery that is not noted yet: (its name, the rows as stored)."""
        latest = self._noted().agg(F.max(DELIVERY)).first()[0] if self.exists() else None
        number = int(latest.split("-")[0]) + 1 if latest else 0
        if not path_exists(self.spark, f"{self.path}/schema"):
            text = self.spark.createDataFrame([(rows.schema.json(),)], "value string")
            text.coalesce(1).write.mode("overwrite").text(f"{self.path}/schema")
        delivery = f"{number:09d}-{uuid.uuid4().hex[:8]}"
        (rows.withColumn(DELIVERY, F.lit(delivery)).write.mode("append")
         .partitionBy(DELIVERY, self.partition_col).parquet(f"{self.path}/rows"))
        schema = T.StructType([*rows.schema, T.StructField(DELIVERY, T.StringType())])
        stored = self.spark.read.schema(schema).parquet(f"{self.path}/rows")
        return delivery, stored.where(F.col(DELIVERY) == delivery).select(*rows.columns)

    def _note(self, delivery: str, keys: DataFrame) -> None:
        noted = keys.select(*self.keys).distinct().withColumn(DELIVERY, F.lit(delivery))
        noted.write.mode("append").parquet(f"{self.path}/keys")

    def replace(self, rows: DataFrame, touched: DataFrame) -> DataFrame:
        """Replace the rows of all ``touched`` keys by ``rows``, which must hold no other key and may
        be derived from the table itself. Returns ``rows`` as stored."""
        delivery, stored = self._write(rows)
        self._note(delivery, touched)
        return stored

    def replace_all(self, rows: DataFrame) -> DataFrame:
        """Replace the whole table; returns ``rows`` as stored."""
        delivery, stored = self._write(rows)
        keys = stored.select(*self.keys)
        self._note(delivery, keys.unionByName(self.current_keys()) if self.exists() else keys)
        return stored
