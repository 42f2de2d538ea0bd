"""The corpus pipeline: from landed documents to packed token sequences.

Each stage takes (spark, docs, base_dir), works on all documents that the stage before kept,
and returns the columns of ``documents``; the last one returns packed sequences. ``run``
writes each stage's result as Parquet and reads it back, so a lost executor or a stopped run
costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import contamination, languages, packing, secrets, simhash
from pitwall.llm.tokens import tokenizer_file
from pitwall.session import materialize_table, small_batches
from pitwall.sources.tables import read_table


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row: ids may repeat or be missing, and a stage decides
    on rows. A stored table gives its rows the same numbers whenever it is read."""
    return docs.withColumn("_row", F.monotonically_increasing_id())


def identify_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents in which no language can be found (null texts and texts without letters),
    and give the predicted language to those without one.

    Without any labelled document no language is learned; all texts with letters stay then.
    """
    small_batches(spark)
    model = languages.learn(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", languages.predicted(model, F.col("text"))["lang_pred"])
    known = found.where(F.col("_found") != languages.UNKNOWN)
    return known.withColumn("lang", F.coalesce("lang", "_found")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-equal ones, the first in the table."""
    small_batches(spark)
    rows = numbered(docs)
    groups = simhash.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    repeats = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_row"))
    return rows.join(repeats, "_row", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    rows = numbered(docs)
    texts = rows.select(F.col("_row").alias("doc_id"), "text")
    leaks = contamination.contaminated(texts, read_table(spark, base_dir, "benchmark"))
    leaks = materialize_table(leaks.select(F.col("doc_id").alias("_row")).distinct(), "leaks")
    return rows.join(leaks, "_row", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    small_batches(spark)
    return secrets.without_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenize and pack the documents into training sequences."""
    small_batches(spark)
    return packing.packed_sequences(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the landed documents."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_table(stage(spark, docs, base_dir), f"corpus-{name}")
    return docs
