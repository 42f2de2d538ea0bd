"""Find test items inside documents by size-partitioned MinHash containment search.

Comparing MinHash signatures of both sides fails when a 30-word item sits in a document of
20,000 words. So only the items are sketched: an item's sketch is its smallest shingle
hashes, as many as its size needs, and the search asks which documents hold one of them. If a
document holds the share ``containment`` of an item's n shingles, it lacks at most
(1 - containment) * n of them; a sketch of one more hash than that cannot be missed.
Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import materialize_table
from pitwall.sources.tables import read_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


def shingle_hashes(text: str, words: int = SHINGLE_WORDS) -> Column:
    """Distinct hashes of a text's word shingles; words are lower-cased runs of letters and
    digits. A text with fewer words has none."""
    parts = f"split(trim(regexp_replace(lower({text}), '[^\\\\p{{L}}\\\\p{{M}}\\\\p{{N}}]+', ' ')), ' ')"
    return F.expr(
        f"array_distinct(flatten(transform(array({parts}), w -> if(size(w) >= {words}, "
        f"transform(sequence(1, greatest(size(w) - {words - 1}, 1)), i -> xxhash64(slice(w, i, {words}))), "
        "cast(array() as array<bigint>)))))")


def contaminated(documents: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Pairs of documents (doc_id, text) and test items (item_id, text) they contain.

    Returns doc_id, item_id, n_shingles (of the item) and containment, the exact share of
    the item's distinct word shingles that the document has, for shares of ``containment``
    or more. Texts that are null or shorter than a shingle match nothing; nor do rows
    without an id. Rows that repeat an id count as one text with all their shingles. Other
    columns are ignored.
    """
    sized = materialize_table(
        items.where("item_id is not null and text is not null").select("item_id", shingle_hashes("text").alias("own"))
        .groupBy("item_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("own")))).alias("own"))
        .where("size(own) > 0")
        # One more than an item of this size may lack.
        .withColumn("sketch_size", F.floor(F.size("own") * F.lit(1 - containment) + F.lit(1e-9)).cast("int") + 1),
        "test-items")
    sketches = materialize_table(
        sized.select(F.explode(F.expr("slice(own, 1, sketch_size)")).alias("hash"), "item_id"), "test-item-sketches")
    usable = documents.where("doc_id is not null and text is not null").select("doc_id", "text")
    met = materialize_table(
        usable.select("doc_id", F.explode(shingle_hashes("text")).alias("hash")).join(sketches, "hash")
        .groupBy("doc_id").agg(F.collect_set("item_id").alias("items")), "test-item-candidates")
    held = usable.join(met, "doc_id").select("doc_id", "items", shingle_hashes("text").alias("shingles"))
    held = held.select("doc_id", F.explode("items").alias("item_id"), "shingles").join(sized, "item_id")
    shared = held.select("doc_id", "item_id", F.size("own").alias("n_shingles"),
                         F.explode_outer(F.array_intersect("own", "shingles")).alias("hash"))
    return shared.groupBy("doc_id", "item_id", "n_shingles").agg(
        (F.count_distinct("hash") / F.col("n_shingles")).alias("containment")
    ).where(F.col("containment") >= containment - 1e-9)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed documents that contain benchmark items."""
    return contaminated(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
