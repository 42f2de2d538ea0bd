"""Ranked lexical search: the best documents for each query item, with exact integer scores.

The terms of all items are shared out to a few owners, rare terms first. Items travel in
bundles from owner to owner. A bundle carries the scores that its items have so far, document
by document; each owner adds what its own terms contribute. Before a bundle moves on, it drops
documents that the terms still to come cannot lift into the best ones any more.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitwall.session import materialize_table
from pitwall.sources.tables import read_table

# An owner holds the terms that occur in up to this share of the documents (and in more than the
# owner before it).
OWNERS = (0.001, 0.01, 0.1, 1.0)

# Items that travel together, and term entries of the documents that one task compares them with.
BUNDLE_ITEMS, BLOCK_POSTINGS = 500, 500_000

# Term entries are passed on to Spark in batches of about this size.
BATCH_TERMS = 200_000

# No term contributes more than its weight times this, whatever its number of occurrences.
FULL_SHARE = 1_000_000

# Words are runs of ASCII letters and digits and of all other characters from U+0080 on; only
# A-Z are lower-cased. In UTF-8 the latter have no byte below 0x80.
_LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def term_counts(text: str | None) -> Counter:
    """Occurrences of each term (UTF-8 bytes) in a text; a missing text has none."""
    return Counter((text or "").encode().translate(_LETTERS).split())


def term_entries(rows: DataFrame) -> DataFrame:
    """One row (row, id, n_terms, term, tf) per text and distinct term of ``rows`` (row, id, text).
    ``n_terms`` counts all terms of the text; a row with an empty term and tf 0 stands for the
    text itself. Texts without terms have no row."""
    schema = pa.schema([("row", pa.int64()), ("id", pa.int64()), ("n_terms", pa.int64()), ("term", pa.string()), ("tf", pa.int64())])

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch() -> pa.RecordBatch:
            sizes = [len(c) + 1 for _, _, c in found]
            return pa.record_batch([
                np.repeat([row for row, _, _ in found], sizes), np.repeat([i for _, i, _ in found], sizes),
                np.repeat([c.total() for _, _, c in found], sizes),
                pa.array([t for _, _, c in found for t in (b"", *c)], pa.binary()).cast(pa.string()),
                pa.array([n for _, _, c in found for n in (0, *c.values())], pa.int64())], schema)

        found: list[tuple[int, int, Counter]] = []
        held = 0
        for rows in batches:
            for row, key, text in zip(rows["row"].to_pylist(), rows["id"].to_pylist(), rows["text"]):
                if counts := term_counts(text.as_py()):
                    found.append((row, key, counts))
                    held += len(counts)
                if held > BATCH_TERMS:
                    yield batch()
                    found, held = [], 0
        if found:
            yield batch()

    return rows.mapInArrow(entries, "row long, id long, n_terms long, term string, tf long")


CARRIED = "bundle long, block long, item_id long, row long, doc_id long, score long"


def add_contributions(key: tuple, items: pd.DataFrame, postings: pd.DataFrame, top: int, last: bool) -> pd.DataFrame:
    """Scores of one bundle over one block of documents (``key``) after an owner has added its part.

    ``items`` holds the bundle: rows with a term (item_id, term_no, weight, rest) and rows with
    a score so far (item_id, row, doc_id, score). ``rest`` bounds what later owners can add.
    """
    carried, wanted = items[items["term_no"].isna()], items[items["term_no"].notna()]
    rows, first = np.unique(np.concatenate([carried["row"], postings["row"]]).astype(np.int64), return_index=True)
    doc_ids = np.concatenate([carried["doc_id"], postings["doc_id"]]).astype(np.int64)[first]
    postings = postings.sort_values("term_no", kind="stable")
    terms, places = postings["term_no"].to_numpy(), np.searchsorted(rows, postings["row"].to_numpy())
    shares = postings["share"].to_numpy()
    wanted_by, carried_by = dict(list(wanted.groupby("item_id"))), dict(list(carried.groupby("item_id")))
    found = []
    for item in sorted(wanted_by.keys() | carried_by.keys()):
        scores, rest = np.zeros(len(rows), np.int64), None
        if (own := carried_by.get(item)) is not None:
            scores[np.searchsorted(rows, own["row"].to_numpy(np.int64))] = own["score"]
        if (own := wanted_by.get(item)) is not None:
            rest = int(own["rest"].iloc[0])
            numbers = own["term_no"].to_numpy(np.int64)
            starts, ends = np.searchsorted(terms, numbers), np.searchsorted(terms, numbers, "right")
            for start, end, weight in zip(starts, ends, own["weight"].to_numpy(np.int64)):
                scores[places[start:end]] += weight * shares[start:end]
        hits = np.flatnonzero(scores)
        if last:
            hits = hits[np.lexsort((rows[hits], doc_ids[hits], -scores[hits]))[:top]]
        elif rest is not None and len(hits) > top:
            least = np.partition(scores[hits], -top)[-top]
            hits = hits[scores[hits] + rest >= least]
        found.append(pd.DataFrame({"item_id": item, "row": rows[hits], "doc_id": doc_ids[hits], "score": scores[hits]}))
    result = pd.concat(found) if found else pd.DataFrame(columns=["item_id", "row", "doc_id", "score"])
    return result.assign(bundle=key[0], block=key[1])[[field.split()[0] for field in CARRIED.split(", ")]]


def _step(top: int, last: bool) -> Callable[[tuple, pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    return lambda key, items, postings: add_contributions(key, items, postings, top, last)


def best_documents(documents: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` best documents (doc_id, text) for each item (item_id, text).

    Returns item_id, rank (from 1), doc_id and score; documents without any of an item's terms
    are left out, so an item may have fewer rows or none. Equal scores rank by doc_id.

    With N documents that have terms, L terms in all of them and df documents that hold a
    term, the term weighs w = floor(1000 ln((2N + 2) / (2df + 1))). In a document of n terms that
    holds it tf times it adds w * (10^9 tf div (1000 tf + 8m)), where m = 10 + 90nN div L.

    Rows without an id are left out. Rows that repeat a doc_id are documents of their own; texts
    that repeat an item_id belong to one item. Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = items.where("item_id is not null").select(F.lit(0).cast("long").alias("row"), F.col("item_id").cast("long").alias("id"), "text")
    asked = materialize_table(term_entries(texts).select(F.col("id").alias("item_id"), "term").distinct(), "search-items")
    numbers = materialize_table(asked.select("term").distinct().select("term", F.monotonically_increasing_id().alias("term_no")),
                                "search-terms")
    texts = documents.where("doc_id is not null").select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("id"), "text")
    postings = materialize_table(term_entries(texts).join(numbers, "term").drop("term").withColumnRenamed("id", "doc_id"),
                                 "search-postings")
    whole = F.col("tf") == 0
    n, length, entries = postings.agg(F.count_if(whole), F.sum(F.when(whole, F.col("n_terms"))), F.count(F.lit(1))).first()
    if not n:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")

    holders = F.floor(1000 * F.log(F.lit(2.0 * n + 2) / (2 * F.count(F.lit(1)) + 1))).alias("weight")
    owner = sum((F.count(F.lit(1)) > share * n).cast("int") for share in OWNERS[:-1]).alias("owner")
    weights = postings.where(~whole).groupBy("term_no").agg(holders, owner).where("weight > 0")
    bundles = asked.select("item_id").distinct().count() // BUNDLE_ITEMS + 1
    wanted = materialize_table(
        asked.join(numbers, "term").join(weights, "term_no")
        .select("item_id", "term_no", "weight", "owner", F.pmod(F.xxhash64("item_id"), F.lit(bundles)).alias("bundle")), "search-weights")
    blocks = entries // BLOCK_POSTINGS + 1
    saturation = F.expr(f"1000000000 * tf div (1000 * tf + 8 * (10 + 90 * n_terms * {n} div {length}))")
    shared = postings.where(~whole).select("term_no", "row", "doc_id", saturation.alias("share"),
                                           F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block"))

    carried = spark.createDataFrame([], CARRIED)
    for number in range(len(OWNERS)):
        last = number == len(OWNERS) - 1
        later = wanted.groupBy("item_id").agg(
            F.sum(F.when(F.col("owner") > number, F.col("weight")).otherwise(0) * FULL_SHARE).alias("rest"))
        own = wanted.where(F.col("owner") == number)
        bundle = own.join(later, "item_id").select(
            "bundle", "item_id", "term_no", "weight", "rest",
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
        ).unionByName(carried, allowMissingColumns=True)
        held = shared.join(own.select("term_no", F.col("bundle").alias("bundle")).distinct(), "term_no")
        carried = materialize_table(
            bundle.groupBy("bundle", "block").cogroup(held.groupBy("bundle", "block"))
            .applyInPandas(_step(top, last), CARRIED), "search-scores")
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id", "row")
    return carried.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top).select(
        "item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best of all landed documents for each benchmark item."""
    return best_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
