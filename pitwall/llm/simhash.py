"""Near-equal documents by SimHash fingerprints, searched with vantage-point trees.

Fingerprints are cut into a few parts, with a tree for each. Two fingerprints that differ in fewer
bits than there are parts agree in one part at least, and so meet in a shard of its tree. Shards
need not overlap, and each fingerprint is copied once per part however many there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.components import connected_components
from pitwall.llm.groups import each_group, join_labels, meeting_blocks
from pitwall.llm.tokens import free_encoders
from pitwall.session import materialize_table
from pitwall.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3

# Parts of a fingerprint, at least; their up to 65,536 values each decide the trees.
MIN_PARTS = 4

# Fingerprints that one shard holds, about.
SHARD_ROWS = 10_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, as a signed integer.

    A-Z are lower-cased and words are parted by ASCII white space; every run of
    ``shingle_words`` words, repeats included, is hashed with XXH64 (seed 42), and a bit is
    set if more than half of the hashes have it. A shorter text is one run; a text without
    words has fingerprint zero.
    """
    plain = b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split())
    if not plain:
        return 0
    blanks = np.flatnonzero(np.frombuffer(plain, np.uint8) == 32)
    starts = np.concatenate([[0], blanks + 1])
    ends = np.append(blanks, len(plain))
    runs = max(1, len(starts) - shingle_words + 1)
    starts, ends, ones = starts[:runs], ends[-runs:], np.zeros(64, np.int64)
    for k in range(0, runs, 65536):
        pairs = zip(starts[k:k + 65536].tolist(), ends[k:k + 65536].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(plain[a:b], 42) for a, b in pairs], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > runs).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) for every document; see ``fingerprint``."""

    def of(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_encoders()
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "fp": [fingerprint(t, shingle_words) for t in batch["text"]]})

    return documents.select("doc_id", "text").mapInPandas(of, "doc_id long, fp long")


def distance(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """Differing bits."""
    return np.bitwise_count(a ^ b)


def grow_tree(sample: np.ndarray, total: int, shard_rows: int = SHARD_ROWS, counts: np.ndarray | None = None) -> list[tuple]:
    """A vantage-point tree over a sample of ``total`` fingerprints; ``counts`` tells how many
    each of the sample stands for, if they differ.

    Nodes are (vantage point, radius, inner node, outer node), a shard is (None, number).
    A node is split while it stands for more than ``shard_rows`` fingerprints and a radius
    parts them.
    """
    nodes: list[tuple] = []
    rng = np.random.default_rng(7)
    counts = np.full(len(sample), total / max(1, len(sample))) if counts is None else counts

    def grow(rows: np.ndarray) -> int:
        at, part = len(nodes), sample[rows]
        nodes.append((None, at))
        if len(part) > 1 and counts[rows].sum() > shard_rows:
            tries = part[rng.integers(0, len(part), 8)]
            spread = [distance(part, v) for v in tries]
            best = int(np.argmax([d.std() for d in spread]))
            radius = int(np.median(spread[best]))
            inner = spread[best] <= radius
            if 0 < inner.sum() < len(part):
                nodes[at] = (tries[best], radius, grow(rows[inner]), grow(rows[~inner]))
        return at

    grow(np.arange(len(sample)))
    return nodes


def shards_of(tree: list[tuple], points: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, shard) for every shard that a fingerprint has to be compared in.

    By the triangle inequality two fingerprints within ``max_bits`` that a node parts differ
    by ``max_bits`` at most in their distance to the vantage point. So it is enough that the
    outer one, which then lies within radius + max_bits, also goes down the inner branch:
    any two near fingerprints meet in a shard.
    """
    rows, shards = [], []
    todo = [(0, np.arange(len(points)))]
    while todo:
        at, part = todo.pop()
        if not len(part):
            continue
        if tree[at][0] is None:
            rows.append(part)
            shards.append(np.full(len(part), at))
            continue
        vantage, radius, inner, outer = tree[at]
        d = distance(points[part], vantage).astype(np.int16)
        todo += [(inner, part[d <= radius + max_bits]), (outer, part[d > radius])]
    none = [np.zeros(0, np.int64)]
    return np.concatenate(rows or none), np.concatenate(shards or none)


def near_labels(points: np.ndarray, max_bits: int, cells: int = 1 << 21) -> np.ndarray:
    """For each fingerprint the smallest position of its component within ``max_bits``.

    Works down vantage points inside the shard: only rings whose distances to the vantage
    point differ by ``max_bits`` at most are compared, block by block.
    """
    label = np.arange(len(points))

    def compare(a: np.ndarray, b: np.ndarray) -> None:
        step = max(1, cells // max(1, len(b)))
        for k in range(0, len(a), step):
            i, j = np.nonzero(distance(points[a[k:k + step], None], points[None, b]) <= max_bits)
            join_labels(label, a[k:k + step][i], b[j])

    def rings(a: np.ndarray, b: np.ndarray, depth: int, same: bool) -> None:
        if depth == 0 or len(a) * len(b) <= cells // 8:
            compare(a, b)
            return
        vantage = points[a[len(a) // 2]]
        da, db = (distance(points[x], vantage).astype(np.int16) for x in (a, b))
        by_a, by_b = np.argsort(da, kind="stable"), np.argsort(db, kind="stable")
        a, b, da, db = a[by_a], b[by_b], da[by_a], db[by_b]
        for d in np.unique(da):
            own = a[np.searchsorted(da, d):np.searchsorted(da, d, "right")]
            low = d if same else d - max_bits
            other = b[np.searchsorted(db, low):np.searchsorted(db, d + max_bits, "right")]
            if len(other):
                rings(own, other, depth - 1, False)

    every = np.arange(len(points))
    rings(every, every, 3, True)
    return label


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of ``max_bits`` bits or fewer.

    Returns one row per row of ``documents``: doc_id, fp (long) and component_id, the
    smallest doc_id of the group. Null and empty texts have fingerprint zero and are linked
    like any other; an empty table gives an empty result; other columns are ignored.

    Equal fingerprints are one point, however many documents share them. The points are
    dealt to the shards of one vantage-point tree per part and compared there on all bits; a
    shard that a common value makes too large is cut into blocks. No link is missed.
    """
    spark = documents.sparkSession
    prints = materialize_table(fingerprints(documents, shingle_words), "fingerprints")
    points = materialize_table(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprint-points")
    cuts = [64 * k // max(MIN_PARTS, max_bits + 1) for k in range(max(MIN_PARTS, max_bits + 1) + 1)]
    masks = np.array([(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])], np.uint64)
    values = [F.struct(F.lit(k).alias("part"), F.col("fp").bitwiseAND(F.lit(mask)).alias("value"))
              for k, mask in enumerate(masks.view(np.int64).tolist())]
    counted = points.select(F.explode(F.array(*values)).alias("v")).groupBy("v.part", "v.value").count().toPandas()
    counted = counted.sort_values(["part", "value"])
    trees = []
    for part in range(len(masks)):
        own = counted[counted["part"] == part]
        trees.append(grow_tree(own["value"].to_numpy(np.int64).view(np.uint64), 0, shard_rows, own["count"].to_numpy()))

    def deal(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = batch["fp"].to_numpy(np.int64).view(np.uint64)
            for part, tree in enumerate(trees):
                rows, shards = shards_of(tree, prints & masks[part], 0)
                yield batch.iloc[rows].assign(shard=shards + (part << 32))

    def link(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in each_group(batches, ["shard", "block"]):
            ids = shard["first_id"].to_numpy()
            label = near_labels(shard["fp"].to_numpy(np.int64).view(np.uint64), max_bits)
            moved = np.flatnonzero(label != np.arange(len(label)))
            yield pd.DataFrame({"a": ids[moved], "b": ids[label[moved]]})

    dealt = materialize_table(
        points.where("first_id is not null").mapInPandas(deal, "fp long, first_id long, shard long"), "fingerprint-shards")
    links = (
        meeting_blocks(dealt, "shard", "fp", 2 * shard_rows).select("fp", "first_id", "shard", "block")
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "shard", "block")
        .sortWithinPartitions("shard", "block").mapInPandas(link, "a long, b long")
    )
    groups = connected_components(links)
    named = points.join(groups, points.first_id == groups.node, "left").select(
        "fp", F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed document with its fingerprint (hexadecimal) and near-duplicate group."""
    found = near_duplicates(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
