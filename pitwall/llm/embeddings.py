"""Near-equal vectors by cross-polytope hashing, with exact cosine on the candidates."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.components import connected_components
from pitwall.llm.groups import each_group, join_labels, meeting_blocks
from pitwall.session import materialize_table
from pitwall.sources.tables import read_table

SIMILARITY = 0.98

# Hash tables, and cross-polytope hashes that make up one bucket of a table.
TABLES = 8
HASHES = 2


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    width, step = x.shape[1], 1
    while step < width:
        x = x.reshape(len(x), -1, 2, step)
        x = np.concatenate([x[:, :, :1] + x[:, :, 1:], x[:, :, :1] - x[:, :, 1:]], axis=2)
        x = x.reshape(len(x), width)
        step *= 2
    return x / np.sqrt(width)


def buckets(x: np.ndarray, tables: int = TABLES, hashes: int = HASHES) -> np.ndarray:
    """Bucket numbers (row, table, probe) of unit vectors; probe 0 is the home bucket.

    A hash rotates the vector by three rounds of random signs and Hadamard transform and
    takes the nearest signed axis. Each further probe replaces one hash of the bucket by its
    second nearest axis, where a near vector most likely went instead.
    """
    width = 1 << max(1, int(x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    rng = np.random.default_rng(11)
    out = np.zeros((len(x), tables, hashes + 1), np.int64)
    rows = np.arange(len(x))
    for table in range(tables):
        for place in range(hashes):
            y = x
            for _ in range(3):
                y = hadamard(y * rng.choice([-1.0, 1.0], width))
            size = np.abs(y)
            nearest = np.argmax(size, axis=1)
            axis = nearest * 2 + (y[rows, nearest] < 0)
            size[rows, nearest] = -1
            second = np.argmax(size, axis=1)
            other = second * 2 + (y[rows, second] < 0)
            for probe in range(hashes + 1):
                out[:, table, probe] = out[:, table, probe] * 2 * width + (other if probe == place + 1 else axis)
    return out


def new_pairs(vectors: np.ndarray, probes: np.ndarray, part: np.ndarray | None, table: int, bucket: int,
              similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in one bucket of a table that are similar enough.

    A pair that also meets in an earlier table, or in a smaller bucket of this one, is left
    to that bucket, and so is counted once over all of them. With ``part``, only pairs of
    different parts count.
    """
    step = max(1, (1 << 20) // len(vectors))
    for k in range(0, len(vectors), step):
        i, j = np.nonzero(vectors[k:k + step] @ vectors.T >= similarity)
        i += k
        keep = i < j if part is None else (i < j) & (part[i] != part[j])
        i, j = i[keep], j[keep]
        for earlier in range(table + 1):
            own, other = probes[i, earlier], probes[j, earlier]
            least = np.full(len(i), np.iinfo(np.int64).max)
            for probe in range(own.shape[1]):
                shared = (own[:, probe:probe + 1] == other).any(axis=1)
                least = np.where(shared, np.minimum(least, own[:, probe]), least)
            first = least == (bucket if earlier == table else np.iinfo(np.int64).max)
            i, j = i[first], j[first]
        yield i, j


def unit_rows(rows: pd.Series) -> np.ndarray:
    """Vectors as rows of length one, in double precision."""
    x = np.stack(rows.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def near_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Link vectors of the same label whose cosine is ``similarity`` or more.

    ``vectors`` has vec_id, embedding (array of float or double) and label. Returns one row
    per input row: vec_id, n_links (other rows linked directly), component_id (smallest
    vec_id reachable, its own included) and kept (vec_id = component_id). Vectors with a
    null label, and vectors that are null, empty, zero or hold null or non-finite parts,
    link with nothing; vectors of different length do not link with each other. Other
    columns are ignored.

    Equal vectors are one point that carries its number of rows. Points are compared within
    hash buckets; a pair's cosine is exact, and the hashing finds nearly all pairs.
    """
    usable = (
        "label is not null and vec_id is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0)"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    rows = vectors.select("vec_id", "embedding", "label")
    points = materialize_table(
        rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("point"), F.count(F.lit(1)).alias("n")),
        "vector-points")

    def deal(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(batch["embedding"].map(len)):
                found = buckets(unit_rows(part["embedding"]))
                yield part.assign(probes=list(found.reshape(len(part), -1)))

    kind = dict(points.dtypes)
    hashed = materialize_table(points.mapInPandas(
        deal, f"label {kind['label']}, embedding {kind['embedding']}, point long, n long, probes array<long>"),
        "vector-buckets")
    probes = HASHES + 1
    dealt = hashed.select("point", "label", F.size("embedding").alias("width"), F.posexplode("probes").alias("at", "bucket"))
    dealt = dealt.select(
        F.struct("label", "width", F.floor(F.col("at") / probes).cast("int").alias("tab"), "bucket").alias("place"), "point")

    def link(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in each_group(batches, ["label", "width", "tab", "bucket", "block"]):
            x, ids, n = unit_rows(group["embedding"]), group["point"].to_numpy(), group["n"].to_numpy()
            places = np.stack(group["probes"].to_numpy()).reshape(len(x), -1, probes)
            part = None if group["within"].iloc[0] else group["part"].to_numpy()
            links, label = np.zeros(len(x), np.int64), np.arange(len(x))
            for i, j in new_pairs(x, places, part, group["tab"].iloc[0], group["bucket"].iloc[0], similarity):
                links += np.bincount(i, n[j], len(x)).astype(np.int64) + np.bincount(j, n[i], len(x)).astype(np.int64)
                join_labels(label, i, j)
            found = np.flatnonzero(links)
            yield pd.DataFrame({"a": ids[found], "b": ids[label[found]], "links": links[found]})

    met = meeting_blocks(dealt, "place", "point").select("place.*", "point", "block", "part", "within")
    links = materialize_table(
        met.join(hashed.drop("label"), "point").repartition("label", "width", "tab", "bucket", "block")
        .sortWithinPartitions("label", "width", "tab", "bucket", "block")
        .mapInPandas(link, "a long, b long, links long"), "vector-links")
    groups = connected_components(links.select("a", "b"))
    counts = links.groupBy("a").agg(F.sum("links").alias("links"))
    known = (
        points.join(counts, points.point == counts.a, "left").join(groups, points.point == groups.node, "left")
        .select(points.label, points.embedding, (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                F.coalesce("component", "point").alias("component_id"))
    )
    return (
        rows.where(usable).join(known, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
        .unionByName(rows.where(f"not coalesce({usable}, false)").select(
            "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def vector_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of all landed embeddings."""
    return near_vectors(read_table(spark, base_dir, "embeddings"))
