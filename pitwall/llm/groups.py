"""Comparing the rows of a bucket with each other, in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one bucket that are compared in one go; larger buckets are split in blocks.
BLOCK_ROWS = 4096


def meeting_blocks(rows: DataFrame, bucket: str, row_id: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Keep the rows of ``rows`` that share their bucket, and add ``block`` and ``within``.

    Any two rows of a bucket share at least one (bucket, block), and a block has about
    ``2 * block_rows`` rows at most: a large bucket is cut into k parts, and every pair of
    parts is a block. A row is copied k times then, which is how the comparisons of one hot
    bucket are spread over many tasks. Two rows of the same part meet in several blocks, but
    in only one that has ``within`` set. Rows alone in their bucket are left out.
    """
    sizes = rows.groupBy(bucket).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    parts = F.ceil(F.col("_rows") / block_rows)
    own = F.pmod(F.xxhash64(F.col(row_id)), parts)
    return (
        rows.join(sizes, bucket)
        .withColumn("_parts", parts)
        .withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)))
        .withColumn("block", F.least("_own", "_other") * F.col("_parts") + F.greatest("_own", "_other"))
        .withColumn("within", F.col("_own") == F.col("_other"))
        .drop("_rows", "_parts", "_other").withColumnRenamed("_own", "part")
    )


def group_numbers(rows: pd.DataFrame, keys: list[str]) -> np.ndarray:
    """0, 1, 2, ... for the runs of equal keys in sorted rows."""
    change = np.zeros(len(rows), np.int64)
    for key in keys:
        values = rows[key].to_numpy()
        change[1:] |= values[1:] != values[:-1]
    return np.cumsum(change)


def whole_groups(batches: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Cut a partition that is sorted by ``keys`` anew, so that no group spans two frames."""
    left: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        group = group_numbers(batch, keys)
        if left and any(left[-1][k].iloc[-1] != batch[k].iloc[0] for k in keys):
            yield pd.concat(left, ignore_index=True)
            left = []
        last = int(np.searchsorted(group, group[-1]))
        if last:
            yield pd.concat([*left, batch.iloc[:last]], ignore_index=True)
            left = []
        left.append(batch.iloc[last:])
    if left:
        yield pd.concat(left, ignore_index=True)


def each_group(batches: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Yield the groups of a partition that is sorted by ``keys``, one frame per group."""
    for rows in whole_groups(batches, keys):
        cuts = np.flatnonzero(np.diff(group_numbers(rows, keys))) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(rows)]):
            yield rows.iloc[start:end]


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of positions ``a`` and ``b``, pair by pair, in ``label``, which holds
    for each position the smallest position of its set."""
    while len(a):
        x, y = label[a], label[b]
        open_ = x != y
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while True:
            further = label[label]
            if (further == label).all():
                break
            label[:] = further


def cover_links(n: int, similar: Callable[[int], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the rows 0..n-1 exactly as all similar pairs would.

    ``similar(i)`` gives the rows similar to row i, itself included or not. Rows that are
    similar to an earlier centre are joined already, so first only rows that no centre reached
    become centres: a tight group costs a few comparisons a row instead of all pairs. Rows
    of different centres can be similar too. Of any two rows in different components at most
    one is in the largest, so the other rows are compared as well, until they join it.
    """
    label, open_, a, b = np.arange(n), np.ones(n, bool), [], []

    def compare(i: int) -> None:
        near = similar(i)
        open_[i] = open_[near] = False
        near = near[label[near] != label[i]]
        a.append(np.full(len(near), i))
        b.append(near)
        join_labels(label, a[-1], near)

    centres = np.zeros(n, bool)
    for i in range(n):
        if open_[i]:
            centres[i] = True
            compare(i)
    largest = int(np.bincount(label, minlength=1).argmax())
    for i in np.flatnonzero(~centres & (label != label[largest:largest + 1])).tolist():
        if label[i] != label[largest]:
            compare(i)
    none = [np.zeros(0, np.int64)]
    return np.concatenate(a or none), np.concatenate(b or none)
