"""Passages that repeat across documents, found with paragraph MinHash banding.

Repeated text often sits in the middle of an otherwise new line, where whole lines are too
different to match. So texts are cut into paragraphs at places that only the nearby words
decide: a passage is then cut alike wherever it stands. Paragraphs that share a MinHash band
are compared by the exact Jaccard similarity of their word shingles, and connected ones form
a component, of which one paragraph may stay.

A passage of some 50 words can hold few whole paragraphs, or none. So stretches of equal words
are searched as well, wherever the cuts fall: each text is sampled so densely that two texts
with enough equal words in a row always share a sampled stretch.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitwall.llm.components import connected_components
from pitwall.llm.groups import cover_links, group_numbers, meeting_blocks, whole_groups
from pitwall.session import materialize_table
from pitwall.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BAND_ROWS = 2
BAND_RECALL = 0.99

# A cut is the smallest hash among this many words to either side: paragraphs have 7 words or
# more and 13 on average.
REACH = 6

# Repeated paragraphs count when those that follow each other in a text have this many words;
# stretches of equal words are as long.
MIN_WORDS = 20

# Of so many stretches that start one word apart, one at least is sampled: 25 equal words in a
# row are always found. Two passages of more than 50 words that are similar enough have them:
# one changed word in the middle of 51 leaves 25 on either side.
SAMPLED_OF = 6

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def tune_bands(similarity: float = SIMILARITY, rows: int = BAND_ROWS, recall: float = BAND_RECALL) -> int:
    """Bands needed so that pairs of this similarity share one with this probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _powers(n: int, known: list[np.ndarray] = []) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the word hash's base and of its inverse; kept per worker."""
    if not known or len(known[0]) < n:
        bases = [np.full(max(n, 1 << 20), base) for base in (_STEP, _BACK)]
        for base in bases:
            base[0] = 1
        known[:] = [np.cumprod(base) for base in bases]
    return known[0][:n], known[1][:n]


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of all texts, and the number of words of each text. A-Z are
    lower-cased, and ASCII white space parts words."""
    plain = [b" ".join((t or "").encode("utf-8", "surrogatepass").lower().split()) for t in texts]
    counts = np.array([p.count(b" ") + 1 if p else 0 for p in plain], np.int64)
    data = np.frombuffer(b" ".join(p for p in plain if p), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64), counts
    blanks = np.flatnonzero(data == 32)
    starts, ends = np.concatenate([[0], blanks + 1]), np.append(blanks, len(data))
    powers, back = _powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(powers * (data + np.uint64(1)), out=sums[1:])
    return _mix((sums[ends] - sums[starts]) * back[starts]), counts


def paragraphs(texts: list[str | None], bands: int = 0) -> dict[str, np.ndarray]:
    """Cut texts into paragraphs. Each has the position of its ``text``, its ``first`` word,
    its number of ``words``, a ``content`` hash and ``bands`` MinHash ``keys``; the
    ``shingles`` of paragraph i start at ``offsets[i]``. Paragraphs shorter than a shingle
    are left out."""
    words, counts = word_hashes(texts)
    n = len(words)
    text_of = np.repeat(np.arange(len(texts)), counts)
    text_start = (np.cumsum(counts) - counts)[counts > 0]
    following = np.append(words[1:], np.uint64(0)) if n else words
    following[text_start[1:] - 1] = 0
    pairs = _mix(words + following * np.uint64(3))
    # Walls between the texts, so that a text is cut alike whatever stands beside it.
    place = np.arange(n) + REACH * (text_of + 1)
    walled = np.full(n + REACH * (len(texts) + 1), np.iinfo(np.uint64).max)
    walled[place] = pairs
    cut = np.ones(len(walled) - 2 * REACH, bool)
    middle = walled[REACH:len(walled) - REACH]
    for k in range(REACH):
        cut &= middle < walled[k:k + len(cut)]
        cut &= middle <= walled[k + REACH + 1:k + REACH + 1 + len(cut)]
    cut = cut[place - REACH]
    cut[text_start] = True
    first = np.flatnonzero(cut)
    size = np.diff(np.append(first, n))
    long = size >= SHINGLE_WORDS
    first, size = first[long], size[long]
    if not len(first):
        none = np.zeros(0, np.int64)
        return {"text": none, "first": none, "words": none, "content": none, "shingles": none.astype(np.uint64),
                "offsets": none, "keys": np.zeros((bands, 0), np.int64)}
    every = np.zeros(n - SHINGLE_WORDS + 1, np.uint64)
    for k in range(SHINGLE_WORDS):
        every *= np.uint64(0x100000001B3)
        every += words[k:k + len(every)]
    runs = size - SHINGLE_WORDS + 1
    offsets = np.cumsum(runs) - runs
    shingles = _mix(every[np.repeat(first - offsets, runs) + np.arange(runs.sum())])
    content = _mix(np.add.reduceat(shingles, offsets) + size.astype(np.uint64))
    keys = np.zeros((bands, len(first)), np.uint64)
    for band in range(bands):
        for row in range(BAND_ROWS):
            odd = _mix(np.array([band * BAND_ROWS + row + 1], np.uint64)) | np.uint64(1)
            least = np.minimum.reduceat(shingles * odd, offsets)
            keys[band] = _mix(keys[band] * np.uint64(31) + least + np.uint64(band))
    text = text_of[first]
    return {"text": text, "first": first - (np.cumsum(counts) - counts)[text], "words": size,
            "content": content.view(np.int64), "shingles": shingles, "offsets": offsets, "keys": keys.view(np.int64)}


def stretches(texts: list[str | None], n_words: int = MIN_WORDS) -> dict[str, np.ndarray]:
    """Sampled stretches of ``n_words`` words: the position of each one's ``text``, its
    ``first`` word and a ``content`` hash. Of every ``SAMPLED_OF`` neighbours that with the
    smallest hash is taken, so equal words give equal samples whatever stands around them."""
    words, counts = word_hashes(texts)
    runs = len(words) - n_words - SAMPLED_OF + 2
    if runs <= 0:
        none = np.zeros(0, np.int64)
        return {"text": none, "first": none, "content": none}
    powers, back = _powers(len(words))
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(powers * words, out=sums[1:])
    content = _mix((sums[n_words:] - sums[:-n_words]) * back[:len(words) - n_words + 1])
    least, at = content[:runs].copy(), np.arange(runs)
    for k in range(1, SAMPLED_OF):
        smaller = content[k:k + runs] <= least
        least[smaller] = content[k:k + runs][smaller]
        at[smaller] = np.flatnonzero(smaller) + k
    text_of, ends = np.repeat(np.arange(len(texts)), counts), np.cumsum(counts)
    inside = np.arange(runs) + n_words + SAMPLED_OF - 1 <= ends[text_of[:runs]]
    taken = np.zeros(len(content), bool)
    taken[at[inside]] = True
    first = np.flatnonzero(taken)
    text = text_of[first]
    return {"text": text, "first": first - (ends - counts)[text], "content": content[first].view(np.int64)}


def in_parts(batch: pd.DataFrame, chars: int = 2_000_000) -> Iterator[pd.DataFrame]:
    """Cut a batch of texts into runs of about so many characters."""
    sizes = batch["text"].map(lambda t: len(t or "")).to_numpy()
    part = np.cumsum(sizes) // chars
    cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(batch)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.iloc[a:b]


def paragraph_table(documents: DataFrame, bands: int) -> DataFrame:
    """(doc_id, first_word, n_words, content, keys): every paragraph of every document.

    ``keys`` is null where the same paragraph came earlier in the same batch, so that a
    passage that a third of all documents share does not fill its bands.
    """

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in in_parts(batch):
                found = paragraphs(part["text"].to_list(), bands)
                fresh = np.zeros(len(found["content"]), bool)
                fresh[np.unique(found["content"], return_index=True)[1]] = True
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].to_numpy()[found["text"]],
                    "first_word": found["first"], "n_words": found["words"], "content": found["content"],
                    "keys": [row if f else None for row, f in zip(found["keys"].T, fresh)],
                })

    return documents.where("doc_id is not null").select("doc_id", "text").mapInPandas(
        cut, "doc_id long, first_word int, n_words int, content long, keys array<long>")


def similar_in_groups(sets: list[np.ndarray], group: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the rows of each group exactly as all pairs of similar rows would.

    ``sets`` holds the rows' shingles, ``group`` their ascending group numbers. First all rows
    are compared with the first of their group at once; only groups in which some row is not
    similar to it are looked at one by one.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    # A set per row, whatever repeats: (row, shingle) once each.
    order = np.lexsort((flat := np.concatenate(sets), owner))
    flat, owner = flat[order], owner[order]
    once = np.ones(len(flat), bool)
    once[1:] = (flat[1:] != flat[:-1]) | (owner[1:] != owner[:-1])
    flat, owner = flat[once].view(np.uint64), owner[once]
    sizes = np.bincount(owner, minlength=len(sets))
    head = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    own_head = head[np.cumsum(np.isin(np.arange(len(sets)), head)) - 1]
    codes = _mix(flat + _mix(own_head.astype(np.uint64))[owner])
    shared = np.bincount(owner[np.isin(codes, codes[own_head[owner] == owner])], minlength=len(sets))
    near = shared >= similarity * (sizes + sizes[own_head] - shared) - 1e-9
    linked = np.flatnonzero(near & (own_head != np.arange(len(sets))))
    a, b = [own_head[linked]], [linked]
    ends, starts = np.append(head[1:], len(sets)), np.concatenate([[0], np.cumsum(sizes)])
    left = np.add.reduceat((~near).astype(np.int64), head)
    for start, end in zip(head[(left > 0) & (ends - head > 2)], ends[(left > 0) & (ends - head > 2)]):
        inside = slice(starts[start], starts[end])
        rows, shingles = owner[inside] - start, flat[inside]

        def similar(i: int) -> np.ndarray:
            both = np.bincount(rows[np.isin(shingles, shingles[rows == i])], minlength=end - start)
            return np.flatnonzero(both >= similarity * (sizes[start:end] + sizes[start + i] - both) - 1e-9)

        x, y = cover_links(end - start, similar)
        a.append(x + start)
        b.append(y + start)
    return np.concatenate(a), np.concatenate(b)


def near_links(documents: DataFrame, table: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between the contents of different paragraphs that are similar enough."""
    by_key = Window.partitionBy("key").orderBy("content")
    keyed = table.where("keys is not null").select(F.explode("keys").alias("key"), "content", "doc_id")
    met = materialize_table(
        keyed.withColumn("before", F.lag("content").over(by_key)).withColumn("after", F.lead("content").over(by_key))
        .withColumn("last", F.last("content").over(by_key.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("least", F.first("content").over(by_key))
        .where("least <> last or content <> least").where("before is null or before <> content")
        .select("key", "content", "doc_id"), "paragraph-bands")
    wanted = met.groupBy("content").agg(F.min("doc_id").alias("doc_id"))
    wanted = wanted.groupBy("doc_id").agg(F.collect_list("content").alias("wanted"))

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in in_parts(batch):
                found = paragraphs(part["text"].to_list())
                asked = np.isin(found["content"], np.concatenate(part["wanted"].to_list()))
                chosen = np.flatnonzero(asked)
                chosen = chosen[np.unique(found["content"][chosen], return_index=True)[1]]
                ends = np.append(found["offsets"][1:], len(found["shingles"]))
                shingles = found["shingles"].view(np.int64)
                yield pd.DataFrame({"content": found["content"][chosen], "shingles": [
                    shingles[a:b] for a, b in zip(found["offsets"][chosen].tolist(), ends[chosen].tolist())]})

    shingles = documents.select("doc_id", "text").join(wanted, "doc_id").select("text", "wanted").mapInPandas(
        read, "content long, shingles array<long>").dropDuplicates(["content"])

    def link(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["key", "block"]):
            a, b = similar_in_groups(rows["shingles"].to_list(), group_numbers(rows, ["key", "block"]), similarity)
            ids = rows["content"].to_numpy()
            yield pd.DataFrame({"a": ids[a], "b": ids[b]}).drop_duplicates()

    return (
        meeting_blocks(met.select("key", "content"), "key", "content").join(shingles, "content")
        .repartition("key", "block").sortWithinPartitions("key", "block").mapInPandas(link, "a long, b long")
    )


def repeated_stretches(documents: DataFrame, n_words: int) -> DataFrame:
    """(doc_id, first_word, n_words, component_id, copies, kept): the sampled stretches of
    ``n_words`` equal words that occur more than once."""

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in in_parts(batch):
                found = stretches(part["text"].to_list(), n_words)
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy()[found["text"]],
                                    "first_word": found["first"], "content": found["content"]})

    equal = Window.partitionBy("content")
    place = F.struct("doc_id", "first_word")
    return (
        documents.where("doc_id is not null").select("doc_id", "text")
        .mapInPandas(cut, "doc_id long, first_word int, content long")
        .withColumn("copies", F.count(F.lit(1)).over(equal)).withColumn("keep", F.min(place).over(equal))
        .where("copies > 1")
        .select("doc_id", "first_word", F.lit(n_words).alias("n_words"), F.col("content").alias("component_id"),
                "copies", (place == F.col("keep")).alias("kept"))
    )


def repeated_passages(documents: DataFrame, similarity: float = SIMILARITY, min_words: int = MIN_WORDS) -> DataFrame:
    """Find the paragraphs that occur more than once, equal or nearly so, and the stretches
    of ``min_words`` equal words, which also reach over the edges of paragraphs.

    Returns one row per repeated paragraph or stretch: doc_id, first_word and n_words (its
    place, in words from 0), component_id (equal for those that are linked), copies (members
    of the component) and kept: true for the first one by doc_id and place, false for those
    to remove. Rows of one text may overlap. Repeated paragraphs that follow each other in a
    text must have ``min_words`` words together; chance repeats of a phrase are shorter. Null, empty and short texts and
    rows without doc_id have no paragraphs; rows that repeat a doc_id count as one more text.
    """
    table = materialize_table(paragraph_table(documents, tune_bands(similarity)), "paragraphs")
    groups = connected_components(near_links(documents, table, similarity))
    counts = table.groupBy("content").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "first_word")).alias("place"))
    named = counts.join(groups, counts.content == groups.node, "left").select(
        "content", "n", "place", F.col("component").alias("linked"))
    # Linked paragraphs are few; the others are their own component.
    several = named.where("linked is not null").groupBy("linked").agg(
        F.sum("n").alias("copies"), F.min("place").alias("keep"))
    repeated = (
        named.where("linked is null and n > 1")
        .select("content", F.col("content").alias("component_id"), F.col("n").alias("copies"), F.col("place").alias("keep"))
        .unionByName(named.where("linked is not null").join(several, "linked")
                     .select("content", F.col("linked").alias("component_id"), "copies", "keep"))
    )
    found = table.drop("keys").join(repeated, "content")
    in_text = Window.partitionBy("doc_id").orderBy("first_word")
    last_end = F.lag(F.col("first_word") + F.col("n_words")).over(in_text)
    runs = found.withColumn("new", F.when(last_end == F.col("first_word"), 0).otherwise(1))
    runs = runs.withColumn("run", F.sum("new").over(in_text))
    words = F.sum("n_words").over(Window.partitionBy("doc_id", "run"))
    similar = runs.withColumn("run_words", words).where(F.col("run_words") >= min_words).select(
        "doc_id", "first_word", "n_words", "component_id", "copies",
        (F.struct("doc_id", "first_word") == F.col("keep")).alias("kept"))
    return similar.unionByName(repeated_stretches(documents, min_words))


def passage_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """The repeated passages of all landed documents."""
    return repeated_passages(read_table(spark, base_dir, "documents"))
