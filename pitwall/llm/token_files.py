"""Token ids in a word-aligned binary format (Simple-8b), written and read by Spark.

Each document is one record of a Parquet table: its ids in blocks of ``BLOCK`` ids, each
block a run of 64-bit words. The upper four bits of a word select how many ids it packs and
how wide they are; selector 0 is an escape, after which the next word is one plain id. A
record starts with the number of ids and the place of each block's first word, so that all
blocks are coded and decoded side by side.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.tokens import encoder, tokenizer_file
from pitwall.session import new_work_path
from pitwall.sources.tables import read_table

BLOCK = 256

# Ids per word by selector 1..15, most first; each id gets 60 // count bits.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)

END_OF_DOCUMENT = 2


def pack(documents: list[np.ndarray]) -> list[bytes]:
    """One record for each array of unsigned ids."""
    sizes = np.array([len(d) for d in documents], np.int64)
    blocks = -(-sizes // BLOCK)
    total = int(blocks.sum())
    first_block = np.cumsum(blocks) - blocks
    ids = np.zeros((total, BLOCK), np.uint64)
    if total:
        flat = np.concatenate(documents).astype(np.uint64)
        ids.ravel()[np.arange(len(flat)) + np.repeat(first_block * BLOCK - (np.cumsum(sizes) - sizes), sizes)] = flat
    held = np.full(total, BLOCK)
    filled = blocks > 0
    held[(first_block + blocks - 1)[filled]] = (sizes - (blocks - 1) * BLOCK)[filled]

    # choice: for every id the first selector whose next ids all fit; ids past a block's end
    # count as zero. A width may come out one too large above 2**53, which is safe.
    room = np.zeros((total, BLOCK + COUNTS[0]), np.uint64)
    room[:, :BLOCK] = ids
    widest = {1: np.frexp(room.astype(np.float64))[1].astype(np.uint8)}
    choice = np.zeros((total, BLOCK), np.int8)
    for size in (2, 4, 8, 16, 32):
        half = widest[size // 2]
        widest[size] = np.maximum(half[:, :-(size // 2)], half[:, size // 2:])
    for selector in range(len(COUNTS), 0, -1):
        count = COUNTS[selector - 1]
        half = 1 << (count.bit_length() - 1)
        largest = np.maximum(widest[half][:, :BLOCK], widest[half][:, count - half:count - half + BLOCK])
        np.putmask(choice, largest <= 60 // count, selector)

    words, owner = [], []
    open_, at = np.arange(total), np.zeros(total, np.int64)
    while len(open_):
        selector = choice[open_, at]
        word = np.zeros(len(open_), np.uint64)
        for s in np.unique(selector):
            mine = np.flatnonzero(selector == s)
            if s == 0:
                continue
            count, bits = COUNTS[s - 1], 60 // COUNTS[s - 1]
            values = room[open_[mine][:, None], at[mine][:, None] + np.arange(count)]
            word[mine] = np.bitwise_or.reduce(values << (np.arange(count) * bits).astype(np.uint64), axis=1)
            word[mine] |= np.uint64(int(s) << 60)
        words.append(word)
        owner.append(open_)
        plain = selector == 0
        if plain.any():
            words.append(ids[open_[plain], at[plain]])
            owner.append(open_[plain])
        at = at + np.where(plain, 1, np.array((1, *COUNTS))[selector])
        more = at < held[open_]
        open_, at = open_[more], at[more]
    if total:
        owner_all = np.concatenate(owner)
        order = np.argsort(owner_all, kind="stable")
        stream, per_block = np.concatenate(words)[order], np.bincount(owner_all, minlength=total)
    else:
        stream, per_block = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    starts = np.concatenate([[0], np.cumsum(per_block)])
    out = []
    for size, block, n in zip(sizes, first_block, blocks):
        own = starts[block:block + n + 1] - starts[block] if n else np.zeros(1, np.int64)
        out.append(np.uint64(size).tobytes() + own.astype("<u4").tobytes()
                   + stream[starts[block]:starts[block + n]].astype("<u8").tobytes())
    return out


def unpack(records: list[bytes]) -> list[np.ndarray]:
    """The ids of each record; the inverse of ``pack``."""
    sizes = np.array([int.from_bytes(r[:8], "little") for r in records], np.int64)
    blocks = -(-sizes // BLOCK)
    if not blocks.sum():
        return [np.zeros(0, np.uint64) for _ in records]
    heads = [np.frombuffer(r, "<u4", n + 1, 8).astype(np.int64) for r, n in zip(records, blocks.tolist())]
    words = np.concatenate([np.frombuffer(r, "<u8", -1, 12 + 4 * n) for r, n in zip(records, blocks.tolist())])
    per_block = np.concatenate([np.diff(h) for h in heads])
    selector = (words >> np.uint64(60)).astype(np.int64)
    plain = np.zeros(len(words), bool)
    # A word after an escape is a plain id, whatever its upper bits say.
    for k in np.flatnonzero(selector == 0).tolist():
        if not plain[k]:
            plain[k + 1] = True
    count = np.where(plain, 1, np.array((0, *COUNTS, 0))[selector])
    before = np.cumsum(count) - count
    # A block's last word may have zeros over, so blocks are unpacked into wider rows.
    width = BLOCK + COUNTS[0]
    first = np.cumsum(per_block) - per_block
    place = before + np.repeat(np.arange(len(per_block)) * width - before[first], per_block)
    room = np.zeros(len(per_block) * width, np.uint64)
    for s in np.unique(selector[~plain & (selector > 0)]):
        mine = np.flatnonzero((selector == s) & ~plain)
        bits = 60 // COUNTS[s - 1]
        for k in range(COUNTS[s - 1]):
            room[place[mine] + k] = (words[mine] >> np.uint64(k * bits)) & np.uint64((1 << bits) - 1)
    room[place[plain]] = words[plain]
    ids = room.reshape(-1, width)[:, :BLOCK].ravel()
    starts = (np.cumsum(blocks) - blocks) * BLOCK
    return [ids[a:a + n] for a, n in zip(starts.tolist(), sizes.tolist())]


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = END_OF_DOCUMENT) -> None:
    """Encode every whole text and write the ids at ``path`` in ascending doc_id order.

    The table's rows are part and place (ids of the part before the document), doc_id,
    n_tokens and record; parts follow each other in doc_id order. Null texts are empty;
    every document ends with ``end_id``; other columns are ignored.
    """

    def code(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            for k in range(0, len(batch), 1000):
                rows = batch.iloc[k:k + 1000]
                ids = [np.append(x, np.uint32(end_id)) for x in encoder(tokenizer).encode(rows["text"].to_list())]
                sizes = np.array([len(x) for x in ids])
                yield pd.DataFrame({"part": part, "place": place + np.cumsum(sizes) - sizes,
                                    "doc_id": rows["doc_id"].to_numpy(), "n_tokens": sizes, "record": pack(ids)})
                place += int(sizes.sum())

    (
        documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInPandas(code, "part int, place long, doc_id long, n_tokens long, record binary")
        .write.option("compression", "none").parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: doc_id, start (ids of all documents before it), n_tokens and
    ids (little-endian unsigned 32-bit integers)."""
    files = spark.read.parquet(path)
    # One row per written part, so this stays small.
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    starts, total = [], 0
    for row in parts:
        starts.append((row["part"], total))
        total += row["n"]

    def decode(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = dict(starts)
        for batch in batches:
            for k in range(0, len(batch), 1000):
                rows = batch.iloc[k:k + 1000]
                yield pd.DataFrame({
                    "doc_id": rows["doc_id"], "start": rows["place"] + rows["part"].map(first), "n_tokens": rows["n_tokens"],
                    "ids": [x.astype("<u4").tobytes() for x in unpack(rows["record"].to_list())]})

    return files.mapInPandas(decode, "doc_id long, start long, n_tokens long, ids binary")


def document_tokens(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all landed documents as token files and read them back, with a checksum of each
    document's ids. The tokenizer file defaults to word_bpe_49k.json in TOKENIZER_DIR."""
    path = new_work_path(spark, "token-files")
    write_token_files(read_table(spark, base_dir, "documents"), path, tokenizer or tokenizer_file("word_bpe_49k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
