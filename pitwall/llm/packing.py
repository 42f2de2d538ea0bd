"""Pack tokenized documents into sequences of equal length with little padding."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.tokens import encoder, free_encoders, tokenizer_file
from pitwall.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0

# Documents whose pieces are packed together, about.
GROUP_DOCUMENTS = 4096

# Texts that are encoded together.
TEXTS_AT_ONCE = 200


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each item: longest first, each into the first bin with room.

    The bins' free room is kept in a tournament tree, where a node holds the most room
    below it, so that the first fitting bin is found in a walk from the root.
    """
    order = np.argsort(-sizes, kind="stable")
    leaves = 1 << max(0, int(len(sizes) - 1).bit_length())
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets


def arrow_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Yield the groups of a partition that is sorted by ``key``, without copying their rows."""
    group: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if group and end > start and group[0].column(key)[0].as_py() != keys[start]:
                yield pa.Table.from_batches(group)
                group = []
            if end > start:
                group.append(batch.slice(start, end - start))
    if group:
        yield pa.Table.from_batches(group)


def packed_sequences(documents: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS,
                     end_id: int = END_OF_DOCUMENT, group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """Pack whole texts into sequences of at most ``sequence_tokens`` ids.

    Each document is encoded, ended with ``end_id`` and cut into full sequences and one
    rest. Pieces are dealt to random groups, about ``group_documents`` documents each, and
    packed by first-fit decreasing within the group. Returns one row per piece: doc_id,
    start (ids of its document before it), length, doc_tokens, sequence_id, offset (its
    place in the sequence) and ids (little-endian unsigned 32-bit integers). A null or empty
    text is one piece that holds the end id only; an empty table gives an empty result;
    other columns are ignored.
    """
    groups = documents.count() // group_documents + 1
    # Each task packs its share of the groups one by one.
    tasks = min(groups, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())])
        for batch in batches:
            pa.default_memory_pool().release_unused()
            # Few texts at a time become Python strings.
            for k in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = []
                part = batch.slice(k, TEXTS_AT_ONCE).to_pydict()
                for doc_id, ids in zip(part["doc_id"], encoder(tokenizer).encode(part["text"])):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    rows += [(doc_id, start, len(ids), ids[start:start + sequence_tokens].tobytes())
                             for start in range(0, len(ids), sequence_tokens)]
                yield pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_encoders()
        for group in arrow_groups(batches, "pack"):
            length = pc.binary_length(group["ids"]).to_numpy().astype(np.int64) // 4
            bins, offset = first_fit_decreasing(length, sequence_tokens)
            yield from pa.table({
                "doc_id": group["doc_id"], "start": group["start"], "length": length, "doc_tokens": group["doc_tokens"],
                "sequence_id": group["pack"].to_numpy() * (1 << 32) + bins, "offset": offset, "ids": group["ids"]}).to_batches()

    return (
        documents.select("doc_id", "text").mapInArrow(cut, "doc_id long, start long, doc_tokens long, ids binary")
        .withColumn("pack", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
        .repartitionById(tasks, (F.col("pack") % tasks).cast("int")).sortWithinPartitions("pack", "doc_id", "start")
        .mapInArrow(pack, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
    )


def document_sequences(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all landed documents; a checksum stands for each piece's ids. The tokenizer file
    defaults to byte_bpe_50k.json in TOKENIZER_DIR."""
    pieces = packed_sequences(read_table(spark, base_dir, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
