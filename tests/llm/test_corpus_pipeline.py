"""The corpus pipeline accounts for every row, also where ids repeat or are missing."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from pitwall.llm.tokens import encoder, tokenizer_file

from llm.helpers import text


def test_every_row_is_kept_masked_or_dropped_for_a_reason(spark, tmp_path):
    # Made-up texts; the key has the form of a credential but is not one.
    item, key = text(900, 40), "AKIA" + "Q7RX2M9KPL4ZT8WB"
    plain = [text(i, 80) for i in range(1, 30)]
    rows = [(i, t, "en" if i % 2 else "de") for i, t in enumerate(plain)]
    kept = [*plain]
    rows += [(5, text(50, 90), None), (None, text(51, 90), None), (None, text(52, 90), "en")]  # Repeated and missing ids.
    kept += [text(i, 90) for i in (50, 51, 52)]
    rows += [(5, plain[1], "en"), (None, plain[2], "en"), (7, plain[7], "en")]  # Copies.
    rows += [(5, f"{text(53, 30)} {item} {text(54, 30)}", "en"), (None, item, "en")]  # Benchmark passages.
    rows += [(60, None, "en"), (None, "", "en"), (61, "12 34 !", "en")]  # No language.
    rows += [(None, f"{text(55, 40)} aws_key = {key} {text(56, 40)}", "en"), (5, text(57, 80), "en")]
    kept += [f"{text(55, 40)} aws_key = [secret] {text(56, 40)}", text(57, 80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs = docs.selectExpr("*", "'made up' as source", "cast(length(text) as long) as n_chars")
    docs.coalesce(2).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = encoder(tokenizer_file("byte_bpe_50k.json")).encode(kept)
    expected = sorted(zlib.crc32(np.append(x, np.uint32(0)).astype("<u4").tobytes()) for x in ids)
    assert all(p.start == 0 and p.length == p.doc_tokens for p in pieces)
    assert sorted(zlib.crc32(bytes(p.ids)) for p in pieces) == expected


@pytest.mark.parametrize("stage", ["identify_language", "drop_near_duplicates", "mask_secrets", "pack_sequences"])
def test_python_gets_few_documents_at_once(spark, tmp_path, stage):
    def count(batches):
        for batch in batches:
            yield pa.record_batch({"rows": pa.array([batch.num_rows], pa.int64())})

    docs = spark.createDataFrame([(1, text(1, 80), "en", 1)], "doc_id long, text string, lang string, n_chars long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000)
    getattr(corpus_pipeline, stage)(spark, docs, str(tmp_path))
    sizes = [r["rows"] for r in spark.range(0, 2_500, 1, 1).mapInArrow(count, "rows long").collect()]
    assert sum(sizes) == 2_500 and max(sizes) <= 1_000
