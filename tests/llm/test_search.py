"""Ranked search against a plain computation of the same scores."""

import math
import random
import re
from collections import Counter

import pytest

from pitwall.llm import search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {upper: upper + 32 for upper in range(65, 91)}


def terms(text):
    return WORD.findall((text or "").translate(LOWER))


def expected(documents, items, top=10):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in documents]
    counted = [(doc_id, counts) for doc_id, counts in counted if counts]
    n, length = len(counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, counts in counted for t in counts)
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, counts in counted:
            m = 100 - 90 + 90 * counts.total() * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                        for t in set(terms(text)) if counts[t])
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return rows


def found(spark, documents, items):
    docs = spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "'x' as term", "1 as score")
    asked = spark.createDataFrame(items, "item_id long, text string")
    return sorted(tuple(r) for r in search.best_documents(docs, asked).collect())


@pytest.mark.parametrize("block_postings, bundle_items", [(300, 7), (10**6, 500)])
def test_equals_scores_of_all_documents(spark, monkeypatch, block_postings, bundle_items):
    monkeypatch.setattr(search, "BLOCK_POSTINGS", block_postings)
    monkeypatch.setattr(search, "BUNDLE_ITEMS", bundle_items)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["The", "ÉTÉ", "été", "x y", "größe", "A1"]
    weights = [1 / (i + 1) for i in range(len(words))]

    def text(n):
        return rng.choice([" ", "\n", "-"]).join(rng.choices(words, weights, k=n))

    documents = [(i, text(rng.choice([1, 5, 40, 200]))) for i in rng.sample(range(-100, 10**6), 400)]
    documents += [(10**15 + i, documents[0][1]) for i in range(30)] + [(5, None), (6, ""), (7, "?!"), (8, "rare " * 3000)]
    items = [(i, text(rng.choice([1, 3, 20]))) for i in range(25)]
    items += [(100, None), (101, "..."), (102, "unseen"), (103, "rare the"), (104, documents[0][1]), (105, "w0 w0 w1")]
    assert found(spark, documents, items) == sorted(expected(documents, items))


def test_missing_ids_and_empty_tables(spark):
    assert found(spark, [], [(1, "a")]) == [] and found(spark, [(1, "a b")], []) == []
    documents = [(1, "a b"), (None, "a a a"), (2, "c"), (3, "d"), (1, "a b")]
    rows = found(spark, documents, [(1, "a"), (None, "a"), (1, "d")])
    assert [(r[0], r[1], r[2]) for r in rows] == [(1, 1, 3), (1, 2, 1), (1, 3, 1)]
