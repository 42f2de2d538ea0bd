"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1. For each place of the codewords a binary
classifier over letter n-grams learns to tell the languages with +1 from those with -1. A
text gets the language whose codeword fits its answers best, weighed by how reliable each
classifier is for that language; a close second marks the text as ambiguous.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.tokens import free_encoders
from pitwall.sources.tables import read_table

UNKNOWN = "und"

# Labelled documents that each language learns from at most, about; chosen by hash.
TRAINING_ROWS = 4000

# Hash places of the n-gram weights.
PLACES = 1 << 16

# A text is ambiguous when its language is less probable than this.
SURE = 0.6


def ngram_places(text: str | None) -> np.ndarray:
    """Hash places of the byte trigrams of a text, lower-cased, where letters take part."""
    data = np.frombuffer(f" {text or ''} ".lower().encode("utf-8", "surrogatepass"), np.uint8)
    letter = ((data >= 97) & (data <= 122)) | (data >= 128)
    x = np.where(letter, data, 32).astype(np.uint32)
    codes = (x[:-2] << 16) | (x[1:-1] << 8) | x[2:]
    codes = codes[letter[1:-1]]
    return (codes * np.uint32(2654435761)) >> np.uint32(16)


def codewords(n: int) -> np.ndarray:
    """(language, place) codewords of +1 and -1: every way to part up to seven languages in
    two, and for more the best of a hundred random codes."""
    if n <= 7:
        rows = [(1, *rest) for rest in itertools.product((1, -1), repeat=n - 1) if -1 in rest]
        return np.array(rows, np.int8).reshape(-1, n).T
    rng, best, gap = np.random.default_rng(3), None, -1
    for _ in range(100):
        code = rng.choice(np.array([-1, 1], np.int8), (n, int(12 * np.log2(n))))
        apart = (code[:, None] != code[None]).sum(axis=2) + np.eye(n, dtype=int) * code.shape[1]
        if apart.min() > gap and (np.abs(code.sum(axis=0)) < n).all():
            best, gap = code, apart.min()
    return best


@dataclass
class LanguageModel:
    """Languages, their codewords, the classifiers' weights and their reliability."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def answers(self, text: str | None) -> np.ndarray:
        """The classifiers' mean answer per n-gram; zero where they know nothing."""
        places = ngram_places(text)
        total = np.zeros(self.weights.shape[1])
        for k in range(0, len(places), 1 << 14):
            total += self.weights[places[k:k + (1 << 14)]].sum(axis=0)
        return total / max(1, len(places))

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, probability, ambiguous) of a whole text."""
        if not self.languages or text is None or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        loss = (self.trust * np.logaddexp(0, -8 * self.codes * self.answers(text))).sum(axis=1)
        share = np.exp(2 * (loss.min() - loss))
        share /= share.sum()
        best = int(np.argmax(share))
        return self.languages[best], float(share[best]), bool(share[best] < SURE)


def learn(documents: DataFrame, training_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from labelled documents (doc_id, text, lang); null texts and labels are left out.

    A language with more than ``training_rows`` documents is learned from about that many.
    """
    labelled = documents.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if len(languages) < 2:
        return LanguageModel(languages, np.zeros((len(languages), 0)), np.zeros((PLACES, 0)), np.zeros((len(languages), 0)))
    steps = F.create_map(*[F.lit(x) for k, v in sizes.items() for x in (k, v // training_rows + 1)])
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), steps[F.col("lang")]) == 0).select("text", "lang")

    def count(group: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(PLACES)
        for text in group["text"]:
            total += np.bincount(ngram_places(text), minlength=PLACES)
        return pd.DataFrame({"lang": [group["lang"].iloc[0]], "counts": [total.tobytes()]})

    counted = {r["lang"]: np.frombuffer(r["counts"]) for r in
               sample.groupBy("lang").applyInPandas(count, "lang string, counts binary").collect()}
    languages = sorted(counted)
    shares = np.stack([(counted[k] + 0.01) / (counted[k].sum() + 0.01 * PLACES) for k in languages])
    seen = sum(counted.values()) > 0
    codes = codewords(len(languages))
    weights = np.zeros((PLACES, codes.shape[1]), np.float32)
    for place, code in enumerate(codes.T):
        weights[:, place] = np.where(seen, np.log(shares[code > 0].mean(axis=0) / shares[code < 0].mean(axis=0)), 0)
    model = LanguageModel(languages, codes, weights, np.ones(codes.shape))

    def reliability(group: pd.DataFrame) -> pd.DataFrame:
        code = codes[languages.index(group["lang"].iloc[0])]
        right = np.mean([np.sign(model.answers(t)) == code for t in group["text"]], axis=0)
        return pd.DataFrame({"lang": [group["lang"].iloc[0]], "right": [right.tolist()]})

    right = {r["lang"]: r["right"] for r in
             sample.groupBy("lang").applyInPandas(reliability, "lang string, right array<double>").collect()}
    trust = np.array([right.get(k, [1.0] * codes.shape[1]) for k in languages]) + 1e-6
    model.trust = trust / trust.sum(axis=1, keepdims=True) * codes.shape[1]
    return model


def predicted(model: LanguageModel, text: Column) -> Column:
    """(lang_pred, score, ambiguous) of a text column. Null texts and texts without a letter
    are ``und`` with score 0."""

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        free_encoders()
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score", "ambiguous"])

    return of(text)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict the language of every landed document; a third of them, chosen by the
    checksum of doc_id, is held out from learning to measure accuracy."""
    documents = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = learn(documents.where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), predicted(model, F.col("text")).alias("found")).select(
        "doc_id", "held_out", "found.*")
