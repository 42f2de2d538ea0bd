"""Credentials in texts: a wide search, then a random forest that removes false findings."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import checkpoint_dir, materialize_table
from pitwall.sources.tables import read_table

# Labelled findings that train the forest at most, about; chosen by hash.
TRAINING_ROWS = 50_000

# Names that a credential is assigned to.
NAMES = r"passw(?:or)?d|passphrase|pwd|secret|token|api_?key|access_?key|private_?key|credential|auth"

# A whole private key with its first and last line.
PRIVATE_KEY = re.compile(
    r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----(?:(?!-----)[\w\s\\+/=:,.-])*-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----")

# The password before a url's host.
URL_PASSWORD = re.compile(r"://[^\s/:@\"'<>]*:(?P<value>[^\s/@\"'<>]+)@(?=[\w\[])")

# A value assigned to such a name, or a long run of the characters that keys are made of. In
# the query of a url a value ends before the next parameter.
ASSIGNED = re.compile(
    rf"(?i)(?P<query>[?&][\w.-]{{0,20}}?)?(?:{NAMES})\w{{0,20}}[\"']?\s*(?:=>|:=|=|:)\s*[\"']?(?:(?:bearer|basic|token)\s+)?+"
    r"(?P<value>(?(query)[^\s\"'<>&#]{6,}|[^\s\"'<>]{6,}))")
LONG_RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
NAMED = re.compile(rf"(?i){NAMES}")

# Keys whose issuer gives them a form of their own; they need no name beside them.
KNOWN_FORM = re.compile(
    r"(?<![A-Za-z0-9])(?:(?:AKIA|ASIA)[A-Z0-9]{16}|gh[opsur]_[A-Za-z0-9]{36,}|github_pat_\w{60,}|glpat-[\w-]{20,}"
    r"|xox[abeprs]-[A-Za-z0-9-]{20,}|[rs]k_live_[A-Za-z0-9]{20,}|AIza[\w-]{35}"
    r"|eyJ[\w-]{10,}\.eyJ[\w-]{10,}\.[\w-]{10,})(?![A-Za-z0-9])")

# Words that show a value to be a stand-in.
STAND_INS = re.compile(r"(?i)example|sample|dummy|placeholder|changeme|your|test|fake|xxxx")

# Words that values are compared with, learned from the texts: of so many letters, in at least
# so many texts, and at most so many of them, the most frequent first.
WORD_LETTERS = (4, 12)
WORD_TEXTS = 3
DICTIONARY_WORDS = 20_000

# Different characters that keys are made of: a longer value must repeat some.
ALPHABET = 64

FEATURES = ("length", "digits", "capitals", "changes", "repeats", "language", "in_path", "slashes", "named", "quoted", "stand_in",
            "known_form")


def common_words(documents: DataFrame) -> frozenset[str]:
    """The most frequent words of all texts, in lower case: what readable values are made of."""
    least, most = WORD_LETTERS
    pattern = rf"(?<![\p{{L}}\p{{N}}_])\p{{L}}{{{least},{most}}}(?![\p{{L}}\p{{N}}_])"
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(pattern), F.lit(0)))
    counts = documents.select(F.explode(words).alias("word")).groupBy("word").count().where(F.col("count") >= WORD_TEXTS)
    return frozenset(r["word"] for r in counts.orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect())


def share_of_words(value: str, words: frozenset[str]) -> float:
    """Share of a value's characters that lie in words, the longest word first at each place."""
    least, most = WORD_LETTERS
    value, at, inside = value.lower(), 0, 0
    while at < len(value):
        length = next((n for n in range(most, least - 1, -1) if value[at:at + n] in words), 0)
        inside += length
        at += length or 1
    return inside / len(value)


def places_in(text: str) -> list[tuple]:
    """(start, end, pattern) of every possible credential by place. Each pattern is searched in
    what the ones before it left."""
    found = []
    for pattern in (PRIVATE_KEY, URL_PASSWORD, ASSIGNED, KNOWN_FORM, LONG_RUN):
        group = "value" if "value" in pattern.groupindex else 0
        free = zip([0, *(end for *_, end, _ in found)], [*(first for first, *_ in found), len(text)])
        found += [(a + match.start(), a + match.start(group), a + match.end(group), pattern)
                  for a, b in list(free) for match in pattern.finditer(text[a:b])]
        found.sort(key=lambda place: place[:3])
    return [place[1:] for place in found]


def findings_in(text: str | None, words: frozenset[str] = frozenset()) -> list[tuple]:
    """(start, length, features...) of every possible credential in a text, by place."""
    text = text or ""
    rows = []
    for start, end, pattern in places_in(text):
        value, before, after = text[start:end], text[max(0, start - 40):start], text[end:end + 20]
        kinds = np.array([0 if c.isdigit() else 1 if c.isupper() else 2 if c.isalpha() else 3 for c in value])
        n = len(value)
        rows.append((
            start, n, float(n), float((kinds == 0).mean()), float((kinds == 1).mean()),
            float((kinds[1:] != kinds[:-1]).sum() / max(1, n - 1)), 1 - len(set(value)) / min(n, ALPHABET),
            share_of_words(value, words),
            float(pattern is not URL_PASSWORD and bool(re.search(r"[/\\.]$|://[^\s?#]*$", before))), float(value.count("/")),
            float(pattern in (URL_PASSWORD, ASSIGNED) or bool(NAMED.search(before))), float(before[-1:] in ("'", '"') and after[:1] in ("'", '"')),
            float(bool(STAND_INS.search(value))), float(pattern is PRIVATE_KEY or bool(KNOWN_FORM.search(value))),
        ))
    return rows


def possible_secrets(documents: DataFrame) -> DataFrame:
    """(doc_id, start, length, features...): every possible credential of every text."""
    words = common_words(documents)

    def search(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc_id, *found) for doc_id, text in zip(batch["doc_id"], batch["text"]) for found in findings_in(text, words)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "chars", *FEATURES])

    return documents.where("text is not null").select("doc_id", "text").mapInPandas(
        search, "doc_id long, start int, chars int, " + ", ".join(f"{f} double" for f in FEATURES))


def known_keys() -> Column:
    """Whether a finding is a key of a known form and no stand-in."""
    return (F.col("known_form") == 1) & (F.col("stand_in") == 0)


def clear_cases() -> Column:
    """Label of the findings that need no judgement, else null: 1 for keys of a known form and
    for a random value under a credential's name, 0 for stand-ins, paths and words."""
    # Random letters without digits change between small and capital ones more often than names do.
    letters = (F.col("capitals") > 0.15) & (F.col("changes") > 0.4)
    mixed = ((F.col("digits") > 0.15) & (F.col("changes") > 0.2) | letters) & (F.col("language") < 0.3)
    return (
        F.when(known_keys(), 1.0)
        # One character in 64 of a random value is a slash; paths have far more.
        .when((F.col("stand_in") == 1) | (F.col("in_path") == 1)
              | (F.col("slashes") > F.greatest(F.lit(2.0), F.col("length") / 16)), 0.0)
        .when((F.col("named") == 1) & mixed, 1.0)
        .when((F.col("digits") == 0) & (F.col("changes") < 0.1), 0.0)
    )


def judged_secrets(documents: DataFrame, labelled: DataFrame | None = None,
                   training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Find credentials in ``documents`` (doc_id, text) and judge each finding.

    ``labelled`` holds reviewed findings: the columns of ``FEATURES`` and label (1 for a true
    credential, 0 for a false finding). Without it the forest learns from the findings that
    are clear by rule (``clear_cases``) and judges all of them but the keys of a known form,
    which are true: they can be too few to learn from.

    Returns doc_id, start and length (the value's place in the text, in characters), score
    (probability of a true credential) and is_secret. Null and empty texts have no findings;
    rows that repeat a doc_id are searched each; other columns are ignored. If all labels
    are equal, or there are none, a finding is true if it is a clear case.
    """
    checkpoint_dir(documents.sparkSession)
    found = materialize_table(possible_secrets(documents), "possible-secrets")
    certain = F.lit(False) if labelled is not None else known_keys()
    labelled = labelled if labelled is not None else found.select(*FEATURES, clear_cases().alias("label"))
    labelled = labelled.where("label is not null").select(*FEATURES, "label")
    kinds = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    place = ["doc_id", "start", F.col("chars").alias("length")]
    if len(kinds) < 2:
        clear = F.coalesce(clear_cases(), F.lit(0.0))
        return found.select(*place, clear.alias("score"), (clear == 1).alias("is_secret"))
    steps = F.create_map(*[F.lit(x) for k, n in kinds.items() for x in (float(k), 2 * n // training_rows + 1)])
    sample = labelled.where(F.pmod(F.xxhash64(*FEATURES), steps[F.col("label").cast("double")]) == 0)
    forest = RandomForestClassifier(numTrees=30, maxDepth=6, seed=5)
    model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(sample)
    score = F.when(certain, 1.0).otherwise(vector_to_array("probability")[1])
    return model.transform(found).select(*place, score.alias("score"), (score >= 0.5).alias("is_secret"))


def without_secrets(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``documents`` with every true credential replaced by ``mark``; all other rows and
    columns stay as they are, but ``n_chars``, if there, follows the new text."""
    # Places belong to a row, as ids may repeat or be missing.
    numbered = documents.withColumn("_row", F.monotonically_increasing_id())
    texts = numbered.select(F.col("_row").alias("doc_id"), "text")
    found = materialize_table(judged_secrets(texts).where("is_secret"), "secrets")
    spans = found.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "length"))).alias("spans"))
    spans = materialize_table(spans.select(F.col("doc_id").alias("_found_in"), F.col("spans").alias("_spans")), "secret-spans")
    # Spans from the end on, so that earlier places stay right.
    clean = F.aggregate(
        F.reverse("_spans"), F.col("text"),
        lambda text, span: F.concat(F.substring(text, F.lit(1), span["start"]), F.lit(mark),
                                    F.substring(text, span["start"] + span["length"] + 1, F.length(text))))
    text = F.when(F.col("_spans").isNotNull(), clean).otherwise(F.col("text"))
    joined = numbered.join(spans, F.col("_row") == F.col("_found_in"), "left").withColumn("text", text)
    if "n_chars" in documents.columns:
        changed = F.when(F.col("_spans").isNotNull(), F.length("text").cast(documents.schema["n_chars"].dataType))
        joined = joined.withColumn("n_chars", F.coalesce(changed, F.col("n_chars")))
    return joined.select(*documents.columns)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """All findings in the landed documents, judged."""
    return judged_secrets(read_table(spark, base_dir, "documents"))
