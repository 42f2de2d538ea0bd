"""Personal data in texts, and the words that give it away.

Addresses and numbers are found by their form. Masking them is not enough: a name that stands
beside one address in every text reveals it. So the corpus tells how much of an entity's
information each nearby word holds, from how often the two occur in one line. Words that hold
most of it are replaced by a general label, those that hold nearly all of it are removed.
Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import materialize_table
from pitwall.sources.tables import read_table

# Forms of personal data, in the order in which findings at one place are listed. Possessive
# runs and look-behinds match the same places as plain runs would, but in linear time and without
# deep recursion on very long runs.
_NAME = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{_NAME})){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
PATTERNS = {
    "email": EMAIL,
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Kind of the words that reveal a finding.
HINT = "hint"

# Words on each side of a finding that can reveal it, and different lines in which they must meet.
NEAR_WORDS, MIN_LINES = 8, 3

# Shares of an entity's information from which on a word is generalised or removed.
GENERALISE, REMOVE = 0.6, 0.9

# A length beyond that of any array or text, to take all that is left.
ALL = 2**30

SPANS = "array<struct<start:int,end:int,value:string>>"


def places(text: Column, pattern: Column | str) -> Column:
    """Start, end (in characters, end exclusive) and value of each match of a pattern."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    between_and_match = F.arrays_zip(F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)))

    def add(so_far: Column, pair: Column) -> Column:
        start = so_far["at"] + F.length(pair["0"])
        end = start + F.length(pair["1"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["1"].alias("value"))
        return F.when(pair["1"].isNull(), so_far).otherwise(
            F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(span)).alias("spans")))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.aggregate(between_and_match, nothing, add)["spans"]


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), F.call_function("luhn_check", digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _span(span: Column, order: int, kind: str, value: Column) -> Column:
    return F.struct(span["start"].alias("start"), F.lit(order).alias("order"), span["end"].alias("end"),
                    F.lit(kind).alias("kind"), value.alias("value"))


def personal_data(text: Column) -> Column:
    """All findings in a text: array of (start, order, end, kind, value), sorted. ``order`` is
    the place of the kind in ``PATTERNS``."""

    def of_kind(order: int, kind: str) -> Column:
        valid = F.filter(places(text, PATTERNS[kind]), lambda span: _valid(kind, span["value"]))
        return F.transform(valid, lambda span: _span(span, order, kind, span["value"]))

    return F.array_sort(F.concat(*[of_kind(order, kind) for order, kind in enumerate(PATTERNS)]))


def _words(text: Column) -> Column:
    """Words of two letters or more in lower case, e-mail addresses left out."""
    return F.regexp_extract_all(F.lower(F.regexp_replace(text, EMAIL, " ")), F.lit(r"[\p{L}\p{M}]{2,}"), F.lit(0))


def nearby_words(lines: DataFrame) -> DataFrame:
    """(row, line, entity, word): words near the personal data in ``lines`` (row, text).

    ``line`` is a digest, ``entity`` the finding without its punctuation. A word belongs to the
    findings of a kind that stand next to it, so there are no more pairs than twice
    ``NEAR_WORDS`` for each finding.
    """

    def of_kind(kind: str) -> Column:
        between = F.split("text", PATTERNS[kind], -1)
        matches = F.regexp_extract_all("text", F.lit(PATTERNS[kind]), F.lit(0))
        beside = F.arrays_zip(matches, between, F.slice(between, 2, ALL))

        def entity(x: Column) -> Column:
            plain = F.lower(x["0"]) if kind == "email" else F.regexp_replace(x["0"], "[^0-9.]", "")
            before = F.slice(F.reverse(_words(F.substring(x["1"], -200, 200))), 1, NEAR_WORDS)
            after = F.slice(_words(F.substring(x["2"], 1, 200)), 1, NEAR_WORDS)
            return F.struct(F.concat(F.lit(f"{kind}:"), plain).alias("entity"), F.concat(before, after).alias("words"))

        return F.transform(F.filter(beside, lambda x: x["0"].isNotNull() & _valid(kind, x["0"])), entity)

    found = F.explode(F.concat(*map(of_kind, PATTERNS)))
    each = lines.select("row", F.xxhash64("text").alias("line"), found.alias("found"))
    return each.select("row", "line", "found.entity", F.explode("found.words").alias("word")).distinct()


def disclosures(near: DataFrame, texts: DataFrame) -> DataFrame:
    """(entity, word, share): how much of an entity's information a nearby word holds.

    With N lines in all ``texts`` (each text's repeated lines once), of which c hold the entity, w
    the word and b the word near the entity, the word tells log(bN / cw) of the log(N / c) that
    identify the entity: 1 if it occurs nowhere else, 0 if it is as frequent as anywhere. Pairs
    that meet in fewer than ``MIN_LINES`` different lines are left out: copies of one line prove
    nothing.
    """
    entities = near.select("entity", "row", "line").distinct().groupBy("entity").agg(F.count(F.lit(1)).alias("c"))
    both = near.groupBy("entity", "word", "line").agg(F.count(F.lit(1)).alias("b")).groupBy("entity", "word").agg(
        F.sum("b").alias("b"), F.count(F.lit(1)).alias("lines")).where(F.col("lines") >= MIN_LINES)
    both = materialize_table(both.join(entities, "entity"), "private-pairs")
    lines = F.array_distinct(F.split("text", "\n"))
    total = texts.agg(F.sum(F.size(lines))).first()[0]
    words = (
        texts.select(F.explode(lines).alias("text")).select(F.explode(F.array_distinct(_words(F.col("text")))).alias("word"))
        .join(both.select("word").distinct(), "word").groupBy("word").agg(F.count(F.lit(1)).alias("w"))
    )
    share = 1 - F.try_divide(F.log(F.col("w") / F.col("b")), F.log(F.lit(float(total or 0)) / F.col("c")))
    return both.join(words, "word").select("entity", "word", share.alias("share"))


def private_spans(documents: DataFrame) -> DataFrame:
    """Personal data and revealing words of all ``documents`` (doc_id, text).

    Returns one row per row of ``documents``: doc_id, text (null where nothing was found) and
    spans, an array of (start, order, end, kind, value), sorted; places count characters, the end
    is exclusive. Kinds are those of ``PATTERNS`` and, last, ``hint`` for words to generalise
    or remove, whose value is the label to put there. Hints are sought in texts that hold the
    entity near them. A missing text is empty; ids may be missing or repeat; other columns
    are ignored.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", personal_data(F.col("text")).alias("spans"))
    some = F.size("spans") > 0
    found = materialize_table(found.withColumn("text", F.when(some, F.col("text"))), "private-findings")
    near = materialize_table(nearby_words(
        found.where(some).select("row", F.explode(F.split("text", "\n")).alias("text"))), "private-words")
    revealing = materialize_table(disclosures(near, texts).where(F.col("share") >= GENERALISE), "private-disclosures")
    hints = (
        near.join(revealing, ["entity", "word"]).groupBy("row", "word").agg(F.max("share").alias("share"))
        .groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("word", "share"))).alias("hints"))
    )
    # Addresses are matched along with the words, so that no word inside an address counts.
    pattern = F.concat(F.lit(rf"{EMAIL}|(?<![\p{{L}}\p{{M}}])(?iu:"), F.array_join(F.map_keys("hints"), "|"),
                       F.lit(r")(?![\p{L}\p{M}])"))

    def hint(span: Column) -> Column:
        named = F.when(span["value"].rlike(r"^\p{Lu}"), "[name]").otherwise("[word]")
        share = F.element_at("hints", F.lower(span["value"]))
        return _span(span, len(PATTERNS), HINT, F.when(share >= REMOVE, "").otherwise(named))

    words = F.transform(F.filter(places(F.col("text"), pattern), lambda span: ~F.contains(span["value"], F.lit("@"))), hint)
    spans = F.when(F.col("hints").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", words)))
    return found.join(hints, "row", "left").select("doc_id", "text", spans.alias("spans"))


def sanitised(text: Column, spans: Column) -> Column:
    """The text with every finding replaced by its kind and every hint by its label; of
    overlapping spans the first counts."""

    def add(so_far: Column, span: Column) -> Column:
        label = F.when(span["kind"] == HINT, span["value"]).otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
        kept = F.substring(text, so_far["at"] + 1, F.greatest(span["start"] - so_far["at"], F.lit(0)))
        return F.struct(F.greatest(span["end"], so_far["at"]).alias("at"), F.when(span["start"] < so_far["at"], so_far["text"])
                        .otherwise(F.concat(so_far["text"], kept, label)).alias("text"))

    done = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), add)
    return F.concat(done["text"], F.substring(text, done["at"] + 1, F.lit(ALL)))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_private_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in all landed documents: counts by kind, and where it is."""
    spans = private_spans(read_table(spark, base_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = _listed(F.filter("spans", lambda s: s["kind"] != HINT))
    return spans.select("doc_id", *map(count, PATTERNS), F.sha2(base, 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
