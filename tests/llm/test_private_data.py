"""Personal data against a plain search with the simple forms of the patterns; revealing words
in a small made-up corpus. All addresses and numbers are made up."""

import random
import re

from pyspark.sql import functions as F

from pitwall.llm import private_data as pii

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def expected(text):
    spans = []
    for order, (kind, form) in enumerate(FORMS.items()):
        for match in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in match[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 10 <= len(digits) <= 15):
                spans.append((match.start(), order, match.end(), kind, match[0]))
    return sorted(spans)


def test_findings_equal_the_plain_patterns(spark):
    rng = random.Random(11)
    parts = ["a", "b.c", "@", "@", ".", ".com", "_", "%", "-", " ", " ", "\n", "+", "+1", "(0)", "7", "42", "255", "256", "1.2.3.4",
             "4111 1111 1111 1111", "4111111111111112", "5500-0000-0000-0004", "+49 (30) 1234-567", "é", "𝒳", "x@y.z"]
    texts = ["".join(rng.choices(parts, k=rng.choice([2, 6, 15, 60]))) for _ in range(3000)] + ["", None]
    known = {len(texts): [], len(texts) + 1: [], len(texts) + 2: [(0, 0, 100003, "email", "a@b" + ".c" * 50000)]}
    texts += ["9 " * 50000, "a" * 100000, "a@b" + ".c" * 50000]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = {r.i: [tuple(s) for s in r.s] for r in rows.select("i", pii.personal_data(F.coalesce("text", F.lit(""))).alias("s")).collect()}
    for i, text in enumerate(texts):
        assert found[i] == (known[i] if i in known else expected(text)), text and text[:200]


def test_a_name_that_always_stands_beside_an_address_reveals_it(spark):
    rng = random.Random(2)
    words = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(26) for j in range(10)]

    def filler(n=6):
        return " ".join(rng.choices(words, k=n))

    texts = [f"{filler()}\nPlease ask Quilla Torvane at q.t@mail.example.com {filler()}\nQUILLA said so." for _ in range(6)]
    texts += [f"Please ask anyone at {filler()}\n{filler()}" for _ in range(300)]
    texts += ["Ask Brockhurst at b@mail.example.com now"] * 50  # Copies of one line prove nothing.
    texts += ["quilla alone", None, ""]
    rows = spark.createDataFrame([(i // 2 or None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    found = pii.private_spans(rows).withColumn("clean", pii.sanitised(F.col("text"), F.col("spans"))).collect()
    assert len(found) == len(texts)
    named = [r for r in found if "Quilla" in (r.text or "")]
    assert len(named) == 6
    for row in named:
        hints = [row.text[s.start:s.end] for s in row.spans if s.kind == "hint"]
        assert {"Quilla", "Torvane", "QUILLA"} <= set(hints) and not {"Please", "ask", "at", "said"} & set(hints)
        assert "q.t@mail.example.com" not in row.clean and "uilla" not in row.clean and "[email]" in row.clean
        assert row.clean.endswith("said so.") and "Please ask" in row.clean
    assert all(s.kind == "email" for r in found if r not in named for s in r.spans)


def test_empty_table(spark):
    assert pii.private_spans(spark.createDataFrame([], "doc_id long, text string")).collect() == []
