"""Spans against plain regular expressions; all names, numbers and credentials are made up for the test."""

from __future__ import annotations

import random
import re

from ledgerloom.llm.personal_data import BASE_KINDS, mask_personal_data, personal_data


def luhn(digits):
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def plain_spans(text):
    text = text or ""
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub(r"\D", "", m)) <= 15),
    }
    return [(k, *m.span()) for k, (p, good) in rules.items() for m in re.finditer(p, text) if good(m.group())]


CASES = [
    None, "", "no data", "a@b.c", "a@b.c_d@e.f.g", "x@y.z@w.v", "é.mail.me+x@host-1.example.com.", "1.2.3.4.5.6.7.8", "256.1.1.1 0255.01.1.1",
    "4111 1111 1111 1111", "4111-1111-1111-1111-2", "4111111111111112", "+1 (980) 555-6268 +49.30.123456789", "+1 23", "🦜 +44 20 7946 0958 🦜",
    "a" * 30000, "1" * 30000, "1 " * 20000, "a." * 20000 + "@", "+" * 5000 + "1234567890",
]


def test_base_spans_equal_plain_expressions(spark):
    rng = random.Random(6)
    alphabets = ["ab@.c-", "0123456789.", "0123456789 -", "+0123 ().-", "a1@.+- \n"]
    cases = CASES + ["".join(rng.choices(a, k=rng.randrange(80))) for a in alphabets for _ in range(150)]
    cases += [f"x {''.join(rng.choices('0123456789', k=16))} y" for _ in range(100)]
    frame = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    for row in frame.select("doc_id", personal_data("text").alias("s")).collect():
        got = [(s.kind, s.start, s.end) for s in row.s if s.kind in BASE_KINDS]
        assert got == plain_spans(cases[row.doc_id]), repr(cases[row.doc_id])[:200]


def test_context_and_checksums_decide(spark):
    secret = "04dbebab91ab85687d33eeaaf9ac699e1188f962"
    text = f'token = "{secret}" pay GB82 WEST 1234 5698 7654 32 not GB83 WEST 1234 5698 7654 32 ' + "-" * 50 + f" {secret}"
    frame = spark.createDataFrame([(text,)], "text string")
    spans = frame.select(personal_data("text").alias("s")).first().s
    assert [(s.kind, text[s.start : s.end]) for s in spans] == [("iban", "GB82 WEST 1234 5698 7654 32"), ("secret", secret)]


def test_masking_keeps_rows_and_columns(spark):
    rows = [(1, "Call +1 (980) 555-6268 or é@b.cc me@b.cc!", "x"), (None, None, None), (2, "clean", "y"), (2, "clean", "y"), (3, "", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = mask_personal_data(frame)
    assert got.columns == frame.columns
    assert [tuple(r) for r in got.collect()] == [(1, "Call [PHONE] or é@b.cc [EMAIL]!", "x"), *rows[1:]]
    assert mask_personal_data(frame.limit(0)).count() == 0
