"""Removal of repeated passages against a count of every run of bytes. All texts are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ledgerloom.llm.repeats import RUN, remove_repeats


def plainly(texts):
    """(n_bytes, n_removed, n_spans, kept) of each text."""
    raws = [(t or "").encode() for t in texts]
    seen = Counter(raw[i : i + RUN] for raw in raws for i in range(len(raw) - RUN + 1))
    out = []
    for raw in raws:
        gone = bytearray(len(raw))
        for i in range(len(raw) - RUN + 1):
            if seen[raw[i : i + RUN]] > 1:
                gone[i : i + RUN] = b"\1" * RUN
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        out.append((len(raw), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), kept))
    return out


def odd_texts():
    rng = random.Random(11)

    def words(n):
        return " ".join("".join(rng.choices("abcdefghiéü漢", k=rng.randint(1, 9))) for _ in range(n))

    shared, short = words(60), words(20)
    texts = [None, "", "x", "a" * 199, "b" * 200, "c" * 201, "d" * 700, words(3000), "ab" * 400, "ab" * 150]
    texts += [words(rng.randint(0, 60)) + shared + words(rng.randint(0, 60)) for _ in range(25)]
    texts += [words(30) + short + words(30) for _ in range(5)]
    copied = words(100)
    texts += [copied, copied, copied[:300] + "!" + copied[300:], copied[100:] + copied[:250], shared + shared]
    # Exactly as long as a run, and one byte short of it.
    run = words(80).encode().decode("utf-8")[:150]
    texts += ["1" + run + "2", "3" + run + "4", run[:-40] + "5", "6" + run[:-40]]
    return texts


@pytest.mark.parametrize("most_strips", [0, 3, 50_000])
def test_removal_equals_a_count_of_all_runs(spark, most_strips):
    texts = odd_texts()
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, raw string")
    found = {r.doc_id: r for r in remove_repeats(table, most_strips=most_strips).collect()}
    assert len(found) == len(texts)
    for i, want in enumerate(plainly(texts)):
        r = found[i]
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == want, (i, texts[i] and texts[i][:40])


def test_texts_longer_than_a_piece(spark, monkeypatch):
    rng = random.Random(2)
    long = "".join(rng.choices("abcdefgh ", k=600_000))
    texts = [long, "z" + long[262_000:262_500] + "z", long[520_000:520_199]]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.n_removed for r in remove_repeats(table, digest=True).collect()}
    assert found == {0: 500, 1: 500, 2: 0}


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
