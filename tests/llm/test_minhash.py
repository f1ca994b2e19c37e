"""Fingerprints against exact Jaccard similarity, and every document against the one after it."""

from __future__ import annotations

import hashlib
import random

import pytest

from ledgerloom.llm.minhash import compare_with_next, edited, likeness, near_duplicate_pairs, signature


def runs(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def jaccard(a, b):
    return len(runs(a) & runs(b)) / max(1, len(runs(a) | runs(b)))


def variants(seed, count):
    rng = random.Random(seed)
    texts = []
    for _ in range(count):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(60, 300))]
        texts.append(" ".join(words))
        for _ in range(2):
            copy = list(words)
            for _ in range(rng.randrange(8)):
                copy[rng.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    return texts


def test_likeness_follows_jaccard():
    texts = variants(1, 30)
    for a, b in zip(texts, texts[1:]):
        assert abs(likeness(signature(a), signature(b)) - jaccard(a, b)) < 0.2
    assert likeness(signature(texts[0]), signature(texts[0])) == 1.0


def test_verified_pairs_equal_brute_force(spark):
    texts = variants(2, 25) + ["", None, "one two", "one two"]
    frame = spark.createDataFrame([*enumerate(texts), (None, texts[0])], "doc_id long, text string")
    distinct = {t: i for i, t in reversed(list(enumerate(texts))) if t}
    want = {(i, j) for a, i in distinct.items() for b, j in distinct.items() if i < j and jaccard(a, b) >= 0.8}
    assert {(r.first, r.second) for r in near_duplicate_pairs(frame).select("first", "second").toDF("first", "second").collect()} == want


@pytest.mark.parametrize("keys", [[3], [5, 1, 9, 2], [None, 4, 4, 4, 7], list(range(0, 900, 7)), [None, None], []])
def test_each_document_meets_the_next(spark, keys):
    rows = [(k, None if i % 5 == 3 else f"text {i} 🦜 " * (i % 4 + 1), "x") for i, k in enumerate(keys)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, guest string").repartition(3)
    ordered = sorted(((k, t or "") for k, t, _ in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    first = next((i for i, r in enumerate(ordered) if r[0] is not None), 0)
    want = []
    for i, (key, text) in enumerate(ordered):
        after = i + 1 if i + 1 < len(ordered) else first if ordered[first][0] is not None else i
        copy = edited(text, ordered[after][1])
        want.append((key, len(text), hashlib.sha256(copy.encode()).hexdigest()))
    got = [(r.doc_id, r.n_chars, r.edited_sha256) for r in compare_with_next(frame).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
