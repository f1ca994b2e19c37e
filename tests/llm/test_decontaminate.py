"""Benchmark windows found by the index against a plain scan of every position."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from ledgerloom.llm import decontaminate
from ledgerloom.llm.decontaminate import benchmark_hits, remove_benchmark_passages
from ledgerloom.llm.fm_index import FMIndex


def words_of(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_hits(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, body in items:
        own = words_of(body)
        size = min(10, len(own))
        for s in range(len(own) - size + 1 if own else 0):
            for at in range(len(words) - size + 1):
                if words[at : at + size] == own[s : s + size]:
                    hit.update(range(at, at + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_index_finds_every_position():
    rng = np.random.default_rng(5)
    symbols = np.append(rng.integers(0, 4, 400), 0)
    index = FMIndex(symbols, 4)
    phrases = np.array([[1, 0, 0], [2, 3, 0], [1, 1, 2], [3, 3, 3]])
    lengths = np.array([1, 2, 3, 3])
    low, high = index.search(phrases, lengths)
    for row, size in enumerate(lengths):
        want = [i for i in range(len(symbols) - size + 1) if (symbols[i : i + size] == phrases[row, :size]).all()]
        assert sorted(index.locate(np.arange(low[row], high[row])).tolist()) == want


def corpus(seed):
    rng = random.Random(seed)
    vocabulary = ["a", "B", "über", "d4", "e", "f"]

    def line(n):
        return " ".join(rng.choices(vocabulary, k=n))

    items = [(i, line(rng.choice([12, 25, 40]))) for i in range(12)] + [(20, "solo"), (21, "Two words"), (22, None), (23, " .. ")]
    documents = [None, "", "!?", "solo", "two-WORDS solo", "two", line(3000)]
    for _ in range(60):
        parts = [line(rng.randrange(30))]
        for _ in range(rng.randrange(3)):
            own = items[rng.randrange(12)][1].split()
            start = rng.randrange(len(own))
            parts += [", ".join(own[start : start + rng.randrange(1, 30)]), line(rng.randrange(8))]
        documents.append("\n".join(parts))
    return items, documents


@pytest.mark.parametrize("block", [decontaminate.BLOCK_CHARS, 60])
def test_hits_equal_a_plain_scan(spark, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", block)
    items, documents = corpus(3)
    frame = spark.createDataFrame(list(enumerate(documents)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = frame.select("doc_id", benchmark_hits(frame, bench).alias("f")).collect()
    for row in got:
        hits = row.f.hits
        n_hit = sum(b - a for a, b in zip(hits[::2], hits[1::2]))
        assert (row.f.n_words, n_hit, row.f["items"]) == plain_hits(documents[row.doc_id], items)


def test_passages_are_cut_and_clean_documents_stay(spark):
    item = "one two three four five six seven eight nine ten eleven"
    rows = [(1, f"Before. {item.upper()}! After.", "x"), (2, "one two three", None), (None, None, "y"), (2, "one two three", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = remove_benchmark_passages(frame, bench)
    assert got.columns == frame.columns
    assert [tuple(r) for r in got.collect()] == [(1, "Before. ! After.", "x"), *rows[1:]]
    assert remove_benchmark_passages(frame, bench.limit(0)).collect() == frame.collect()
    assert remove_benchmark_passages(frame.limit(0), bench).count() == 0
