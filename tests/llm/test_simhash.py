"""SimHash groups against a brute-force comparison of all fingerprints."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from ledgerloom.llm.simhash import close_fingerprints, keep_one_per_group, majority_bits, near_duplicate_groups, shingle_hashes


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in words.translate({9: 32, 10: 32, 11: 32, 12: 32, 13: 32}).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_is_the_majority_of_shingle_hashes():
    rng = random.Random(1)
    texts = ["", " \t\n", "One", "one two", "a b c", "Ünï Code Ünï x y z", "\x1c a\x0bb c d"]
    texts += [" ".join(rng.choices(["A", "bb", "ccc", "dé", "\n"], k=rng.randrange(60))) for _ in range(40)]
    for text in texts:
        assert majority_bits(shingle_hashes(text)) % (1 << 64) == plain_fingerprint(text), text


def flipped(value, bits):
    for b in bits:
        value ^= 1 << b
    return value - (1 << 64) if value >> 63 else value


def test_every_link_within_the_distance_is_found(spark):
    rng = random.Random(2)
    values = {0, -1}
    for _ in range(60):
        base = rng.getrandbits(64)
        for n in range(7):
            values.add(flipped(base, rng.sample(range(64), n)))
    values = sorted(values)
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    bits = np.array([v % (1 << 64) for v in values], dtype=np.uint64)
    apart = np.bitwise_count(bits[:, None] ^ bits[None, :])
    for distance in (1, 3, 4):
        want = {(values[i], values[j]) for i, j in zip(*np.where(apart <= distance)) if i < j}
        got = {(min(r), max(r)) for r in close_fingerprints(frame, distance).collect()}
        assert got == want


ROWS = [
    (5, "the quick brown fox jumps over the lazy dog", "x"),
    (3, "The quick  brown fox jumps over\nthe lazy dog", "y"),
    (9, "something else entirely is written in this row", "x"),
    (9, "something else entirely is written in this row", "x"),
    (7, None, None),
    (8, "", "z"),
    (None, "a row without any key at all", "z"),
]


def test_groups_with_odd_rows(spark):
    frame = spark.createDataFrame(ROWS, "doc_id long, text string, fingerprint string")
    got = sorted(((r.doc_id or 0, r.component_id) for r in near_duplicate_groups(frame).collect()))
    assert got == [(0, None), (3, 3), (5, 3), (7, 7), (8, 7), (9, 9), (9, 9)]
    assert near_duplicate_groups(frame.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    frame = spark.createDataFrame(ROWS, "doc_id long, text string, component string")
    kept = keep_one_per_group(frame)
    assert kept.columns == frame.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 3, 7, 9]
