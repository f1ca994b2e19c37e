"""Alignment of two tokenizers against a plain walk over the bytes of each text."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from ledgerloom.llm.alignment import Aligner, byte_characters, link_scores

# Invented texts: odd white space, marks that look like special tokens, characters outside the vocabularies.
PARTS = [*" \n\t\r　\xa0\x1c\x85ab.,'sé漢字ü<>0;", "  ", "'s ", "<|endoftext|>", "<s>", "<0x0A>", "😀", " the", "ing"]


def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def aligner():
    a, b = files()
    with open(a, encoding="utf-8") as one, open(b, "rb") as two:
        return Aligner(one.read(), two.read())


def walked(aligner, text):
    """(tokens, tokens, groups, links) of a text, byte by byte."""
    raw = (" " + (text or "")).encode()
    byte_of = byte_characters()
    a = aligner.a.encode(" " + (text or ""), add_special_tokens=False).ids
    b = aligner.b.encode(text or "")
    a_parts = [bytes(byte_of[c] for c in aligner.a.id_to_token(i)) for i in a]
    pieces = [aligner.b.id_to_piece(i) for i in b]
    b_parts = [bytes([int(p[3:5], 16)]) if aligner.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
    if not text or b"".join(a_parts) != raw or b"".join(b_parts) != raw:
        return 0, 0, "", Counter()
    a_at = [k for k, part in enumerate(a_parts) for _ in part]
    b_at = [k for k, part in enumerate(b_parts) for _ in part]
    links = Counter((a[x], b[y]) for x, y in set(zip(a_at, b_at)))
    groups, ours, theirs = [], [a[0]], [b[0]]
    for at in range(1, len(raw)):
        new_a, new_b = a_at[at] != a_at[at - 1], b_at[at] != b_at[at - 1]
        if new_a and new_b:
            groups.append((ours, theirs))
            ours, theirs = [], []
        if new_a:
            ours.append(a[a_at[at]])
        if new_b:
            theirs.append(b[b_at[at]])
    groups.append((ours, theirs))
    return len(a), len(b), ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups), links


def test_alignment_equals_a_walk_over_the_bytes(aligner):
    rng = random.Random(5)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 40))) for _ in range(800)] + [None, "", "▁", "a▁b", "x" * 5000, " " * 20000]
    for text, (n_a, n_b, n_groups, n_links, groups, pairs, times) in zip(texts, aligner.align(texts)):
        want_a, want_b, want_groups, want_links = walked(aligner, text)
        assert (n_a, n_b, groups) == (want_a, want_b, want_groups), repr(text)
        assert n_groups == (groups.count(";") + 1 if groups else 0)
        assert n_links == sum(want_links.values())
        assert {(int(p) >> 32, int(p) & 0xFFFFFFFF): int(t) for p, t in zip(pairs, times)} == want_links


@pytest.mark.parametrize("most_sent", [0, 1_000_000])
def test_link_scores_count_documents(spark, aligner, most_sent):
    # The same plain counts, whether the table of pairs is sent or shuffled; repeated rows and a clashing column included.
    texts = ["the cat", "the cat sat", None, "", "naïve 漢字", "the cat", "a▁b", "sat sat sat the"]
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(0, "the cat", 0)]
    found = link_scores(spark.createDataFrame(rows, "doc_id long, text string, pairs long"), *files(), most_sent=most_sent).collect()
    links = [walked(aligner, t)[3] for _, t, _ in rows]
    held = Counter(p for each in links for p in each)
    best: dict[int, int] = {}
    for (a, _), n in held.items():
        best[a] = max(best.get(a, 0), n)
    want = sorted(
        (i, sum(n for p, n in each.items() if held[p] == best[p[0]]), sum(n * held[p] for p, n in each.items()))
        for (i, _, _), each in zip(rows, links)
    )
    assert sorted((r.doc_id, r.n_best, r.count_sum) for r in found) == want
    assert {r.doc_id: r.groups_sha256 for r in found}[2] == ""


def test_empty_table(spark):
    assert link_scores(spark.createDataFrame([], "doc_id long, text string"), *files()).count() == 0
