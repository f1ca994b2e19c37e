"""Toxicity scores: held-out accuracy on made-up texts, and what surrounds an insult.

All texts and insults are made up for the test.
"""

from __future__ import annotations

import random

import pytest

from ledgerloom.llm.toxicity import COLUMNS, Grammar, fit_grammar, reject_toxic, toxicity

WORDS = ["river", "stone", "quiet", "morning", "letter", "garden", "window", "summer", "paper", "music", "silver", "road"]


def labelled(count, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        words = rng.choices(WORDS, k=rng.randrange(5, 60))
        toxic = int(rng.random() < 0.3)
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["grobnik", "snarfel" + rng.choice("abcdefgh"), "grobnik!"]))
        rows.append((i, " ".join(words) + f" {i}", toxic))
    return rows


def test_held_out_documents_are_told_apart(spark):
    frame = spark.createDataFrame(labelled(600, 1), "doc_id long, text string, toxic int")
    grammar = fit_grammar(frame.drop("toxic"), frame.where("doc_id < 400").select("doc_id", "toxic"))
    got = frame.where("doc_id >= 400").select("toxic", toxicity(frame, grammar).alias("score")).collect()
    right = sum((r.score >= 0.7) == bool(r.toxic) for r in got)
    assert right >= 0.97 * len(got)


def test_surroundings_have_their_own_columns():
    emitted = {
        "You are an idiot": "target",
        "That is not an idiot": "negation",
        "A man said: nothing. An idiot": "plain",
        "She said you are no idiot": "report",
        "I will hurt you": "threat",
    }
    for text, column in emitted.items():
        sums = dict(zip(COLUMNS, Grammar().columns(text)))
        assert [c for c, v in sums.items() if v] == [column], text


def test_odd_rows(spark):
    rows = [(1, None, 0), (2, "", 1), (2, "", 1), (None, "you idiot, you scum, you moron", 2), (3, "fine", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grammar = fit_grammar(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))
    scores = [r[0] for r in frame.select(toxicity(frame, grammar)).collect()]
    assert scores[0] == scores[1] == scores[2] == scores[4] == min(scores)
    assert scores[3] >= 0.7
    kept = reject_toxic(frame, fit_grammar(frame.limit(0), frame.limit(0)))
    assert kept.columns == frame.columns and kept.count() == 4
    assert kept.limit(0).select(toxicity(frame, grammar)).count() == 0


@pytest.mark.parametrize("word, pattern", [("idiotic", "idiot*"), ("idiot", "idiot")])
def test_stems_match_longer_words_only(word, pattern):
    assert Grammar({pattern: 2.0}).insult(word) == 2.0
    assert Grammar({"idiot*": 2.0}).insult("idiot") == 0.0
