"""Encoding and decoding against the sentencepiece library itself."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from ledgerloom.llm.pieces import PieceModel, encoded, with_token_ids


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


TEXTS = [
    "", " ", "    ", "a", " a", "  a  b ", "\n", "\n\n x\ty\r\n", "▁x▁", "</s> <s> <unk> <0x0A>", "naïve Über 東京 🦜🦜 é",
    "\x00\x01", "　 ﻿", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "the" * 2000, " " * 77 + "end", "1234567890" * 9, "�",
]


def test_ids_and_text_equal_the_library(model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    with open(model_file, "rb") as file:
        model = PieceModel(file.read())
    rng = random.Random(4)
    alphabets = ["ab ", "the in on er", "01 .,", "aeiourstln", "éèêßü \n", "".join(map(chr, range(1, 600))), " ▁\n\t", "ABCabc_-{}()=;"]
    texts = TEXTS + ["".join(rng.choices(a, k=rng.randrange(120))) for a in alphabets for _ in range(400)]
    for text in texts:
        ids = library.encode(text)
        assert model.encode(text) == (",".join(map(str, ids)), len(ids), library.decode(ids)), repr(text)


def test_tables_keep_their_rows(spark, model_file):
    rows = [(1, "Hello  there", 5), (1, "Hello  there", 5), (None, None, None), (3, "", 7)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = with_token_ids(frame, model_file)
    assert [tuple(r)[:3] for r in got.collect()] == rows
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    assert [r.token_ids for r in got.collect()] == [library.encode(t or "") for _, t, _ in rows]
    assert frame.limit(0).select(encoded(frame, model_file)).count() == 0
