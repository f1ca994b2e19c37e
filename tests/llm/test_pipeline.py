"""The pipeline's stages as wired, on odd rows. All texts, labels and addresses are made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

WORDS = "river hill town boat bridge stone bird plum lamp field road wind cloud glass paper song train cold warm deep slow".split()
PASSAGE = "which of the nine listed metals has the highest melting point when measured at normal pressure"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choices(WORDS, k=80)) + ".") for i in range(40)]
    rows += [(100 + i, f"You grobnak, {i} times a grobnak, leave us {i * 3} grobnak!") for i in range(40)]
    rows += [(200, None), (201, ""), (202, rows[3][1]), (203, f"Quiz night: {PASSAGE} and why?"), (204, "Write to ann.lee@example.org about the plums.")]
    # Columns whose names steps of the pipeline might use themselves.
    table = spark.createDataFrame([(i, t, "en", i, "r", -1) for i, t in rows], "doc_id long, text string, lang string, row long, fingerprint string, _row long")
    table.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 0) for i in range(40)] + [(100 + i, 1) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("m1", PASSAGE), ("m2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_as_wired(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, data_dir)
    assert out.columns == [*documents.columns, "token_ids"]
    found = {r.doc_id: r for r in out.collect()}
    assert not any(100 <= i < 140 for i in found), "toxic documents go"
    # Without words, the NULL and the empty text are copies of each other; so are 3 and 202.
    assert 200 in found and 201 not in found and 3 in found and 202 not in found
    assert set(range(40)) <= set(found)
    assert PASSAGE not in found[203].text and found[203].text.startswith("Quiz night")
    assert "example.org" not in found[204].text and "plums" in found[204].text
    assert found[200].text is None and found[200].token_ids == []
    assert all((r.row, r.fingerprint, r._row) == (r.doc_id, "r", -1) for r in found.values())
