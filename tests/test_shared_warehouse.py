"""Loads that run at the same time, and loads that are undone. Companies and amounts are made up for the test."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from test_upkeep import archive, by_name, rows

from ledgerloom.plans.together import ingest_together
from ledgerloom.plans.warehouse import Overtaken, Warehouse
from ledgerloom.schema import TABLE_SCHEMAS, TABLES
from ledgerloom.session import publish


def fresh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))


def contents(wh):
    return {t: rows(wh.read(t)) for t in TABLES}


def test_a_place_is_taken_once(spark):
    root = tempfile.mkdtemp(prefix="publish-")
    for name in "ab":
        spark.createDataFrame([(name,)], "name string").write.parquet(f"{root}/{name}")
    assert publish(spark, f"{root}/a", f"{root}/taken/1")
    assert not publish(spark, f"{root}/b", f"{root}/taken/1")
    assert [r.name for r in spark.read.parquet(f"{root}/taken/1").collect()] == ["a"]


def test_loads_at_the_same_time_end_as_one_after_the_other(spark):
    files, lines = archive(spark)
    odd = files.where(F.col("batch_no") % 2 == 1)
    wh = fresh(spark)
    ingest_together(wh, files, lines, [odd, None])
    in_turn = []
    for first, second in [(odd, None), (None, odd)]:
        other = fresh(spark)
        other.ingest(files, lines, deliveries=first)
        other.ingest(files, lines, deliveries=second)
        in_turn.append(contents(other))
    assert contents(wh) in in_turn
    loaded = [r.source_file for r in wh.loaded_files().collect()]
    assert len(loaded) == len(set(loaded)) == 2
    assert {r.rows_added for r in wh.ingest(files, lines).collect()} == {0}


def test_ready_made_rows_are_given_up_when_overtaken(spark, monkeypatch):
    wh = fresh(spark)
    before = wh.state()
    wh.ingest(*archive(spark))
    monkeypatch.setattr(wh, "state", lambda: before)
    with pytest.raises(Overtaken):
        wh.append_tables({"market": spark.createDataFrame([(1, "M", None)], TABLE_SCHEMAS["market"])})


@pytest.mark.parametrize("merged", [False, True])
def test_undone_loads_vanish_and_can_be_loaded_again(spark, merged):
    files, lines = archive(spark)
    wh = fresh(spark)
    wh.create()
    wh.ingest(files, lines, deliveries=files.where("batch_no = 1"))
    first, history = contents(wh), rows(wh.history())
    wh.ingest(files, lines, deliveries=files.where("batch_no = 2"))
    both, full_history = contents(wh), rows(wh.history())
    assert both != first
    if merged:
        wh.compact()
    for _ in range(2):
        wh.roll_back(1)
        assert contents(wh) == first and rows(wh.history()) == history
        assert all(by_name(spark, t) == first[t] for t in TABLES)
        assert wh.loaded_files().count() == 1
        wh.ingest_batches(files, lines)
        assert contents(wh) == both and rows(wh.history()) == full_history
    wh.roll_back(0)
    assert all(not found for found in contents(wh).values()) and wh.problem_lines().isEmpty()
    wh.roll_back(5)
    with pytest.raises(ValueError):
        wh.roll_back(-1)


def test_replaced_items_come_back_when_the_replacement_is_undone(spark):
    wh = fresh(spark)
    files, lines = archive(spark)
    wh.ingest(files, lines)
    before = contents(wh)
    wh.replace_files(files, lines)
    after = contents(wh)
    assert after != before
    wh.roll_back(1)
    assert contents(wh) == before
    wh.replace_files(files, lines)
    assert contents(wh) == after
