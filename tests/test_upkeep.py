"""Upkeep of a stored warehouse: reading by name, merging files, corrected deliveries, lines set aside.

The companies and amounts are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import threading

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.deliveries import delivery_changes
from ledgerloom.plans.warehouse import LoadRefused, Warehouse
from ledgerloom.schema import FILING_FILES_SCHEMA, FILING_LINES_SCHEMA, LOAD_ORDER, TABLES
from ledgerloom.session import list_dir

LINE = "손익계산서|[00000{n}]|회사{n}|M|100|업종|12|2021-12-31|사업보고서|KRW|a{n}|매출액|{amount}"
FIRST, SECOND, EQUITY = (
    "손익계산서/2021_사업보고서_02_손익계산서_20220301.txt",
    "손익계산서/2022_사업보고서_02_손익계산서_20230301.txt",
    "자본변동표/2021_사업보고서_05_자본변동표_20220301.txt",
)


def archive(spark):
    """Two files, the first delivered again with a corrected, a missing and a new line; one equity file lacks a market."""
    deliveries = [
        (FIRST, [LINE.format(n=1, amount=10), LINE.format(n=2, amount=20), LINE.format(n=3, amount=30)]),
        (SECOND, [LINE.format(n=1, amount=11)]),
        (EQUITY, ["자본변동표|[000001]|회사1|M|100|업종|12|2021-12-31|사업보고서|KRW|e|자본|5", "자본변동표|[000001]|회사1|nan|100|업종|12|2021-12-31|사업보고서|KRW|e|자본|6"]),
        (FIRST, [LINE.format(n=1, amount=10), LINE.format(n=2, amount=21), "손익계산서|[1]", LINE.format(n=4, amount=40)]),
    ]
    files, lines = [], []
    for i, (path, texts) in enumerate(deliveries, start=1):
        files.append((i, path, dt.datetime(2023, 4, i, 12, 0), i, "h1\th2"))
        for n, text in enumerate(texts, start=1):
            fields = text.split("|")
            lines.append((i, n, *fields, *[None] * (13 - len(fields)), [] if len(fields) == 13 else None))
    return spark.createDataFrame(files, FILING_FILES_SCHEMA), spark.createDataFrame(lines, FILING_LINES_SCHEMA)


def fresh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def by_name(spark, table):
    return rows(spark.table(table))


def test_tables_are_read_by_name_at_every_stage(spark):
    wh = fresh(spark)
    wh.create()
    assert all(spark.table(t).count() == 0 for t in TABLES)
    files, lines = archive(spark)
    wh.ingest(files, lines)
    for t in TABLES:
        assert by_name(spark, t) == rows(wh.read(t)) != [], t
        assert rows(spark.newSession().table(t)) == by_name(spark, t), t
    wh.truncate()
    assert all(spark.table(t).count() == 0 for t in TABLES)


def test_compaction_changes_no_row(spark):
    wh = fresh(spark)
    wh.create()
    files, lines = archive(spark)
    wh.ingest_batches(files, lines)
    before, history, problems = {t: rows(wh.read(t)) for t in TABLES}, rows(wh.history()), rows(wh.problem_lines())
    found = {r.table_name: r for r in wh.compact().collect()}
    for t in TABLES:
        assert rows(wh.read(t)) == by_name(spark, t) == before[t], t
        assert found[t].row_count == len(before[t]) and found[t].files_after <= found[t].files_before
    # A file a year for the items, one for each other table, however many loads there were.
    assert [found[t].files_after for t in TABLES] == [1, 1, 1, 1, 1, 1, 2]
    assert rows(wh.history()) == history and rows(wh.problem_lines()) == problems
    assert {r.rows_added for r in wh.ingest(files, lines).collect()} == {0}
    wh.compact()
    assert all(rows(wh.read(t)) == before[t] for t in TABLES)


def test_compaction_that_stops_leaves_all_tables_whole(spark, monkeypatch):
    wh = fresh(spark)
    wh.ingest_batches(*archive(spark))
    before = {t: rows(wh.read(t)) for t in TABLES}

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(wh, "_commit", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        wh.compact()
    assert all(rows(wh.read(t)) == before[t] for t in TABLES)


def test_last_delivery_takes_the_place_of_the_first(spark):
    wh = fresh(spark)
    wh.create()
    files, lines = archive(spark)
    added = {r.table_name: r.rows_added for r in wh.ingest(files, lines, LOAD_ORDER, set_aside=True).collect()}
    assert added["report_item"] == 5
    assert [(r.line_no, r.problem, r.text) for r in wh.problem_lines().collect()] == [(2, "missing_fields", "market")]
    others = rows(wh.read("report_item").where(f"source_file <> '{FIRST}'"))
    dimensions = {t: set(rows(wh.read(t))) for t in TABLES[:-1]}
    wh.replace_files(files, lines, LOAD_ORDER)
    for _ in range(2):
        items = wh.read("report_item").where(f"source_file = '{FIRST}'")
        assert [(r.line_no, int(r.amount)) for r in items.orderBy("line_no").collect()] == [(1, 10), (2, 21), (4, 40)]
        assert rows(wh.read("report_item").where(f"source_file <> '{FIRST}'")) == others
        assert by_name(spark, "report_item") == rows(wh.read("report_item"))
        assert all(dimensions[t] <= set(rows(wh.read(t))) for t in dimensions)
        # Neither a second run nor merging the files changes anything.
        assert {r.rows_added for r in wh.replace_files(files, lines, LOAD_ORDER).collect()} == {0}
        wh.compact()
    assert {r.rows_added for r in wh.ingest(files, lines, LOAD_ORDER, set_aside=True).collect()} == {0}


def test_changes_between_deliveries(spark):
    found = delivery_changes(*archive(spark), LOAD_ORDER).collect()
    assert [tuple(r) for r in found] == [(FIRST, 4, 3, 3, 3)]


def test_waiting_batches_are_written_in_one_pass(spark, monkeypatch):
    """Three batches are three loads, but their lines are cleaned and their tables written once."""
    files, lines = archive(spark)
    files = files.unionByName(files.where("delivery_id = 2").selectExpr("9L delivery_id", "replace(source_file, '_02_', '_03_') source_file", "delivered_at", "9L batch_no", "header"))
    lines = lines.unionByName(lines.where("delivery_id = 2").drop("delivery_id").selectExpr("9L delivery_id", "*"))
    short = lines.where("delivery_id = 9").withColumns({"line_no": F.lit(2).cast("long"), "amount": F.lit(None).cast("string")})
    lines = lines.unionByName(short)
    wh, written, append = fresh(spark), [], Warehouse._append
    monkeypatch.setattr(Warehouse, "_append", lambda self, table, *args: written.append(table) or append(self, table, *args))
    added = {(r.batch_no, r.table_name): r.rows_added for r in wh.ingest_batches(files, lines).collect()}
    assert sorted(written) == sorted(TABLES)
    assert [added[b, "report_item"] for b in (1, 2, 3, 4, 9)] == [3, 1, 0, 0, 1]
    in_turn = fresh(spark)
    for batch in (1, 2, 9):
        in_turn.ingest(files, lines, deliveries=files.where(f"batch_no = {batch}"))
    assert [(r.load_id, r.files, r.market_rows, r.report_item_rows) for r in wh.history().orderBy("load_id").collect()] == [(1, 1, 1, 3), (2, 1, 0, 1), (3, 1, 0, 1)]
    assert [tuple(r)[1:4] for r in wh.problem_lines().collect()] == [(2, 9, "short_line")]
    assert all(rows(wh.read(t)) == rows(in_turn.read(t)) for t in TABLES)
    written.clear()
    wh.roll_back(1)
    wh.ingest_batches(files, lines)
    assert sorted(written) == sorted(TABLES)
    assert all(rows(wh.read(t)) == rows(in_turn.read(t)) for t in TABLES)


def test_records_of_batches_are_written_beside_their_tables(spark, monkeypatch):
    """Items wait here until both records are being written, which needs no table to be ready."""
    begun, put = {t: threading.Event() for t in ("_problem_lines", "_loaded_files")}, Warehouse._put

    def waiting(self, table, *args):
        if table in begun:
            begun[table].set()
        if table == "report_item":
            assert all(e.wait(30) for e in begun.values())
        put(self, table, *args)

    monkeypatch.setattr(Warehouse, "_put", waiting)
    wh = fresh(spark)
    wh.ingest_batches(*archive(spark))
    assert wh.read("report_item").count() == 4 and wh.loaded_files().count() == 2


def test_a_refused_batch_leaves_those_before_it_loaded(spark):
    files, lines = archive(spark)
    wh = fresh(spark)
    with pytest.raises(LoadRefused, match="market"):
        wh.ingest_batches(files, lines, LOAD_ORDER)
    assert wh.read("report_item").count() == 4 and wh.history().count() == 2


def test_files_do_not_multiply_with_the_batches_written_together(spark):
    files, lines = archive(spark)
    wh, whole = fresh(spark), fresh(spark)
    wh.ingest_batches(files, lines)
    whole.ingest(files, lines)
    assert wh.history().count() == 2

    def folders(warehouse):
        return {t: len([n for n in list_dir(spark, warehouse.path(t)) if "=" in n]) for t in (*TABLES, "_loads", "_loaded_files")}

    assert folders(wh) == folders(whole) == dict.fromkeys((*TABLES, "_loads", "_loaded_files"), 1)
