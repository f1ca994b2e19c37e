"""Loading the warehouse: a small invented archive with known tables, and load laws.

The companies, codes and amounts below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from ledgerloom.plans.warehouse import LoadRefused, Warehouse
from ledgerloom.schema import FILING_FILES_SCHEMA, FILING_LINES_SCHEMA, TABLES
from ledgerloom.sources import landing as L

GOLDEN = {
    "포괄손익계산서-연결/2022_사업보고서_03_포괄손익계산서_연결_20230401.txt": [
        "포괄손익계산서-연결|[000010]|가나전자|MAIN|264|통신장비|12|2022-12-31|사업보고서|KRW|rev|매출액|1,000,000",
        "포괄손익계산서-연결|[000010]|가나전자|MAIN|264|통신장비|12|2022-12-31|사업보고서|KRW|cost|   매출원가|-600,000",
        "포괄손익계산서-연결|[000010]|가나전자|MAIN|264|통신장비|12|2022-12-31|사업보고서|KRW|oci|기타포괄손익|",
        "포괄손익계산서-연결|[000020]|다라식품|GROWTH|011|작물재배|12|2022-12-31|사업보고서|KRW|rev|매출액|500",
        "포괄손익계산서-연결|[000020]|다라식품|GROWTH|011|작물재배|12|2022-12-31|사업보고서|KRW|rev|매출액|500",
        "포괄손익계산서-연결|[000030]|마바화학|MAIN|201|기초화학|12|2022-12-31|사업보고서|KRW|eps|주당이익|12.5|11.0",
    ],
    "포괄손익계산서-연결/2023/2023_1분기보고서_03_포괄손익계산서_연결_20230601.txt": [
        "포괄손익계산서-연결|[000011]|가나전자|GROWTH|264|통신기기|12|2023-03-31|1분기보고서|KRW|rev|매출액|300,000",
        "포괄손익계산서-연결|[000020]|다라푸드|GROWTH|011|작물재배|12|2023-03-31|1분기보고서|KRW|rev|매출액|150",
        "포괄손익계산서-연결|[000030]|마바화학|MAIN|204|기타화학|12|2023-03-31|1분기보고서|KRW|rev|매출액|70",
    ],
    "재무상태표/2022_사업보고서_01_재무상태표_20230401.txt": [
        "재무상태표|[000010]|가나전자|MAIN|264|통신장비|12|2022-12-31|사업보고서|KRW|assets|자산총계|9,007,199,254,740,993",
        "재무상태표|[000040]|사아건설|VENTURE|411|건물건설|12|2022-12-31|사업보고서|KRW|assets|자산총계|n.a.",
        "재무상태표|[000040]|사아건설|VENTURE|411|건물건설",
    ],
    "자본변동표/2022_사업보고서_05_자본변동표_20230401.txt": [
        "자본변동표|[000099]|장식회사|MAIN|999|기타|12|2022-12-31|사업보고서|KRW|x|자본|1",
    ],
    "재무상태표/2022_사업보고서_01_재무상태표_20230401.csv": [
        "재무상태표|[000098]|장식회사|MAIN|998|기타|12|2022-12-31|사업보고서|KRW|x|자산|1",
    ],
}


def landing(spark, archive=GOLDEN, batches=None):
    files, lines = [], []
    for i, (path, rows) in enumerate(archive.items(), start=1):
        batch = batches[i - 1] if batches else 1
        files.append((i, path, dt.datetime(2023, 4, 1, 12, 0), batch, "h1\th2"))
        for n, row in enumerate(rows, start=1):
            fields = row.split("|")
            head = fields[:13] + [None] * (13 - min(len(fields), 13))
            extra = fields[13:] if len(fields) >= 13 else None
            lines.append((i, n, *head, extra))
    return (
        spark.createDataFrame(files, FILING_FILES_SCHEMA),
        spark.createDataFrame(lines, FILING_LINES_SCHEMA),
    )


def fresh(spark) -> Warehouse:
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))


def table(wh, name, cols):
    return [tuple(r) for r in wh.read(name).orderBy("id").select(*cols).collect()]


@pytest.fixture(scope="module")
def golden(spark):
    wh = fresh(spark)
    counts = {r[0]: r[1] for r in wh.ingest(*landing(spark)).collect()}
    return wh, counts


def test_golden_dimensions(golden):
    wh, counts = golden
    assert table(wh, "market", ["id", "name"]) == [(1, "MAIN"), (2, "GROWTH"), (3, "VENTURE")]
    assert table(wh, "sector", ["id", "code", "name"]) == [
        (1, 264, "통신장비"), (2, 11, "작물재배"), (3, 201, "기초화학"), (4, 204, "기타화학"), (5, 411, "건물건설"),
    ]
    assert table(wh, "report_type", ["id", "name"]) == [(1, "포괄손익계산서-연결"), (2, "재무상태표")]
    assert table(wh, "corporation", ["id", "name", "sector"]) == [
        (1, "가나전자", 1), (2, "다라식품", 2), (3, "마바화학", 3), (4, "다라푸드", 2), (5, "마바화학", 4), (6, "사아건설", 5),
    ]
    assert table(wh, "stock_code", ["id", "code", "market", "corporation"]) == [
        (1, "000010", 1, 1), (2, "000020", 2, 2), (3, "000030", 1, 3), (4, "000011", 2, 1), (5, "000040", 3, 6),
    ]
    assert counts == {"market": 3, "sector": 5, "report_type": 2, "corporation": 6, "stock_code": 5, "report": 8, "report_item": 11}


def test_golden_facts(golden):
    wh, _ = golden
    assert [r[0] for r in wh.read("report").orderBy("id").select("corporation").collect()] == [1, 2, 3, 1, 4, 3, 1, 6]
    items = wh.read("report_item").orderBy("id").collect()
    assert [r["report"] for r in items] == [1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8]
    assert [r["id"] for r in items if r["amount"] is None] == [3, 11]
    assert [items[i - 1]["amount"] for i in (2, 6, 10)] == [Decimal("-600000"), Decimal("12.5"), Decimal("9007199254740993")]
    assert items[1]["account_name"] == "매출원가"


def test_golden_quarantine_and_rejects(spark):
    files, lines = landing(spark)
    q = L.bad_line_quarantine(files, lines).collect()
    assert [(r.line_no, r.field_count) for r in q] == [(3, 6)]
    assert q[0].raw_text == "재무상태표\t[000040]\t사아건설\tVENTURE\t411\t건물건설"
    rejects = L.amount_rejects(files, lines).collect()
    assert [(r.line_no, r.amount_text) for r in rejects] == [(2, "n.a.")]


def test_rerun_adds_nothing(spark, golden):
    wh, _ = golden
    again = {r[0]: r[1] for r in wh.ingest(*landing(spark)).collect()}
    assert set(again.values()) == {0}


def test_batches_equal_one_load(spark, golden):
    whole, _ = golden
    wh = fresh(spark)
    per_batch = wh.ingest_batches(*landing(spark, batches=[3, 1, 2, 1, 1])).collect()
    assert {r.batch_no for r in per_batch} == {1, 2, 3}
    single = fresh(spark)
    single.ingest(*landing(spark, batches=[3, 1, 2, 1, 1]))
    for t in TABLES:
        cols = [c for c in single.read(t).columns]
        assert sorted(map(tuple, wh.read(t).select(*cols).collect()), key=str) == sorted(
            map(tuple, single.read(t).select(*cols).collect()), key=str
        ), t
    totals = {}
    for r in per_batch:
        totals[r.table_name] = totals.get(r.table_name, 0) + r.rows_added
    assert totals == {t: single.read(t).count() for t in TABLES}
    assert whole.read("report_item").count() == single.read("report_item").count()


@pytest.mark.parametrize("stop_after", ["market", "corporation", "report", "report_item"])
def test_resume_after_interruption(spark, golden, stop_after):
    whole, _ = golden
    wh = fresh(spark)

    class Stop(RuntimeError):
        pass

    def hook(table):
        if table == stop_after:
            raise Stop(table)

    with pytest.raises(Stop):
        wh.ingest(*landing(spark), after_write=hook)
    assert all(wh.read(t).count() == 0 for t in TABLES)
    wh.ingest(*landing(spark))
    for t in TABLES:
        assert sorted(map(tuple, wh.read(t).collect()), key=str) == sorted(map(tuple, whole.read(t).collect()), key=str)


def test_truncate_keeps_schema_and_reload(spark):
    wh = fresh(spark)
    wh.ingest(*landing(spark))
    counts = {r[0]: r[1] for r in wh.truncate().collect()}
    assert counts == {t: 0 for t in TABLES}
    assert wh.read("report").schema.fieldNames() == ["id", "quarter", "year", "description", "corporation", "report_type", "date"]
    again = {r[0]: r[1] for r in wh.ingest(*landing(spark)).collect()}
    assert again["report_item"] == 11 and again["market"] == 3
    assert table(wh, "market", ["id"]) == [(1,), (2,), (3,)]


def test_missing_required_value_refuses_batch(spark):
    archive = {"손익계산서/2021_사업보고서_02_손익계산서_20220301.txt": ["손익계산서|[000001]|회사|  |100|업종|12|2021-12-31|사업보고서|KRW|a|b|1"]}
    wh = fresh(spark)
    with pytest.raises(LoadRefused, match="market"):
        wh.ingest(*landing(spark, archive))
    assert wh.read("report_item").count() == 0


def test_null_period_end_shares_one_report_across_batches(spark):
    rows_a = ["손익계산서|[000001]|회사|M|100|업종|12||사업보고서|KRW|a|b|1"]
    rows_b = ["손익계산서|[000001]|회사|M|100|업종|12|nan|사업보고서|KRW|c|d|2"]
    archive = {
        "손익계산서/2021_사업보고서_02_손익계산서_20220301.txt": rows_a,
        "손익계산서/2021_사업보고서_02_손익계산서_20220302.txt": rows_b,
    }
    wh = fresh(spark)
    wh.ingest_batches(*landing(spark, archive, batches=[1, 2]))
    assert wh.read("report").count() == 1
    assert wh.read("report_item").select("report").distinct().count() == 1


def test_bad_file_name_refused(spark):
    archive = {"손익계산서/report_02.txt": ["손익계산서|[000001]|회사|M|100|업종|12|x|사업보고서|KRW|a|b|1"]}
    with pytest.raises(LoadRefused, match="report_02"):
        fresh(spark).ingest(*landing(spark, archive))
    assert F is not None
