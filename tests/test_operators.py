"""Numbering, graph grouping, approximate answers and plan shape, on rows built here."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.operators import analytics as A
from ledgerloom.operators.identity import company_identity_groups
from ledgerloom.operators.ids import number_in_order, number_lines, running_offset


def test_running_offset_is_the_total_before_each_row(spark):
    rows = [(i, random.Random(i).randint(1, 9)) for i in range(500)]
    random.Random(7).shuffle(rows)
    df = spark.createDataFrame(rows, "k long, w long")
    found = running_offset(df, ["k"], "w", 10).orderBy("k").collect()
    expected, acc = [], 10
    for k, w in sorted(rows):
        expected.append(acc)
        acc += w
    assert [r.offset for r in found] == expected


def test_number_lines_dense_in_arrival_order(spark):
    # Arrivals spread over several chunks, with a repeated line.
    arrivals = [(f << 32) | n for f in range(3) for n in range(1, 70000, 997)] + [5 << 32 | 1] * 2
    df = spark.createDataFrame([(a,) for a in arrivals], "arrival long")
    out = number_lines(df, "arrival", 100).orderBy("id").collect()
    assert [r.id for r in out] == list(range(101, 101 + len(arrivals)))
    assert [r.arrival for r in out] == sorted(arrivals)


def test_number_in_order_continues_start(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "first long")
    assert [r.id for r in number_in_order(df, ["first"], 41).orderBy("first").collect()] == [42, 43, 44]


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for rec, code in edges:
        a, b = find(("r",) + rec), find(("c", code))
        if a != b:
            parent[a] = b
    return find


def test_identity_groups_match_union_find(spark):
    # A chain of renames and second listings, made up for the test.
    edges = [
        (("가", 1), "000001"), (("가", 1), "000002"), (("나", 1), "000002"), (("나", 2), "000003"),
        (("나", 2), "000004"), (("다", 3), "000005"), (("라", 3), "000006"), (("가", 9), "000009"),
    ]
    staging = spark.createDataFrame([(r[0], r[1], c) for r, c in edges], "corp_name string, sector_code long, stock_code string")
    got = {(r.corp_name, r.sector_code): (r.group_code, r.group_size) for r in company_identity_groups(staging).collect()}
    find = _union_find(edges)
    comps = {}
    for rec, code in edges:
        comps.setdefault(find(("r",) + rec), set()).add((rec, code))
    for members in comps.values():
        recs = {m[0] for m in members}
        codes = sorted(m[1] for m in members)
        for rec in recs:
            assert got[rec] == (codes[0], len(recs))


def test_approximate_answers_within_bounds(spark, small_dir):
    staging = jobs.staging_rows(spark, small_dir)
    est = {(r.statement_type, r.year): r.accounts for r in A.approx_distinct_accounts(staging).collect()}
    exact = staging.where(F.col("statement_type").isNotNull()).groupBy("statement_type", "year").agg(
        F.count_distinct("account_code").alias("n")
    )
    for r in exact.collect():
        assert abs(est[(r.statement_type, r.year)] - r.n) <= 0.05 * r.n
    q = A.approx_amount_quantiles(staging).collect()
    assert all(r.p50 <= r.p90 for r in q)
    names = A.frequent_account_names(staging).collect()
    total = staging.count()
    assert all(r.lines_estimate >= total / 100 for r in names)


def test_plans_have_no_python_udf_or_cartesian(spark, small_dir):
    for job in (jobs.staging_rows, jobs.report_totals, jobs.statement_lines, jobs.repeated_lines):
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_filters_reach_the_scan(spark, small_dir):
    df = jobs.company_statement_lines(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(name), EqualTo(name," in plan
    assert os.path.isdir(small_dir)


def test_year_over_year_change_on_built_rows(spark):
    # Listing codes and accounts made up for the test; NULL account codes match each other.
    from decimal import Decimal

    from ledgerloom.schema import STAGING_SCHEMA

    def line(year, account, amount, kind="사업보고서"):
        return (f"f{year}.txt", 1, 0, year, 1, "손익계산서", "000001", "회사", "M", 1, "업종", "12",
                f"{year}-12-31", kind, "KRW", account, "이름", Decimal(amount) if amount is not None else None)

    rows = [
        line(2020, "rev", "100"), line(2020, "rev", "50"), line(2021, "rev", "300"),
        line(2020, None, "0"), line(2021, None, "10"),
        line(2022, "rev", "1"), line(2021, "cost", "5"), line(2023, "cost", "7"),
        line(2021, "rev", "999", kind="반기보고서"), line(2022, "rev", None),
    ]
    staging = spark.createDataFrame(rows, STAGING_SCHEMA)
    got = {(r.account_code, r.year): r for r in A.year_over_year_change(staging).collect()}
    assert set(got) == {("rev", 2021), ("rev", 2022), (None, 2021)}
    assert (got[("rev", 2021)].prior_amount, got[("rev", 2021)].amount, got[("rev", 2021)].change) == (
        Decimal("150.0000"), Decimal("300.0000"), Decimal("150.0000"))
    assert got[("rev", 2021)].change_ratio == 1.0
    assert got[("rev", 2022)].change_ratio == (1 - 300) / 300
    assert got[(None, 2021)].change_ratio is None


def test_rankings_and_totals_reduce_before_the_shuffle(spark, small_dir):
    top = jobs.top_revenue_by_sector(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in top and "Partial" in top
    totals = jobs.report_totals(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in totals and "partial_count" in totals


def test_financial_ratios_take_the_first_figure_and_guard_the_divisor(spark):
    # Codes and amounts are made up for the test.
    def line(directory, code, account, amount, arrival, **other):
        given = {"report_kind": "사업보고서", "currency": "KRW", "period_end": "2021-12-31"} | other
        return (f"{directory}/2021_a.txt", 2021, code, account, amount, arrival, *given.values())

    rows = [
        line("재무상태표", "000001", "부채총계", 50, 2),
        line("재무상태표", "000001", "부채총계", 70, 1),
        line("재무상태표", "000001", "자본총계", 140, 3),
        line("재무상태표", "000001", "부채총계", 9, 0, period_end="2020-12-31"),
        line("재무상태표", "000001", "부채총계", 9, 0, currency="USD"),
        line("현금흐름표", "000001", "당기순이익", 9, 0),
        line("손익계산서", "000001", "당기순이익", None, 0),
        line("포괄손익계산서", "000001", "당기순이익", 14, 4),
        line("손익계산서-연결", None, "매출액", 0, 5),
        line("손익계산서-연결", None, "영업이익", 3, 6),
        line("재무상태표", "000002", "현금", 3, 7),
    ]
    schema = (
        "source_file string, year int, stock_code string, account_name string, amount long, arrival long, "
        "report_kind string, currency string, period_end string"
    )
    found = {(r.stock_code, r.year, r.consolidated): tuple(r)[3:] for r in A.financial_ratios(spark.createDataFrame(rows, schema)).collect()}
    assert found == {
        ("000001", 2021, False): (None, 70, 140, None, None, 14, 0.5, None, 0.1),
        (None, 2021, True): (None, None, None, 0, 3, None, None, None, None),
    }
