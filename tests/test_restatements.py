"""Annual figures that the next report states differently. All rows are made up for the test."""

from __future__ import annotations

from decimal import Decimal

from ledgerloom.operators.analytics import prior_year_restatements

COLUMNS = (
    "arrival long, year int, report_kind string, period_end string, account_code string, currency string, amount decimal(38,4), "
    "extra array<string>, stock_code string, statement_type string"
)


def test_restated_figures(spark):
    annual = "사업보고서"
    rows = [
        (1, 2020, annual, "2020-12-31", "a", "KRW", 100, []),
        (2, 2021, annual, "2021-12-31", "a", "KRW", 120, ["105"]),
        (3, 2021, annual, "2021-12-31", "a", "KRW", 999, ["999"]),  # arrives later
        (4, 2022, annual, "2022-12-31", "a", "KRW", 130, [" 120.0 "]),  # the same figure
        (5, 2020, annual, "2020-12-31", "b", None, None, []),
        (6, 2020, annual, "2020-12-31", "b", None, 7, []),  # the first line that has a figure
        (7, 2021, annual, None, "b", None, 8, ["n.a."]),
        (8, 2021, annual, None, "b", None, None, ["-7,000"]),
        (9, 2021, annual, "2020-12-31", "c", "KRW", 1, ["5"]),  # a line for an earlier year
        (10, 2020, annual, "2020-12-31", "c", "KRW", 4, None),
        (11, 2021, "반기보고서", "2021-06-30", "c", "KRW", 1, ["5"]),
        (12, 2021, annual, "2021-12-31", None, "KRW", 1, ["5"]),
    ]
    table = [(*r[:6], None if r[6] is None else Decimal(r[6]), r[7], "000001", "x") for r in rows]
    found = prior_year_restatements(spark.createDataFrame(table, COLUMNS)).collect()
    assert sorted(tuple(r)[2:] for r in found) == [
        ("a", "KRW", 2021, Decimal(100), Decimal(105), Decimal(5)),
        ("b", None, 2021, Decimal(7), Decimal(-7000), Decimal(-7007)),
    ]


def test_no_rows(spark):
    assert prior_year_restatements(spark.createDataFrame([], COLUMNS)).count() == 0
