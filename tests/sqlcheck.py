"""Compare a DataFrame with the rows DuckDB returns for reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = (
    "filing_files", "filing_lines", "old_market", "old_sector", "old_report_type", "old_corporation",
    "old_stock_code", "old_report", "old_report_item",
)


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return format(v.quantize(decimal.Decimal("0.0001")), "f")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, Counter(tuple(norm(x) for x in r) for r in res.fetchall())


def assert_same(df, data_dir: str, sql: str) -> None:
    cols, want = duck_rows(data_dir, sql)
    assert df.columns == cols
    got = rows_of(df)
    assert got == want, f"extra {list((got - want).items())[:3]} missing {list((want - got).items())[:3]}"
