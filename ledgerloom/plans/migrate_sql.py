"""Reference SQL (DuckDB dialect) for migrating the old store: row counts per new table."""

from __future__ import annotations

from ledgerloom.sources.landing_sql import _nulled, _strip, _unquote


def _clean(col: str) -> str:
    return _nulled(f"({_unquote(f'({_strip(col)})')})")


def _int(col: str) -> str:
    c = _clean(col)
    return f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"


MIGRATE_OLD_STORE_SQL = f"""
WITH
mk AS (SELECT id, {_clean('name')} AS name FROM old_market),
mk_s AS (SELECT id, min(id) OVER (PARTITION BY name) AS s FROM mk),
sc_s AS (SELECT id, min(id) OVER (PARTITION BY code) AS s FROM old_sector),
rt AS (SELECT id, {_clean('name')} AS name FROM old_report_type),
rt_s AS (SELECT id, min(id) OVER (PARTITION BY name) AS s FROM rt),
co AS (
  SELECT c.id, {_clean('c.name')} AS name, coalesce(m.s, c.sector) AS sector
  FROM old_corporation c LEFT JOIN sc_s m ON m.id = c.sector
),
co_s AS (SELECT id, min(id) OVER (PARTITION BY name, sector) AS s FROM co),
st AS (SELECT id, {_clean('code')} AS code FROM old_stock_code),
st_s AS (SELECT id, min(id) OVER (PARTITION BY code) AS s FROM st),
rp AS (
  SELECT r.id, {_clean('r.quarter')} AS quarter, {_int('r.year')} AS year,
         coalesce(cm.s, r.corporation) AS corporation, coalesce(tm.s, r.report_type) AS report_type,
         {_clean('r.date')} AS date
  FROM old_report r LEFT JOIN co_s cm ON cm.id = r.corporation LEFT JOIN rt_s tm ON tm.id = r.report_type
),
rp_s AS (SELECT id, min(id) OVER (PARTITION BY quarter, year, corporation, report_type, date) AS s FROM rp)
SELECT 'market' AS table_name, count(*) AS row_count FROM mk_s WHERE id = s
UNION ALL SELECT 'sector', count(*) FROM sc_s WHERE id = s
UNION ALL SELECT 'report_type', count(*) FROM rt_s WHERE id = s
UNION ALL SELECT 'corporation', count(*) FROM co_s WHERE id = s
UNION ALL SELECT 'stock_code', count(*) FROM st_s WHERE id = s
UNION ALL SELECT 'report', count(*) FROM rp_s WHERE id = s
UNION ALL SELECT 'report_item', count(*) FROM old_report_item
"""
