"""Reference SQL (DuckDB dialect) for the listings and checks over the old store.

The views are the old-store tables (old_market ... old_report_item) and the
deliveries manifest (filing_files); tests compare the DataFrame jobs with them.
"""

from __future__ import annotations

from ledgerloom.functions.text import MISSING_TOKENS, STRIP_CHARACTERS
from ledgerloom.operators.quality import OLD_STORE_RULES

SECTOR_MEMBERS_SQL = """
SELECT s.name AS sector_name, c.name AS corp_name
FROM old_corporation AS c JOIN old_sector AS s ON c.sector = s.id
ORDER BY s.name
"""

NULLIF_SENTINEL_SQL = "SELECT id, NULLIF(amount, 'nan') AS amount FROM old_report_item"

REPAIR_SENTINEL_SQL = """
SELECT id, currency, account_code, account_name, NULLIF(amount, 'nan') AS amount, description, report
FROM old_report_item
"""

_REFS = (
    ("old_corporation", "sector", "old_sector"),
    ("old_stock_code", "market", "old_market"),
    ("old_stock_code", "corporation", "old_corporation"),
    ("old_report", "corporation", "old_corporation"),
    ("old_report", "report_type", "old_report_type"),
    ("old_report_item", "report", "old_report"),
)

CHECK_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS table_name, '{col}' AS column_name, c.id AS row_id, c.{col} AS missing_value "
    f"FROM {child} c WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT id FROM {parent})"
    for child, col, parent in _REFS
)

OLD_DUPLICATE_CORPORATIONS_SQL = """
SELECT name, sector, count(*) AS rows, min(id) AS first_id FROM old_corporation GROUP BY name, sector HAVING count(*) >= 2
"""

HEADER_VARIANTS_SQL = """
SELECT header, CAST(len(string_split(header, chr(9))) AS INTEGER) AS field_count, count(*) AS deliveries
FROM filing_files GROUP BY header
"""

LATE_DELIVERIES_SQL = """
SELECT delivery_id, source_file, published, delivered_at, days_late FROM (
  SELECT delivery_id, source_file, delivered_at, published,
         CAST(floor((epoch(delivered_at) - epoch(CAST(published AS TIMESTAMP))) / 86400) AS INTEGER) AS days_late
  FROM (
    SELECT *, CAST(try_strptime(nullif(regexp_extract(tail, '([0-9]{8})', 1), ''), '%Y%m%d') AS DATE) AS published
    FROM (
      SELECT *, CASE WHEN contains(fname, '_') THEN regexp_extract(fname, '_([^_]*)$', 1) END AS tail
      FROM (SELECT *, string_split(source_file, '/')[-1] AS fname FROM filing_files)
    )
  )
  WHERE published IS NOT NULL
) WHERE days_late > 180
"""

def _violation_sql(table: str, rule: str) -> str:
    if rule.endswith(" not null"):
        col = rule[: -len(" not null")]
        expr = f"count(*) FILTER (WHERE {col} IS NULL)"
    else:
        cols = rule[: -len(" unique")].split(",")
        complete = " AND ".join(f"{c} IS NOT NULL" for c in cols)
        expr = f"count(*) FILTER (WHERE {complete}) - count(DISTINCT ({', '.join(cols)})) FILTER (WHERE {complete})"
    return f"SELECT '{table}' AS table_name, '{rule}' AS rule, CAST({expr} AS BIGINT) AS violations FROM {table}"


CHECK_CONSTRAINTS_SQL = "\nUNION ALL\n".join(_violation_sql(t, r) for t, r in OLD_STORE_RULES)

_WS = "[" + "".join(f"\\x{{{ord(c):X}}}" for c in STRIP_CHARACTERS) + "]"
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)

OLD_AMOUNT_REJECTS_SQL = f"""
SELECT id, amount AS amount_text FROM (
  SELECT id, amount, replace(regexp_replace(amount, '\\A{_WS}+|{_WS}+\\z', '', 'g'), ',', '') AS plain
  FROM old_report_item
)
WHERE plain IS NOT NULL AND plain <> '' AND plain NOT IN ({_TOKENS})
  AND NOT regexp_full_match(plain, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
"""
