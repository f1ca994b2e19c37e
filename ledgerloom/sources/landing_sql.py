"""Reference SQL (DuckDB dialect) for the landing-zone queries.

These statements restate, in plain SQL over the ``filing_files`` and
``filing_lines`` tables, what the DataFrame code in ``landing.py`` and the load
operators compute. Tests run them in DuckDB and compare results row for row.
Each constant is a complete statement; the ``*_CTES`` pieces are shared prefixes.
"""

from __future__ import annotations

from ledgerloom.functions.text import MISSING_TOKENS, STRIP_CHARACTERS
from ledgerloom.schema import ALL_DIRECTORIES, DEFAULT_DIRECTORIES, FIELD_COLUMNS

_WS = "[" + "".join(f"\\x{{{ord(c):X}}}" for c in STRIP_CHARACTERS) + "]"
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _dir_list(dirs) -> str:
    return "[" + ", ".join(f"'{d}'" for d in dirs) + "]"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '\\A{_WS}+|{_WS}+\\z', '', 'g')"


def _unquote(c: str) -> str:
    return (
        f"CASE WHEN length({c}) >= 2 AND starts_with({c}, '\"') AND ends_with({c}, '\"') "
        f"THEN replace(substr({c}, 2, length({c}) - 2), '\"\"', '\"') ELSE {c} END"
    )


def _nulled(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _cleaning_ctes(dirs, name: str = "cleaned") -> str:
    """CTEs scan, stripped, unquoted and ``name``: cleaned text of lines with 13+ fields."""
    keys = "source_file, line_no, dir_rank, year, batch_no"
    return f"""scan AS ({_scan(dirs)}),
stripped AS (
  SELECT s.source_file, l.line_no, CAST(s.dir_rank AS INTEGER) AS dir_rank, s.year, s.batch_no,
         {", ".join(f"{_strip('l.' + c)} AS {c}" for c in FIELD_COLUMNS)}
  FROM filing_lines l JOIN scan s USING (delivery_id)
  WHERE l.amount IS NOT NULL
),
unquoted AS (SELECT {keys}, {", ".join(f"{_unquote(c)} AS {c}" for c in FIELD_COLUMNS)} FROM stripped),
{name} AS (SELECT {keys}, {", ".join(f"{_nulled(c)} AS {c}" for c in FIELD_COLUMNS)} FROM unquoted)"""


def _scan(dirs) -> str:
    return f"""
SELECT source_file, min(delivery_id) AS delivery_id, dir_rank,
       CAST(CASE WHEN regexp_full_match(substr(fname, 1, 4), '[+-]?[0-9]+') THEN TRY_CAST(substr(fname, 1, 4) AS INTEGER) END AS INTEGER) AS year,
       arg_min(batch_no, delivery_id) AS batch_no
FROM (
  SELECT *, coalesce(list_position({_dir_list(dirs)}, split_part(source_file, '/', 1)), 0) - 1 AS dir_rank,
         string_split(source_file, '/')[-1] AS fname
  FROM filing_files
) f
WHERE dir_rank >= 0 AND ends_with(fname, '.txt')
GROUP BY source_file, dir_rank, fname
"""


ARCHIVE_SCAN_SQL = f"SELECT CAST(source_file AS VARCHAR) AS source_file, delivery_id, CAST(dir_rank AS INTEGER) AS dir_rank, year, batch_no FROM ({_scan(DEFAULT_DIRECTORIES)})"

# Shared prefix: scan, then cleaned text of every line with 13 or more fields.
STAGING_CTES = f"""
WITH {_cleaning_ctes(DEFAULT_DIRECTORIES)},
staging_rows AS (
  SELECT source_file, line_no, dir_rank, year, batch_no, statement_type,
         substr(stock_code, 2, length(stock_code) - 2) AS stock_code,
         corp_name, market,
         CASE WHEN regexp_full_match(sector_code, '[+-]?[0-9]+') THEN TRY_CAST(sector_code AS BIGINT) END AS sector_code,
         sector_name, fiscal_month, period_end, report_kind, currency, account_code, account_name,
         CASE WHEN regexp_full_match(replace(amount, ',', ''), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(replace(amount, ',', '') AS DECIMAL(38,4)) END AS amount,
         amount AS amount_text
  FROM cleaned
),
ordered AS (
  SELECT *, row_number() OVER (ORDER BY batch_no, dir_rank, source_file, line_no) AS pos FROM staging_rows
)
"""

STAGING_ROWS_SQL = STAGING_CTES + """
SELECT source_file, line_no, dir_rank, year, batch_no, statement_type, stock_code, corp_name, market, sector_code,
       sector_name, fiscal_month, period_end, report_kind, currency, account_code, account_name, amount
FROM staging_rows
"""

AMOUNT_REJECTS_SQL = STAGING_CTES + """
SELECT source_file, line_no, amount_text FROM staging_rows WHERE amount_text IS NOT NULL AND amount IS NULL
"""

_FIELDS_CONCAT = ", ".join(FIELD_COLUMNS)
_FIELD_COUNT = " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in FIELD_COLUMNS)

BAD_LINE_QUARANTINE_SQL = f"""
WITH scan AS ({_scan(DEFAULT_DIRECTORIES)})
SELECT s.source_file, l.line_no, CAST({_FIELD_COUNT} AS INTEGER) AS field_count,
       concat_ws(chr(9), {_FIELDS_CONCAT}) AS raw_text
FROM filing_lines l JOIN scan s USING (delivery_id)
WHERE l.amount IS NULL
"""

_REQUIRED_CHECKS = {
    "statement_type": "statement_type IS NULL",
    "stock_code": "stock_code IS NULL",
    "corp_name": "corp_name IS NULL",
    "market": "market IS NULL",
    "sector_code": "sector_code IS NULL OR NOT regexp_full_match(sector_code, '[+-]?[0-9]+') OR TRY_CAST(sector_code AS BIGINT) IS NULL",
    "sector_name": "sector_name IS NULL",
}

REQUIRED_FIELD_VIOLATIONS_SQL = f"""
WITH {_cleaning_ctes(ALL_DIRECTORIES)}
""" + "\nUNION ALL\n".join(
    f"SELECT source_file, line_no, '{name}' AS field_name FROM cleaned WHERE {cond}"
    for name, cond in _REQUIRED_CHECKS.items()
)

FILE_LOAD_REPORT_SQL = STAGING_CTES + """,
per_line AS (
  SELECT delivery_id, count(*) AS lines, count(*) FILTER (WHERE amount IS NULL) AS short_lines FROM filing_lines GROUP BY delivery_id
),
rejects AS (
  SELECT s.delivery_id, count(*) AS n
  FROM staging_rows r JOIN scan s USING (source_file)
  WHERE r.amount_text IS NOT NULL AND r.amount IS NULL GROUP BY s.delivery_id
),
status AS (
  SELECT f.delivery_id, f.source_file,
         CASE WHEN coalesce(list_position(""" + _dir_list(DEFAULT_DIRECTORIES) + """, split_part(f.source_file, '/', 1)), 0) = 0
                   OR NOT ends_with(string_split(f.source_file, '/')[-1], '.txt') THEN 'not_selected'
              WHEN s.delivery_id IS NULL THEN 'redelivered' ELSE 'loaded' END AS status
  FROM filing_files f LEFT JOIN scan s ON f.delivery_id = s.delivery_id
)
SELECT st.delivery_id, st.source_file, st.status, coalesce(p.lines, 0) AS lines, coalesce(p.short_lines, 0) AS short_lines,
       CASE WHEN st.status = 'loaded' THEN coalesce(r.n, 0) ELSE 0 END AS amount_rejects
FROM status st LEFT JOIN per_line p USING (delivery_id) LEFT JOIN rejects r USING (delivery_id)
"""

# The seven tables of a fresh load, as CTEs over ``ordered`` (staging rows with their
# arrival position ``pos``).
LOAD_CTES = STAGING_CTES + """,
market AS (
  SELECT row_number() OVER (ORDER BY min(pos)) AS id, market AS name, '' AS description FROM ordered GROUP BY market
),
sector AS (
  SELECT row_number() OVER (ORDER BY min(pos)) AS id, sector_code AS code, arg_min(sector_name, pos) AS name
  FROM ordered GROUP BY sector_code
),
report_type AS (
  SELECT row_number() OVER (ORDER BY min(pos)) AS id, statement_type AS name, '' AS description
  FROM ordered GROUP BY statement_type
),
corporation AS (
  SELECT row_number() OVER (ORDER BY min(o.pos)) AS id, o.corp_name AS name, s.id AS sector, '' AS description
  FROM ordered o JOIN sector s ON s.code = o.sector_code GROUP BY o.corp_name, s.id
),
code_first AS (
  SELECT stock_code, min(pos) AS first, arg_min(market, pos) AS market, arg_min(corp_name, pos) AS corp_name,
         arg_min(sector_code, pos) AS sector_code
  FROM ordered GROUP BY stock_code
),
stock_code AS (
  SELECT row_number() OVER (ORDER BY f.first) AS id, m.id AS market, f.stock_code AS code, c.id AS corporation, '' AS description
  FROM code_first f JOIN market m ON m.name = f.market JOIN sector s ON s.code = f.sector_code
       JOIN corporation c ON c.name = f.corp_name AND c.sector = s.id
),
owner AS (SELECT name, min(id) AS corporation FROM corporation GROUP BY name),
line_keys AS (
  SELECT o.*, w.corporation, t.id AS report_type
  FROM ordered o JOIN owner w ON w.name = o.corp_name JOIN report_type t ON t.name = o.statement_type
),
report AS (
  SELECT row_number() OVER (ORDER BY min(pos)) AS id, report_kind AS quarter, year, '' AS description,
         corporation, report_type, period_end AS date
  FROM line_keys GROUP BY report_kind, year, corporation, report_type, period_end
),
report_item AS (
  SELECT k.pos AS id, k.currency, k.account_code, k.account_name, k.amount, '' AS description, r.id AS report,
         k.source_file, k.line_no, k.year
  FROM line_keys k JOIN report r
    ON r.quarter IS NOT DISTINCT FROM k.report_kind AND r.year = k.year AND r.corporation = k.corporation
   AND r.report_type = k.report_type AND r.date IS NOT DISTINCT FROM k.period_end
)
"""

LOAD_MARKET_SQL = LOAD_CTES + "SELECT id, name, description FROM market"
LOAD_SECTOR_SQL = LOAD_CTES + "SELECT id, code, name FROM sector"
LOAD_REPORT_TYPE_SQL = LOAD_CTES + "SELECT id, name, description FROM report_type"
LOAD_CORPORATION_SQL = LOAD_CTES + "SELECT id, name, sector, description FROM corporation"
LOAD_STOCK_CODE_SQL = LOAD_CTES + "SELECT id, market, code, corporation, description FROM stock_code"
LOAD_REPORT_SQL = LOAD_CTES + "SELECT id, quarter, year, description, corporation, report_type, date FROM report"
LOAD_REPORT_ITEM_SQL = LOAD_CTES + (
    "SELECT id, currency, account_code, account_name, amount, description, report, source_file, line_no, year FROM report_item"
)

INGEST_ARCHIVE_SQL = LOAD_CTES + """
SELECT 'market' AS table_name, count(*) AS rows_added FROM market
UNION ALL SELECT 'sector', count(*) FROM sector
UNION ALL SELECT 'report_type', count(*) FROM report_type
UNION ALL SELECT 'corporation', count(*) FROM corporation
UNION ALL SELECT 'stock_code', count(*) FROM stock_code
UNION ALL SELECT 'report', count(*) FROM report
UNION ALL SELECT 'report_item', count(*) FROM report_item
"""

MISSING_AMOUNTS_SQL = LOAD_CTES + "SELECT id, report, source_file, line_no FROM report_item WHERE amount IS NULL"

WAREHOUSE_SECTOR_MEMBERS_SQL = LOAD_CTES + """
SELECT s.name AS sector_name, c.name AS corp_name FROM corporation c JOIN sector s ON c.sector = s.id
"""

_TABLE_COUNTS = """
SELECT 'market' AS table_name, count(*) AS {col} FROM market
UNION ALL SELECT 'sector', count(*) FROM sector
UNION ALL SELECT 'report_type', count(*) FROM report_type
UNION ALL SELECT 'corporation', count(*) FROM corporation
UNION ALL SELECT 'stock_code', count(*) FROM stock_code
UNION ALL SELECT 'report', count(*) FROM report
UNION ALL SELECT 'report_item', count(*) FROM report_item
"""

# Row counts of a warehouse holding exactly one full load (after a restart, a reset
# and reload, or a stream that saw every delivery).
TABLE_ROW_COUNTS_SQL = LOAD_CTES + _TABLE_COUNTS.format(col="row_count")

EMPTY_TABLE_COUNTS_SQL = """
SELECT table_name, CAST(0 AS BIGINT) AS row_count
FROM (VALUES ('market'), ('sector'), ('report_type'), ('corporation'), ('stock_code'), ('report'), ('report_item')) t(table_name)
"""

# Loading batch by batch: every row is added by the batch holding its first line.
INGEST_NEW_DELIVERIES_SQL = LOAD_CTES + """,
firsts AS (
  SELECT 'market' AS table_name, min(pos) AS first FROM ordered GROUP BY market
  UNION ALL SELECT 'sector', min(pos) FROM ordered GROUP BY sector_code
  UNION ALL SELECT 'report_type', min(pos) FROM ordered GROUP BY statement_type
  UNION ALL SELECT 'corporation', min(pos) FROM ordered GROUP BY corp_name, sector_code
  UNION ALL SELECT 'stock_code', min(pos) FROM ordered GROUP BY stock_code
  UNION ALL SELECT 'report', min(pos) FROM line_keys GROUP BY report_kind, year, corporation, report_type, period_end
  UNION ALL SELECT 'report_item', pos FROM ordered
),
added AS (
  SELECT o.batch_no, f.table_name, count(*) AS n FROM firsts f JOIN ordered o ON o.pos = f.first GROUP BY o.batch_no, f.table_name
),
grid AS (
  SELECT b.batch_no, t.table_name
  FROM (SELECT DISTINCT batch_no FROM filing_files) b
  CROSS JOIN (VALUES ('market'), ('sector'), ('report_type'), ('corporation'), ('stock_code'), ('report'), ('report_item')) t(table_name)
)
SELECT g.batch_no, g.table_name, coalesce(a.n, 0) AS rows_added
FROM grid g LEFT JOIN added a ON a.batch_no = g.batch_no AND a.table_name = g.table_name
"""

COLUMN_VALUES_SQL = STAGING_CTES + "SELECT DISTINCT column_name, value FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM staging_rows" for c in FIELD_COLUMNS
) + "\n)"

DUPLICATE_DELIVERIES_SQL = """
WITH per AS (
  SELECT source_file, count(*) AS deliveries, min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at
  FROM filing_files GROUP BY source_file HAVING count(*) >= 2
),
carried AS (
  SELECT f.source_file, count(DISTINCT l.delivery_id) AS carriers
  FROM filing_lines l JOIN filing_files f USING (delivery_id)
  WHERE f.source_file IN (SELECT source_file FROM per)
  GROUP BY f.source_file, l.line_no, """ + ", ".join(f"l.{c}" for c in FIELD_COLUMNS) + """, l.extra
),
fewest AS (SELECT source_file, min(carriers) AS fewest FROM carried GROUP BY source_file)
SELECT p.source_file, p.deliveries, p.first_delivered_at, p.last_delivered_at,
       coalesce(f.fewest = p.deliveries, true) AS same_lines
FROM per p LEFT JOIN fewest f USING (source_file)
"""

STREAM_QUARANTINE_MONITOR_SQL = FILE_LOAD_REPORT_SQL.replace(
    ")\nSELECT st.delivery_id, st.source_file, st.status,", "),\nreport AS (\nSELECT st.delivery_id, st.source_file, st.status,"
) + """)
SELECT f.batch_no, count(*) AS deliveries, count(*) FILTER (WHERE r.status = 'loaded') AS loaded,
       coalesce(sum(r.short_lines) FILTER (WHERE r.status = 'loaded'), 0) AS short_lines,
       coalesce(sum(r.amount_rejects), 0) AS amount_rejects
FROM filing_files f JOIN report r USING (delivery_id)
GROUP BY f.batch_no
"""

WAREHOUSE_REPORT_TOTALS_SQL = LOAD_CTES + """
SELECT i.report, c.name AS corp_name, r.quarter AS report_kind, r.year, t.name AS statement_type, r.date AS period_end,
       count(*) AS lines, count(i.amount) AS amount_lines, CAST(sum(i.amount) AS DECIMAL(38,4)) AS amount_sum
FROM report_item i LEFT JOIN report r ON r.id = i.report
LEFT JOIN corporation c ON c.id = r.corporation LEFT JOIN report_type t ON t.id = r.report_type
GROUP BY i.report, c.name, r.quarter, r.year, t.name, r.date
"""
