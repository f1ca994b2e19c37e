"""Reference SQL (DuckDB dialect) for the staging analytics and company questions.

Each constant restates one function of ``analytics.py`` or ``companies.py`` in plain
SQL over ``filing_files`` and ``filing_lines``, on top of the shared staging and
fresh-load CTEs; tests compare the DataFrame results with them.
"""

from __future__ import annotations

from ledgerloom.schema import REPORT_KINDS
from ledgerloom.sources.landing_sql import LOAD_CTES, STAGING_CTES

_KINDS = "[" + ", ".join(f"'{k}'" for k in REPORT_KINDS) + "]"
_KIND_IN = "(" + ", ".join(f"'{k}'" for k in REPORT_KINDS) + ")"

REPORT_TOTALS_SQL = STAGING_CTES + """
SELECT corp_name, report_kind, year, statement_type, period_end, currency, count(*) AS lines,
       count(amount) AS amount_lines, CAST(sum(amount) AS DECIMAL(38,4)) AS amount_sum
FROM staging_rows GROUP BY corp_name, report_kind, year, statement_type, period_end, currency
"""

LATEST_REPORTS_SQL = STAGING_CTES + f"""
SELECT stock_code, statement_type, CAST(m // 8 AS INTEGER) AS year, {_KINDS}[CAST(m % 8 AS INTEGER)] AS report_kind
FROM (
  SELECT stock_code, statement_type, max(CAST(year AS BIGINT) * 8 + list_position({_KINDS}, report_kind)) AS m
  FROM staging_rows WHERE report_kind IN {_KIND_IN} GROUP BY stock_code, statement_type
)
"""

FILING_GAPS_SQL = STAGING_CTES + f""",
filed AS (SELECT DISTINCT stock_code, year, report_kind FROM staging_rows WHERE report_kind IN {_KIND_IN}),
spans AS (SELECT stock_code, min(year) AS y0, max(year) AS y1 FROM filed GROUP BY stock_code),
years AS (SELECT stock_code, CAST(unnest(range(y0, y1 + 1)) AS INTEGER) AS year FROM spans),
expected AS (SELECT stock_code, year, unnest({_KINDS}) AS report_kind FROM years)
SELECT stock_code, year, report_kind FROM expected
EXCEPT SELECT stock_code, year, report_kind FROM filed
"""

_ANNUAL = """
annual AS (
  SELECT stock_code, statement_type, account_code, currency, year,
         CAST(sum(amount) AS DECIMAL(38,4)) AS amount_sum, count(*) AS lines
  FROM staging_rows WHERE report_kind = '사업보고서' AND amount IS NOT NULL
  GROUP BY stock_code, statement_type, account_code, currency, year
)"""

ANNUAL_ACCOUNT_VALUES_SQL = STAGING_CTES + "," + _ANNUAL + "\nSELECT * FROM annual"

YEAR_OVER_YEAR_CHANGE_SQL = STAGING_CTES + "," + _ANNUAL + """
SELECT a.stock_code, a.statement_type, a.account_code, a.currency, a.year,
       p.amount_sum AS prior_amount, a.amount_sum AS amount,
       CAST(a.amount_sum - p.amount_sum AS DECIMAL(38,4)) AS change,
       CASE WHEN p.amount_sum <> 0
            THEN CAST(a.amount_sum - p.amount_sum AS DOUBLE) / abs(CAST(p.amount_sum AS DOUBLE)) END AS change_ratio
FROM annual a JOIN annual p
  ON p.stock_code IS NOT DISTINCT FROM a.stock_code AND p.statement_type IS NOT DISTINCT FROM a.statement_type
 AND p.account_code IS NOT DISTINCT FROM a.account_code AND p.currency IS NOT DISTINCT FROM a.currency
 AND p.year = a.year - 1
"""

TOP_REVENUE_BY_SECTOR_SQL = STAGING_CTES + """,
revenue AS (
  SELECT sector_code, year, stock_code, CAST(sum(amount) AS DECIMAL(38,4)) AS revenue
  FROM staging_rows
  WHERE report_kind = '사업보고서' AND account_name = '매출액' AND currency = 'KRW' AND amount IS NOT NULL
  GROUP BY sector_code, year, stock_code
)
SELECT sector_code, year, CAST(rank AS INTEGER) AS rank, stock_code, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY sector_code, year ORDER BY revenue DESC, stock_code ASC) AS rank FROM revenue
) WHERE rank <= 5
"""

SECTOR_ACCOUNT_TOTALS_SQL = STAGING_CTES + """
SELECT sector_code, year, report_kind, account_code, count(DISTINCT stock_code) AS companies, count(*) AS lines,
       CAST(sum(amount) AS DECIMAL(38,4)) AS amount_sum
FROM staging_rows WHERE currency = 'KRW' GROUP BY sector_code, year, report_kind, account_code
"""

CURRENCY_MIX_REPORTS_SQL = STAGING_CTES + """
SELECT corp_name, report_kind, year, statement_type, period_end,
       list_sort(array_agg(DISTINCT currency) FILTER (WHERE currency IS NOT NULL)) AS currencies, count(*) AS lines
FROM staging_rows GROUP BY corp_name, report_kind, year, statement_type, period_end
HAVING count(DISTINCT currency) >= 2
"""

CONSOLIDATED_SEPARATE_COMPARE_SQL = STAGING_CTES + """
SELECT stock_code, year, report_kind, account_code, currency,
       CAST(sum(amount) FILTER (WHERE dir_rank % 2 = 1) AS DECIMAL(38,4)) AS consolidated_sum,
       CAST(sum(amount) FILTER (WHERE dir_rank % 2 = 0) AS DECIMAL(38,4)) AS separate_sum,
       CAST(sum(amount) FILTER (WHERE dir_rank % 2 = 1) - sum(amount) FILTER (WHERE dir_rank % 2 = 0) AS DECIMAL(38,4)) AS difference
FROM staging_rows WHERE amount IS NOT NULL
GROUP BY stock_code, year, report_kind, account_code, currency
HAVING count(*) FILTER (WHERE dir_rank % 2 = 1) > 0 AND count(*) FILTER (WHERE dir_rank % 2 = 0) > 0
"""

MARKET_CODE_COUNTS_SQL = STAGING_CTES + """
SELECT market, year, count(DISTINCT stock_code) AS codes,
       count(DISTINCT (corp_name, sector_code)) AS companies,
       count(*) AS lines
FROM staging_rows GROUP BY market, year
"""


def _pairs(key: str, value: str) -> str:
    return f""",
pairs AS (
  SELECT {key}, {value}, min(year) AS first_year, max(year) AS last_year, count(*) AS lines
  FROM staging_rows WHERE {value} IS NOT NULL GROUP BY {key}, {value}
),
multi AS (SELECT {key} FROM pairs GROUP BY {key} HAVING count(*) >= 2)
"""


RENAMED_LISTINGS_SQL = STAGING_CTES + _pairs("stock_code", "corp_name") + """
SELECT stock_code, corp_name, first_year, last_year, lines FROM pairs SEMI JOIN multi USING (stock_code)
"""

SECTOR_MOVES_SQL = STAGING_CTES + _pairs("stock_code", "sector_code") + """
SELECT stock_code, sector_code, first_year, last_year, lines FROM pairs SEMI JOIN multi USING (stock_code)
"""

SECTOR_NAME_VARIANTS_SQL = LOAD_CTES + _pairs("sector_code", "sector_name") + """
SELECT p.sector_code, p.sector_name, p.first_year, p.last_year, p.lines, coalesce(p.sector_name = s.name, false) AS kept
FROM pairs p SEMI JOIN multi USING (sector_code) LEFT JOIN sector s ON s.code = p.sector_code
"""

ACCOUNT_CODE_CATALOG_SQL = STAGING_CTES + """
SELECT account_code, account_name, count(*) AS lines, count(DISTINCT stock_code) AS companies,
       min(year) AS first_year, max(year) AS last_year
FROM staging_rows GROUP BY account_code, account_name
"""

REPEATED_LINES_SQL = STAGING_CTES + """
SELECT statement_type, stock_code, corp_name, market, sector_code, sector_name, fiscal_month, period_end, report_kind,
       currency, account_code, account_name, amount, count(*) AS copies, count(DISTINCT source_file) AS files
FROM staging_rows
GROUP BY statement_type, stock_code, corp_name, market, sector_code, sector_name, fiscal_month, period_end, report_kind,
         currency, account_code, account_name, amount
HAVING count(*) >= 2
"""

RESTATED_LINES_SQL = STAGING_CTES + """
SELECT source_file, line_no, year, period_year FROM (
  SELECT source_file, line_no, year,
         CASE WHEN regexp_full_match(substr(period_end, 1, 4), '[0-9]{4}') THEN CAST(substr(period_end, 1, 4) AS INTEGER) END AS period_year
  FROM staging_rows
) WHERE period_year < year
"""

MULTI_CODE_COMPANIES_SQL = LOAD_CTES + """
SELECT c.name AS corp_name, s.code AS sector_code, list_sort(list(sc.code)) AS codes
FROM corporation c JOIN stock_code sc ON sc.corporation = c.id LEFT JOIN sector s ON s.id = c.sector
GROUP BY c.id, c.name, s.code HAVING count(*) >= 2
"""

NAMESAKE_COMPANIES_SQL = LOAD_CTES + """
SELECT c.name AS corp_name, count(*) AS corporations, min(c.id) AS report_owner,
       list_sort(list(DISTINCT s.code) FILTER (WHERE s.code IS NOT NULL)) AS sector_codes
FROM corporation c LEFT JOIN sector s ON s.id = c.sector
GROUP BY c.name HAVING count(*) >= 2
"""

COMPANIES_WITHOUT_CODE_SQL = LOAD_CTES + """
SELECT c.id, c.name AS corp_name, s.code AS sector_code
FROM corporation c LEFT JOIN sector s ON s.id = c.sector
WHERE c.id NOT IN (SELECT corporation FROM stock_code)
"""
