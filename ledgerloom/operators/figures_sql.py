"""Reference SQL (DuckDB dialect) for ``figures.py``; tests compare the results with it."""

from __future__ import annotations

from ledgerloom.sources.landing_sql import STAGING_CTES

_SAME_SERIES = " AND ".join(f"p.{c} IS NOT DISTINCT FROM q.{c}" for c in ("stock_code", "consolidated", "account_code", "currency"))

QUARTERLY_CASH_FLOWS_SQL = STAGING_CTES + f""",
dated AS (
  SELECT *, dir_rank = 3 AS consolidated, TRY_CAST(fiscal_month AS INTEGER) AS last_month,
         CAST(try_strptime(regexp_replace(period_end, '[^0-9]', '', 'g'), '%Y%m%d') AS DATE) AS day
  FROM staging_rows
  WHERE dir_rank IN (2, 3) AND amount IS NOT NULL AND account_code IS NOT NULL AND account_name IS NOT NULL
    AND NOT regexp_matches(nfc_normalize(account_name), '^(기초현금|기말현금)')
    AND length(regexp_replace(period_end, '[^0-9]', '', 'g')) = 8
),
quarters AS (
  SELECT *, year(day) AS y, month(day) AS m,
         CASE (last_month - month(day) + 12) % 12 WHEN 9 THEN 1 WHEN 6 THEN 2 WHEN 3 THEN 3 WHEN 0 THEN 4 END AS quarter,
         row_number() OVER (PARTITION BY stock_code, consolidated, account_code, currency, year(day), month(day)
                            ORDER BY CASE WHEN (last_month - month(day) + 12) % 3 = 0 THEN 0 ELSE 1 END,
                                     batch_no, dir_rank, source_file, line_no) AS n
  FROM dated WHERE day IS NOT NULL AND last_month BETWEEN 1 AND 12
),
figures AS (SELECT * FROM quarters WHERE n = 1 AND quarter IS NOT NULL)
SELECT q.stock_code, q.consolidated, q.account_code, q.currency, CAST(q.y AS INTEGER) AS year, CAST(q.m AS INTEGER) AS month,
       CAST(q.quarter AS INTEGER) AS quarter, q.amount AS amount_to_date,
       CASE WHEN q.quarter = 1 THEN q.amount ELSE q.amount - p.amount END AS quarter_amount
FROM figures q LEFT JOIN figures p
  ON {_SAME_SERIES} AND p.y * 12 + p.m = q.y * 12 + q.m - 3 AND p.quarter = q.quarter - 1
"""

POINT_IN_TIME_FIGURES_SQL = STAGING_CTES + """,
annual AS (
  SELECT r.*, f.delivered_at
  FROM staging_rows r JOIN scan s USING (source_file) JOIN filing_files f ON f.delivery_id = s.delivery_id
  WHERE r.report_kind = '사업보고서' AND r.year IS NOT NULL AND r.account_code IS NOT NULL AND r.amount IS NOT NULL
    AND NOT coalesce(regexp_full_match(substr(period_end, 1, 4), '[0-9]{4}') AND TRY_CAST(substr(period_end, 1, 4) AS INTEGER) < r.year, false)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY stock_code, statement_type, account_code, currency, year
                               ORDER BY delivered_at, batch_no, dir_rank, source_file, line_no) AS n
  FROM annual
),
known AS (SELECT * FROM ranked WHERE n = 1),
spans AS (
  SELECT k.stock_code, k.statement_type, k.account_code, k.currency, k.year, k.amount, k.delivered_at AS known_from,
         (SELECT min(l.delivered_at) FROM known l
          WHERE l.year > k.year AND l.stock_code IS NOT DISTINCT FROM k.stock_code
            AND l.statement_type IS NOT DISTINCT FROM k.statement_type AND l.account_code = k.account_code
            AND l.currency IS NOT DISTINCT FROM k.currency) AS known_until
  FROM known k
)
SELECT * FROM spans WHERE known_until IS NULL OR known_until > known_from
"""
