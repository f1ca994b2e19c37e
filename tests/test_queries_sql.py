"""Each job against its reference SQL in DuckDB, on the smallest tables and the odd copy."""

from __future__ import annotations

import os

import pytest

from sqlcheck import assert_same
from ledgerloom import jobs
from ledgerloom.operators import analytics_sql as AQ
from ledgerloom.operators import figures_sql as TQ
from ledgerloom.plans import migrate_sql as MQ
from ledgerloom.plans import reports_sql as RQ
from ledgerloom.sources import landing_sql as LQ

CASES = [
    (jobs.quarterly_cash_flows, TQ.QUARTERLY_CASH_FLOWS_SQL),
    (jobs.point_in_time_figures, TQ.POINT_IN_TIME_FIGURES_SQL),
    (jobs.archive_scan, LQ.ARCHIVE_SCAN_SQL),
    (jobs.staging_rows, LQ.STAGING_ROWS_SQL),
    (jobs.bad_line_quarantine, LQ.BAD_LINE_QUARANTINE_SQL),
    (jobs.amount_rejects, LQ.AMOUNT_REJECTS_SQL),
    (jobs.required_field_violations, LQ.REQUIRED_FIELD_VIOLATIONS_SQL),
    (jobs.file_load_report, LQ.FILE_LOAD_REPORT_SQL),
    (jobs.report_totals, AQ.REPORT_TOTALS_SQL),
    (jobs.latest_reports, AQ.LATEST_REPORTS_SQL),
    (jobs.filing_gaps, AQ.FILING_GAPS_SQL),
    (jobs.annual_account_values, AQ.ANNUAL_ACCOUNT_VALUES_SQL),
    (jobs.year_over_year_change, AQ.YEAR_OVER_YEAR_CHANGE_SQL),
    (jobs.top_revenue_by_sector, AQ.TOP_REVENUE_BY_SECTOR_SQL),
    (jobs.sector_account_totals, AQ.SECTOR_ACCOUNT_TOTALS_SQL),
    (jobs.currency_mix_reports, AQ.CURRENCY_MIX_REPORTS_SQL),
    (jobs.consolidated_separate_compare, AQ.CONSOLIDATED_SEPARATE_COMPARE_SQL),
    (jobs.market_code_counts, AQ.MARKET_CODE_COUNTS_SQL),
    (jobs.renamed_listings, AQ.RENAMED_LISTINGS_SQL),
    (jobs.sector_moves, AQ.SECTOR_MOVES_SQL),
    (jobs.sector_name_variants, AQ.SECTOR_NAME_VARIANTS_SQL),
    (jobs.account_code_catalog, AQ.ACCOUNT_CODE_CATALOG_SQL),
    (jobs.repeated_lines, AQ.REPEATED_LINES_SQL),
    (jobs.restated_lines, AQ.RESTATED_LINES_SQL),
    (jobs.sector_members, RQ.SECTOR_MEMBERS_SQL),
    (jobs.nullif_sentinel, RQ.NULLIF_SENTINEL_SQL),
    (jobs.check_references, RQ.CHECK_REFERENCES_SQL),
    (jobs.old_duplicate_corporations, RQ.OLD_DUPLICATE_CORPORATIONS_SQL),
    (jobs.header_variants, RQ.HEADER_VARIANTS_SQL),
    (jobs.late_deliveries, RQ.LATE_DELIVERIES_SQL),
    (jobs.check_constraints, RQ.CHECK_CONSTRAINTS_SQL),
    (jobs.old_amount_rejects, RQ.OLD_AMOUNT_REJECTS_SQL),
    (jobs.column_values, LQ.COLUMN_VALUES_SQL),
    (jobs.duplicate_deliveries, LQ.DUPLICATE_DELIVERIES_SQL),
    (jobs.stream_quarantine_monitor, LQ.STREAM_QUARANTINE_MONITOR_SQL),
    (jobs.stream_ingest_deliveries, LQ.TABLE_ROW_COUNTS_SQL),
    (jobs.reset_and_reload, LQ.TABLE_ROW_COUNTS_SQL),
    (jobs.warehouse_truncate, LQ.EMPTY_TABLE_COUNTS_SQL),
    (jobs.ingest_new_deliveries, LQ.INGEST_NEW_DELIVERIES_SQL),
    (jobs.migrate_old_store, MQ.MIGRATE_OLD_STORE_SQL),
]

LOAD_CASES = [
    ("market", LQ.LOAD_MARKET_SQL),
    ("sector", LQ.LOAD_SECTOR_SQL),
    ("report_type", LQ.LOAD_REPORT_TYPE_SQL),
    ("corporation", LQ.LOAD_CORPORATION_SQL),
    ("stock_code", LQ.LOAD_STOCK_CODE_SQL),
    ("report", LQ.LOAD_REPORT_SQL),
    ("report_item", LQ.LOAD_REPORT_ITEM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)


ODD_CASES = CASES[:24]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_matches_sql_on_odd_rows(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    assert_same(job(spark, odd), odd, sql)


@pytest.fixture(scope="module")
def loaded(spark, small_dir):
    return jobs.loaded_warehouse(spark, small_dir)


@pytest.mark.parametrize("table,sql", LOAD_CASES, ids=[c[0] for c in LOAD_CASES])
def test_fresh_load_matches_sql(loaded, small_dir, table, sql):
    assert_same(loaded.read(table), small_dir, sql)
