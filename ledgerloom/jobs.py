"""Ready-to-run jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the landing zone (filing_files.parquet, filing_lines.parquet) and
the old store (old_market.parquet ... old_report_item.parquet). Jobs that load or
change a warehouse build it in a fresh folder under the session's shared checkpoint
folder and return what they read back, so they never touch the inputs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import analytics as A
from ledgerloom.operators import companies as C
from ledgerloom.operators import deliveries as D
from ledgerloom.operators import figures as T
from ledgerloom.operators import quality as Q
from ledgerloom.operators.identity import company_identity_groups as identity_groups
from ledgerloom.operators.ids import arrival, number_files
from ledgerloom.operators.normalize import new_sectors
from ledgerloom.plans import reports as R
from ledgerloom.plans.fresh import fresh_tables
from ledgerloom.plans.migrate import migrate_into, old_store_tables, read_old_store
from ledgerloom.plans.together import ingest_together
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.schema import LOAD_ORDER, TABLES
from ledgerloom.session import scratch_path
from ledgerloom.sources import landing as L
from ledgerloom.streaming import deliveries as S

COMPANY = "세라도윤전자"


def _landing(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return L.read_landing(spark, data_dir)


def _staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.staging_rows(*_landing(spark, data_dir))


def _staging_in_arrival_order(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    files, lines = _landing(spark, data_dir)
    scan = number_files(L.archive_scan(files)).join(files.select("delivery_id", "delivered_at"), "delivery_id")
    raw = lines.join(scan, "delivery_id")
    return L.clean_lines(raw, keep=["file_seq", *keep]).withColumn("arrival", arrival("file_seq", "line_no"))


def loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """A fresh warehouse in scratch space, loaded with the whole landing zone."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    wh.ingest(*_landing(spark, data_dir))
    return wh


def _reread(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


# --------------------------------------------------------------- landing zone
def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    files, _ = _landing(spark, data_dir)
    return L.archive_scan(files)


def staging_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staging(spark, data_dir)


def bad_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short lines, written to a quarantine table with their file name and read back."""
    return _reread(spark, L.bad_line_quarantine(*_landing(spark, data_dir)), "quarantine")


def amount_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.amount_rejects(*_landing(spark, data_dir))


def required_field_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.required_field_violations(*_landing(spark, data_dir))


def file_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.file_load_report(*_landing(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.duplicate_deliveries(*_landing(spark, data_dir))


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.late_deliveries(_landing(spark, data_dir)[0])


def header_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.header_variants(_landing(spark, data_dir)[0])


# ------------------------------------------------------- staging analytics
def report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.report_totals(_staging(spark, data_dir))


def latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.latest_reports(_staging(spark, data_dir))


def filing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.filing_gaps(_staging(spark, data_dir))


def annual_account_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.annual_account_values(_staging(spark, data_dir))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.year_over_year_change(_staging(spark, data_dir))


def top_revenue_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_revenue_by_sector(_staging(spark, data_dir))


def sector_account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.sector_account_totals(_staging(spark, data_dir))


def currency_mix_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.currency_mix_reports(_staging(spark, data_dir))


def consolidated_separate_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.consolidated_separate_compare(_staging(spark, data_dir))


def market_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.market_code_counts(_staging(spark, data_dir))


def approx_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_distinct_accounts(_staging(spark, data_dir))


def approx_company_count_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_company_count_by_sector(_staging(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_amount_quantiles(_staging(spark, data_dir))


def frequent_account_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.frequent_account_names(_staging(spark, data_dir))


def renamed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.renamed_listings(_staging(spark, data_dir))


def sector_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.sector_moves(_staging(spark, data_dir))


def sector_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = _staging_in_arrival_order(spark, data_dir)
    empty = spark.createDataFrame([], "id bigint, code bigint, name string")
    return A.sector_name_variants(staged, new_sectors(staged, empty, 0))


def account_code_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.account_code_catalog(_staging(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.repeated_lines(_staging(spark, data_dir))


def restated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.restated_lines(_staging(spark, data_dir))


def column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.column_values(_staging(spark, data_dir))


def financial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's main annual figures side by side, with debt ratio, margin and return on equity."""
    return A.financial_ratios(_staging_in_arrival_order(spark, data_dir))


def prior_year_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual figures that a company changed afterwards, by the prior-year column of its next report."""
    return A.prior_year_restatements(_staging_in_arrival_order(spark, data_dir, keep=("extra",)))


def quarterly_cash_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash flows of single quarters, from amounts reported since the start of the fiscal year."""
    return T.quarterly_cash_flows(_staging_in_arrival_order(spark, data_dir))


def point_in_time_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual figures with the time span in which each was the newest one delivered."""
    return T.point_in_time_figures(_staging_in_arrival_order(spark, data_dir, keep=("delivered_at",)))


def company_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity_groups(_staging(spark, data_dir))


# ------------------------------------------------------------ fresh loads
def ingest_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    return wh.ingest(*_landing(spark, data_dir))


def _load_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return loaded_warehouse(spark, data_dir).read(table)


def load_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return fresh_tables(*_landing(spark, data_dir))["market"]


def load_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    return fresh_tables(*_landing(spark, data_dir))["sector"]


def load_report_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return fresh_tables(*_landing(spark, data_dir))["report_type"]


def load_corporation(spark: SparkSession, data_dir: str) -> DataFrame:
    return fresh_tables(*_landing(spark, data_dir))["corporation"]


def load_stock_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return fresh_tables(*_landing(spark, data_dir))["stock_code"]


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return fresh_tables(*_landing(spark, data_dir))["report"]


def load_report_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_table(spark, data_dir, "report_item")


def missing_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.missing_amounts(_load_table(spark, data_dir, "report_item"))


def warehouse_statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = loaded_warehouse(spark, data_dir).tables()
    return R.statement_lines(tables, pattern=R.CONSOLIDATED_INCOME_PATTERN)


def warehouse_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.report_item_totals(loaded_warehouse(spark, data_dir).tables())


def warehouse_sector_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sector_members(fresh_tables(*_landing(spark, data_dir)))


def multi_code_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.multi_code_companies(fresh_tables(*_landing(spark, data_dir)))


def namesake_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.namesake_companies(fresh_tables(*_landing(spark, data_dir)))


def companies_without_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.companies_without_code(fresh_tables(*_landing(spark, data_dir)))


def ingest_new_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    return wh.ingest_batches(*_landing(spark, data_dir))


def reset_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, data_dir)
    wh.truncate()
    wh.ingest(*_landing(spark, data_dir))
    return wh.row_counts()


def warehouse_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded_warehouse(spark, data_dir).truncate()


# -------------------------------------------------------------- old store
def statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = old_store_tables(read_old_store(spark, data_dir))
    return R.statement_lines(tables, pattern=R.CONSOLIDATED_INCOME_PATTERN)


def company_statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.statement_lines(old_store_tables(read_old_store(spark, data_dir)), company=COMPANY)


def sector_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sector_members(old_store_tables(read_old_store(spark, data_dir)))


def nullif_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.nullif_sentinel(L.read_table(spark, data_dir, "old_report_item"))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_constraints(read_old_store(spark, data_dir))


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_references(read_old_store(spark, data_dir))


def old_amount_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.unreadable_stored_amounts(L.read_table(spark, data_dir, "old_report_item"))


def old_duplicate_corporations(spark: SparkSession, data_dir: str) -> DataFrame:
    dups = Q.duplicate_rows(L.read_table(spark, data_dir, "old_corporation"), ["name", "sector"])
    return dups.select("name", "sector", "rows", "first_id")


def migrate_old_store(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    migrate_into(wh, read_old_store(spark, data_dir))
    return wh.row_counts()


def ingest_onto_old_store(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    migrate_into(wh, read_old_store(spark, data_dir))
    return wh.ingest(*_landing(spark, data_dir))


# -------------------------------------------------------------- streaming
def stream_ingest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    stream = S.delivery_stream(spark, S.landing_table(data_dir, "filing_files"))
    arriving = S.line_stream(spark, S.landing_table(data_dir, "filing_lines"))
    query = S.stream_ingest(stream, arriving, lambda: _landing(spark, data_dir), wh, scratch_path(spark, "stream-checkpoint"))
    query.awaitTermination()
    return wh.row_counts()


def stream_quarantine_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    output = scratch_path(spark, "monitor")
    stream = S.delivery_stream(spark, S.landing_table(data_dir, "filing_files"))
    query = S.stream_quarantine_monitor(
        stream, lambda: _landing(spark, data_dir)[1], output, scratch_path(spark, "monitor-checkpoint")
    )
    query.awaitTermination()
    return S.monitor_totals(spark, output)



# ------------------------------------------------------- the warehouse's own records
def _loaded_by_batch(spark: SparkSession, data_dir: str) -> Warehouse:
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    wh.ingest_batches(*_landing(spark, data_dir))
    return wh


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every committed load with its files and the rows it added to each table."""
    return _loaded_by_batch(spark, data_dir).history()


def load_problem_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines each load set aside and the amounts it could not read."""
    return _loaded_by_batch(spark, data_dir).problem_lines()


def warehouse_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the tables, read their definitions by name, load them, and create them again."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    wh.create()
    created = {t: (spark.table(t).dtypes, spark.table(t).count()) for t in TABLES}
    wh.ingest(*_landing(spark, data_dir))
    loaded = {t: spark.table(t).count() for t in TABLES}
    wh.create()
    if loaded != {t: spark.table(t).count() for t in TABLES}:
        raise RuntimeError("creating tables that exist must not change them")
    rows = [(t, ", ".join(f"{c} {kind}" for c, kind in columns), n, loaded[t]) for t, (columns, n) in created.items()]
    return spark.createDataFrame(rows, "table_name string, definition string, rows_created bigint, rows_kept bigint")


def compact_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the files that one load per landing batch leaves; no row changes."""
    return _loaded_by_batch(spark, data_dir).compact()


def _with_all_statements(spark: SparkSession, data_dir: str) -> tuple[Warehouse, DataFrame]:
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    return wh, wh.ingest(*_landing(spark, data_dir), LOAD_ORDER, set_aside=True)


def ingest_all_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all ten statement directories; lines that lack a required value are set aside."""
    return _with_all_statements(spark, data_dir)[1]


def replace_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put the last delivery of each file in place of the first one, and tell what that changed."""
    files, lines = _landing(spark, data_dir)
    wh, _ = _with_all_statements(spark, data_dir)
    wh.replace_files(files, lines, LOAD_ORDER)
    return D.delivery_changes(files, lines, LOAD_ORDER)


def ingest_concurrent_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the odd landing batches and the whole landing zone at the same time; count rows and different ids."""
    files, lines = _landing(spark, data_dir)
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    chosen = L.archive_scan(files)
    ingest_together(wh, files, lines, [chosen.where("batch_no % 2 <> 0"), None])
    counts = [
        rows.agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count"), F.count_distinct("id").alias("distinct_ids"))
        for t, rows in wh.tables().items()
    ]
    return reduce(DataFrame.union, counts)


def roll_back_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undo the later half of the loads, one per landing batch, then load their batches again."""
    wh = _loaded_by_batch(spark, data_dir)
    before = wh.row_counts().withColumnRenamed("row_count", "rows_before")
    after = wh.roll_back(wh.history().count() // 2).withColumnRenamed("row_count", "rows_after")
    wh.ingest_batches(*_landing(spark, data_dir))
    reloaded = wh.row_counts().withColumnRenamed("row_count", "rows_reloaded")
    return before.join(after, "table_name").join(reloaded, "table_name")
