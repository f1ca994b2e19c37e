"""Schemas, natural keys and fixed vocabularies of the filing warehouse."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AMOUNT_TYPE = DecimalType(38, 4)

# Statement directories a default load reads, in load order; the position is dir_rank.
# 연결 means consolidated; odd ranks are the consolidated statements.
DEFAULT_DIRECTORIES = (
    "포괄손익계산서",
    "포괄손익계산서-연결",
    "현금흐름표",
    "현금흐름표-연결",
    "손익계산서",
    "손익계산서-연결",
    "재무상태표",
    "재무상태표-연결",
)

# Statement directories that exist in an archive but are not loaded by default
# (statements of changes in equity).
EQUITY_DIRECTORIES = ("자본변동표", "자본변동표-연결")

ALL_DIRECTORIES = DEFAULT_DIRECTORIES + EQUITY_DIRECTORIES

# All directories in load order: changes in equity come before the balance sheets.
LOAD_ORDER = DEFAULT_DIRECTORIES[:6] + EQUITY_DIRECTORIES + DEFAULT_DIRECTORIES[6:]

# Report kinds in period order: first quarter, half year, third quarter, annual.
REPORT_KINDS = ("1분기보고서", "반기보고서", "3분기보고서", "사업보고서")
ANNUAL_REPORT = "사업보고서"

# Account label of sales revenue.
REVENUE_ACCOUNT = "매출액"

# The thirteen positional fields of a statement line, in file order.
FIELD_COLUMNS = (
    "statement_type",
    "stock_code",
    "corp_name",
    "market",
    "sector_code",
    "sector_name",
    "fiscal_month",
    "period_end",
    "report_kind",
    "currency",
    "account_code",
    "account_name",
    "amount",
)

# Fields a warehouse row cannot do without; a load refuses a batch missing any of them.
REQUIRED_FIELDS = ("statement_type", "stock_code", "corp_name", "market", "sector_code", "sector_name")

FILING_FILES_SCHEMA = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("source_file", StringType()),
        StructField("delivered_at", TimestampType()),
        StructField("batch_no", LongType()),
        StructField("header", StringType()),
    ]
)

FILING_LINES_SCHEMA = StructType(
    [StructField("delivery_id", LongType()), StructField("line_no", LongType())]
    + [StructField(c, StringType()) for c in FIELD_COLUMNS]
    + [StructField("extra", ArrayType(StringType()))]
)

STAGING_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("dir_rank", IntegerType()),
        StructField("year", IntegerType()),
        StructField("batch_no", LongType()),
        StructField("statement_type", StringType()),
        StructField("stock_code", StringType()),
        StructField("corp_name", StringType()),
        StructField("market", StringType()),
        StructField("sector_code", LongType()),
        StructField("sector_name", StringType()),
        StructField("fiscal_month", StringType()),
        StructField("period_end", StringType()),
        StructField("report_kind", StringType()),
        StructField("currency", StringType()),
        StructField("account_code", StringType()),
        StructField("account_name", StringType()),
        StructField("amount", AMOUNT_TYPE),
    ]
)
STAGING_COLUMNS = tuple(f.name for f in STAGING_SCHEMA.fields)

# The seven warehouse tables in write order: dimensions first, facts last.
TABLE_SCHEMAS: dict[str, StructType] = {
    "market": StructType(
        [StructField("id", LongType()), StructField("name", StringType()), StructField("description", StringType())]
    ),
    "sector": StructType(
        [StructField("id", LongType()), StructField("code", LongType()), StructField("name", StringType())]
    ),
    "report_type": StructType(
        [StructField("id", LongType()), StructField("name", StringType()), StructField("description", StringType())]
    ),
    "corporation": StructType(
        [
            StructField("id", LongType()),
            StructField("name", StringType()),
            StructField("sector", LongType()),
            StructField("description", StringType()),
        ]
    ),
    "stock_code": StructType(
        [
            StructField("id", LongType()),
            StructField("market", LongType()),
            StructField("code", StringType()),
            StructField("corporation", LongType()),
            StructField("description", StringType()),
        ]
    ),
    "report": StructType(
        [
            StructField("id", LongType()),
            StructField("quarter", StringType()),
            StructField("year", IntegerType()),
            StructField("description", StringType()),
            StructField("corporation", LongType()),
            StructField("report_type", LongType()),
            StructField("date", StringType()),
        ]
    ),
    "report_item": StructType(
        [
            StructField("id", LongType()),
            StructField("currency", StringType()),
            StructField("account_code", StringType()),
            StructField("account_name", StringType()),
            StructField("amount", AMOUNT_TYPE),
            StructField("description", StringType()),
            StructField("report", LongType()),
            StructField("source_file", StringType()),
            StructField("line_no", LongType()),
            StructField("year", IntegerType()),
        ]
    ),
}
TABLES = tuple(TABLE_SCHEMAS)

# Tables of the old row-by-row store, as exported (text where it stored text).
OLD_TABLE_SCHEMAS: dict[str, StructType] = {
    "old_market": TABLE_SCHEMAS["market"],
    "old_sector": TABLE_SCHEMAS["sector"],
    "old_report_type": TABLE_SCHEMAS["report_type"],
    "old_corporation": TABLE_SCHEMAS["corporation"],
    "old_stock_code": TABLE_SCHEMAS["stock_code"],
    "old_report": StructType(
        [
            StructField("id", LongType()),
            StructField("quarter", StringType()),
            StructField("year", StringType()),
            StructField("description", StringType()),
            StructField("corporation", LongType()),
            StructField("report_type", LongType()),
            StructField("date", StringType()),
        ]
    ),
    "old_report_item": StructType(
        [
            StructField("id", LongType()),
            StructField("currency", StringType()),
            StructField("account_code", StringType()),
            StructField("account_name", StringType()),
            StructField("amount", StringType()),
            StructField("description", StringType()),
            StructField("report", LongType()),
        ]
    ),
}
