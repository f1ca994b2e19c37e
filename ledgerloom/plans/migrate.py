"""Migrate the old row-by-row store into the warehouse schema.

The old loader stored text sentinels ('nan'), kept untrimmed names and added a row
per file for companies and statement types. Migration cleans text as staging does,
then collapses each table to one row per natural key (NULLs equal), keeping the
lowest old id. References to dropped rows are first redirected to their survivor,
so tables collapse in dependency order: market, sector, report_type, corporation
(after sector redirection), stock_code, report (after corporation and type
redirection). Items are all kept and their amount text is read as an exact decimal.
References to missing parents stay as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.text import clean_field, integer_code, parse_amount
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.schema import OLD_TABLE_SCHEMAS, TABLE_SCHEMAS
from ledgerloom.sources.landing import read_table

OLD_TABLES = tuple(OLD_TABLE_SCHEMAS)


def read_old_store(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The seven old-store tables, keyed by their old names (old_market, ...)."""
    return {t: read_table(spark, data_dir, t) for t in OLD_TABLES}


def old_store_tables(old: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The old store under the warehouse table names, as stored (text kept as text)."""
    return {t[len("old_"):]: df for t, df in old.items()}


def _survivors(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``survivor``: the lowest id among rows sharing the key, NULLs equal."""
    return df.withColumn("survivor", F.min("id").over(Window.partitionBy(*key)))


def _redirect(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Point ``column`` at the survivor of the row it references; unknown ids stay."""
    m = mapping.select(F.col("id").alias("_old"), F.col("survivor").alias("_new"))
    joined = df.join(m, df[column] == m["_old"], "left")
    return joined.withColumn(column, F.coalesce("_new", column)).drop("_old", "_new")


def _collapse(df: DataFrame, key: Sequence[str], cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    with_survivor = _survivors(df, key)
    kept = with_survivor.where(F.col("id") == F.col("survivor")).select(*cols)
    return kept, with_survivor.select("id", "survivor")


def migrate(old: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Rows of the seven warehouse tables built from the old store (not yet written)."""
    empty = F.lit("")
    market = old["old_market"].select("id", clean_field("name").alias("name"), empty.alias("description"))
    market, market_map = _collapse(market, ["name"], ["id", "name", "description"])

    sector = old["old_sector"].select("id", "code", clean_field("name").alias("name"))
    sector, sector_map = _collapse(sector, ["code"], ["id", "code", "name"])

    rtype = old["old_report_type"].select("id", clean_field("name").alias("name"), empty.alias("description"))
    rtype, rtype_map = _collapse(rtype, ["name"], ["id", "name", "description"])

    corp = old["old_corporation"].select("id", clean_field("name").alias("name"), "sector", empty.alias("description"))
    corp = _redirect(corp, "sector", sector_map)
    corp, corp_map = _collapse(corp, ["name", "sector"], ["id", "name", "sector", "description"])

    code = old["old_stock_code"].select(
        "id", "market", clean_field("code").alias("code"), "corporation", empty.alias("description")
    )
    code = _redirect(_redirect(code, "market", market_map), "corporation", corp_map)
    code, _ = _collapse(code, ["code"], ["id", "market", "code", "corporation", "description"])

    report = old["old_report"].select(
        "id",
        clean_field("quarter").alias("quarter"),
        integer_code(clean_field("year")).cast("int").alias("year"),
        empty.alias("description"),
        "corporation",
        "report_type",
        clean_field("date").alias("date"),
    )
    report = _redirect(_redirect(report, "corporation", corp_map), "report_type", rtype_map)
    report, report_map = _collapse(
        report,
        ["quarter", "year", "corporation", "report_type", "date"],
        ["id", "quarter", "year", "description", "corporation", "report_type", "date"],
    )

    items = old["old_report_item"].select(
        "id",
        clean_field("currency").alias("currency"),
        clean_field("account_code").alias("account_code"),
        clean_field("account_name").alias("account_name"),
        parse_amount(clean_field("amount")).alias("amount"),
        empty.alias("description"),
        "report",
    )
    items = _redirect(items, "report", report_map)
    years = report.select(F.col("id").alias("_rid"), F.col("year").alias("year"))
    items = items.join(years, items["report"] == years["_rid"], "left").drop("_rid")
    items = items.select(
        *[c for c in TABLE_SCHEMAS["report_item"].fieldNames() if c not in ("source_file", "line_no")],
        F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("long").alias("line_no"),
    )
    return {
        "market": market,
        "sector": sector,
        "report_type": rtype,
        "corporation": corp,
        "stock_code": code,
        "report": report,
        "report_item": items,
    }


def migrate_into(warehouse: Warehouse, old: dict[str, DataFrame]) -> DataFrame:
    """Write the migrated old store into ``warehouse`` as one committed load."""
    return warehouse.append_tables(migrate(old))
