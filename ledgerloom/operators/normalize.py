"""Normalize staging rows into the seven warehouse tables, on top of stored rows.

Each ``new_*`` function returns the rows a load adds to one table: natural keys not
yet stored, with the attributes of their first line and ids that continue the
stored numbering in arrival order. Stored rows are never changed. All inputs are
DataFrames; ``start`` is the table's largest stored id (an int or a scalar Column).
An extra column tells where a row came from: ``first``, the arrival of its first line,
or for items the line's ``batch_no``.

Rules:
- market, report_type: one row per exact cleaned name.
- sector: one row per integer code, named after its first line.
- corporation: one row per (name, sector), so renames and sector moves add rows.
- stock_code: tied forever to the market and company of its first line.
- report: one row per (report kind, year, owner, statement type, closing date), NULLs
  equal, where the owner is the lowest corporation id carrying the line's company
  name, so namesakes share reports.
- report_item: one row per staging line, repeated lines included.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.ids import first_arrival, first_value, number_in_order, number_lines
from ledgerloom.schema import REQUIRED_FIELDS

LINE_REPORT_KEY = ("report_kind", "year", "corp_name", "statement_type", "period_end")
REPORT_KEY = ("quarter", "year", "corporation", "report_type", "date")
#: All that the tables other than report_item take from a line.
NAMING_FIELDS = (*REQUIRED_FIELDS, "report_kind", "year", "period_end")


def join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on columns of the same name where NULL matches NULL; keeps left's copies."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in cols])
    joined = left.join(renamed, cond, how)
    if how in ("left_anti", "left_semi", "anti", "semi"):
        return joined
    return joined.drop(*[f"_r_{c}" for c in cols])


def naming_lines(staging: DataFrame) -> DataFrame:
    """The first line of each file with each set of naming fields, and how many ``lines`` share them.

    Lines of a report repeat these fields, so these few rows stand for all lines in every table but report_item.
    """
    return staging.groupBy(*NAMING_FIELDS, "source_file", "batch_no").agg(
        F.min("arrival").alias("arrival"), F.min("line_no").alias("line_no"), F.count(F.lit(1)).alias("lines")
    )


def _described(df: DataFrame, cols: Sequence[str | Column]) -> DataFrame:
    return df.select(*cols, F.lit("").alias("description"), "first")


def new_markets(
    staging: DataFrame, stored: DataFrame, start: Column | int
) -> DataFrame:
    cand = first_arrival(staging, ["market"]).withColumnRenamed("market", "name")
    new = cand.join(stored.select("name"), "name", "left_anti")
    return _described(number_in_order(new, ["first"], start), ["id", "name"])


def new_sectors(
    staging: DataFrame, stored: DataFrame, start: Column | int
) -> DataFrame:
    cand = first_value(staging, ["sector_code"], ["sector_name"]).select(
        F.col("sector_code").alias("code"), F.col("sector_name").alias("name"), "first"
    )
    new = cand.join(stored.select("code"), "code", "left_anti")
    return number_in_order(new, ["first"], start).select("id", "code", "name", "first")


def new_report_types(
    staging: DataFrame, stored: DataFrame, start: Column | int
) -> DataFrame:
    cand = first_arrival(staging, ["statement_type"]).withColumnRenamed("statement_type", "name")
    new = cand.join(stored.select("name"), "name", "left_anti")
    return _described(number_in_order(new, ["first"], start), ["id", "name"])


def _sector_ids(sectors: DataFrame) -> DataFrame:
    return sectors.select(F.col("code").alias("sector_code"), F.col("id").alias("sector"))


def new_corporations(
    staging: DataFrame, sectors: DataFrame, stored: DataFrame, start: Column | int
) -> DataFrame:
    """sectors: every sector row (stored and new) so codes resolve to ids."""
    cand = first_arrival(staging, ["corp_name", "sector_code"]).join(_sector_ids(sectors), "sector_code")
    cand = cand.select(F.col("corp_name").alias("name"), "sector", "first")
    new = cand.join(stored.select("name", "sector"), ["name", "sector"], "left_anti")
    return _described(number_in_order(new, ["first"], start), ["id", "name", "sector"])


def new_stock_codes(
    staging: DataFrame,
    markets: DataFrame,
    sectors: DataFrame,
    corporations: DataFrame,
    stored: DataFrame,
    start: Column | int,
) -> DataFrame:
    """Each new code takes the market and company (name, sector) of its first line."""
    cand = first_value(staging, ["stock_code"], ["market", "corp_name", "sector_code"])
    cand = cand.join(stored.select(F.col("code").alias("stock_code")), "stock_code", "left_anti")
    market_ids = markets.select(F.col("name").alias("market"), F.col("id").alias("market_id"))
    corp_ids = corporations.select(
        F.col("name").alias("corp_name"), "sector", F.col("id").alias("corporation")
    )
    resolved = cand.join(market_ids, "market").join(_sector_ids(sectors), "sector_code").join(
        corp_ids, ["corp_name", "sector"]
    )
    numbered = number_in_order(resolved, ["first"], start)
    return _described(
        numbered, ["id", F.col("market_id").alias("market"), F.col("stock_code").alias("code"), "corporation"]
    )


def report_owners(corporations: DataFrame) -> DataFrame:
    """Company name -> lowest corporation id with that name (the report owner)."""
    return corporations.groupBy(F.col("name").alias("corp_name")).agg(F.min("id").alias("corporation"))


def line_report_keys(staging: DataFrame, corporations: DataFrame, report_types: DataFrame) -> DataFrame:
    """Distinct report keys of the lines, resolved to ids, with their first arrival.

    Columns: the line's key (report_kind, year, corp_name, statement_type,
    period_end), the report key (quarter, year, corporation, report_type, date) and
    first.
    """
    cand = first_arrival(staging, LINE_REPORT_KEY)
    type_ids = report_types.select(F.col("name").alias("statement_type"), F.col("id").alias("report_type"))
    resolved = cand.join(report_owners(corporations), "corp_name").join(type_ids, "statement_type")
    return resolved.select(
        *LINE_REPORT_KEY,
        F.col("report_kind").alias("quarter"),
        "corporation",
        "report_type",
        F.col("period_end").alias("date"),
        "first",
    )


def new_reports(
    line_keys: DataFrame, stored: DataFrame, start: Column | int
) -> DataFrame:
    cand = line_keys.select(*REPORT_KEY, "first")
    new = join_null_safe(cand, stored.select(*REPORT_KEY), REPORT_KEY, "left_anti")
    numbered = number_in_order(new, ["first"], start)
    return _described(numbered, ["id", "quarter", "year", "corporation", "report_type", "date"]).select(
        "id", "quarter", "year", "description", "corporation", "report_type", "date", "first"
    )


def new_items(
    staging: DataFrame,
    line_keys: DataFrame,
    reports: DataFrame,
    start: Column | int,
) -> DataFrame:
    """One item per staging line, tied to its report; ids follow arrival order.

    reports: every report row (stored and new). staging must carry ``arrival``.
    """
    keys = line_keys.select(*LINE_REPORT_KEY, *[c for c in REPORT_KEY if c != "year"])
    ids = reports.select(F.col("id").alias("report"), *REPORT_KEY)
    key_ids = join_null_safe(keys, ids, REPORT_KEY)
    key_ids = key_ids.select(*LINE_REPORT_KEY, "report")
    items = join_null_safe(number_lines(staging, "arrival", start), key_ids, LINE_REPORT_KEY)
    return items.select(
        "id",
        "currency",
        "account_code",
        "account_name",
        "amount",
        F.lit("").alias("description"),
        "report",
        "source_file",
        "line_no",
        "year",
        "batch_no",
    )
