"""Figures over time: single quarters of cash flows, and what was known when.

Both functions take staging rows with their ``arrival`` number. Lines are first reduced to one
row per key with map-side partial aggregation; only those rows meet in a window per account of
a listing code, which holds a few rows for each year.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.text import integer_code
from ledgerloom.operators.analytics import ANNUAL_KEY, period_year
from ledgerloom.schema import AMOUNT_TYPE, ANNUAL_REPORT, DEFAULT_DIRECTORIES

SEPARATE_CASH_FLOWS, CASH_FLOWS = (DEFAULT_DIRECTORIES.index(d) for d in ("현금흐름표", "현금흐름표-연결"))
#: Labels of the cash held at the start and the end of a period, which are no flows.
CASH_BALANCES = ("기초현금", "기말현금")
CASH_FLOW_KEY = ("stock_code", "consolidated", "account_code", "currency")


def _is_cash_balance() -> Column:
    """Whether the label names a balance, in composed or decomposed Hangul."""
    starts = [F.col("account_name").startswith(unicodedata.normalize(f, b)) for b in CASH_BALANCES for f in ("NFC", "NFD")]
    return reduce(lambda x, y: x | y, starts)


def quarterly_cash_flows(staging: DataFrame) -> DataFrame:
    """Split cash flows, which are reported from the start of the fiscal year, into single quarters.

    The quarter follows from the closing month and the month in which the fiscal year ends. Of
    several lines for a figure the first to arrive counts. ``quarter_amount`` is NULL if the
    figure of the quarter before is missing. NULLs in the key are equal; lines without an amount,
    account, readable closing date or fiscal month are left out.
    """
    digits = F.regexp_replace("period_end", "[^0-9]", "")
    day = F.when(F.length(digits) == 8, F.regexp_replace(digits, "^(....)(..)(..)$", "$1-$2-$3").try_cast("date"))
    flow = F.col("amount").isNotNull() & F.col("account_code").isNotNull() & F.col("account_name").isNotNull() & ~_is_cash_balance()
    dated = staging.where(F.col("dir_rank").isin(SEPARATE_CASH_FLOWS, CASH_FLOWS)).select(
        "stock_code",
        (F.col("dir_rank") == CASH_FLOWS).alias("consolidated"),
        "account_code",
        "currency",
        "arrival",
        "amount",
        flow.alias("is_flow"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        integer_code("fiscal_month").alias("last_month"),
    )
    months_left = F.when(F.col("last_month").between(1, 12), (F.col("last_month") - F.col("month") + 12) % 12)
    quarters = dated.withColumn("quarter", F.when(F.col("is_flow") & (months_left % 3 == 0), 4 - months_left / 3).cast("int"))
    # Other lines take no part in the minimum. A filter here would run before the join with the files and clean every
    # field of every line anew for each mention of it.
    order = F.when(F.col("quarter").isNotNull(), F.col("arrival"))
    first = quarters.withColumn("order", order).groupBy(*CASH_FLOW_KEY, "year", "month").agg(
        F.min_by("quarter", "order").alias("quarter"), F.min_by("amount", "order").alias("amount_to_date")
    )
    figures = first.where("quarter IS NOT NULL").withColumn("_at", F.col("year") * 12 + F.col("month"))
    three_months_before = Window.partitionBy(*CASH_FLOW_KEY).orderBy("_at").rangeBetween(-3, -3)
    before = F.first(F.struct("quarter", "amount_to_date")).over(three_months_before)
    single = F.when(F.col("quarter") == 1, F.col("amount_to_date")).when(
        F.col("_before.quarter") == F.col("quarter") - 1, F.col("amount_to_date") - F.col("_before.amount_to_date")
    )
    return figures.withColumn("_before", before).select(
        *CASH_FLOW_KEY, "year", "month", "quarter", "amount_to_date", single.cast(AMOUNT_TYPE).alias("quarter_amount")
    )


def point_in_time_figures(staging: DataFrame) -> DataFrame:
    """Annual figures with the time span in which each was the newest one delivered.

    ``staging`` also needs delivered_at, the time at which the line's file landed. The line known
    first gives a year's figure; the span ends when a later year of the same series is first known.
    A figure that a later year overtook before it came has no span and no row. Lines for an earlier
    year than their file's, and lines without a year, account or amount, are left out.
    """
    earlier = F.coalesce(period_year() < F.col("year"), F.lit(False))
    annual = staging.where((F.col("report_kind") == ANNUAL_REPORT) & ~earlier).dropna(subset=["year", "account_code", "amount"])
    known = annual.groupBy(*ANNUAL_KEY, "year").agg(
        F.min_by("amount", F.struct("delivered_at", "arrival")).alias("amount"), F.min("delivered_at").alias("known_from")
    )
    later = Window.partitionBy(*ANNUAL_KEY).orderBy("year").rowsBetween(1, Window.unboundedFollowing)
    return known.withColumn("known_until", F.min("known_from").over(later)).where("known_until IS NULL OR known_until > known_from")
