"""Company, sector and account analytics over cleaned staging rows.

Every function takes staging rows (see ``sources.landing.staging_rows``) and returns
a DataFrame. Sums are exact DECIMAL(38,4) sums over the lines themselves, never over
the doubled rows of the report listing. Grouping uses hash aggregation with map-side
partial aggregation, so a listing code or report that holds a large share of all
lines is combined on each executor before anything is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.text import clean_field, parse_amount
from ledgerloom.operators.normalize import join_null_safe
from ledgerloom.schema import AMOUNT_TYPE, ANNUAL_REPORT, REPORT_KINDS, REVENUE_ACCOUNT
from ledgerloom.sources.landing import top_directory

REPORT_GROUP = ("corp_name", "report_kind", "year", "statement_type", "period_end")


def _exact_sum(c: str = "amount") -> Column:
    return F.sum(c).cast(AMOUNT_TYPE)


def _kind_rank() -> Column:
    """1 to 4 for the four report kinds in period order, NULL for any other kind."""
    return (F.array_position(F.array(*[F.lit(k) for k in REPORT_KINDS]), F.col("report_kind"))).cast("int")


def report_totals(staging: DataFrame) -> DataFrame:
    """Control totals per report as filed: lines, lines with an amount, exact sum."""
    return staging.groupBy(*REPORT_GROUP, "currency").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("amount").alias("amount_lines"),
        _exact_sum().alias("amount_sum"),
    )


def latest_reports(staging: DataFrame) -> DataFrame:
    """Per listing code and statement type: the latest (year, report kind) on file."""
    ranked = staging.select("stock_code", "statement_type", "year", "report_kind", _kind_rank().alias("rank")).where(
        F.col("rank") > 0
    )
    # year * 8 + rank orders periods and keeps the aggregation buffer fixed-width.
    latest = ranked.groupBy("stock_code", "statement_type").agg(
        F.max(F.col("year").cast("long") * 8 + F.col("rank")).alias("_latest")
    )
    kinds = F.array(*[F.lit(k) for k in REPORT_KINDS])
    return latest.select(
        "stock_code",
        "statement_type",
        F.floor(F.col("_latest") / 8).cast("int").alias("year"),
        F.element_at(kinds, (F.col("_latest") % 8).cast("int")).alias("report_kind"),
    )


def filing_gaps(staging: DataFrame) -> DataFrame:
    """(code, year, kind) combinations missing between a code's first and last year."""
    filed = staging.where(_kind_rank() > 0).select("stock_code", "year", "report_kind").distinct()
    spans = filed.groupBy("stock_code").agg(F.min("year").alias("y0"), F.max("year").alias("y1"))
    expected = spans.select(
        "stock_code",
        F.explode(F.sequence("y0", "y1")).alias("year"),
    ).select("stock_code", "year", F.explode(F.array(*[F.lit(k) for k in REPORT_KINDS])).alias("report_kind"))
    # A NULL listing code is a value of its own, so its filed periods are not gaps.
    return join_null_safe(expected, filed, ["stock_code", "year", "report_kind"], "left_anti")


ANNUAL_KEY = ("stock_code", "statement_type", "account_code", "currency")


def annual_account_values(staging: DataFrame) -> DataFrame:
    """Annual-report amount sums per code, statement type, account, currency and year."""
    annual = staging.where((F.col("report_kind") == ANNUAL_REPORT) & F.col("amount").isNotNull())
    return annual.groupBy(*ANNUAL_KEY, "year").agg(
        _exact_sum().alias("amount_sum"), F.count(F.lit(1)).alias("lines")
    )


def year_over_year_change(staging: DataFrame) -> DataFrame:
    """Each annual amount beside the previous year's, with the exact change and ratio."""
    values = annual_account_values(staging)
    prior = values.select(
        *ANNUAL_KEY, (F.col("year") + 1).alias("year"), F.col("amount_sum").alias("prior_amount")
    )
    joined = join_null_safe(values, prior, [*ANNUAL_KEY, "year"])
    change = (F.col("amount_sum") - F.col("prior_amount")).cast(AMOUNT_TYPE)
    return joined.select(
        *ANNUAL_KEY,
        "year",
        F.col("prior_amount").cast(AMOUNT_TYPE).alias("prior_amount"),
        F.col("amount_sum").alias("amount"),
        change.alias("change"),
        F.when(F.col("prior_amount") != 0, change.cast("double") / F.abs(F.col("prior_amount")).cast("double"))
        .cast("double")
        .alias("change_ratio"),
    )


def top_revenue_by_sector(staging: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` listing codes by annual sales in each sector and year.

    The ranking window is partitioned by (sector, year) with a rank limit, which
    Spark evaluates as a per-partition top-k before the shuffle.
    """
    sales = staging.where(
        (F.col("report_kind") == ANNUAL_REPORT)
        & (F.col("account_name") == REVENUE_ACCOUNT)
        & (F.col("currency") == "KRW")
        & F.col("amount").isNotNull()
    )
    revenue = sales.groupBy("sector_code", "year", "stock_code").agg(_exact_sum().alias("revenue"))
    order = Window.partitionBy("sector_code", "year").orderBy(F.col("revenue").desc(), F.col("stock_code").asc())
    ranked = revenue.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("sector_code", "year", F.col("rank").cast("int").alias("rank"), "stock_code", "revenue")


def sector_account_totals(staging: DataFrame) -> DataFrame:
    """Sector totals per account, year and report kind over amounts in won."""
    krw = staging.where(F.col("currency") == "KRW")
    return krw.groupBy("sector_code", "year", "report_kind", "account_code").agg(
        F.count_distinct("stock_code").alias("companies"),
        F.count(F.lit(1)).alias("lines"),
        _exact_sum().alias("amount_sum"),
    )


def currency_mix_reports(staging: DataFrame) -> DataFrame:
    """Reports whose lines are stated in two or more currencies."""
    grouped = staging.groupBy(*REPORT_GROUP).agg(
        F.array_sort(F.collect_set("currency")).alias("currencies"), F.count(F.lit(1)).alias("lines")
    )
    return grouped.where(F.size("currencies") >= 2)


COMPARE_KEY = ("stock_code", "year", "report_kind", "account_code", "currency")


def consolidated_separate_compare(staging: DataFrame) -> DataFrame:
    """Consolidated (odd dir_rank) and separate (even) sums side by side, one pass."""
    with_amount = staging.where(F.col("amount").isNotNull())
    consolidated = F.col("dir_rank") % 2 == 1
    sums = with_amount.groupBy(*COMPARE_KEY).agg(
        F.sum(F.when(consolidated, F.col("amount"))).cast(AMOUNT_TYPE).alias("consolidated_sum"),
        F.sum(F.when(~consolidated, F.col("amount"))).cast(AMOUNT_TYPE).alias("separate_sum"),
        F.count_if(consolidated).alias("_c"),
        F.count_if(~consolidated).alias("_s"),
    )
    both = sums.where((F.col("_c") > 0) & (F.col("_s") > 0))
    return both.select(
        *COMPARE_KEY,
        "consolidated_sum",
        "separate_sum",
        (F.col("consolidated_sum") - F.col("separate_sum")).cast(AMOUNT_TYPE).alias("difference"),
    )


def market_code_counts(staging: DataFrame) -> DataFrame:
    """Distinct listing codes and companies per market and year, with line counts."""
    return staging.groupBy("market", "year").agg(
        F.count_distinct("stock_code").alias("codes"),
        # A company is a pair, also where one of its parts is missing.
        F.count_distinct(F.struct("corp_name", "sector_code")).alias("companies"),
        F.count(F.lit(1)).alias("lines"),
    )


# Relative standard deviation of the HyperLogLog++ estimates: 1% gives a
# worst-case error well inside 5% while keeping the sketch to 16 K registers.
APPROX_RSD = 0.01


def approx_distinct_accounts(staging: DataFrame) -> DataFrame:
    """Estimated distinct account codes per statement type and year (HyperLogLog++)."""
    return (
        staging.where(F.col("statement_type").isNotNull())
        .groupBy("statement_type", "year")
        .agg(F.approx_count_distinct("account_code", APPROX_RSD).alias("accounts"))
    )


def approx_company_count_by_sector(staging: DataFrame) -> DataFrame:
    """Estimated distinct listing codes per sector code and year (HyperLogLog++)."""
    return staging.groupBy("sector_code", "year").agg(
        F.approx_count_distinct("stock_code", APPROX_RSD).alias("companies")
    )


QUANTILE_ACCURACY = 10000


def approx_amount_quantiles(staging: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of amounts in won per account and year.

    percentile_approx keeps a mergeable Greenwald-Khanna sketch per group; its rank
    error is at most n / accuracy, far inside n / 100. It works on doubles, so the
    stored amount is looked up again: the smallest that the estimate stands for.
    """
    krw = staging.where(
        (F.col("currency") == "KRW") & F.col("account_code").isNotNull() & F.col("amount").isNotNull()
    )
    agg = krw.groupBy("account_code", "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    )
    near = krw.select("account_code", "year", "amount", F.col("amount").cast("double").alias("_a")).join(
        agg, ["account_code", "year"]
    )
    return near.groupBy("account_code", "year").agg(
        F.max("n").alias("n"),
        *[F.min(F.when(F.col("_a") == F.col("_q")[i], F.col("amount"))).alias(p) for i, p in enumerate(("p50", "p90"))],
    )


def frequent_account_names(staging: DataFrame, share: float = 0.01) -> DataFrame:
    """Account labels carried by at least ``share`` of all accepted lines.

    Counts are exact: a partial-aggregating group-by per label, compared with the
    total line count, which is a scalar subquery rather than a value on the driver.
    """
    total = staging.select(F.count(F.lit(1))).scalar()
    counts = staging.where(F.col("account_name").isNotNull()).groupBy("account_name").agg(
        F.count(F.lit(1)).alias("lines_estimate")
    )
    return counts.where(F.col("lines_estimate") >= total * F.lit(share))


def _pair_history(staging: DataFrame, key: str, value: str) -> DataFrame:
    """Per (key, value) pair: first and last file year and line count, for keys with 2+ values."""
    pairs = staging.groupBy(key, value).agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.count(F.lit(1)).alias("lines")
    )
    multi = pairs.where(F.col(value).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_values")).where(
        F.col("_values") >= 2
    )
    return pairs.where(F.col(value).isNotNull()).join(multi.select(key), key, "left_semi")


def renamed_listings(staging: DataFrame) -> DataFrame:
    """Listing codes filed under two or more company names, with each name's years."""
    return _pair_history(staging, "stock_code", "corp_name").select(
        "stock_code", "corp_name", "first_year", "last_year", "lines"
    )


def sector_moves(staging: DataFrame) -> DataFrame:
    """Listing codes reported under two or more sector codes, with each sector's years."""
    return _pair_history(staging, "stock_code", "sector_code").select(
        "stock_code", "sector_code", "first_year", "last_year", "lines"
    )


def sector_name_variants(staging: DataFrame, sectors: DataFrame) -> DataFrame:
    """Sector codes seen under two or more names; ``kept`` marks the stored name.

    sectors: the sector table of the load (code, name).
    """
    variants = _pair_history(staging, "sector_code", "sector_name")
    kept = sectors.select(F.col("code").alias("sector_code"), F.col("name").alias("_kept"))
    return variants.join(kept, "sector_code", "left").select(
        "sector_code",
        "sector_name",
        "first_year",
        "last_year",
        "lines",
        F.coalesce(F.col("sector_name") == F.col("_kept"), F.lit(False)).alias("kept"),
    )


def account_code_catalog(staging: DataFrame) -> DataFrame:
    """Account code and label pairs: lines, distinct codes filing them, year span."""
    return staging.groupBy("account_code", "account_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("stock_code").alias("companies"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def repeated_lines(staging: DataFrame) -> DataFrame:
    """Identical cleaned lines (all thirteen fields, NULLs equal) that occur twice or more."""
    fields = [
        "statement_type", "stock_code", "corp_name", "market", "sector_code", "sector_name", "fiscal_month",
        "period_end", "report_kind", "currency", "account_code", "account_name", "amount",
    ]
    grouped = staging.groupBy(*fields).agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("source_file").alias("files")
    )
    return grouped.where(F.col("copies") >= 2)


def period_year() -> Column:
    """Year of the closing date, NULL if its first four characters are no number."""
    head = F.substring("period_end", 1, 4)
    return F.when(head.rlike(r"\A[0-9]{4}\z"), head.cast("int"))


def restated_lines(staging: DataFrame) -> DataFrame:
    """Lines whose closing date lies in a year before their file's business year."""
    with_year = staging.select("source_file", "line_no", "year", period_year().alias("period_year"))
    return with_year.where(F.col("period_year") < F.col("year"))


BALANCE_SHEET = ("재무상태표", "재무상태표-연결")
INCOME_STATEMENTS = ("손익계산서", "손익계산서-연결", "포괄손익계산서", "포괄손익계산서-연결")
# Main annual figures: the account label and the statement directories that state it.
MAIN_FIGURES = {
    "assets": ("자산총계", BALANCE_SHEET),
    "liabilities": ("부채총계", BALANCE_SHEET),
    "equity": ("자본총계", BALANCE_SHEET),
    "revenue": (REVENUE_ACCOUNT, INCOME_STATEMENTS),
    "operating_income": ("영업이익", INCOME_STATEMENTS),
    "net_income": ("당기순이익", INCOME_STATEMENTS),
}


def financial_ratios(staging: DataFrame) -> DataFrame:
    """Main annual figures in won per listing code, year and basis, with three ratios of them.

    ``staging`` needs the column arrival: of several lines that state a figure, the first
    to arrive counts, so repeated lines never add up. Lines for an earlier year are left
    out. A ratio is NULL when a part is missing or its divisor is 0.
    """
    earlier = F.coalesce(period_year() < F.col("year"), F.lit(False))
    annual = staging.where(
        (F.col("report_kind") == ANNUAL_REPORT) & (F.col("currency") == "KRW") & F.col("amount").isNotNull() & ~earlier
    )
    states = {
        figure: (F.col("account_name") == label) & top_directory().isin(*directories)
        for figure, (label, directories) in MAIN_FIGURES.items()
    }
    stated = annual.where(reduce(lambda x, y: x | y, states.values()))
    consolidated = top_directory().endswith("-연결").alias("consolidated")
    figures = stated.groupBy("stock_code", "year", consolidated).agg(
        *[F.min_by("amount", F.when(here, F.col("arrival"))).alias(figure) for figure, here in states.items()]
    )

    def ratio(part: str, whole: str) -> Column:
        return F.when(F.col(whole) != 0, F.col(part).cast("double") / F.col(whole).cast("double"))

    return figures.select(
        "*",
        ratio("liabilities", "equity").alias("debt_ratio"),
        ratio("operating_income", "revenue").alias("operating_margin"),
        ratio("net_income", "equity").alias("return_on_equity"),
    )


def prior_year_restatements(staging: DataFrame) -> DataFrame:
    """Annual figures that a later report states differently in its prior-year column.

    ``staging`` needs the columns arrival and extra (the fields after the thirteenth, as text):
    the first of them is the figure of the year before. Of several lines for a figure the first
    to arrive counts, separately for the current and the prior figure. Lines for an earlier year
    and lines without an account code are left out. NULLs in the key are equal.
    """
    earlier = F.coalesce(period_year() < F.col("year"), F.lit(False))
    annual = staging.where((F.col("report_kind") == ANNUAL_REPORT) & F.col("account_code").isNotNull() & ~earlier)
    prior = parse_amount(clean_field(F.get("extra", F.lit(0))))
    lines = annual.select(*ANNUAL_KEY, "year", "arrival", F.col("amount").alias("current"), prior.alias("prior"))

    def first_known(figure: str) -> Column:
        return F.min_by(figure, F.when(F.col(figure).isNotNull(), F.col("arrival"))).alias(figure)

    figures = lines.groupBy(*ANNUAL_KEY, "year").agg(first_known("current"), first_known("prior"))
    reported = figures.where(F.col("current").isNotNull()).select(
        *ANNUAL_KEY, (F.col("year") + 1).alias("year"), F.col("current").alias("reported_amount")
    )
    restated = figures.where(F.col("prior").isNotNull()).select(*ANNUAL_KEY, "year", F.col("prior").alias("restated_amount"))
    both = join_null_safe(restated, reported, [*ANNUAL_KEY, "year"]).where("restated_amount <> reported_amount")
    return both.select(
        *ANNUAL_KEY,
        "year",
        "reported_amount",
        "restated_amount",
        (F.col("restated_amount") - F.col("reported_amount")).cast(AMOUNT_TYPE).alias("difference"),
    )
