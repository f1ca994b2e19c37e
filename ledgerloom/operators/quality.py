"""Data-quality checks: declared rules, dangling references, unreadable amounts, profiles.

The old store was filled by a row-by-row loader whose declared rules were not
enforced, so these checks count and list what broke. Each check is one aggregation
or anti-join per table, combined with ``unionByName``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import MISSING_TOKENS, NUMBER_PATTERN, strip_text
from ledgerloom.schema import FIELD_COLUMNS

# Declared rules of the old store, as (table, rule); a rule is "<cols> not null" or "<cols> unique".
OLD_STORE_RULES = (
    ("old_market", "id unique"),
    ("old_market", "name not null"),
    ("old_market", "name unique"),
    ("old_sector", "id unique"),
    ("old_sector", "code not null"),
    ("old_sector", "code unique"),
    ("old_sector", "name not null"),
    ("old_stock_code", "id unique"),
    ("old_stock_code", "code not null"),
    ("old_stock_code", "code unique"),
    ("old_stock_code", "market not null"),
    ("old_stock_code", "corporation not null"),
    ("old_corporation", "id unique"),
    ("old_corporation", "name,sector unique"),
    ("old_report_type", "id unique"),
    ("old_report_type", "name unique"),
    ("old_report", "id unique"),
    ("old_report", "quarter,year,corporation,report_type,date unique"),
)

# References of the old store as (child table, column, parent table).
OLD_STORE_REFERENCES = (
    ("old_corporation", "sector", "old_sector"),
    ("old_stock_code", "market", "old_market"),
    ("old_stock_code", "corporation", "old_corporation"),
    ("old_report", "corporation", "old_corporation"),
    ("old_report", "report_type", "old_report_type"),
    ("old_report_item", "report", "old_report"),
)


def _violations(rule: str) -> Column:
    cols, kind = rule.rsplit(" ", 1) if rule.endswith("unique") else (rule[: -len(" not null")], "not null")
    names = cols.split(",")
    if kind == "not null":
        return F.count_if(F.col(names[0]).isNull())
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in names])
    return F.count_if(complete) - F.count_distinct(*[F.col(c) for c in names])


def check_constraints(tables: dict[str, DataFrame], rules: Sequence[tuple[str, str]] = OLD_STORE_RULES) -> DataFrame:
    """One row per rule: table_name, rule, violations (zero included).

    A not-null rule counts NULLs; a unique rule counts rows minus distinct values over
    rows where none of the listed columns is NULL. One aggregation per table.
    """
    parts = []
    by_table: dict[str, list[str]] = {}
    for table, rule in rules:
        by_table.setdefault(table, []).append(rule)
    for table, table_rules in by_table.items():
        agg = tables[table].agg(*[_violations(r).alias(f"_r{i}") for i, r in enumerate(table_rules)])
        stacked = agg.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(r).alias("rule"), F.col(f"_r{i}").cast("long").alias("violations"))
                        for i, r in enumerate(table_rules)
                    ]
                )
            ).alias("_v")
        )
        parts.append(stacked.select(F.lit(table).alias("table_name"), "_v.rule", "_v.violations"))
    return reduce(DataFrame.unionByName, parts)


def check_references(
    tables: dict[str, DataFrame], references: Sequence[tuple[str, str, str]] = OLD_STORE_REFERENCES
) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent id (left anti-joins)."""
    parts = []
    for child, column, parent in references:
        ids = tables[parent].select(F.col("id").alias("_parent"))
        refs = tables[child].where(F.col(column).isNotNull()).select(
            F.col("id").alias("row_id"), F.col(column).alias("missing_value")
        )
        orphans = refs.join(ids, refs["missing_value"] == ids["_parent"], "left_anti")
        parts.append(
            orphans.select(
                F.lit(child).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col("row_id").cast("long"),
                F.col("missing_value").cast("long"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def unreadable_stored_amounts(items: DataFrame) -> DataFrame:
    """Stored amount text that is neither missing nor a readable number (id, amount_text)."""
    plain = F.translate(strip_text("amount"), ",", "")
    unreadable = (
        plain.isNotNull() & (plain != "") & ~plain.isin(*MISSING_TOKENS) & ~plain.rlike(NUMBER_PATTERN)
    )
    return items.where(unreadable).select("id", F.col("amount").alias("amount_text"))


def duplicate_rows(table: DataFrame, key: Sequence[str]) -> DataFrame:
    """Groups of rows sharing ``key`` exactly as stored (NULL its own group), 2+ rows each."""
    grouped = table.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"), F.min("id").alias("first_id"))
    return grouped.where(F.col("rows") >= 2)


def column_values(staging: DataFrame) -> DataFrame:
    """Every distinct cleaned value of every field, as text (NULL included once)."""
    as_text = [F.col(c).cast("string").alias(c) for c in FIELD_COLUMNS]
    profile = staging.select(*as_text).unpivot([], list(FIELD_COLUMNS), "column_name", "value")
    return profile.distinct()
