"""Profiles of the deliveries themselves: copies, lateness and header variants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.schema import FIELD_COLUMNS
from ledgerloom.sources.landing import archive_scan, clean_lines, file_name, last_deliveries, missing_fields

SECONDS_PER_DAY = 86400


def duplicate_deliveries(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Files delivered more than once under the same path, and whether copies agree.

    same_lines holds when every distinct line content (line_no, all fields and extra,
    NULLs equal) of the file occurs in every one of its deliveries. That is decided
    exactly by grouping lines on their content and counting the deliveries that carry
    each, with no pairwise comparison of deliveries.
    """
    per_file = files.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
    ).where(F.col("deliveries") >= 2)
    repeated = files.select("delivery_id", "source_file").join(per_file.select("source_file"), "source_file", "left_semi")
    content = ["source_file", "line_no", *FIELD_COLUMNS, "extra"]
    carried = (
        lines.join(repeated, "delivery_id")
        .groupBy(*content)
        .agg(F.count_distinct("delivery_id").alias("_carriers"))
        .groupBy("source_file")
        .agg(F.min("_carriers").alias("_fewest"))
    )
    return per_file.join(carried, "source_file", "left").select(
        "source_file",
        "deliveries",
        "first_delivered_at",
        "last_delivered_at",
        F.coalesce(F.col("_fewest") == F.col("deliveries"), F.lit(True)).alias("same_lines"),
    )


def late_deliveries(files: DataFrame, min_days: int = 180) -> DataFrame:
    """Deliveries that landed more than ``min_days`` whole days after publication.

    The publication date is the first run of eight digits (yyyymmdd) after the last
    underscore of the file name; names without one are skipped.
    """
    name = file_name("source_file")
    tail = F.when(name.contains("_"), F.substring_index(name, "_", -1))
    digits = F.regexp_extract(tail, r"([0-9]{8})", 1)
    published = F.try_to_date(F.when(digits != "", digits), "yyyyMMdd")
    dated = files.select("delivery_id", "source_file", "delivered_at", published.alias("published"))
    days = F.floor(
        (F.unix_seconds("delivered_at") - F.unix_date("published").cast("long") * SECONDS_PER_DAY) / SECONDS_PER_DAY
    ).cast("int")
    return (
        dated.where(F.col("published").isNotNull())
        .withColumn("days_late", days)
        .where(F.col("days_late") > min_days)
        .select("delivery_id", "source_file", "published", "delivered_at", "days_late")
    )


def header_variants(files: DataFrame) -> DataFrame:
    """Distinct header texts (byte-order mark included) with field counts and deliveries."""
    return files.groupBy("header").agg(F.count(F.lit(1)).alias("deliveries")).select(
        "header", (F.size(F.split("header", "\t", -1))).cast("int").alias("field_count"), "deliveries"
    )


def delivery_changes(files: DataFrame, lines: DataFrame, directories: Sequence[str]) -> DataFrame:
    """What the last delivery of each file changes against the first, for files delivered more than once.

    Only lines with all required values count. changed_lines are the line numbers that one of the
    two lacks or whose cleaned fields differ, NULLs equal.
    """
    last = last_deliveries(files, directories)
    first = archive_scan(files, directories).join(last.select("source_file"), "source_file", "left_semi")
    both = first.withColumn("newer", F.lit(False)).unionByName(last.withColumn("newer", F.lit(True)))
    # Not a filter: it would run before the join and clean every field of every line anew for each mention of it.
    cleaned = clean_lines(lines.join(both, "delivery_id"), keep=["newer"]).withColumn("accepted", missing_fields() == "")

    def accepted(newer: bool) -> Column:
        return F.col("accepted") & (F.col("newer") == newer)

    def content(newer: bool) -> Column:
        return F.max(F.when(accepted(newer), F.struct(*FIELD_COLUMNS)))

    numbered = cleaned.groupBy("source_file", "line_no").agg(
        content(False).alias("before"), content(True).alias("after"),
        F.count_if(accepted(False)).alias("n_before"), F.count_if(accepted(True)).alias("n_after"),
    )
    changes = numbered.groupBy("source_file").agg(
        F.sum("n_before").alias("items_before"), F.sum("n_after").alias("items_after"),
        F.count_if(~F.col("before").eqNullSafe(F.col("after"))).alias("changed_lines"),
    )
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("items_before", "items_after", "changed_lines")]
    return last.select("source_file", "delivery_id").join(changes, "source_file", "left").select("source_file", "delivery_id", *counts)
