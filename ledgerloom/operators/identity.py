"""Company identity across renames, sector moves and second listings.

Company records (cleaned name with sector code) and listing codes form a bipartite
graph, one edge per distinct (record, code) seen on a line. Its connected components are
the firms. A missing name or sector is a value like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.components import connected_components

RECORD = ("corp_name", "sector_code")


def company_identity_groups(staging: DataFrame) -> DataFrame:
    """One row per company record: group_code (smallest code of its component) and group_size."""
    # Codes sort before records, so the smallest node of a component is its smallest code.
    record = F.concat(F.lit("1"), F.to_json(F.struct(*RECORD)))
    edges = staging.where(F.col("stock_code").isNotNull()).select(
        F.concat(F.lit("0"), "stock_code").alias("src"), record.alias("dst")
    )
    groups = connected_components(edges.distinct()).select(
        F.col("node").alias("_record"), F.substr("component", F.lit(2)).alias("group_code")
    )
    records = staging.select(*RECORD).distinct().withColumn("_record", record)
    grouped = records.join(groups, "_record", "left").drop("_record")
    sizes = grouped.groupBy("group_code").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_code", "left").select(
        *RECORD,
        "group_code",
        F.when(F.col("group_code").isNull(), F.lit(1)).otherwise(F.col("group_size")).cast("long").alias("group_size"),
    )
