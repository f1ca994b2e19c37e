"""Splitting a corpus into shards that keep their rows when shards are added.

Jump consistent hashing finds a key's shard without a table of the ring: the key draws
the next shard number at which it would move if shards were added one by one, and jumps
on until that number is out of range. With one more shard, exactly the rows whose next
jump leads there move, and they move only there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Jumps until a key settles. A key needs about ln(shards) of them.
MOST_JUMPS = 64


def jump_shard(key: Column | str, shards: int) -> Column:
    """The shard, from 0 to shards - 1, of a key of any type; NULL keys share one shard."""
    column = F.col(key) if isinstance(key, str) else key

    def jump(state: Column, number: Column) -> Column:
        # The hash of key and jump number is the key's own series of random draws in (0, 1].
        draw = (F.shiftrightunsigned(F.xxhash64(column, number), 33) + 1) / F.lit(float(1 << 31))
        to = F.floor((state["shard"] + 1) / draw)
        moves = state["moving"] & (to < shards)
        return F.struct(F.when(moves, to).otherwise(state["shard"]).cast("long").alias("shard"), moves.alias("moving"))

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(True).alias("moving"))
    numbers = F.sequence(F.lit(1), F.lit(min(shards, MOST_JUMPS)))
    return F.aggregate(numbers, start, jump, lambda state: state["shard"].cast("int"))


def with_slots(rows: DataFrame, key: str, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    Each shard is cut into as many groups as the session has shuffle partitions. The sizes
    of the groups before it, a table of that many rows a shard, tell where a group starts;
    so no task numbers more than its groups, however large a shard is.
    """
    groups = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = rows.withColumn("_group", F.pmod(F.xxhash64(F.lit("slot"), key), F.lit(groups)))
    sizes = grouped.groupBy(shard, "_group").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(shard).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(shard, "_group", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(shard, "_group").orderBy(key)
    return (
        grouped.withColumn("_row", F.row_number().over(within))
        .join(F.broadcast(starts), [shard, "_group"])
        .withColumn(slot, (F.col("_start") + F.col("_row") - 1).cast("long"))
        .drop("_group", "_start", "_row")
    )


def write_shards(documents: DataFrame, path: str, shards: int, key: str = "doc_id", shard: str = "shard") -> None:
    """Write all columns as Parquet with one folder for each shard, named after the new column ``shard``.

    Rows with a NULL key go to the folder of NULL; empty and repeated rows are written like any
    other. A table that already has a column of that name is refused: choose another name.
    """
    if shard in documents.columns:
        raise ValueError(f"the table already has a column {shard}")
    documents.withColumn(shard, jump_shard(key, shards)).write.partitionBy(shard).parquet(path)
