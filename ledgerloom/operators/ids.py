"""Arrival order, first-seen rows and dense ids without a global single-task sort.

Ids in the warehouse rise in the arrival order of the lines that introduced a row.
Arrival order is (batch_no, dir_rank, source_file, line_no). Within one load it is
encoded as a single bigint ``arrival = file_seq << 32 | line_no`` where file_seq
numbers the load's files in order, so that "first line of a key" is a plain
``min(arrival)`` aggregate with map-side partial aggregation.

Dense numbering is a prefix sum in three steps: rows within a block of at most 2^16
consecutive arrivals, the sizes of the blocks before it in its range of 2^16 files, and the
sizes of the ranges before that. Nothing is collected to the driver, no task sorts the rows
themselves beyond a block, and none holds a number for every file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINE_BITS = 32
CHUNK_BITS = 16
#: Blocks whose numbers agree but for these lower bits are one range: 2^16 files with up to 2^32 lines each.
RANGE_BITS = 32


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def running_offset(
    df: DataFrame,
    order: Sequence[Column | str],
    weight: Column | str | None = None,
    start: Column | int = 0,
    out: str = "offset",
    bits: int = CHUNK_BITS,
) -> DataFrame:
    """Add ``out`` = start + total weight of the rows strictly before each row in order.

    With no weight every row weighs 1, so ``out + 1`` numbers the rows densely.
    ``order`` must be total, so that the result does not depend on how often it is
    computed. Its first column is an integer; dropping its lower ``bits`` gives the block.
    """
    order_cols = _cols(order)
    w = F.lit(1).cast("long") if weight is None else (F.col(weight) if isinstance(weight, str) else weight)
    start_col = start if isinstance(start, Column) else F.lit(start)
    key = F.coalesce(order_cols[0].cast("long"), F.lit(-(1 << 63)))
    rows = df.withColumns({"_ro_w": w.cast("long"), "_ro_block": F.shiftright(key, bits)})

    def before(sizes: str, window) -> Column:
        return F.coalesce(F.sum(sizes).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    # One row per block, at most one for each file and 2^16 lines of a load, and one per range of blocks.
    blocks = rows.groupBy("_ro_block").agg(F.sum("_ro_w").alias("_ro_n")).withColumn("_ro_range", F.shiftright("_ro_block", RANGE_BITS))
    ranges = blocks.groupBy("_ro_range").agg(F.sum("_ro_n").alias("_ro_n"))
    first = ranges.select("_ro_range", before("_ro_n", Window.orderBy("_ro_range")).alias("_ro_first"))
    in_range = before("_ro_n", Window.partitionBy("_ro_range").orderBy("_ro_block"))
    base = blocks.withColumn("_ro_before", in_range).join(first, "_ro_range").select(
        "_ro_block", (F.col("_ro_first") + F.col("_ro_before")).alias("_ro_base")
    )
    in_block = before("_ro_w", Window.partitionBy("_ro_block").orderBy(*order_cols))
    return (
        rows.withColumn("_ro_own", in_block)
        .join(base, "_ro_block")
        .withColumn(out, (start_col + F.col("_ro_base") + F.col("_ro_own")).cast("long"))
        .drop("_ro_w", "_ro_block", "_ro_base", "_ro_own")
    )


def number_in_order(
    df: DataFrame,
    order: Sequence[Column | str],
    start: Column | int = 0,
    out: str = "id",
    bits: int = CHUNK_BITS,
) -> DataFrame:
    """Number rows start+1, start+2, ... in the given order (see running_offset)."""
    numbered = running_offset(df, order, None, start, "_offset", bits)
    return numbered.withColumn(out, (F.col("_offset") + 1).cast("long")).drop("_offset")


def number_files(files: DataFrame, out: str = "file_seq") -> DataFrame:
    """Number a load's files by landing batch, directory and path."""
    return number_in_order(files, ["batch_no", "dir_rank", "source_file"], 0, out, bits=0)


def arrival(file_seq: Column | str, line_no: Column | str) -> Column:
    """Encode (file position in load, line number) as one sortable bigint."""
    fs = F.col(file_seq) if isinstance(file_seq, str) else file_seq
    ln = F.col(line_no) if isinstance(line_no, str) else line_no
    return F.shiftleft(fs.cast("long"), LINE_BITS).bitwiseOR(ln.cast("long"))


def number_lines(lines: DataFrame, arrival_col: str = "arrival", start: Column | int = 0, out: str = "id") -> DataFrame:
    """Number every line start+1, ... in arrival order, without sorting all lines in one task.

    Identical repeated lines get distinct consecutive ids.
    """
    return number_in_order(lines, [arrival_col], start, out)


def first_arrival(df: DataFrame, key: Sequence[str], arrival_col: str = "arrival", out: str = "first") -> DataFrame:
    """One row per key with the arrival of its first line (a partial-aggregating min)."""
    return df.groupBy(*key).agg(F.min(arrival_col).alias(out))


def first_value(
    df: DataFrame, key: Sequence[str], attrs: Sequence[str], arrival_col: str = "arrival", out: str = "first"
) -> DataFrame:
    """One row per key with the attributes of its first line in arrival order.

    The first step groups by key and attributes together, so the wide reduction runs
    as a hash aggregate with a fixed-width buffer; the second step picks, per key,
    the attribute tuple with the smallest arrival among the few distinct tuples.
    """
    distinct_tuples = df.groupBy(*key, *attrs).agg(F.min(arrival_col).alias(out))
    picked = distinct_tuples.groupBy(*key).agg(
        F.min(out).alias(out), F.min_by(F.struct(*attrs), F.col(out)).alias("_attrs")
    )
    return picked.select(*key, out, *[F.col("_attrs")[a].alias(a) for a in attrs])
