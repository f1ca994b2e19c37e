"""The landing zone: delivered statement files and their lines.

``filing_files`` holds one row per delivery of a file and ``filing_lines`` one row
per data line, its fields exactly as they stood between tabs (NULL where the line
had fewer fields). This module selects the files a load reads and turns their lines
into typed, cleaned staging rows. Everything is a lazy DataFrame; the file table is
small next to the lines and is joined by delivery_id, which Spark broadcasts when
its size estimate allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.text import (
    clean_columns,
    clean_field,
    integer_code,
    is_unreadable_amount,
    parse_amount,
    unwrap_stock_code,
)
from ledgerloom.schema import (
    ALL_DIRECTORIES,
    DEFAULT_DIRECTORIES,
    FIELD_COLUMNS,
    REQUIRED_FIELDS,
    STAGING_COLUMNS,
)

LANDING_TABLES = ("filing_files", "filing_lines")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_landing(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The two landing-zone tables (filing_files, filing_lines)."""
    return read_table(spark, data_dir, "filing_files"), read_table(spark, data_dir, "filing_lines")


def top_directory(path: Column | str = "source_file") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.element_at(F.split(p, "/"), 1)


def file_name(path: Column | str = "source_file") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.element_at(F.split(p, "/"), -1)


def directory_rank(directories: Sequence[str] = DEFAULT_DIRECTORIES, path: Column | str = "source_file") -> Column:
    """Position of the file's statement directory in ``directories``, -1 when absent."""
    listed = F.array(*[F.lit(d) for d in directories])
    return (F.array_position(listed, top_directory(path)) - 1).cast("int")


def business_year(path: Column | str = "source_file") -> Column:
    """The integer in the first four characters of the file name, else NULL."""
    return integer_code(F.substring(file_name(path), 1, 4)).cast("int")


def is_text_file(path: Column | str = "source_file") -> Column:
    """Whether the file name ends in .txt, case-sensitive."""
    return file_name(path).endswith(".txt")


def archive_scan(files: DataFrame, directories: Sequence[str] = DEFAULT_DIRECTORIES) -> DataFrame:
    """The files a load reads, one row per source_file.

    A delivery qualifies when its top directory is listed and its name ends in .txt;
    a file delivered several times is taken once, through its lowest delivery_id.
    Columns: source_file, delivery_id, dir_rank, year, batch_no.
    """
    ranked = files.select(
        "source_file", "delivery_id", "batch_no", directory_rank(directories).alias("dir_rank")
    ).where((F.col("dir_rank") >= 0) & is_text_file())
    first = ranked.groupBy("source_file", "dir_rank").agg(
        F.min("delivery_id").alias("delivery_id"), F.min_by("batch_no", "delivery_id").alias("batch_no")
    )
    return first.select(
        "source_file", "delivery_id", "dir_rank", business_year().alias("year"), "batch_no"
    )


def last_deliveries(files: DataFrame, directories: Sequence[str] = DEFAULT_DIRECTORIES) -> DataFrame:
    """As archive_scan, for files delivered more than once, through their highest delivery_id."""
    ranked = files.select(
        "source_file", "delivery_id", "batch_no", directory_rank(directories).alias("dir_rank")
    ).where((F.col("dir_rank") >= 0) & is_text_file())
    last = ranked.groupBy("source_file", "dir_rank").agg(
        F.max("delivery_id").alias("delivery_id"), F.max_by("batch_no", "delivery_id").alias("batch_no"), F.count(F.lit(1)).alias("n")
    )
    return last.where("n > 1").select("source_file", "delivery_id", "dir_rank", business_year().alias("year"), "batch_no")


def missing_fields() -> Column:
    """Names of the required fields that a cleaned line lacks, joined by commas; empty if it has all."""
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_FIELDS])


def _field_count(prefix: str = "") -> Column:
    return sum((F.col(prefix + c).isNotNull().cast("int") for c in FIELD_COLUMNS), F.lit(0)).cast("int")


def selected_lines(files: DataFrame, lines: DataFrame, directories: Sequence[str] = DEFAULT_DIRECTORIES) -> DataFrame:
    """Lines of the selected deliveries, raw, with the file's attributes attached."""
    scan = archive_scan(files, directories)
    return lines.join(scan, "delivery_id")


def clean_lines(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean the thirteen fields of lines that have all of them (amount present).

    Keeps ``amount_text`` (the cleaned amount text) next to the parsed decimal so
    that rejects can be reported from the same rows, and passes ``keep`` through.
    """
    return clean_all_lines(raw.where(F.col("amount").isNotNull()), keep)


def clean_all_lines(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """As clean_lines, short lines included."""
    fields = raw.select("source_file", "line_no", "dir_rank", "year", "batch_no", *keep, *FIELD_COLUMNS)
    cleaned = clean_columns(fields, FIELD_COLUMNS).withColumnRenamed("amount", "amount_text")
    return (
        cleaned.withColumn("stock_code", unwrap_stock_code("stock_code"))
        .withColumn("sector_code", integer_code("sector_code"))
        .withColumn("amount", parse_amount("amount_text"))
    )


def staging_rows(files: DataFrame, lines: DataFrame, directories: Sequence[str] = DEFAULT_DIRECTORIES) -> DataFrame:
    """Typed, cleaned staging rows of the selected files (lines with 13 or more fields)."""
    return clean_lines(selected_lines(files, lines, directories)).select(*STAGING_COLUMNS)


def bad_line_quarantine(
    files: DataFrame, lines: DataFrame, directories: Sequence[str] = DEFAULT_DIRECTORIES
) -> DataFrame:
    """Lines of selected files with fewer than 13 fields, with their raw text.

    field_count counts the fields present; raw_text joins them with tabs, uncleaned.
    """
    short = selected_lines(files, lines, directories).where(F.col("amount").isNull())
    return short.select(
        "source_file",
        "line_no",
        _field_count().alias("field_count"),
        F.concat_ws("\t", *FIELD_COLUMNS).alias("raw_text"),
    )


def amount_rejects(files: DataFrame, lines: DataFrame, directories: Sequence[str] = DEFAULT_DIRECTORIES) -> DataFrame:
    """Staging lines whose amount text is present but not a readable number."""
    cleaned = clean_lines(selected_lines(files, lines, directories))
    return cleaned.where(is_unreadable_amount("amount_text")).select("source_file", "line_no", "amount_text")


def required_field_violations(
    files: DataFrame, lines: DataFrame, directories: Sequence[str] = ALL_DIRECTORIES
) -> DataFrame:
    """One row per line and required field that is missing after cleaning.

    A sector_code that is present but spells no integer also counts. The default
    covers every statement directory; a load checks its own directories.
    """
    raw = selected_lines(files, lines, directories).where(F.col("amount").isNotNull())
    checks = []
    for name in REQUIRED_FIELDS:
        value = clean_field(name)
        if name == "stock_code":
            value = unwrap_stock_code(value)
        if name == "sector_code":
            value = integer_code(value)
        checks.append(F.when(value.isNull(), F.lit(name)))
    missing = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return raw.select("source_file", "line_no", F.explode(missing).alias("field_name"))


def file_load_report(files: DataFrame, lines: DataFrame, directories: Sequence[str] = DEFAULT_DIRECTORIES) -> DataFrame:
    """Per delivery: whether a load reads it, skips it as a redelivery, or ignores it.

    Columns: delivery_id, source_file, status, lines, short_lines, amount_rejects.
    """
    scan = archive_scan(files, directories).select("delivery_id", F.lit(True).alias("_chosen"))
    qualifies = (directory_rank(directories) >= 0) & is_text_file()
    status = (
        files.select("delivery_id", "source_file", qualifies.alias("_qualifies"))
        .join(scan, "delivery_id", "left")
        .select(
            "delivery_id",
            "source_file",
            F.when(~F.col("_qualifies"), F.lit("not_selected"))
            .when(F.col("_chosen").isNull(), F.lit("redelivered"))
            .otherwise(F.lit("loaded"))
            .alias("status"),
        )
    )
    amount_text = clean_field("amount")
    per_delivery = lines.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("amount").isNull()).alias("short_lines"),
        F.count_if(is_unreadable_amount(amount_text)).alias("_rejects"),
    )
    return status.join(per_delivery, "delivery_id", "left").select(
        "delivery_id",
        "source_file",
        "status",
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("short_lines", F.lit(0)).cast("long").alias("short_lines"),
        F.when(F.col("status") == "loaded", F.coalesce("_rejects", F.lit(0))).otherwise(F.lit(0)).cast("long").alias(
            "amount_rejects"
        ),
    )
