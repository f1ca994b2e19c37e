"""Ready-to-run corpus jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the Parquet tables documents, benchmark, labels and pages. Jobs that
encode text take the tokenizers' files from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import alignment, decontaminate, licenses, minhash, pieces, repeats, sharding, simhash, toxicity, warc, wrappers
from ledgerloom.llm.personal_data import BASE_KINDS, personal_data as personal_data_spans

SHARDS = 8


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the group of near-duplicates it is in."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which items it repeats."""
    documents, items = _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    found = documents.select("doc_id", decontaminate.benchmark_hits(documents, items).alias("found")).select("doc_id", "found.*")
    # hits holds start, end, start, end ...: their lengths are the differences of each pair.
    n_hit = F.aggregate(F.transform("hits", lambda at, i: F.when(i % 2 == 0, -at).otherwise(at)), F.lit(0).cast("long"), lambda a, b: a + b)
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and a digest of the text they decode to."""
    documents = _table(spark, data_dir, "documents")
    return documents.select("doc_id", pieces.encoded(documents, tokenizer_file()).alias("found")).select(
        "doc_id",
        "found.n_tokens",
        F.sha2("found.ids", 256).alias("ids_sha256"),
        F.sha2("found.decoded", 256).alias("decoded_sha256"),
    )


def _joined(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the base kinds, a digest of their places, and all spans."""
    found = _table(spark, data_dir, "documents").select("doc_id", personal_data_spans("text").alias("found"))

    def number_of(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [number_of(kind) for kind in BASE_KINDS]
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))


def held_out(key: str = "doc_id") -> Column:
    """Whether a document's label is kept for testing: a third of all, by a checksum of the key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def toxicity_grammar(spark: SparkSession, data_dir: str) -> toxicity.Grammar:
    """The grammar learned from the labels that are not held out."""
    return toxicity.fit_grammar(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels").where(~held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, and whether its label was held out from learning."""
    documents = _table(spark, data_dir, "documents")
    score = toxicity.toxicity(documents, toxicity_grammar(spark, data_dir))
    found = documents.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), score.alias("score"))
    return found.withColumn("predicted", (F.col("score") >= toxicity.REJECTED_SCORE).cast("int"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, and the shard it would have if there was one more."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.jump_shard("doc_id", SHARDS).alias("shard"),
        sharding.jump_shard("doc_id", SHARDS + 1).alias("grown_shard"),
    )
    return sharding.with_slots(rows, "doc_id").select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    found = wrappers.extract_main_text(_table(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def warc_derivatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metadata and conversion records of every web page."""
    return warc.derive_records(_table(spark, data_dir, "pages")).select("source.page_id", "*").drop("source")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """MinHash fingerprints of every document and of an edited copy, with their likeness."""
    return minhash.compare_with_next(_table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paragraph of the documents that states a licence, with its family."""
    documents = _table(spark, data_dir, "documents")
    return licenses.scan_licenses(documents, licenses.fit_classifier(documents))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level tokenizer and a piece model cut every document, and how usual their links are."""
    byte_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return alignment.link_scores(_table(spark, data_dir, "documents"), byte_file, tokenizer_file()).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages found elsewhere, and a digest of what is left without them."""
    found = repeats.remove_repeats(_table(spark, data_dir, "documents"), digest=True)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "copies")
