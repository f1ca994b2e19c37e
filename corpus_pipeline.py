"""Prepares a training corpus: documents pass a fixed series of stages, each written before the next.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. All but the last return
the columns they were given; the last adds the token ids. ``data_dir`` holds the tables
documents, labels and benchmark. A stage's output is stored in the session's shared folder
and read back, so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm import jobs
from ledgerloom.llm.decontaminate import remove_benchmark_passages
from ledgerloom.llm.personal_data import mask_personal_data
from ledgerloom.llm.pieces import with_token_ids
from ledgerloom.llm.simhash import keep_one_per_group
from ledgerloom.llm.toxicity import reject_toxic
from ledgerloom.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the learned grammar rejects go."""
    return reject_toxic(docs, jobs.toxicity_grammar(spark, data_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return keep_one_per_group(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Passages that repeat benchmark items are cut out; the documents stay."""
    return remove_benchmark_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mask_people(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Personal data is replaced by the name of its kind."""
    return mask_personal_data(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts get their token ids."""
    return with_token_ids(docs, jobs.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark passages", cut_benchmark_passages),
    ("personal data", mask_people),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table, each stored and read back."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
