"""Shards are even, grow by moving rows only into the new shard, and number their rows without gaps."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from ledgerloom.llm.sharding import jump_shard, with_slots, write_shards


def test_growing_moves_rows_only_into_the_new_shard(spark):
    rows = spark.range(20000).select(*[jump_shard("id", n).alias(f"s{n}") for n in range(1, 12)]).collect()
    for n in range(1, 11):
        before, after = Counter(r[f"s{n}"] for r in rows), [(r[f"s{n}"], r[f"s{n + 1}"]) for r in rows]
        assert sorted(before) == list(range(n)) and min(before.values()) > 0.85 * len(rows) / n
        moved = [b for a, b in after if a != b]
        assert set(moved) == {n} and abs(len(moved) - len(rows) / (n + 1)) < 0.15 * len(rows) / (n + 1)


def test_slots_have_no_gaps(spark):
    keys = spark.createDataFrame([(k,) for k in [None, None, 5, 5, 5, *range(500)]], "doc_id long")
    sharded = keys.withColumn("shard", jump_shard("doc_id", 4))
    found = with_slots(sharded, "doc_id").collect()
    assert len(found) == 505
    for shard, size in Counter(r.shard for r in found).items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(size))
    assert with_slots(sharded.limit(0), "doc_id").count() == 0


def test_written_shards_hold_all_rows(spark, tmp_path):
    frame = spark.range(50).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("text"))
    write_shards(frame, str(tmp_path / "out"), 3)
    read = spark.read.parquet(str(tmp_path / "out"))
    assert read.count() == 50 and read.where(F.col("shard") != jump_shard("doc_id", 3)).count() == 0
