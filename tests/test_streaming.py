"""Streaming loads: many micro-batches and a restart end with the batch load's tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.schema import TABLES
from ledgerloom.sources.landing import read_landing
from ledgerloom.streaming import deliveries as S


def _natural(wh, table):
    keys = {
        "market": ["name"], "sector": ["code"], "report_type": ["name"], "corporation": ["name"],
        "stock_code": ["code"], "report": ["quarter", "year", "date"], "report_item": ["source_file", "line_no"],
    }[table]
    return sorted(map(tuple, wh.read(table).select(*keys).collect()), key=str)


def test_lines_that_land_late_are_loaded_once(spark, small_dir):
    files, lines = read_landing(spark, small_dir)
    landing = tempfile.mkdtemp(prefix="landing-")
    checkpoint = os.path.join(tempfile.mkdtemp(prefix="ckpt-"), "stream")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))

    def land(table, rows):
        rows.write.mode("append").parquet(f"{landing}/{table}.parquet")

    def run():
        deliveries = S.delivery_stream(spark, f"{landing}/filing_files.parquet")
        arriving = S.line_stream(spark, f"{landing}/filing_lines.parquet")
        S.stream_ingest(deliveries, arriving, lambda: read_landing(spark, landing), wh, checkpoint).awaitTermination()
        return {t: _natural(wh, t) for t in TABLES}

    # First every second line, with most of the deliveries; the other deliveries and lines follow after a restart.
    early = F.col("line_no") % 2 == 0
    land("filing_lines", lines.where(early))
    land("filing_files", files.where("delivery_id % 3 <> 0"))
    part = run()
    land("filing_files", files.where("delivery_id % 3 = 0"))
    land("filing_lines", lines.where(~early))
    whole = run()
    version = wh.state().version
    assert run() == whole and wh.state().version == version

    batch = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    batch.ingest(files, lines)
    assert 0 < len(part["report_item"]) < len(whole["report_item"])
    assert whole == {t: _natural(batch, t) for t in TABLES}
    problems = ["source_file", "line_no", "problem", "text"]
    assert sorted(map(tuple, wh.problem_lines().select(*problems).collect())) == sorted(
        map(tuple, batch.problem_lines().select(*problems).collect())
    )
    loaded = [r.source_file for r in wh.loaded_files().collect()]
    assert len(loaded) == len(set(loaded)) == batch.loaded_files().count()


def test_quarantine_monitor_counts(spark, small_dir):
    files, lines = read_landing(spark, small_dir)
    out = tempfile.mkdtemp(prefix="monitor-")
    stream = S.delivery_stream(spark, small_dir, "filing_files.parquet")
    S.stream_quarantine_monitor(stream, lambda: lines, out, os.path.join(out, "_checkpoint")).awaitTermination()
    got = {r.batch_no: r for r in S.monitor_totals(spark, out).collect()}
    from ledgerloom.sources.landing import file_load_report

    report = file_load_report(files, lines).join(files.select("delivery_id", "batch_no"), "delivery_id")
    want = report.groupBy("batch_no").agg(
        F.count("*").alias("deliveries"),
        F.count_if(F.col("status") == "loaded").alias("loaded"),
        F.sum(F.when(F.col("status") == "loaded", F.col("short_lines")).otherwise(0)).alias("short_lines"),
        F.sum("amount_rejects").alias("amount_rejects"),
    ).collect()
    assert len(got) == len(want)
    for w in want:
        g = got[w.batch_no]
        assert (g.deliveries, g.loaded, g.short_lines, g.amount_rejects) == (
            w.deliveries, w.loaded, w.short_lines, w.amount_rejects
        )


def test_streams_read_a_table_of_one_file_or_of_many(spark, small_dir):
    many = tempfile.mkdtemp(prefix="landing-")
    files, lines = read_landing(spark, small_dir)
    files.repartition(3).write.parquet(f"{many}/filing_files.parquet")
    lines.write.parquet(f"{many}/filing_lines.parquet")
    found = [sorted(map(tuple, jobs.stream_quarantine_monitor(spark, d).collect())) for d in (small_dir, many)]
    assert found[0] == found[1] and sum(r[1] for r in found[1]) == files.count()


def test_nothing_landed_gives_no_counts(spark):
    assert S.monitor_totals(spark, tempfile.mkdtemp(prefix="monitor-")).count() == 0
