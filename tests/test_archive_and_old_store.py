"""Reading archives from disk, and loading on top of the migrated old store."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from ledgerloom.plans.migrate import migrate_into, read_old_store
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.schema import TABLES
from ledgerloom.sources.landing import read_landing, staging_rows

HEADER = "\t".join(f"h{i}" for i in range(13))


def _write(root, rel, lines):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join([HEADER, *lines]) + "\n")


def test_ingest_onto_old_store_keeps_stored_rows(spark, small_dir):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    migrate_into(wh, read_old_store(spark, small_dir))
    before = {t: sorted(map(tuple, wh.read(t).collect()), key=str) for t in TABLES}
    top = {t: max([r[0] for r in before[t]], default=0) for t in TABLES}
    added = {r.table_name: r.rows_added for r in wh.ingest(*read_landing(spark, small_dir)).collect()}
    assert added["report_item"] == staging_rows(*read_landing(spark, small_dir)).count()
    for t in TABLES:
        after = wh.read(t)
        kept = after.where(F.col("id") <= top[t])
        assert sorted(map(tuple, kept.collect()), key=str) == before[t], t
        new_ids = sorted(r[0] for r in after.where(F.col("id") > top[t]).select("id").collect())
        assert new_ids == list(range(top[t] + 1, top[t] + 1 + added[t])), t
    names = wh.read("market").groupBy("name").count().where("count > 1").count()
    assert names == 0
