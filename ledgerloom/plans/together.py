"""Several loads into one warehouse at the same time."""

from __future__ import annotations

import threading
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from ledgerloom.plans.warehouse import Warehouse


def ingest_together(warehouse: Warehouse, files: DataFrame, lines: DataFrame, parts: Sequence[DataFrame | None]) -> list[DataFrame]:
    """One load for each part, a set of delivery_id or None for all, side by side.

    Parts may overlap: a file is stored by the load that commits first. No load commits before
    all have written their rows, so all start from the same state; those that are overtaken then
    write again on top of the others. Returns (table_name, rows_added) for each part.
    """
    ready = threading.Barrier(len(parts))

    def wait(table: str) -> None:
        if table == "report_item":
            try:
                ready.wait()
            except threading.BrokenBarrierError:
                pass  # another load has finished, or had nothing to do

    def load(part: DataFrame | None) -> DataFrame:
        try:
            return warehouse.ingest(files, lines, deliveries=part, after_write=wait)
        finally:
            ready.abort()

    with ThreadPoolExecutor(max_workers=len(parts)) as pool:
        return [f.result() for f in [pool.submit(load, part) for part in parts]]
