"""Questions about many lines clean each field of a line once."""

from __future__ import annotations

from ledgerloom import jobs
from ledgerloom.operators.deliveries import delivery_changes
from ledgerloom.schema import LOAD_ORDER
from ledgerloom.sources.landing import read_landing


def test_no_filter_repeats_the_cleaning_of_fields(spark, small_dir):
    for found in (jobs.quarterly_cash_flows(spark, small_dir), delivery_changes(*read_landing(spark, small_dir), LOAD_ORDER)):
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert "trim(" in plan
        assert not [step for step in plan.splitlines() if "Filter" in step and "trim(" in step]
