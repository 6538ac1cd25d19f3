"""Physical plans: shuffle budgets, pruning and no row-at-a-time Python."""

from __future__ import annotations

import re

from ledgerworks.operators import aggregates as agg
from ledgerworks.operators import cleaning
from ledgerworks.plans import ledger_reports as lr
from ledgerworks.plans import monitoring as mon
from ledgerworks.sources.ledger import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _hash_exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning", plan))


def test_segment_totals_shuffle_twice_over_a_materialised_ledger(spark, small):
    lines = read_table(spark, small, "ledger_lines")
    plan = _plan(agg.segment_totals(cleaning.clean_ledger(lines)))
    assert _hash_exchanges(plan) == 2
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_current_ledger_filter_is_a_broadcast_semi_join(spark, small):
    plan = _plan(lr.current_ledger_by_file(spark, small))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_alarm_states_use_no_window_over_samples(spark, small):
    plan = _plan(mon.alarm_states(spark, small))
    assert "Window" not in plan
    assert "PythonUDF" not in plan
