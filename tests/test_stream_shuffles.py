"""What a stream of ledger lines shuffles; rows are made up for the tests."""

from __future__ import annotations

from ledgerworks.sources.ledger import LEDGER_FIELDS
from ledgerworks.streaming.aggregates import segment_totals_stream


def test_repeats_in_a_stream_are_found_without_sending_whole_lines(spark):
    lines = spark.createDataFrame([("x",) * len(LEDGER_FIELDS)], LEDGER_FIELDS)
    plan = segment_totals_stream(lines)._jdf.queryExecution().analyzed().toString()
    deduplicated = plan[plan.index("Deduplicate"):].splitlines()[1]
    assert "digest" in deduplicated and "discount_band" not in deduplicated.split(" AS digest")[0].split("sha2")[0]
