"""The state that a series' alarms keep; samples are made up for the tests."""

from __future__ import annotations

import pandas as pd
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from ledgerworks.streaming.alarms import series_alarms

KEY = ("cpu", "i1", None, "Average", 300, 2, 80.0, "GreaterThanThreshold", True)


class Kept:
    """State and timers in memory, counting how often the state is written."""

    def __init__(self):
        self.value, self.timers, self.writes = None, set(), 0

    def getValueState(self, name, schema):
        return self

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value, self.writes = value, self.writes + 1

    def clear(self):
        self.value = None

    def registerTimer(self, at):
        self.timers.add(at)


def _fire(alarms, kept, watermark):
    out = []
    while due := sorted(t for t in kept.timers if t <= watermark):
        out += alarms.handleExpiredTimer(KEY, TimerValues(-1, watermark), ExpiredTimerInfo(due[0]))
        kept.timers.remove(due[0])
    return [(r.period_start.timestamp() // 300, r.state) for frame in out for r in frame.itertuples()]


def test_many_periods_cost_one_read_and_write_of_the_state():
    kept, alarms = Kept(), series_alarms()
    alarms.init(kept)
    values = [90.0 if i % 10 < 5 else 10.0 for i in range(5000)]
    rows = pd.DataFrame({"period_idx": range(5000), "samples": 1, "total": values, "least": values, "most": values})
    list(alarms.handleInputRows(KEY, iter([rows[:2500], rows[2500:]]), TimerValues(-1, 0)))
    told = _fire(alarms, kept, 4999 * 300 * 1000)
    assert told[:4] == [(1, "ALARM"), (5, "OK"), (11, "ALARM"), (15, "OK")] and len(told) == 1000
    assert kept.writes == 2 and len(kept.value[1]) == 3
    assert _fire(alarms, kept, 5010 * 300 * 1000) == [] and kept.value is None


def test_late_halves_of_a_period_are_summed_and_gaps_break_alarms():
    kept, alarms = Kept(), series_alarms()
    alarms.init(kept)
    for idx, total in (([0, 1], [90.0, 70.0]), ([1, 3, 4], [100.0, 90.0, 90.0])):
        list(alarms.handleInputRows(KEY, iter([pd.DataFrame({"period_idx": idx, "samples": 1, "total": total, "least": total, "most": total})]), TimerValues(-1, 0)))
    assert _fire(alarms, kept, 600_000) == [(1, "ALARM")]
    assert _fire(alarms, kept, 1_500_000) == [(4, "ALARM")]
