"""Monitoring views against brute force and hand-made lines."""

import datetime as dt

from fraudstar.plans import monitoring
from fraudstar.sources.schemas import RAW
from helpers import raw_line, write_raw


def test_spike_needs_baseline_and_volume(spark, tmp_root):
    # Made-up lines: one line a day at noon for ten days, then eight lines in one hour.
    base = dt.datetime(2019, 5, 1, 12, 0, 0)
    lines = []
    for d in range(10):
        t = base + dt.timedelta(days=d)
        lines.append(raw_line(row_idx=d, trans_num=f"q{d}", trans_datetime=t.strftime("%Y-%m-%d %H:%M:%S")))
    burst = base + dt.timedelta(days=10, hours=3)
    for i in range(8):
        t = burst + dt.timedelta(minutes=i)
        lines.append(raw_line(row_idx=100 + i, trans_num=f"b{i}", trans_datetime=t.strftime("%Y-%m-%d %H:%M:%S")))
    write_raw(spark, tmp_root, lines)
    spikes = monitoring.merchant_hourly_spikes(spark, tmp_root).collect()
    assert [(r.merchant, r.hour_start, r.lines) for r in spikes] == [("Test Shop", dt.datetime(2019, 5, 11, 15), 8)]
