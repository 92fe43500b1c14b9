"""Test that streaming jobs produce the same table after a mid-batch interruption."""

from dataclasses import replace

import pytest
from tapemill.streaming import candles, prices
from tapemill.streaming.runtime import drain_queries, running
from tests.support import wire


def test_hourly_rollup_started_without_bars_has_no_duplicates_after_restart(warehouse):
    for _ in range(2):
        drain_queries(
            candles.start_hourly_rollup(
                warehouse, warehouse.inputs.stream("bar_updates")
            )
        )
    hourly_keys = (
        candles.get_hourly_table(warehouse).read().select("symbol", "hour_start")
    )
    assert hourly_keys.count() == hourly_keys.distinct().count() > 0
