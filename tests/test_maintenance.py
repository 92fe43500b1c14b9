"""Test that batch jobs reject invalid loads and are idempotent when interrupted or rerun."""

import pytest
from tapemill.closing import EndOfDayTables
from tapemill.plans import storage
from tapemill.plans.dashboard import dashboard_refresh
from tests.support import wire
from tests.support.compare import assert_dataframes_equal


@pytest.fixture
def ticks(awkward):
    return awkward.read("tick_data")


@pytest.fixture
def bars(awkward):
    return awkward.read("ohlcv_data")


def test_rerunning_close_overwrites_only_target_partition(warehouse, awkward, ticks):
    eod_tables = EndOfDayTables(warehouse)
    rerun_dates = ["2025-06-12"]
    warehouse.ticks.append(ticks)
    eod_tables.close(ticks)
    other_dates = set(eod_tables.clean_ticks.partitions()) - set(rerun_dates)
    original_files = eod_tables.clean_ticks.read(other_dates).inputFiles()
    eod_tables.close(warehouse.ticks.read(rerun_dates), rerun_dates)
    assert sorted(eod_tables.clean_ticks.read(other_dates).inputFiles()) == sorted(
        original_files
    )
    awkward.assert_result_of(eod_tables.candles.read(), storage.end_of_day_close)
    published = eod_tables.clean_ticks.read().union(
        eod_tables.quarantine.read().drop("reason")
    )
    assert_dataframes_equal(published, ticks.distinct())
