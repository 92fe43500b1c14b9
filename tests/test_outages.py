"""Test that a backfill scans only its own dates and continues from the highest stored seq."""

import json
from unittest.mock import patch

import pytest

from tapemill import outages
from tapemill.functions.times import DAY
from tapemill.operators.cuts import TASK_ROWS_SETTING
from tapemill.operators.series import add_global_row_number
from tapemill.plans.dashboard import NOW
from tapemill.schemas import FRAME_SCHEMA, TICK_SCHEMA, TICK_COLUMNS
from tapemill.session import configured
from tests.support.compare import assert_rows_equal
from tests.support.tasks import measure_scanned_rows


def make_frames(spark, *prices):
    # Build a single synthetic frame with one trade per price.
    trades = [
        {"s": "A", "p": p, "t": int(NOW.timestamp()) * 1000, "v": 1} for p in prices
    ]
    return spark.createDataFrame(
        [(1, NOW, json.dumps({"type": "trade", "data": trades}))], FRAME_SCHEMA
    )


def test_backfill_does_not_scan_other_dates(spark, warehouse, tmp_path):
    history = spark.range(5000).selectExpr(
        "id AS seq", "timestamp_seconds(id * 60) AS event_time"
    )
    warehouse.ticks.append(history)
    frames = make_frames(spark, 1.0, 2.0)
    stages = measure_scanned_rows(
        spark, tmp_path, lambda: outages.backfill_from_frames(warehouse, frames)
    )
    assert sum(stages) < 100
    assert_rows_equal(
        warehouse.ticks.between(NOW).select("seq", "price"), [(5000, 1.0), (5001, 2.0)]
    )


def test_backfill_continues_seq_after_invalid_and_duplicate_ticks(spark, warehouse):
    existing = [(7, "A", 1.0, NOW, 1.0)] * 2 + [(2**40, None, None, NOW - DAY, None)]
    warehouse.ticks.append(spark.createDataFrame(existing, TICK_SCHEMA))
    assert outages.backfill_from_frames(warehouse, make_frames(spark)) == 0
    assert (
        outages.backfill_from_frames(warehouse, make_frames(spark, 1.0, 2.0, 1.0, 1.0))
        == 2
    )
    backfilled = [(2**40 + 1, "A", 2.0, NOW, 1.0), (2**40 + 2, "A", 1.0, NOW, 1.0)]
    assert_rows_equal(
        warehouse.ticks.read().select(*TICK_COLUMNS), existing + backfilled
    )


@pytest.mark.parametrize(
    "loads, expected",
    [
        ([[]], 0),
        ([[-9, -3, -3]], -2),
        ([[4, None], [2]], 5),
        ([[4], [None]], 5),
        ([[None]], None),
    ],
)
def test_next_seq_ignores_nulls_even_in_all_null_files(
    spark, warehouse, loads, expected
):
    for seqs in loads:
        ticks = spark.createDataFrame(
            [(seq, "A", 1.0, NOW, 1.0) for seq in seqs], TICK_SCHEMA
        )
        warehouse.ticks.append(ticks.coalesce(1))
    assert warehouse.next_seq() == expected


@pytest.mark.parametrize("total", [0, 500])
def test_global_row_number_skips_count_when_total_is_known(spark, total):
    df = spark.range(total)
    with configured(spark, {TASK_ROWS_SETTING: "100"}), patch.object(
        type(df), "count"
    ) as mock_count:
        assert_rows_equal(
            add_global_row_number(df, ["id"], "rank", total),
            [(n, n + 1) for n in range(total)],
        )
    mock_count.assert_not_called()
