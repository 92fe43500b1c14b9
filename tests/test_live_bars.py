"""Test the bar job and dashboard panels on synthetic ticks with hand-computed results."""

from dataclasses import replace
from datetime import UTC, datetime

import pytest
from tapemill.functions.times import SECOND
from tapemill.operators.bars import build_bars
from tapemill.schemas import TICK_SCHEMA
from tapemill.streaming.runtime import running
from tests.support import wire
from tests.support.compare import assert_rows_equal


def at(seconds: int) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + seconds * SECOND


# The tens digit of seq identifies the micro-batch.
SAMPLE_TICKS = [
    (10, "AAA", 10.0, at(10), 1.0),
    (11, "AAA", 12.0, at(50), 2.0),
    (
        12,
        "AAA",
        20.0,
        at(60),
        1.0,
    ),  # On the window boundary, so it belongs to the next bar.
    (13, "EX B:1", 80.0, at(30), 0.0),
    (20, "AAA", 9.0, at(5), 1.0),  # Out of order.
    (21, "AAA", 11.0, at(50), 1.0),  # Same event time as an earlier trade.
    (22, "AAA", 19.0, at(110), 1.0),
    (
        30,
        "AAA",
        15.0,
        at(20),
        1.0,
    ),  # Behind the watermark, but its window is still open.
    (31, "AAA", 30.0, at(240), 1.0),  # Closes every window up to second 180.
    (40, "AAA", 99.0, at(30), 1.0),
    (41, "AAA", 98.0, at(179), 1.0),  # Its window ends exactly at the watermark.
    (42, "AAA", 31.0, at(250), 2.0),
]
OTHER_BARS = [
    (at(0), "EX B:1", 80, 80, 80, 80, 0),
    (at(60), "AAA", 20, 20, 19, 19, 2),
    (at(240), "AAA", 30, 31, 30, 31, 3),
]


@pytest.fixture
def ticks(spark):
    return spark.createDataFrame(SAMPLE_TICKS, TICK_SCHEMA)


@pytest.mark.parametrize(
    ("order", "first_bar"),
    [("arrival", (10, 99, 9, 99, 7)), ("trade_time", (9, 99, 9, 11, 7))],
)
def test_batch_run_includes_late_ticks(ticks, order, first_bar):
    expected = [
        (at(0), "AAA", *first_bar),
        (at(120), "AAA", 98, 98, 98, 98, 1),
        *OTHER_BARS,
    ]
    assert_rows_equal(build_bars(ticks, order=order).drop("tick_count"), expected)
