"""Tests that tasks stay balanced under symbol and timestamp skew, even with AQE disabled."""

import pytest

from tapemill.closing import EndOfDayTables
from tapemill.functions.times import MINUTE
from tapemill.operators import cuts
from tapemill.operators.cuts import TASK_ROWS_SETTING
from tapemill.operators.joins import BROADCAST_BYTES_SETTING, last_tick_at
from tapemill.operators.ranges import summarize_ranges
from tapemill.operators.series import add_global_row_number
from tapemill.operators.trailing import compute_trailing_ranges
from tapemill.schemas import TICK_SCHEMA
from tapemill.session import configured
from tapemill.sources.dated import SymbolBucketedTable
from tests.support.tasks import measure_shuffle_rows

ROWS = 12_000

CLUSTER_LIKE_CONF = {
    TASK_ROWS_SETTING: "400",
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "24",
}


@pytest.fixture
def ticks(spark):
    """Return skewed ticks: a third are distinct trades with the same symbol and timestamp."""
    return spark.range(ROWS).selectExpr(
        "id AS seq",
        "if(id % 3 = 0, 'HOT', concat('S', id % 301)) AS symbol",
        "double(id % 97) AS price",
        "timestamp_seconds(1750000000 + if(id % 3 = 0, 6000, id)) AS event_time",
        "1D AS volume",
    )


@pytest.fixture
def requests(ticks):
    """Return skewed requests: a third share the same symbol and time range."""
    return ticks.selectExpr(
        "seq AS request_id",
        "symbol",
        "event_time - INTERVAL 90 MINUTES AS range_from",
        "event_time AS range_to",
    )


@pytest.fixture
def assert_balanced(spark, tmp_path):
    def check_balance(action) -> None:
        with configured(spark, CLUSTER_LIKE_CONF):
            stages = measure_shuffle_rows(spark, tmp_path, action)
        max_task_shares = [
            max(task_rows) / max(sum(task_rows), ROWS) for task_rows in stages
        ]
        assert 0 < max(max_task_shares) < 1 / 8

    return check_balance


def force_evaluation(df) -> None:
    df.write.format("noop").mode("overwrite").save()


def test_trailing_windows_handle_skew(assert_balanced, ticks):
    assert_balanced(lambda: force_evaluation(compute_trailing_ranges(ticks, MINUTE)))


def test_range_summaries_handle_skew(assert_balanced, ticks, requests):
    assert_balanced(
        lambda: force_evaluation(summarize_ranges(requests, ticks, "request_id"))
    )


def test_as_of_joins_handle_skew(assert_balanced, ticks, requests):
    assert_balanced(
        lambda: force_evaluation(
            last_tick_at(requests, ticks, "range_to", "request_id")
        )
    )


def test_bucketed_table_mirror_handles_skew(assert_balanced, spark, tmp_path, ticks):
    table = SymbolBucketedTable(
        spark, str(tmp_path / "series"), TICK_SCHEMA, "event_time", buckets=64
    )
    assert_balanced(lambda: table.mirror(ticks))


def test_end_of_day_close_handles_skew(assert_balanced, warehouse, ticks):
    assert_balanced(lambda: EndOfDayTables(warehouse).close(ticks))


@pytest.mark.parametrize(
    "total", [0, 10**9, 2 * 10**11, 25 * 10**11, 5 * 10**12, 10**14]
)
def test_plan_slices_respects_task_row_limit_or_warns(caplog, total):
    slice_rows, samples_per_slice = cuts.plan_slices(total, cuts.MAX_TASK_ROWS)
    assert samples_per_slice >= cuts.MIN_SAMPLES_PER_SLICE
    assert total * samples_per_slice / slice_rows <= cuts.MAX_SAMPLE_ROWS
    exceeds_limit = slice_rows * cuts.SLICES_PER_TASK > cuts.MAX_TASK_ROWS
    assert exceeds_limit == (total > 5 * 10**12) == ("instead of" in caplog.text)


def test_minimum_sample_size_keeps_tasks_balanced(assert_balanced, monkeypatch, ticks):
    monkeypatch.setattr(cuts, "MAX_SAMPLE_ROWS", 500)
    assert cuts.plan_slices(ROWS, 400) == (100, cuts.MIN_SAMPLES_PER_SLICE)

    def check_row_numbers() -> None:
        assert (
            add_global_row_number(ticks, ["seq"], "rank")
            .where("rank = seq + 1")
            .count()
            == ROWS
        )

    assert_balanced(check_row_numbers)
