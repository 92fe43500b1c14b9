"""Test that the end-of-day close avoids unnecessary shuffles and accounts for every row."""

from math import inf, nan

import pytest

from tapemill.closing import EndOfDayTables
from tapemill.functions.times import SECOND
from tapemill.operators.cuts import MIN_TASK_ROWS, TASK_ROWS_SETTING
from tapemill.plans.dashboard import NOW
from tapemill.schemas import TICK_SCHEMA
from tapemill.session import configured
from tests.support.compare import assert_rows_equal, assert_dataframes_equal
from tests.support.tasks import measure_shuffle_rows

NUM_TASKS = 3
ROWS = 2 * NUM_TASKS * MIN_TASK_ROWS


def seed_skewed_ticks(warehouse, dates):
    """Write and return skewed ticks, with about half in one symbol and a few bad prints."""
    ticks = warehouse.spark.range(ROWS).selectExpr(
        "id AS seq",
        "concat('S', greatest(id % 13, 6)) AS symbol",
        "if(id % 9973 = 5000, 500D, 100D) AS price",
        f"timestamp_millis(86400000 * (20000 + id % {dates}) + {ROWS} - id) AS event_time",
        "1D AS volume",
    )
    ticks.write.parquet(path := warehouse.path("landed"))
    return warehouse.spark.read.parquet(path)


@pytest.mark.parametrize("broadcast_limit, shuffles", [("16k", 2), ("1", 3)])
def test_trades_are_reshuffled_only_when_bad_prints_exceed_broadcast_limit(
    spark, warehouse, tmp_path, broadcast_limit, shuffles
):
    eod_tables = EndOfDayTables(warehouse)
    ticks = seed_skewed_ticks(warehouse, dates=2)
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
    }
    with configured(spark, settings):
        stages = measure_shuffle_rows(spark, tmp_path, lambda: eod_tables.close(ticks))
    assert sum(map(sum, stages)) / ROWS == pytest.approx(shuffles, abs=0.3)
    assert_dataframes_equal(eod_tables.clean_ticks.read(), ticks.where("price = 100"))


@pytest.mark.parametrize("dates, shuffles", [(2, 2), (20, 3)])
def test_clean_ticks_are_repartitioned_only_to_avoid_small_files(
    spark, warehouse, tmp_path, dates, shuffles
):
    eod_tables = EndOfDayTables(warehouse)
    ticks = seed_skewed_ticks(warehouse, dates)
    other_date_ticks = spark.createDataFrame([(-1, "A", 1.0, NOW, 1.0)], TICK_SCHEMA)
    eod_tables.clean_ticks.append(ticks.where("seq < 100").union(other_date_ticks))
    stages = measure_shuffle_rows(spark, tmp_path, lambda: eod_tables.close(ticks))
    assert sum(map(sum, stages)) / ROWS == pytest.approx(shuffles, abs=0.3)
    clean = eod_tables.clean_ticks.read()
    assert_dataframes_equal(clean, ticks.where("price = 100").union(other_date_ticks))
    for file in clean.inputFiles()[:NUM_TASKS]:
        rows = (
            spark.read.schema(TICK_SCHEMA)
            .parquet(file)
            .select("symbol", "event_time")
            .collect()
        )
        assert rows == sorted(rows)


@pytest.mark.parametrize("task_rows, replays", [(25_000, 2), (24, 2), (24, 40)])
def test_close_deduplicates_and_quarantines_invalid_ticks(
    spark, warehouse, task_rows, replays
):
    def tick(seq, price, symbol="A", volume=1.0):
        return seq, symbol, price, NOW + seq * SECOND, volume

    clean = [tick(seq, 100 + seq / 100) for seq in range(0, 120, 2)]
    # The last tick shares its seq and event time with another tick but is not a duplicate.
    clean += [
        tick(3, 100.0, volume=None),
        tick(5, 100.0, volume=nan),
        tick(0, 100.0, volume=7.0),
    ]
    bad_prints = [tick(61, 200.0)]
    unusable = [
        tick(seq, p) for seq, p in zip(range(51, 61, 2), [None, nan, inf, 0.0, -1.0])
    ]
    null_symbol = [
        tick(seq, 900.0 if seq == 205 else 1.0, None) for seq in range(200, 210)
    ]
    replayed = [clean[30], *clean[-3:], *bad_prints, *unusable[:2], null_symbol[0]]
    ticks = spark.createDataFrame(
        clean + bad_prints + unusable + null_symbol + replayed * replays, TICK_SCHEMA
    )

    eod_tables = EndOfDayTables(warehouse)
    with configured(spark, {TASK_ROWS_SETTING: str(task_rows)}):
        eod_tables.close(ticks)
    assert_rows_equal(eod_tables.clean_ticks.read(), clean)
    quarantined = [
        (*bad_prints[0], "bad_print"),
        *((*row, "unusable") for row in unusable + null_symbol),
    ]
    assert_rows_equal(eod_tables.quarantine.read(), quarantined)
    assert_rows_equal(
        eod_tables.candles.read(),
        [
            (
                "A",
                NOW.date(),
                7 * replays,
                5,
                1,
                63,
                100.0,
                101.18,
                100.0,
                101.18,
                67.0,
            ),
            (None, NOW.date(), replays, 10, 0, 0, None, None, None, None, None),
        ],
    )


def test_closing_date_without_ticks_drops_its_partitions(spark, warehouse):
    ticks = spark.createDataFrame(
        [(1, "A", 1.0, NOW, 1.0), (2, None, 1.0, NOW, 1.0)], TICK_SCHEMA
    )
    eod_tables = EndOfDayTables(warehouse)
    eod_tables.close(ticks)
    eod_tables.close(ticks.where("seq < 0"), [str(NOW.date())])
    for table in (eod_tables.clean_ticks, eod_tables.quarantine, eod_tables.candles):
        assert table.partitions() == []
