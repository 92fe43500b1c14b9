"""Test the relational tables against an embedded database."""

import tempfile
from dataclasses import replace
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from tapemill.sources.database import Database, session_database
from tapemill.sources.dialects import Derby
from tapemill.sources.jdbc import transaction
from tapemill.sources.table import BatchId
from tests.support.compare import assert_dataframes_equal

FIRST = BatchId("test", 0)
SECOND = BatchId("test", 1)


@pytest.fixture
def address(spark):
    with session_database(spark) as settings:
        yield settings


@pytest.fixture
def database(spark, address):
    database = Database(spark, address)
    database.create_tables()
    return database


@pytest.fixture
def row_locks(spark, address):
    """Record how many row locks a writer holds after inserting 100 rows into each staging table."""
    original_jdbc = DataFrameWriter.jdbc
    lock_counts = []

    def count_locks_and_write(writer, url, staging_table, **options):
        with transaction(spark, address.url, {"driver": Derby.jdbc_class}) as sql:
            sql.execute(
                f'INSERT INTO {staging_table} ("unnamed") VALUES {", ".join(["0"] * 100)}'
            )
            locks_sql = "SYSCS_DIAG.LOCK_TABLE WHERE type = 'ROW' AND tablename = ?"
            lock_counts.append(sql.count(locks_sql, staging_table.upper()))
            sql.execute(f"DELETE FROM {staging_table}")
        original_jdbc(writer, url, staging_table, **options)

    with patch.object(DataFrameWriter, "jdbc", count_locks_and_write):
        yield lock_counts


def make_numbered_ticks(spark, count):
    columns = [
        "'A' AS symbol",
        "double(id) AS price",
        "timestamp_seconds(id) AS event_time",
    ]
    return spark.range(count, numPartitions=3).selectExpr(*columns, "1D AS volume")


def test_embedded_database_is_stored_on_disk_and_removed_on_exit(
    spark, tmp_path, monkeypatch
):
    def get_stored_bytes():
        return sum(file.stat().st_size for file in tmp_path.glob("**/seg0/*.dat"))

    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    with pytest.raises(InterruptedError), session_database(spark) as address:
        database = Database(spark, address)
        database.create_tables()
        initial_bytes = get_stored_bytes()
        database.append_ticks(make_numbered_ticks(spark, 30_000), FIRST)
        assert get_stored_bytes() - initial_bytes > 30_000 * 24
        raise InterruptedError
    assert not any(tmp_path.iterdir())


def test_parallel_writers_stage_ticks_without_row_locks(spark, database, row_locks):
    ticks = make_numbered_ticks(spark, 45_000)
    database.append_ticks(ticks, FIRST)
    assert row_locks == [0]
    assert_dataframes_equal(database.read_ticks(), ticks)


def test_parallel_writers_stage_bars_without_row_locks(spark, database, row_locks):
    price_columns = [f"price AS {name}" for name in ("open", "high", "low", "close")]
    ticks = make_numbered_ticks(spark, 12_000)
    bars = ticks.selectExpr(
        "event_time AS timestamp", "symbol", *price_columns, "volume"
    )
    database.insert_bars(bars.where("open % 2 = 0"))
    updated_bars = bars.withColumn("close", -bars.open - 1)
    database.upsert_bars(updated_bars, FIRST)
    assert row_locks == [0, 0]
    assert_dataframes_equal(database.read_bars(), updated_bars)


def test_ticks_round_trip_and_batch_retry_is_idempotent(database, awkward):
    ticks = awkward.read("tick_data").drop("seq")
    assert database.append_ticks(ticks, FIRST) == ticks.count()
    database.create_tables()
    assert database.append_ticks(ticks, FIRST) == 0
    assert_dataframes_equal(database.read_ticks(), ticks, rtol=0, atol=0)


def test_task_retries_do_not_duplicate_ticks(database, awkward):
    ticks = awkward.read("tick_data")
    original_jdbc = DataFrameWriter.jdbc
    write_counts = iter([2, 1])

    def repeat_write(*args, **kwargs):
        for _ in range(next(write_counts)):
            original_jdbc(*args, **kwargs)

    with patch.object(DataFrameWriter, "jdbc", repeat_write):
        database.append_ticks(ticks, FIRST)
    assert_dataframes_equal(database.read_ticks(), ticks.drop("seq"))


def test_failed_upsert_is_rolled_back_and_can_be_retried(database, awkward):
    bars = awkward.read("ohlcv_data")
    database.upsert_bars(bars, FIRST)
    updated_bars = bars.withColumn("close", bars.open)
    missing_timestamp = updated_bars.limit(1).drop("timestamp")
    with pytest.raises(Py4JJavaError, match="NULL"):
        database.upsert_bars(
            updated_bars.unionByName(missing_timestamp, allowMissingColumns=True),
            SECOND,
        )
    assert_dataframes_equal(database.read_bars(), bars)
    database.upsert_bars(updated_bars, SECOND)
    assert_dataframes_equal(database.read_bars(), updated_bars)


def test_duplicate_bar_keys_are_rejected(database, awkward):
    bars = awkward.read("ohlcv_data")
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.insert_bars(bars.union(bars.limit(1)), FIRST)
    assert database.read_bars().isEmpty()
