"""Tests for table partitioning, idempotent writes and recovery from interrupted writes."""

import shutil
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tapemill.functions.times import DAY, HOUR
from tapemill.sources.dated import DatePartitionedTable, SymbolBucketedTable
from tapemill.sources.table import BatchId, ConcurrentWriteError, MergeOnReadSpec
from tests.support.compare import assert_rows_equal
from tests.support.faults import stopped_at_commit

SCHEMA = "timestamp TIMESTAMP, symbol STRING, close DOUBLE"
KEY = ["timestamp", "symbol"]
MONDAY = datetime(2025, 1, 6, 23, 59, tzinfo=UTC)
TUESDAY = MONDAY + DAY
WEDNESDAY = MONDAY + 2 * DAY
INITIAL_ROWS = [(MONDAY, "A", 1.0), (TUESDAY, "A", 2.0), (TUESDAY, "a", 3.0)]
UPSERT_ROWS = [(TUESDAY, "A", None), (WEDNESDAY, "A", 4.0)]
MERGED_ROWS = [INITIAL_ROWS[0], INITIAL_ROWS[2], *UPSERT_ROWS]


@pytest.fixture
def rows(spark):
    return lambda values: spark.createDataFrame(values, SCHEMA)


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: DatePartitionedTable(spark, str(tmp_path), SCHEMA, "timestamp")


@pytest.fixture
def table(reopen, rows):
    table = reopen()
    table.append(rows(INITIAL_ROWS), BatchId("loader", 0))
    return table


def test_create_initializes_empty_table_and_preserves_existing_rows(reopen, rows):
    reopen().create()
    assert_rows_equal(reopen().read(), [])
    reopen().append(rows(INITIAL_ROWS))
    reopen().create()
    assert_rows_equal(reopen().read(), INITIAL_ROWS)


def test_append_is_idempotent_per_writer_and_batch(table, reopen, rows):
    reopen().append(rows(INITIAL_ROWS), BatchId("loader", 0))
    reopen().append(rows(UPSERT_ROWS), BatchId("another", 0))
    assert_rows_equal(table.read(), INITIAL_ROWS + UPSERT_ROWS)


def test_upsert_replaces_entire_rows_and_preserves_other_partitions(table, rows):
    original_files = table.read(["2025-01-06"]).inputFiles()
    assert table.upsert(rows(UPSERT_ROWS), KEY) == {"2025-01-07": 1, "2025-01-08": 1}
    assert_rows_equal(table.read(), MERGED_ROWS)
    assert table.read(["2025-01-06"]).inputFiles() == original_files


def test_empty_upsert_writes_no_files(table, rows, tmp_path):
    paths_before = sorted(tmp_path.rglob("*"))
    assert not table.upsert(rows([]), KEY, BatchId("loader", 1))
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_interrupted_upsert_is_atomic_and_succeeds_on_retry(
    table, reopen, rows, tmp_path
):
    with stopped_at_commit(str(tmp_path)):
        table.upsert(rows(UPSERT_ROWS), KEY, BatchId("loader", 1))
    assert_rows_equal(reopen().read(), INITIAL_ROWS)
    reopen().upsert(rows(UPSERT_ROWS), KEY, BatchId("loader", 1))
    assert_rows_equal(reopen().read(), MERGED_ROWS)


def test_read_provides_snapshot_isolation(table, rows):
    snapshot_df = table.read()
    table.overwrite(rows(UPSERT_ROWS))
    assert_rows_equal(snapshot_df, INITIAL_ROWS)
    assert_rows_equal(table.read(), UPSERT_ROWS)


def test_rewrite_preserves_concurrent_appends(table, reopen, rows):
    def append_during_rewrite(existing_df):
        reopen().append(rows(UPSERT_ROWS))
        return existing_df

    table.rewrite(["2025-01-06"], append_during_rewrite)
    with pytest.raises(ConcurrentWriteError):
        table.rewrite(["2025-01-07"], append_during_rewrite)
    assert_rows_equal(table.read(), INITIAL_ROWS + 2 * UPSERT_ROWS)


def test_time_range_read_prunes_partitions(table):
    result_df = table.between(TUESDAY - HOUR, TUESDAY)
    assert_rows_equal(result_df, INITIAL_ROWS[1:])
    assert {Path(file).parent.name for file in result_df.inputFiles()} == {
        "date=2025-01-07"
    }
    assert_rows_equal(table.between(end=TUESDAY - HOUR), INITIAL_ROWS[:1])


def test_supports_hourly_partitions_and_rejects_granularity_change(
    spark, reopen, rows, tmp_path
):
    hourly = DatePartitionedTable(spark, str(tmp_path), SCHEMA, "timestamp", span=HOUR)
    earlier_row = (TUESDAY - HOUR, "A", 5.0)
    hourly.append(rows([*INITIAL_ROWS, earlier_row]))
    assert hourly.upsert(rows(UPSERT_ROWS), KEY) == {
        "2025-01-07_23": 1,
        "2025-01-08_23": 1,
    }
    assert_rows_equal(
        hourly.between(TUESDAY - HOUR, TUESDAY),
        [earlier_row, INITIAL_ROWS[2], UPSERT_ROWS[0]],
    )
    with pytest.raises(ValueError, match="is partitioned by"):
        reopen().upsert(rows(UPSERT_ROWS), KEY)
    assert_rows_equal(reopen().read(), [*MERGED_ROWS, earlier_row])


def test_append_rejects_schema_mismatch(table, rows):
    with pytest.raises(TypeError, match="close"):
        table.append(rows(INITIAL_ROWS).selectExpr("timestamp", "string(close)"))


def test_replaced_folders_are_reported_unused_only_after_grace_period(table, rows):
    [replaced_folder] = {
        str(Path(file).parent) for file in table.read(["2025-01-07"]).inputFiles()
    }
    table.upsert(rows(UPSERT_ROWS), KEY)
    assert table.unused_folders(grace=HOUR) == []
    assert table.unused_folders(grace=timedelta(0)) == [
        replaced_folder.removeprefix("file:")
    ]


def test_deleting_unused_folders_preserves_data(table, rows, tmp_path):
    with stopped_at_commit(str(tmp_path)):
        table.append(rows(UPSERT_ROWS))
    table.append(rows([]))
    table.upsert(rows(UPSERT_ROWS), KEY)
    for folder in table.unused_folders(grace=timedelta(0)):
        assert Path(folder).is_relative_to(tmp_path)
        shutil.rmtree(folder)
    assert_rows_equal(table.read(), MERGED_ROWS)
    assert len(list(tmp_path.rglob("*.parquet"))) == len(table.read().inputFiles())
    assert len(list(tmp_path.glob("data/*"))) == 2


def test_symbol_lookup_reads_single_bucket(spark, rows, tmp_path):
    symbols = ["", "A", "a", "A ", "../x", "O'KAY", "' OR 1 = 1 --"]
    table = SymbolBucketedTable(spark, str(tmp_path), SCHEMA, "timestamp", buckets=4)
    table.overwrite(rows([(MONDAY, symbol, 1.0) for symbol in symbols]))
    for symbol in symbols:
        result_df = table.of_symbol(symbol)
        assert_rows_equal(result_df, [(MONDAY, symbol, 1.0)])
        assert len({Path(file).parent for file in result_df.inputFiles()}) == 1


def test_deleting_unused_manifests_preserves_data(table, reopen, rows, tmp_path):
    for _ in range(2):
        reopen().upsert(rows(UPSERT_ROWS), KEY)
    unused_manifests = reopen().unused_manifests(grace=timedelta(0))
    assert unused_manifests == [
        f"{tmp_path}/manifests/{version}.json" for version in (1, 2)
    ]
    for file in unused_manifests:
        Path(file).unlink()
    for table_handle in (table, reopen()):
        assert_rows_equal(table_handle.read(), MERGED_ROWS)


def test_merge_on_read_upsert_writes_only_incoming_rows(spark, rows, tmp_path):
    table = DatePartitionedTable(
        spark, str(tmp_path), SCHEMA, "timestamp", fold=MergeOnReadSpec(KEY)
    )
    filler_rows = [(TUESDAY, str(i), 0.0) for i in range(2000)]
    table.append(rows(INITIAL_ROWS + filler_rows))
    files_before = set(tmp_path.rglob("*.parquet"))
    table.revise(rows(UPSERT_ROWS))
    new_files = set(tmp_path.rglob("*.parquet")) - files_before
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == len(
        UPSERT_ROWS
    )
    assert_rows_equal(table.read(), MERGED_ROWS + filler_rows)


@pytest.mark.parametrize("fold", [None, MergeOnReadSpec(KEY)])
def test_compaction_limits_active_folder_count(
    spark, rows, tmp_path, monkeypatch, fold
):
    monkeypatch.setattr("tapemill.sources.table.LOADS_PER_LEVEL", 2)
    table = DatePartitionedTable(spark, str(tmp_path), SCHEMA, "timestamp", fold=fold)
    input_rows = [(MONDAY, "AB"[i % 2], float(i)) for i in range(10)]
    for row in input_rows:
        table.append(rows([row]))
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    assert_rows_equal(table.read(), input_rows[-2:] if fold else input_rows)
