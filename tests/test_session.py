"""Test the helpers for jobs that share a SparkSession with the caller and with each other."""

from threading import Barrier
from unittest.mock import Mock

import pytest

from tapemill.session import (
    configured,
    get_shared_folder,
    repartition_if_small,
    run_concurrently,
)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


def test_config_is_restored_when_last_overlapping_context_exits(spark):
    key = "spark.tapemill.example"
    first = configured(spark, {key: "on"})
    second = configured(spark, {key: "on"})
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(key) == "on"
    assert spark.conf.get(key, None) is None


def test_steps_run_concurrently_and_propagate_errors(spark):
    barrier = Barrier(2, timeout=10)
    assert sorted(run_concurrently(spark, barrier.wait, barrier.wait)) == [0, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_repartitions_small_inputs_but_not_tiny_or_large_ones(spark):
    tiny, small, large = (
        spark.range(num_rows, numPartitions=1) for num_rows in (10, 300_000, 10**9)
    )
    assert repartition_if_small(tiny) is tiny and repartition_if_small(large) is large
    repartitioned = (
        repartition_if_small(small)
        .selectExpr("id", "spark_partition_id() AS task")
        .toArrow()
    )
    assert sorted(repartitioned["id"].to_pylist()) == list(range(300_000))
    assert len(repartitioned["task"].unique()) == spark.sparkContext.defaultParallelism
