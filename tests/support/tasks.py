"""Collect task input and shuffle read metrics from the Spark event log."""

import json
from collections import defaultdict
from pathlib import Path

from pyspark.sql import SparkSession


def measure_shuffle_rows(spark: SparkSession, log_dir: Path, action) -> list[list[int]]:
    """Run `action()` and return the number of shuffle rows read by each task, grouped by stage."""
    stages = collect_task_metrics(spark, log_dir, action)
    return [
        [task["Shuffle Read Metrics"]["Total Records Read"] for task in s]
        for s in stages
    ]


def measure_scanned_rows(spark: SparkSession, log_dir: Path, action) -> list[int]:
    """Run `action()` and return each stage's input count: rows for files, batches for cached data."""
    stages = collect_task_metrics(spark, log_dir, action)
    return [
        sum(task["Input Metrics"]["Records Read"] for task in stage) for stage in stages
    ]


def collect_task_metrics(
    spark: SparkSession, log_dir: Path, action
) -> list[list[dict]]:
    """Run `action()` and return the metrics for each task, grouped by stage."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    metrics_by_stage = defaultdict(list)
    for event in map(json.loads, (log_dir / "events").read_bytes().splitlines()):
        if metrics := event.get("Task Metrics"):
            metrics_by_stage[event["Stage ID"]].append(metrics)
    return list(metrics_by_stage.values())
