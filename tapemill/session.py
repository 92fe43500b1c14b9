"""Spark session helpers for shared scratch storage, caching, parallelism and config overrides."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Compressed input sizes: the minimum per task, and the per-core size where Spark's splits suffice.
_MIN_TASK_BYTES = 2**19
_SPLIT_BYTES = 2**24

# A short-lived cache is not worth compressing, and its partitions may be coalesced.
_SHORT_LIVED_CACHE_CONF = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Maps (session, config key) to the active overrides, newest first, followed by the original value.
_conf_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_conf_overrides_lock = threading.Lock()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the application's folder under `spark.checkpoint.dir`, shared by all executors.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tapemill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/tapemill-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    A few compressed files yield only a few tasks, regardless of the cost per row. Inputs that are
    large or span many files already have enough splits and are not shuffled.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    num_tasks = min(size_bytes // _MIN_TASK_BYTES, parallelism)
    if (
        num_tasks < 2
        or size_bytes > parallelism * _SPLIT_BYTES
        or len(rows.inputFiles()) >= num_tasks
    ):
        return rows
    return rows.repartition(num_tasks)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to avoid idle cores, and return their results.

    If a step fails, its exception is raised after the other steps finish.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the context. Lineage is preserved, so lost blocks are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        with configured(rows.sparkSession, _SHORT_LIVED_CACHE_CONF):
            yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def configured(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config values, restoring the originals on exit."""
    with ExitStack() as stack:
        for name, value in values.items():
            stack.enter_context(_override_conf(spark, name, value))
        yield


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override one config value. If threads overlap, the last to exit restores the original."""
    with _conf_overrides_lock:
        values = _conf_overrides.setdefault((spark, name), [spark.conf.get(name, None)])
        values.insert(0, value)
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _conf_overrides_lock:
            values.remove(value)
            if len(values) == 1:
                del _conf_overrides[spark, name]
            if values[0] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, values[0])
