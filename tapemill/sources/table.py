"""Partitioned Parquet tables with atomic commits.

Overwriting Parquet partitions in place loses rows if the job fails midway. Instead, each change
writes a new data directory (a "load") with a regular `partitionBy`, then commits by renaming into
place a small manifest that lists the active directories:

    <table>/data/<load>/date=2025-06-09/part-*.parquet
    <table>/manifests/<number>.json

This module never deletes files; `Table.unused_folders` lists the directories safe to clean up.
"""

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime, timedelta
from functools import reduce
from itertools import zip_longest
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill.functions import to_named_columns
from tapemill.functions.times import DAY
from tapemill.schemas import column_types
from tapemill.session import cached, configured
from tapemill.sources.folder import HadoopFolder
from tapemill.sources.manifests import Manifest, Manifests
from tapemill.sources.parquet import write_parquet

# Salting spreads a hot partition over up to this many tasks, even if too small for Spark to split.
WRITE_SALTS_SETTING = "spark.tapemill.writeSalts"
WRITE_SALTS = 4

# Tiered compaction merges this many appended loads at one level into one load at the next. Both
# directories per partition and write amplification grow logarithmically with the batch count.
LOADS_PER_LEVEL = 8

# Only Spark's V2 Parquet source supports aggregate pushdown to file footer statistics.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,orc,text",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.files.ignoreCorruptFiles": "false",
}

LoadsByPartition = Mapping[str, Sequence[str]]

# Takes the existing rows of the affected partitions and their changes; returns the merged rows.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class BatchId(NamedTuple):
    """An idempotency key that lets a sink skip replayed batches."""

    writer: str
    number: int


class PartitionLayout(NamedTuple):
    """A table's partition column name and SQL expression, and the sort order of compacted files."""

    name: str = "part"
    value: str = "'all'"
    sorted_by: tuple[str, ...] = ()


UNPARTITIONED = PartitionLayout()


class ConcurrentWriteError(RuntimeError):
    """Another writer modified the partitions being rewritten. Retry the operation."""


@dataclass(frozen=True)
class MergeOnReadSpec:
    """Rules for merging the revisions of each key at read time.

    `measures` maps columns to aggregate expressions; other columns take their latest value. Keys
    whose merged row fails the `visible` predicate are treated as deleted.
    """

    keys: Sequence[str]
    measures: Mapping[str, str] = field(default_factory=dict)
    visible: str = "true"

    def __call__(self, revisions: Sequence[DataFrame]) -> DataFrame:
        columns = revisions[0].columns
        latest_exprs = {
            name: f"max_by({name}, revision)"
            for name in columns
            if name not in self.keys
        }
        versioned_dfs = (
            df.withColumn("revision", F.lit(i)) for i, df in enumerate(revisions)
        )
        grouped = reduce(DataFrame.union, versioned_dfs).groupBy(*self.keys)
        return grouped.agg(*to_named_columns(**latest_exprs | self.measures)).select(
            columns
        )


def make_upsert_merge(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that upserts changes into the existing rows by `keys`."""

    def upsert(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return existing_df.join(changes_df, list(keys), "left_anti").unionByName(
            changes_df
        )

    return upsert


class Table:
    """A table with a declared schema. Columns missing from written rows are read as null.

    Writes that pass a `BatchId` are idempotent: a batch that is already committed is skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        layout: PartitionLayout = UNPARTITIONED,
        fold: MergeOnReadSpec | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.layout = layout
        self.fold = fold
        self._folder = HadoopFolder(spark, path)
        self._manifests = Manifests(self._folder)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self._manifests.commit(lambda current: None if current.number else current)

    def partitions(self) -> list[str]:
        return sorted(self._manifests.current().loads)

    def partition_counts(self, rows: DataFrame) -> Counter:
        """Count `rows` by table partition."""
        counts = rows.groupBy(F.expr(self.layout.value)).count().collect()
        return Counter({str(partition): count for partition, count in counts})

    def holds(self, batch: BatchId | None) -> bool:
        """Return whether this batch, or a later one from the same writer, has been committed."""
        committed_batches = self._manifests.current().batches
        return (
            batch is not None
            and committed_batches.get(batch.writer, -1) >= batch.number
        )

    def note(self, name: str) -> int | None:
        """Return a metadata value that `append` or `rewrite` committed atomically with its rows."""
        return self._manifests.current().notes.get(name)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot. If `partitions` is given, list and scan only those."""
        return self._read(self._loads(partitions)).where(
            self.fold.visible if self.fold else "true"
        )

    def greatest(self, column: str) -> int | None:
        """Return an integer column's maximum, scanning rows only if a footer lacks statistics."""
        try:
            with configured(self.spark, _AGGREGATE_PUSHDOWN_CONF):
                return self.read().agg(F.max(column)).first()[0]
        except Py4JJavaError as error:
            if "FAILED_READ_FILE" not in str(error):
                raise
        return self.read().agg(F.max(column)).first()[0]

    def append(
        self, rows: DataFrame, batch: BatchId | None = None, **notes: int | None
    ) -> None:
        """Append rows without a shuffle."""
        self._add(self._labelled(rows), batch, notes)

    def revise(self, rows: DataFrame, batch: BatchId | None = None) -> None:
        """Append at most one row per key to a merge-on-read table, without rewriting its rows."""
        self._add(self._compacted(self._labelled(rows)), batch, {})

    def overwrite(self, rows: DataFrame, batch: BatchId | None = None) -> None:
        """Replace all rows."""
        self.rewrite(self.partitions(), lambda _: rows, batch)

    def rewrite(
        self,
        partitions: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
        batch: BatchId | None = None,
        salts: Column | None = None,
        **notes: int | None,
    ) -> None:
        """Apply `transform` to the given partitions and rewrite them as compacted, sorted files.

        If the partition sizes are known, pass `salts` to set the number of tasks per partition.
        """
        if self.holds(batch):
            return
        base_loads = self._loads(partitions)
        compacted_df = self._compacted(
            self._labelled(transform(self._read(base_loads))), salts
        )
        self._commit(self._write(compacted_df), batch, notes, replaced=base_loads)

    def replace_unshuffled(self, partitions: Sequence[str], rows: DataFrame) -> None:
        """Overwrite partitions with already balanced rows, one sorted file per task and partition."""
        base_loads = self._loads(partitions)
        layout = self.layout
        sorted_df = self._labelled(rows).sortWithinPartitions(
            layout.name, *layout.sorted_by
        )
        self._commit(self._write(sorted_df), None, {}, replaced=base_loads)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: MergeFunction,
        batch: BatchId | None = None,
    ) -> None:
        """Rewrite only the affected partitions as `merge_fn(existing_df, changes_df)`."""
        if self.partitions():
            self._merge_counting(changes_df, merge_fn, batch)
        else:  # The initial load may be a full backfill, so avoid caching it.
            self.rewrite([], lambda empty_df: merge_fn(empty_df, changes_df), batch)

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], batch: BatchId | None = None
    ) -> Counter:
        """Insert new rows and fully replace matching ones. Keys must be unique and non-null.

        Return the input row count per partition. Nothing is written if `rows` is empty.
        """
        return self._merge_counting(rows, make_upsert_merge(keys), batch)

    def unused_folders(self, grace: timedelta = DAY) -> list[str]:
        """List replaced, dropped or orphaned data directories unused for at least `grace`.

        They are safe to delete while jobs run, provided every read and write is shorter than that.
        """
        cutoff = datetime.now(UTC) - grace
        retained_manifests, _ = self._manifests.split_at(cutoff)
        referenced = {
            (load_id, p)
            for m in retained_manifests
            for p, loads in m.loads.items()
            for load_id in loads
        }
        unused = []
        for load_id in sorted(self._folder.children("data")):
            dir_names = self._partitions_of(load_id)
            if any((load_id, p) in referenced for p in dir_names):
                unused += [
                    f"data/{load_id}/{dir_names[p]}"
                    for p in dir_names
                    if (load_id, p) not in referenced
                ]
            elif self._folder.modified(f"data/{load_id}") <= cutoff:
                unused.append(f"data/{load_id}")
        return [self._folder / name for name in unused]

    def unused_manifests(self, grace: timedelta = DAY) -> list[str]:
        """List superseded manifests (oldest first) and orphaned staging files unused for `grace`."""
        _, files = self._manifests.split_at(datetime.now(UTC) - grace)
        return [self._folder / file for file in files]

    def _merge_counting(
        self, changes_df: DataFrame, merge_fn: MergeFunction, batch: BatchId | None
    ) -> Counter:
        # Count replayed batches too, because a stateful stream's batch must be fully consumed.
        with cached(changes_df):
            if counts := self.partition_counts(changes_df):
                self.rewrite(
                    list(counts),
                    lambda existing_df: merge_fn(existing_df, changes_df),
                    batch,
                )
        return counts

    def _add(
        self, rows: DataFrame, batch: BatchId | None, notes: dict[str, int | None]
    ) -> None:
        if self.holds(batch):
            return
        load_id = self._write(rows)
        if (written_partitions := self._partitions_of(load_id)) or notes:
            self._commit(load_id, batch, notes)
        for partition in written_partitions:
            with suppress(ConcurrentWriteError):
                self._merge_newest_loads(partition)

    def _merge_newest_loads(self, partition: str) -> None:
        level = 0
        while True:
            loads = self._loads([partition])[partition]
            higher_level_loads = [
                load_id for load_id in loads if _get_compaction_level(load_id) > level
            ]
            if (
                len(loads_to_compact := loads[len(higher_level_loads) :])
                < LOADS_PER_LEVEL
            ):
                return
            level += 1
            compacted_df = self._compacted(
                self._labelled(self._read({partition: loads_to_compact}))
            )
            self._commit(
                self._write(compacted_df, level),
                None,
                {},
                {partition: loads},
                len(higher_level_loads),
            )

    def _loads(self, partitions: Iterable[str] | None) -> LoadsByPartition:
        loads = self._manifests.current().loads
        return (
            loads if partitions is None else {p: loads.get(p, []) for p in partitions}
        )

    def _read(self, loads: LoadsByPartition) -> DataFrame:
        """Read the given loads, applying merge-on-read only to partitions with revisions."""
        partition_paths = [
            [self._path(load_id, p) for load_id in load_ids]
            for p, load_ids in loads.items()
        ]
        paths_to_merge = [
            paths for paths in partition_paths if self.fold and len(paths) > 1
        ]
        scanned_df = self._scan(
            path
            for paths in partition_paths
            if paths not in paths_to_merge
            for path in paths
        )
        if not paths_to_merge:
            return scanned_df
        return scanned_df.union(
            self.fold([self._scan(paths) for paths in zip_longest(*paths_to_merge)])
        )

    def _scan(self, paths: Iterable[str | None]) -> DataFrame:
        if not (paths := list(filter(None, paths))):
            # limit(0) tells the optimizer that the relation is empty.
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _labelled(self, rows: DataFrame) -> DataFrame:
        """Validate `rows` against the declared schema and add the partition column."""
        if undeclared := set(rows.dtypes) - set(column_types(self.schema).items()):
            raise TypeError(f"{self._folder.path} has no columns {sorted(undeclared)}")
        return rows.selectExpr("*", f"{self.layout.value} AS {self.layout.name}")

    def _compacted(self, rows: DataFrame, salts: Column | None = None) -> DataFrame:
        """Salt, rebalance and sort rows, coalescing small partitions and splitting large ones."""
        partition_col = self.layout.name
        sort_cols = self.layout.sorted_by
        if salts is None:
            salts = F.lit(
                int(self.spark.conf.get(WRITE_SALTS_SETTING, str(WRITE_SALTS)))
            )
        salt = F.pmod(F.xxhash64(*(sort_cols or rows.columns)), salts)
        rebalanced_df = rows.withColumn("salt", salt).hint(
            "rebalance", partition_col, "salt"
        )
        return rebalanced_df.drop("salt").sortWithinPartitions(
            partition_col, *sort_cols
        )

    def _write(self, rows: DataFrame, level: int = 0) -> str:
        load_id = f"{uuid.uuid4().hex}-{level}"
        write_parquet(rows, self._folder / f"data/{load_id}", self.layout.name)
        return load_id

    def _commit(
        self,
        load_id: str,
        batch: BatchId | None,
        notes: dict[str, int | None],
        replaced: LoadsByPartition | None = None,
        num_retained: int = 0,
    ) -> None:
        """Commit a load in place of `replaced`, keeping each partition's oldest `num_retained` loads."""
        written_partitions, replaced = self._partitions_of(load_id), replaced or {}

        def update_manifest(current: Manifest) -> Manifest | None:
            if self.holds(batch):
                return None
            if any(current.loads.get(p, []) != loads for p, loads in replaced.items()):
                raise ConcurrentWriteError(self._folder.path)
            retained = current.loads | {
                p: loads[:num_retained] for p, loads in replaced.items()
            }
            retained = {p: loads for p, loads in retained.items() if loads}
            if retained and current.partitioned_by != self.layout.value:
                raise ValueError(
                    f"{self._folder.path} is partitioned by {current.partitioned_by}"
                )
            return replace(
                current,
                partitioned_by=self.layout.value,
                loads=retained
                | {p: [*retained.get(p, ()), load_id] for p in written_partitions},
                batches=current.batches
                | ({batch.writer: batch.number} if batch else {}),
                notes=current.notes | notes,
            )

        self._manifests.commit(update_manifest)

    def _partitions_of(self, load_id: str) -> dict[str, str]:
        """Map each partition value in a load to its directory name."""
        children = sorted(self._folder.children(f"data/{load_id}"))
        return {name.partition("=")[2]: name for name in children if "=" in name}

    def _path(self, load_id: str, partition: str) -> str:
        return self._folder / f"data/{load_id}/{self.layout.name}={partition}"


def _get_compaction_level(load_id: str) -> int:
    return int(load_id.partition("-")[2] or 0)
