"""Tables that are partitioned by date or by symbol."""

import json
import math
from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill.functions import to_named_columns
from tapemill.functions.times import DAY, as_utc, in_time_range, to_micros, utc_date
from tapemill.operators.cuts import MAX_TASK_ROWS, compute_rows_per_task
from tapemill.schemas import BAR_SCHEMA, BAR_KEY, column_types
from tapemill.sources.table import MergeOnReadSpec, PartitionLayout, Table


class DatePartitionedTable(Table):
    """A table partitioned by the UTC date of a non-null timestamp column.

    A `span` shorter than a day splits each date into smaller partitions, so upserts rewrite less.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time: str,
        span: timedelta = DAY,
        fold: MergeOnReadSpec | None = None,
    ):
        partition_expr = utc_date(time)
        if span < DAY:
            intraday_bucket = (
                f"pmod(unix_micros({time}), {to_micros(DAY)}) div {to_micros(span)}"
            )
            partition_expr = f"concat({partition_expr}, '_', {intraday_bucket})"
        sort_prefix = ("symbol",) if "symbol" in column_types(schema) else ()
        super().__init__(
            spark,
            path,
            schema,
            PartitionLayout("date", partition_expr, (*sort_prefix, time)),
            fold,
        )
        self.time = time

    @staticmethod
    def date_of(partition: str) -> str:
        return partition.partition("_")[0]

    def on_dates(self, dates: Collection[str]) -> DataFrame:
        return self.read(p for p in self.partitions() if self.date_of(p) in dates)

    def between(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read rows from `start` to `end` inclusive, pruning date partitions outside the range."""
        start_date = as_utc(start).date() if start else date.min
        end_date = as_utc(end).date() if end else date.max
        partitions = [
            p
            for p in self.partitions()
            if str(start_date) <= self.date_of(p) <= str(end_date)
        ]
        return self.read(partitions).where(in_time_range(self.time, start, end))


class SymbolBucketedTable(Table):
    """A copy of a dataset, bucketed for efficient single-symbol reads.

    Symbols are arbitrary strings, so data is partitioned by period and hash bucket, then sorted by
    symbol within each partition. The period is a UTC date, or a month for sparse data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time: str,
        buckets: int,
        monthly: bool = False,
    ):
        period = f"trunc({utc_date(time)}, 'month')" if monthly else utc_date(time)
        self._bucket = f"pmod(xxhash64(symbol), {int(buckets)})"
        layout = PartitionLayout(
            "part", f"concat({period}, '_', {self._bucket})", ("symbol", time)
        )
        super().__init__(spark, path, schema, layout)
        self.time = time

    def of_symbol(self, symbol: str) -> DataFrame:
        symbol_df = self.spark.range(1).select(F.lit(symbol).alias("symbol"))
        [bucket] = symbol_df.selectExpr(self._bucket).first()
        bucket_partitions = [p for p in self.partitions() if p.endswith(f"_{bucket}")]
        return self.read(bucket_partitions).where(F.col("symbol") == symbol)

    def mirror(self, df: DataFrame) -> None:
        """Sync the table to match `df` exactly, rewriting only the partitions that changed.

        Partition digests are kept in the manifest, so unchanged history is scanned but not shuffled.
        """
        partition_expr = F.expr(self.layout.value)
        manifest = self._manifests.current()
        stats_df = df.groupBy(partition_expr.alias("name")).agg(
            self._digest(df).alias("digest"),
            *to_named_columns(size="count(*)", since=f"unix_micros(min({self.time}))"),
        )
        partition_stats = stats_df.collect()
        changed = [
            part
            for part in partition_stats
            if manifest.notes.get(part.name) != part.digest
        ]
        digests = dict.fromkeys(
            manifest.loads.keys() - {part.name for part in partition_stats}
        )
        digests |= {part.name: part.digest for part in changed}
        if not digests:
            return
        if len(changed) < len(partition_stats):
            # Unlike the partition name filter, the time bound is pushed down to the scan.
            min_time = F.timestamp_micros(
                F.lit(min((part.since for part in changed), default=0))
            )
            df = df.where(
                (F.col(self.time) >= min_time) & partition_expr.isin(list(digests))
            )
        salt_counts = self._salts({part.name: part.size for part in changed})
        self.rewrite(list(digests), lambda _: df, salts=salt_counts, **digests)

    def _digest(self, df: DataFrame) -> Column:
        """Build an order-independent checksum that is sensitive to duplicate rows.

        Null flags are included because Spark's hash skips nulls.
        """
        null_flags = (F.isnull(name) for name in df.columns)
        row_hash = F.xxhash64(F.lit(self.layout.value), *df.columns, *null_flags)
        return F.xxhash64(F.sum(row_hash.cast("decimal(20, 0)")))

    def _salts(self, sizes: dict[str, int]) -> Column:
        """Return each partition's salt count: the number of tasks needed for its row count."""
        rows_per_task = compute_rows_per_task(
            self.spark, sum(sizes.values()), MAX_TASK_ROWS
        )
        salt_counts = {
            name: math.ceil(size / rows_per_task)
            for name, size in sizes.items()
            if size > rows_per_task
        }
        salt_count_map = F.from_json(F.lit(json.dumps(salt_counts)), "MAP<STRING, INT>")
        return F.coalesce(salt_count_map[F.expr(self.layout.value)], F.lit(1))


def get_bar_table(
    spark: SparkSession, path: str, span: timedelta = DAY
) -> DatePartitionedTable:
    """Return the one-minute bar table, which merges on read to the latest revision per key."""
    return DatePartitionedTable(
        spark, path, BAR_SCHEMA, "timestamp", span, MergeOnReadSpec(BAR_KEY)
    )
