"""Exact deduplication against a persistent index of text digests."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapemill.llm.balance import salted_join, get_shuffle_partitions
from tapemill.llm.columns import PassthroughColumns
from tapemill.session import materialize
from tapemill.sources.folder import HadoopFolder

_BUCKETS_FILE = "_buckets"

# Match every run of ASCII whitespace except a single space, which is already normalized.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
_UNNORMALIZED_WHITESPACE_PATTERN = (
    rf"{_WHITESPACE_PATTERN}(?:{_WHITESPACE_PATTERN}+|(?<!\x20))"
)


def text_digest(column: str = "text") -> Column:
    """Return the binary SHA-256 of the text with whitespace collapsed, treating null as empty."""
    text = F.coalesce(F.col(column).cast("string"), F.lit(""))
    return F.unhex(
        F.sha2(F.regexp_replace(text, _UNNORMALIZED_WHITESPACE_PATTERN, " "), 256)
    )


class DigestIndex:
    """An index with one entry (digest, keep_id, keep_batch) per distinct ingested text.

    The index is a Parquet table at `path`, bucketed and sorted by digest. New documents are reduced
    to one row per digest and sort-merge joined against it, so the index is never shuffled or
    rewritten, regardless of its size. The number of `buckets` is fixed at creation and defaults to
    the session's shuffle partition count. Only one job may append at a time.

    Among duplicate texts, the row with the lowest `doc_id` in the earliest batch is kept. Null and
    empty texts are equal, and texts are compared without truncation. Null ids rank last. Exactly
    one copy of a repeated row is kept. Empty input returns an empty result and leaves the index
    unchanged. Other columns pass through unless their names collide with output columns. The
    `digest` argument of each method defaults to `text_digest()`.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        folder = HadoopFolder(spark, path)
        if not folder.exists(_BUCKETS_FILE):
            folder.write_text(
                _BUCKETS_FILE, str(buckets or get_shuffle_partitions(spark))
            )
        self.buckets = int(folder.read_text(_BUCKETS_FILE))
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"the index at {path} has {self.buckets} buckets, not {buckets}"
            )
        self._spark = spark
        self._table = (
            f"digest_index_{uuid.uuid5(uuid.NAMESPACE_URL, folder.location).hex}"
        )
        location = folder.location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self._table}
                (digest BINARY, keep_id BIGINT, keep_batch STRING)
            USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
            LOCATION '{location}'
            """)

    def entries(self) -> DataFrame:
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unknown(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose `digest` is not in the index."""
        return digests.join(self.entries().hint("merge"), "digest", "left_anti")

    def append(self, docs: DataFrame, batch: str, digest: Column | None = None) -> None:
        """Insert new digests. Idempotent: a rerun or retry inserts only the missing entries."""
        self._enter(_aggregate_by_digest(_add_digest(docs, digest)), batch)

    def resolve(self, docs: DataFrame, digest: Column | None = None) -> DataFrame:
        """Add `digest`, `keep_id`, `group_size` and `kept` to every row without updating the index.

        `group_size` counts the rows in `docs` with the same text. Texts missing from the index are
        resolved as if `docs` were the next batch.
        """
        passthrough = _add_digest(docs, digest)
        resolved = self._verdicts(passthrough, _aggregate_by_digest(passthrough))
        return passthrough.unload(resolved, "digest", "keep_id", "group_size", "kept")

    def deduplicate(
        self, docs: DataFrame, batch: str, digest: Column | None = None
    ) -> DataFrame:
        """Append a batch to the index and return its deduplicated rows.

        Each entry records its batch, so a rerun with the same batch name returns the same rows,
        while the same documents under a new name are all treated as duplicates.
        """
        passthrough = _add_digest(docs, digest)
        groups = _aggregate_by_digest(passthrough)
        self._enter(groups, batch)
        is_kept_in_batch = F.col("kept") & (F.col("keep_batch") == batch)
        return passthrough.unload(
            self._verdicts(passthrough, groups).where(is_kept_in_batch)
        )

    def _enter(self, groups: DataFrame, batch: str) -> None:
        # Use one task per bucket so that each batch writes one file per bucket.
        new_digests = self.unknown(groups.repartition(self.buckets, "digest"))
        new_digests.select("digest", "first_id", F.lit(batch)).write.insertInto(
            self._table
        )

    def _verdicts(
        self, passthrough: PassthroughColumns, groups: DataFrame
    ) -> DataFrame:
        is_indexed = F.col("keep_batch").isNotNull()
        canonical_ids = groups.join(
            self.entries().hint("merge"), "digest", "left"
        ).withColumn(
            "keep_id", F.when(is_indexed, F.col("keep_id")).otherwise(F.col("first_id"))
        )
        joined = salted_join(
            passthrough.rows,
            materialize(canonical_ids),
            "digest",
            "group_size",
            by="doc_id",
        )
        dedup_window = Window.partitionBy("digest", "salt", "doc_id").orderBy("doc_id")
        is_first = F.row_number().over(dedup_window) == 1
        return joined.withColumn(
            "kept", F.col("doc_id").eqNullSafe(F.col("keep_id")) & is_first
        )


def _add_digest(docs: DataFrame, digest: Column | None) -> PassthroughColumns:
    # A non-nullable join key stops Spark from recomputing the digest in an inferred null filter.
    digest = F.coalesce(text_digest() if digest is None else digest, F.lit(b""))
    return PassthroughColumns(docs, doc_id=F.col("doc_id").cast("long"), digest=digest)


def _aggregate_by_digest(passthrough: PassthroughColumns) -> DataFrame:
    aggs = F.min("doc_id").alias("first_id"), F.count("*").alias("group_size")
    return materialize(passthrough.rows.groupBy("digest").agg(*aggs))
