"""Deduplicate messages that the producer resent within a short time window."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tapemill.functions import derive, to_named_columns
from tapemill.functions.times import (
    MINUTE,
    to_micros,
    shift_timestamp,
    time_bucket_index,
)
from tapemill.sources.table import BatchId, Table
from tapemill.sources.topic import FolderTopic
from tapemill.streaming.runtime import OutOfOrderError, start
from tapemill.warehouse import Warehouse

log = logging.getLogger(__name__)

_MAX_APPENDED_MICROS_KEY = "newest_micros"


def clean_topic(warehouse: Warehouse) -> FolderTopic:
    return FolderTopic(warehouse.spark, warehouse.path("clean_topic"))


def get_recent_payloads_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "state/recent_payloads", "payload BINARY, appended_at TIMESTAMP"
    )


def deduplicate_payloads(
    records: DataFrame, seen_payloads: DataFrame, within: timedelta
) -> DataFrame:
    """Drop records whose payload occurs up to `within` earlier in `records` or `seen_payloads`.

    Records are grouped into time buckets of length `within`. Only a payload's first record in a
    bucket can be kept, and only if its last occurrence in the previous bucket is old enough. This
    needs a single aggregation, which combines duplicates map-side before the shuffle.
    """
    occurrences = derive(
        records.where("payload IS NOT NULL"), is_new="true"
    ).unionByName(derive(seen_payloads, is_new="false"), allowMissingColumns=True)
    buckets = (
        derive(occurrences, ahead="explode(array(0, 1))")
        .groupBy(
            "payload",
            *to_named_columns(
                slot=f"{time_bucket_index('appended_at', within)} + ahead"
            ),
        )
        .agg(
            *to_named_columns(
                first="""min(struct(appended_at, partition_id, record_offset))
                         FILTER (WHERE is_new AND ahead = 0)""",
                seen_at="max(appended_at) FILTER (WHERE NOT (is_new AND ahead = 0))",
            )
        )
    )
    not_recently_seen = (
        f"seen_at IS NULL OR {shift_timestamp('seen_at', within)} < first.appended_at"
    )
    deduplicated = buckets.where(f"first IS NOT NULL AND ({not_recently_seen})").select(
        "first.*", "payload"
    )
    return records.where("payload IS NULL").unionByName(deduplicated)


def start_resend_filter(
    warehouse: Warehouse, records: DataFrame, within: timedelta = MINUTE
) -> list[StreamingQuery]:
    """Stream deduplicated records to the clean topic. Batches must arrive in appended_at order.

    A record older than a previous batch may be kept even though it is a resend, or dropped in
    favour of its resend. Such records log a warning, or fail the job under the `strict` setting.
    """
    topic = clean_topic(warehouse)
    state_table = get_recent_payloads_table(warehouse)

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        high_watermark = (
            "NULL"
            if state_table.note(_MAX_APPENDED_MICROS_KEY) is None
            else state_table.note(_MAX_APPENDED_MICROS_KEY)
        )
        micros_expr = "unix_micros(appended_at)"
        max_micros, late_count = batch_df.selectExpr(
            f"greatest(max({micros_expr}), {high_watermark})",
            f"count_if({micros_expr} < {high_watermark})",
        ).first()
        if max_micros is None or state_table.holds(batch_id):
            return
        if late_count:
            message = f"{late_count} records of batch {batch_id.number} are older than an earlier batch"
            if warehouse.settings.strict:
                raise OutOfOrderError(message)
            log.warning(message)
        seen_payloads = state_table.read()
        topic.append(deduplicate_payloads(batch_df, seen_payloads, within), batch_id)
        occurrences = seen_payloads.unionByName(
            batch_df.select(seen_payloads.columns)
        ).where(
            f"payload IS NOT NULL AND unix_micros(appended_at) >= {max_micros - to_micros(within)}"
        )
        latest = occurrences.groupBy("payload").agg(
            *to_named_columns(appended_at="max(appended_at)")
        )
        state_table.rewrite(
            state_table.partitions(),
            lambda _: latest,
            batch_id,
            **{_MAX_APPENDED_MICROS_KEY: max_micros},
        )

    return [start(warehouse, "resend_filter", records, write_batch)]
