"""Health reports on the feed and the topic, and audits of the stored tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tapemill.analytics import feed_health
from tapemill.operators.trades import decode_records, extract_record_trades
from tapemill.plans.dashboard import NOW
from tapemill.sources.inputs import Inputs


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in the feed."""
    return feed_health.detect_schema_drift(
        Inputs(spark, data_dir).messages("feed_frames")
    )


def subscribed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter ticks to subscribed symbols."""
    inputs = Inputs(spark, data_dir)
    return feed_health.filter_subscribed_ticks(
        inputs.read("tick_data"), inputs.read("subscriptions")
    )


def subscription_coverage(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Reconcile subscriptions with ticks, labeling symbols live, stale, silent or unsubscribed."""
    read = Inputs(spark, data_dir).read
    return feed_health.compute_subscription_coverage(
        read("subscriptions"), read("tick_data"), now
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset gaps that the streaming jobs silently tolerate."""
    return feed_health.find_offset_gaps(Inputs(spark, data_dir).read("topic_records"))


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from trade time to topic append time, per partition and hour."""
    decoded = decode_records(Inputs(spark, data_dir).messages("topic_records"))
    return feed_health.compute_ingest_latency(extract_record_trades(decoded))


def watermark_delay_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the worst-case tick and bar loss for each candidate watermark delay."""
    return feed_health.estimate_watermark_drops(
        Inputs(spark, data_dir).read("tick_data")
    )


def condition_code_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trades by symbol and condition code. The codes are only available on the topic."""
    decoded = decode_records(Inputs(spark, data_dir).messages("topic_records"))
    return feed_health.summarize_condition_codes(decoded)
