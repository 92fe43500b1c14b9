"""Shared Parquet writer and write settings for all warehouse data."""

from pyspark.sql import DataFrame

from tapemill.session import configured

# Spark's default INT96 timestamps have no statistics, which prevents data skipping on time filters.
_WRITE_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Dictionary encoding of prices, timestamps and payloads slows writes by a third and saves no space.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#symbol": "true",
}


def write_parquet(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write `df` as Parquet to a new directory. Fail if `path` already exists."""
    with configured(df.sparkSession, _WRITE_CONF):
        df.write.options(**_WRITE_OPTIONS).partitionBy(*partition_by).parquet(path)
