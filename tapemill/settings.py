"""Deployment settings, loaded from a JSON file."""

import json
from dataclasses import dataclass, field
from pathlib import Path

from tapemill.functions.avro import ENVELOPE_SCHEMA_FILE

BACKLOG_BATCH_ROWS = 10**9


@dataclass(frozen=True)
class DatabaseSettings:
    """Connection and load settings for a relational database.

    table_locks: serialize a batch's writers with table-level locks, since Derby would otherwise
        hold a lock per row in memory. `derby.locks.waitTimeout` must exceed the batch duration.
    """

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8
    transaction_rows: int = 10_000_000
    table_locks: bool = False


@dataclass(frozen=True)
class KafkaSettings:
    servers: str
    topic: str
    fail_on_data_loss: bool = False
    max_offsets_per_batch: int | None = None


@dataclass(frozen=True)
class Settings:
    """Storage locations and job configuration.

    warehouse: root folder for all tables, checkpoints and, if `kafka` is unset, the topic.
    inputs: folder containing the input datasets, each stored as NAME.parquet.
    frame_lines: landing folder for text frames from a feed client; replaces the frame dataset.
    symbols: publish only trades for these symbols; defaults to all symbols.
    wire_schema: path to the Avro schema file for topic messages.
    spark_avro: whether to encode and decode with spark-avro; by default it is used if loaded.
    strict: fail on an undecodable record instead of quarantining it.
    tick_log: whether the tick job also writes a log for the tick monitors to consume.
    bar_order: ordering that determines a live bar's open and close: 'arrival' or 'trade_time'.
    watermark_seconds: watermark delay for late trades in live bars.
    max_lead_seconds: exclude trades from live bars if event time leads arrival by more than this.
        They would otherwise close every open bar. The late-trades job picks them up.
    trigger_seconds: minimum interval between the starts of consecutive micro-batches.
    state_partitions: number of streaming state partitions, fixed by the first checkpoint; defaults
        to `spark.sql.shuffle.partitions`.
    backlog_batch_rows: approximate number of rows per backlog batch. Does not affect results.
    bar_partition_minutes: time span of a bar table partition, the smallest unit a repair rewrites;
        fixed once the first bar is stored.
    symbol_buckets: number of symbol hash buckets for the dashboard's series.
    database: optional relational database used as an additional sink for ticks and bars.
    """

    warehouse: str
    inputs: str | None = None
    frame_lines: str | None = None
    symbols: list[str] | None = None
    wire_schema: str = ENVELOPE_SCHEMA_FILE
    spark_avro: bool | None = None
    strict: bool = False
    tick_log: bool = False
    bar_order: str = "arrival"
    watermark_seconds: int = 60
    max_lead_seconds: int | None = None
    trigger_seconds: int = 0
    state_partitions: int | None = None
    backlog_batch_rows: int = BACKLOG_BATCH_ROWS
    bar_partition_minutes: int = 1440
    symbol_buckets: int = 16
    kafka: KafkaSettings | None = None
    database: DatabaseSettings | None = None

    def __post_init__(self) -> None:
        if self.bar_order not in ("arrival", "trade_time"):
            raise ValueError(
                f"bar_order must be 'arrival' or 'trade_time', not {self.bar_order!r}"
            )

    @classmethod
    def load(cls, path: str) -> "Settings":
        """Load settings from a JSON file. Unknown keys raise an error, as they are likely typos."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        for name, section_cls in (
            ("kafka", KafkaSettings),
            ("database", DatabaseSettings),
        ):
            if config.get(name) is not None:
                config[name] = section_cls(**config[name])
        return cls(**config)
