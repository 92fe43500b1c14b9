"""The relational tick and bar tables, written and read by the executors over JDBC.

Executors write to a staging table in parallel. A single transaction then loads the staged rows
into the target table and records the batch in a ledger, making batch writes atomic and idempotent.
"""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager, suppress
from datetime import datetime
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill.functions import derive, to_named_columns
from tapemill.functions.times import as_utc, in_time_range
from tapemill.schemas import BAR_SCHEMA, BAR_KEY, column_types
from tapemill.session import is_local_mode
from tapemill.settings import DatabaseSettings
from tapemill.sources.dialects import Derby, get_dialect
from tapemill.sources.jdbc import Transaction, connect, transaction
from tapemill.sources.table import BatchId

log = logging.getLogger(__name__)


class _TableSpec(NamedTuple):
    """A table definition. The time column and unique key columns are NOT NULL."""

    name: str
    schema: str
    time: str
    key: tuple[str, ...] = ()


_TICK_TABLE = _TableSpec(
    "tick_data",
    "symbol STRING, price DOUBLE, event_time TIMESTAMP, volume DOUBLE",
    "event_time",
)
_BAR_TABLE = _TableSpec("ohlcv_data", BAR_SCHEMA, "timestamp", BAR_KEY)

# Compare symbol lengths as well, since a database may ignore trailing spaces.
_BAR_MERGE_CONDITION = """t."timestamp" = s."timestamp" AND t."symbol" = s."symbol"
    AND LENGTH(t."symbol") = LENGTH(s."symbol")"""

_LEDGER_TABLE = "applied_batches"
_LEDGER_COLUMNS_DDL = (
    "target VARCHAR(64), writer VARCHAR(256), batch_number BIGINT, row_total BIGINT, "
    "PRIMARY KEY (target, writer, batch_number)"
)
_MAX_STAGING_ATTEMPTS = 3

# A batch's last writer waits for all the others, which may exceed Derby's default 60s lock timeout.
_SET_LOCK_TIMEOUT_SQL = (
    "CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('derby.locks.waitTimeout', '3600')"
)


class Database:
    """Reads and writes `tick_data` and `ohlcv_data` in PostgreSQL or embedded Derby."""

    def __init__(self, spark: SparkSession, settings: DatabaseSettings):
        self._spark = spark
        self._settings = settings
        self.transaction_rows = settings.transaction_rows
        self._dialect = get_dialect(settings.url)
        credentials = {"user": settings.user, "password": settings.password}
        self._login = {
            name: value for name, value in credentials.items() if value is not None
        }
        self._login["driver"] = self._dialect.jdbc_class

    def create_tables(self) -> None:
        """Create any missing tables. Time columns are NOT NULL, and bar keys are unique."""
        with self._transaction() as txn:
            if not txn.has_table(_LEDGER_TABLE):
                txn.execute(f"CREATE TABLE {_LEDGER_TABLE} ({_LEDGER_COLUMNS_DDL})")
            if not txn.has_table(_TICK_TABLE.name):
                txn.execute(
                    f"CREATE TABLE {_TICK_TABLE.name} ({self._definition(_TICK_TABLE)})"
                )
                txn.execute(
                    f'CREATE INDEX ticks_by_time ON {_TICK_TABLE.name} ("{_TICK_TABLE.time}")'
                )
            if not txn.has_table(_BAR_TABLE.name):
                txn.execute(
                    f"CREATE TABLE {_BAR_TABLE.name} ({self._definition(_BAR_TABLE)})"
                )

    def append_ticks(self, ticks: DataFrame, batch_id: BatchId) -> int:
        """Append ticks, including duplicates. Return the row count, or 0 for a replayed batch."""
        return self._load(_TICK_TABLE, ticks, batch_id, _build_insert_sql(_TICK_TABLE))

    def insert_bars(self, bars: DataFrame, batch_id: BatchId | None = None) -> int:
        """Insert bars like `upsert_bars`, but leave existing bars unchanged."""
        return self._load(_BAR_TABLE, bars, batch_id, _build_insert_sql(_BAR_TABLE))

    def upsert_bars(self, bars: DataFrame, batch_id: BatchId | None = None) -> int:
        """Upsert bars by key. Return the input row count, or 0 for a replayed batch."""
        columns = column_types(_BAR_TABLE.schema)
        assignments = ", ".join(
            f'"{name}" = s."{name}"' for name in columns if name not in _BAR_TABLE.key
        )
        update_sql = f"""MERGE INTO {_BAR_TABLE.name} t USING {{staging}} s ON {_BAR_MERGE_CONDITION}
                     WHEN MATCHED THEN UPDATE SET {assignments}"""
        return self._load(
            _BAR_TABLE, bars, batch_id, update_sql, _build_insert_sql(_BAR_TABLE)
        )

    def ticks_taken(self, writer: str) -> tuple[int | None, int]:
        """Return a writer's last committed tick batch number and its total appended row count."""
        query = f"""SELECT max(batch_number), sum(row_total) FROM {_LEDGER_TABLE}
                     WHERE target = ? AND writer = ?"""
        with self._transaction() as txn:
            last_batch, row_count = txn.first_row(query, _TICK_TABLE.name, writer)
        return (None, 0) if last_batch is None else (int(last_batch), int(row_count))

    def read_ticks(
        self,
        symbol: str | None = None,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Read ticks for one or all symbols from `start` to `end`, using predicate pushdown."""
        return self._read(_TICK_TABLE, symbol, start, end)

    def read_bars(
        self,
        symbol: str | None = None,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        return self._read(_BAR_TABLE, symbol, start, end)

    def bar_symbols(self) -> DataFrame:
        subquery = f'(SELECT DISTINCT "symbol", LENGTH("symbol") AS n FROM {_BAR_TABLE.name}) AS symbols'
        symbols = self._spark.read.jdbc(
            self._settings.url, subquery, properties=self._login
        )
        return symbols.select("symbol")

    def last_tick_time(self, symbol: str) -> datetime | None:
        symbol_param = f"CAST(? AS {self._dialect.sql_types['string']})"
        query = f"""SELECT max("{_TICK_TABLE.time}") FROM {_TICK_TABLE.name}
                     WHERE "symbol" = {symbol_param} AND LENGTH("symbol") = LENGTH({symbol_param})"""
        with self._transaction() as txn:
            return txn.instant(query, symbol, symbol)

    def _load(
        self,
        table: _TableSpec,
        df: DataFrame,
        batch_id: BatchId | None,
        *statements: str,
    ) -> int:
        ledger_key = batch_id and (table.name, batch_id.writer, batch_id.number)
        ledger_lookup = (
            f"{_LEDGER_TABLE} WHERE target = ? AND writer = ? AND batch_number = ?"
        )
        with self._transaction() as txn:
            if ledger_key and txn.count(ledger_lookup, *ledger_key):
                return 0
        if row_count := df.count():
            with self._staged(
                table, df, row_count
            ) as staging_table, self._transaction() as txn:
                if ledger_key:
                    txn.execute(
                        f"INSERT INTO {_LEDGER_TABLE} VALUES (?, ?, ?, ?)",
                        *ledger_key,
                        row_count,
                    )
                for statement in statements:
                    txn.execute(statement.format(staging=staging_table))
        return row_count

    @contextmanager
    def _staged(
        self, table: _TableSpec, df: DataFrame, expected_count: int
    ) -> Iterator[str]:
        """Write `df` to a new staging table, yield the table name, and drop the table on exit.

        A task that fails just after committing is retried and writes duplicate rows. The row count
        check detects this, and staging is retried with a new table.
        """
        # Spark cannot bind a null string for Derby, so null symbols are staged with a flag column.
        encoded_df = _convert_double_columns(df, table, self._dialect.stored_number)
        staging_df = derive(
            encoded_df, symbol="coalesce(symbol, '')", unnamed="int(symbol IS NULL)"
        )
        columns_ddl = (
            f'{self._definition(table._replace(time="", key=()))}, "unnamed" INT'
        )
        writer = staging_df.write.mode("append")
        writer = writer.options(
            numPartitions=self._settings.connections, batchsize=10_000
        )
        for _ in range(_MAX_STAGING_ATTEMPTS):
            staging_table = f"staging_{uuid.uuid4().hex}"
            with self._transaction() as txn:
                txn.execute(f"CREATE TABLE {staging_table} ({columns_ddl})")
                if self._settings.table_locks:
                    for statement in self._dialect.table_locking(staging_table):
                        txn.execute(statement)
            try:
                writer.jdbc(self._settings.url, staging_table, properties=self._login)
                with self._transaction() as txn:
                    staged_count = txn.count(staging_table)
                if staged_count == expected_count:
                    yield staging_table
                    return
                log.warning(
                    "staged %d rows for %s instead of %d",
                    staged_count,
                    table.name,
                    expected_count,
                )
            finally:
                with self._transaction() as txn:
                    txn.execute(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"could not stage exactly {expected_count} rows for {table.name}"
        )

    def _read(
        self,
        table: _TableSpec,
        symbol: str | None,
        start: datetime | None,
        end: datetime | None,
    ) -> DataFrame:
        with self._transaction() as txn:
            lower_bound = start or txn.instant(
                f'SELECT min("{table.time}") FROM {table.name}'
            )
            upper_bound = end or txn.instant(
                f'SELECT max("{table.time}") FROM {table.name}'
            )
        reader = self._spark.read.option("fetchsize", 10_000)
        if lower_bound and upper_bound and as_utc(lower_bound) < as_utc(upper_bound):
            reader = reader.options(
                partitionColumn=table.time,
                lowerBound=as_utc(lower_bound).isoformat(),
                upperBound=as_utc(upper_bound).isoformat(),
                numPartitions=self._settings.connections,
            )
        source_df = reader.jdbc(self._settings.url, table.name, properties=self._login)
        df = source_df.where(in_time_range(table.time, start, end))
        if symbol is not None:
            # BETWEEN is pushed down, but the database may match strings loosely, so compare bytes too.
            exact_match = F.col("symbol").cast("binary") == F.lit(symbol.encode())
            df = df.where(F.col("symbol").between(symbol, symbol) & exact_match)
        return _convert_double_columns(df, table, self._dialect.restored_number)

    def _definition(self, table: _TableSpec) -> str:
        required_columns = (table.time, *table.key)
        clauses = [
            f'"{name}" {self._dialect.sql_types[dtype]}{" NOT NULL" if name in required_columns else ""}'
            for name, dtype in column_types(table.schema).items()
        ]
        if table.key:
            clauses.append(self._dialect.unique(_format_column_list(table.key)))
        return ", ".join(clauses)

    def _transaction(self) -> AbstractContextManager[Transaction]:
        return transaction(self._spark, self._settings.url, self._login)


@contextmanager
def session_database(spark: SparkSession) -> Iterator[DatabaseSettings]:
    """Yield database settings from `spark.tapemill.database.url`, `.user` and `.password`.

    If no URL is set, fall back to a temporary embedded Derby database that is deleted on exit.
    An embedded database is visible only to its own process, so the fallback requires local mode.
    """
    keys = ("url", "user", "password")
    url, user, password = (
        spark.conf.get(f"spark.tapemill.database.{key}", None) for key in keys
    )
    if url:
        yield DatabaseSettings(url, user, password)
        return
    if not is_local_mode(spark):
        raise ValueError(
            "set spark.tapemill.database.url to a database that executors can reach"
        )
    with tempfile.TemporaryDirectory(prefix="tapemill-") as temp_dir:
        url, properties = f"jdbc:derby:{temp_dir}/database", {
            "driver": Derby.jdbc_class
        }
        connect(spark, f"{url};create=true", properties).close()
        try:
            with transaction(spark, url, properties) as txn:
                txn.execute(_SET_LOCK_TIMEOUT_SQL)
            yield DatabaseSettings(url, table_locks=True)
        finally:
            with suppress(
                Py4JJavaError
            ):  # Derby reports a successful shutdown as an exception.
                connect(spark, f"{url};shutdown=true", properties)


def _convert_double_columns(
    df: DataFrame, table: _TableSpec, convert: Callable[[str], str]
) -> DataFrame:
    dtypes = column_types(table.schema).items()
    return df.select(
        *to_named_columns(
            **{c: convert(c) if dtype == "double" else c for c, dtype in dtypes}
        )
    )


def _build_insert_sql(table: _TableSpec) -> str:
    columns = column_types(table.schema)
    select_sql = f"SELECT {_format_staged_columns(columns)} FROM {{staging}} s"
    if table.key:
        select_sql += f" WHERE NOT EXISTS (SELECT 1 FROM {table.name} t WHERE {_BAR_MERGE_CONDITION})"
    return f"INSERT INTO {table.name} ({_format_column_list(columns)}) {select_sql}"


def _format_staged_columns(columns: Iterable[str]) -> str:
    symbol_expr = 'CASE WHEN s."unnamed" = 0 THEN s."symbol" END'
    return ", ".join(
        symbol_expr if name == "symbol" else f's."{name}"' for name in columns
    )


def _format_column_list(columns: Iterable[str]) -> str:
    return ", ".join(f'"{name}"' for name in columns)
