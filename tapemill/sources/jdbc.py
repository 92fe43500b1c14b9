"""Transactions for the SQL statements that Spark's JDBC source cannot issue.

These connections only run statements. Bulk data moves directly between executors and the database.
"""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Transaction:
    def __init__(self, connection: JavaObject):
        self._connection = connection

    def execute(self, sql: str, *params: str | int) -> None:
        with self._statement(sql, params) as statement:
            statement.execute()

    def first_row(self, sql: str, *params: str | int) -> list[str | None]:
        """Run a single-row query and return its values as strings."""
        with self._statement(sql, params) as statement:
            result_set = statement.executeQuery()
            result_set.next()
            return [
                result_set.getString(i + 1)
                for i in range(result_set.getMetaData().getColumnCount())
            ]

    def instant(self, sql: str, *params: str | int) -> datetime | None:
        """Run a query that selects a single timestamp and return it as a datetime."""
        with self._statement(sql, params) as statement:
            result_set = statement.executeQuery()
            result_set.next()
            timestamp = result_set.getTimestamp(1)
            return (
                None
                if timestamp is None
                else datetime.fromisoformat(timestamp.toInstant().toString())
            )

    def count(self, table_expr: str, *params: str | int) -> int:
        """Count the rows in `table_expr`, a table name with an optional WHERE clause."""
        return int(self.first_row(f"SELECT count(*) FROM {table_expr}", *params)[0])

    def has_table(self, name: str) -> bool:
        metadata = self._connection.getMetaData()
        identifier = name.upper() if metadata.storesUpperCaseIdentifiers() else name
        with closing(
            metadata.getTables(None, self._connection.getSchema(), identifier, None)
        ) as result_set:
            return result_set.next()

    @contextmanager
    def _statement(self, sql: str, params: tuple) -> Iterator[JavaObject]:
        with closing(self._connection.prepareStatement(sql)) as statement:
            for position, value in enumerate(params, start=1):
                statement.setObject(position, value)
            yield statement


@contextmanager
def transaction(
    spark: SparkSession, url: str, login: dict[str, str]
) -> Iterator[Transaction]:
    """Open a transaction that commits on success, or rolls back and re-raises on error."""
    with closing(connect(spark, url, login)) as connection:
        connection.setAutoCommit(False)
        try:
            yield Transaction(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise


def connect(spark: SparkSession, url: str, login: dict[str, str]) -> JavaObject:
    """Open a JDBC connection using Spark's class loader, which sees drivers added with --jars."""
    java = spark._jvm.java
    properties = java.util.Properties()
    properties.update(login)
    loader = java.lang.Thread.currentThread().getContextClassLoader()
    return loader.loadClass(login["driver"]).newInstance().connect(url, properties)
