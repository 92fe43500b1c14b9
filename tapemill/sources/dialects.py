"""PostgreSQL and Derby dialects for storing ticks and bars losslessly."""

import math
import sys

from tapemill.functions import double


class Dialect:
    """Base dialect for databases that store values unchanged and compare strings exactly."""

    jdbc_class: str
    sql_types: dict[str, str]

    def unique(self, columns: str) -> str:
        """Return the unique constraint DDL for `columns`, which must include the symbol."""
        return f"UNIQUE ({columns})"

    def table_locking(self, table: str) -> list[str]:
        """Return any statements needed to stop the table's writers holding row locks in memory."""
        return []

    def stored_number(self, column: str) -> str:
        return column

    def restored_number(self, column: str) -> str:
        return column


class PostgreSQL(Dialect):
    jdbc_class = "org.postgresql.Driver"
    sql_types = {
        "double": "DOUBLE PRECISION",
        "string": "TEXT",
        "timestamp": "TIMESTAMPTZ",
    }


class Derby(Dialect):
    """Dialect for Derby, which ignores trailing spaces in comparisons and rejects NaN and infinity.

    Keys therefore include the symbol length, and three extreme doubles serve as sentinels for
    non-finite values. Timestamps are stored in the JVM's local time zone, which should be UTC.
    """

    jdbc_class = "org.apache.derby.jdbc.EmbeddedDriver"
    sql_types = {
        "double": "DOUBLE",
        "string": "VARCHAR(32672)",
        "timestamp": "TIMESTAMP",
    }

    _STAND_INS = (
        (math.nan, sys.float_info.max),
        (math.inf, math.nextafter(sys.float_info.max, 0)),
        (-math.inf, -sys.float_info.max),
    )

    def unique(self, columns: str) -> str:
        length_ddl = (
            '"symbol_length" INT NOT NULL GENERATED ALWAYS AS (LENGTH("symbol"))'
        )
        return f'{length_ddl}, UNIQUE ({columns}, "symbol_length")'

    def table_locking(self, table: str) -> list[str]:
        return [f"ALTER TABLE {table} LOCKSIZE TABLE"]

    def stored_number(self, column: str) -> str:
        cases = " ".join(
            f"WHEN {double(value)} THEN {double(sentinel)} "
            f"WHEN {double(sentinel)} THEN raise_error('Derby cannot store {sentinel}')"
            for value, sentinel in self._STAND_INS
        )
        return f"CASE {column} {cases} ELSE {column} END"

    def restored_number(self, column: str) -> str:
        cases = (
            f"WHEN {double(sentinel)} THEN {double(value)}"
            for value, sentinel in self._STAND_INS
        )
        return f"CASE {column} {' '.join(cases)} ELSE {column} END"


def get_dialect(url: str) -> Dialect:
    for prefix, dialect_cls in (
        ("jdbc:postgresql:", PostgreSQL),
        ("jdbc:derby:", Derby),
    ):
        if url.startswith(prefix):
            return dialect_cls()
    raise ValueError("the database URL must start with jdbc:postgresql: or jdbc:derby:")
