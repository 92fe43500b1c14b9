"""Load a directory of input datasets into both Spark and DuckDB to cross-check query results."""

from collections import defaultdict
from functools import cached_property

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tapemill.plans import Plan, get_reference_sql
from tapemill.schemas import DATASET_SCHEMAS
from tapemill.sources.inputs import Inputs
from tests.support import wire
from tests.support.compare import assert_tables_equal


class Datasets:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def run(self, plan: Plan) -> DataFrame:
        return plan(self.spark, self.path)

    def read(self, name: str) -> DataFrame:
        return Inputs(self.spark, self.path).read(name)

    def rows(self, sql: str) -> list[tuple]:
        return self._database.sql(sql).fetchall()

    def series(self, sql: str) -> dict[str, list[np.ndarray]]:
        """Group query results by the first column and return the remaining columns as arrays."""
        groups = defaultdict(list)
        for key, *values in self.rows(sql):
            groups[key].append(values)
        return {
            key: [np.array(column) for column in zip(*rows)]
            for key, rows in groups.items()
        }

    def assert_gives(self, actual: DataFrame, sql: str, **tolerance: float) -> None:
        expected = self._database.sql(sql).to_arrow_table()
        assert expected.num_rows > 0, "these datasets do not exercise the query"
        assert_tables_equal(actual.toArrow(), expected, **tolerance)

    def assert_result_of(
        self, actual: DataFrame, plan: Plan, **tolerance: float
    ) -> None:
        self.assert_gives(actual, get_reference_sql(plan), **tolerance)

    def close(self) -> None:
        if "_database" in vars(self):
            vars(self).pop("_database").close()

    @cached_property
    def _database(self) -> duckdb.DuckDBPyConnection:
        """Load the datasets into DuckDB, with decoded trades in `topic_trades` and `frame_trades`."""
        conn = duckdb.connect()
        conn.execute("SET TimeZone = 'UTC'")
        for name in DATASET_SCHEMAS:
            conn.read_parquet(f"{self.path}/{name}.parquet").create(name)
        records = conn.sql(
            "SELECT partition_id, record_offset, appended_at, payload FROM topic_records"
        )
        frames = conn.sql(
            "SELECT 0, frame_id, received_at, frame_text FROM feed_frames"
        )
        conn.from_arrow(wire.trades(records.fetchall(), wire.decode)).create(
            "topic_trades"
        )
        conn.from_arrow(wire.trades(frames.fetchall(), wire.parse)).create(
            "frame_trades"
        )
        return conn
