"""Exact recurrences, where each row's result depends on the previous row's result.

Long series are processed as a parallel scan in three steps: summarize each slice independently,
scan the small summaries in order to get each slice's initial state, then compute each slice from
that state. A series that is not split needs only the last step.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapemill.functions import derive
from tapemill.operators.series import Slices

# Maximum number of rows a task holds in NumPy arrays; larger slices are split further.
BLOCK_ROWS = 2**20

# Splitting series at this row threshold avoids having to split their slices again.
TASK_ROWS = BLOCK_ROWS // 2


class Recurrence(ABC):
    """A stateful computation over consecutive blocks of rows. The initial state is `None`."""

    reads: tuple[str, ...]
    returns: str

    @abstractmethod
    def summarize(self, block: pa.Table) -> np.ndarray:
        """Return the block summary that `advance` needs, independent of the initial state."""

    @abstractmethod
    def advance(self, state: np.ndarray | None, summary: np.ndarray) -> np.ndarray:
        """Return the state after a block, given its initial state and its summary."""

    @abstractmethod
    def compute(self, block: pa.Table, state: np.ndarray | None) -> dict:
        """Compute the `returns` columns for a block, starting from `state`."""


def scan_recurrence(
    slices: Slices, recurrence: Recurrence, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Apply `recurrence` to each series, returning its keys, `slice` and the `returns` columns."""
    keys, order_by = slices.keys, slices.cuts.order
    df = slices.rows
    is_split = bool(slices.cuts.points)
    if 2 * slices.cuts.task_rows > block_rows:
        over_clause = (
            f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
        )
        block_index = f"(row_number() {over_clause} - 1) div {block_rows}"
        df = derive(df, slice=f"shiftleft(slice + 1, 32) + {block_index}")
        is_split = True
    df = df.select(*dict.fromkeys([*keys, *order_by, *recurrence.reads]))

    schema = _build_keyed_schema(df, keys, recurrence.returns)
    arrow_schema = to_arrow_schema(schema)

    def compute_block(block: pa.Table, state: np.ndarray | None) -> pa.Table:
        return _build_keyed_table(
            block, recurrence.compute(_sort_block(block, order_by), state), arrow_schema
        )

    def compute_cogrouped_block(block: pa.Table, state_table: pa.Table) -> pa.Table:
        state = state_table["state"][0].as_py() if state_table.num_rows else None
        return compute_block(block, None if state is None else np.array(state))

    blocks = df.groupBy(keys)
    if not is_split:
        return blocks.applyInArrow(lambda block: compute_block(block, None), schema)
    initial_states = _compute_initial_states(
        df.where("slice > 0"), keys, order_by, recurrence
    )
    return blocks.cogroup(initial_states.groupBy(keys)).applyInArrow(
        compute_cogrouped_block, schema
    )


def compute_ema(values: np.ndarray, alpha: float, initial: float) -> np.ndarray:
    """Return the exponential moving average after each value, seeded with `initial`."""
    padded = pd.Series(np.concatenate([[initial], values]))
    return padded.ewm(alpha=alpha, adjust=False).mean().to_numpy()[1:]


def _compute_initial_states(
    df: DataFrame, keys: list[str], order_by: tuple[str, ...], recurrence: Recurrence
) -> DataFrame:
    series_keys = [key for key in keys if key != "slice"]
    summary_schema = _build_keyed_schema(df, keys, "summary ARRAY<DOUBLE>")
    arrow_schema = to_arrow_schema(summary_schema)

    def summarize_block(block: pa.Table) -> pa.Table:
        summary = recurrence.summarize(_sort_block(block, order_by))
        return _build_keyed_table(block, {"summary": [summary]}, arrow_schema)

    def propagate_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = state = None
        for batch in batches:
            initial_states = []
            for key, summary in zip(
                batch.select(series_keys).to_pylist(), batch["summary"]
            ):
                if key != current_key:
                    current_key, state = key, None
                initial_states.append(state)
                state = recurrence.advance(state, summary.values.to_numpy())
            state_column = pa.array(initial_states, pa.list_(pa.float64()))
            yield batch.select(keys).append_column("state", state_column)

    summaries = df.groupBy(keys).applyInArrow(summarize_block, summary_schema)
    sorted_summaries = summaries.repartition(*series_keys).sortWithinPartitions(
        *series_keys, "slice"
    )
    return sorted_summaries.mapInArrow(
        propagate_states, _build_keyed_schema(df, keys, "state ARRAY<DOUBLE>")
    )


def _sort_block(block: pa.Table, order_by: tuple[str, ...]) -> pa.Table:
    return block.combine_chunks().sort_by(
        [(column, "ascending") for column in order_by]
    )


def _build_keyed_schema(df: DataFrame, keys: list[str], columns_ddl: str) -> StructType:
    return StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(columns_ddl)]
    )


def _build_keyed_table(block: pa.Table, columns: dict, schema: pa.Schema) -> pa.Table:
    """Build a table from `columns`, repeating the block's key values on every row."""
    first_row_indices = np.zeros(len(next(iter(columns.values()))), dtype=np.int64)
    key_columns = {
        name: block[name].take(first_row_indices)
        for name in schema.names
        if name not in columns
    }
    return pa.table(key_columns | columns, schema=schema)
