"""Helpers for reading text columns and passing input columns through operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapemill.llm.arrays import bounded, get_binary_buffers

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Spark's default text batch is ten times larger, and both the JVM and Python hold several copies
    off-heap. Plans are evaluated lazily, so the setting must remain in effect after they are built.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "2m")


def sanitize_text(column: str = "text") -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def word_count(column: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""

    @F.arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        counts = [
            _count_words(batch["text"])
            for batch in bounded([pa.record_batch({"text": texts})])
        ]
        return pa.chunked_array(counts, pa.int64()).combine_chunks()

    return count_words(sanitize_text(column))


def _count_words(texts: pa.Array) -> np.ndarray:
    data, offsets = get_binary_buffers(texts)
    data = data[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    follows_boundary = np.append(True, is_space)
    follows_boundary[offsets] = True
    return np.diff(
        np.searchsorted(np.flatnonzero(follows_boundary[:-1] & ~is_space), offsets)
    )


class PassthroughColumns:
    """Carries the input columns, or those in `keep`, under internal aliases with `working_cols`.

    The aliases prevent name collisions with the operator's own columns. The input columns remain
    top-level, so column pruning still removes those that the caller does not use.
    """

    def __init__(
        self,
        rows: DataFrame,
        keep: Sequence[str] | None = None,
        /,
        **working_cols: Column,
    ):
        names, projection = (rows.columns, ["*"]) if keep is None else (keep, keep)
        self._names = {f"cargo_{index}": name for index, name in enumerate(names)}
        self.rows = rows.select(*projection, *working_cols.values()).toDF(
            *self._names, *working_cols
        )

    def unload(self, rows: DataFrame, *result_cols: str) -> DataFrame:
        """Restore the input columns and append `result_cols`, replacing any of the same name."""
        renames = {
            alias: name
            for alias, name in self._names.items()
            if name.lower() not in result_cols
        }
        return rows.select(*renames, *result_cols).toDF(*renames.values(), *result_cols)

    def annotated(
        self,
        result_ddl: str,
        compute: Callable[[pa.RecordBatch], Sequence[pa.Array]],
        split_batches: Callable[
            [Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]
        ] = bounded,
    ) -> DataFrame:
        """Apply `compute` to each batch slice and append its columns, declared in `result_ddl`."""
        aliases = list(self._names)
        result_schema = StructType.fromDDL(result_ddl)
        names = [*aliases, *result_schema.names]

        def annotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                yield pa.record_batch(
                    [*batch.select(aliases).columns, *compute(batch)], names
                )

        schema = StructType([*self.rows.select(aliases).schema, *result_schema])
        return self.unload(self.rows.mapInArrow(annotate, schema), *result_schema.names)
