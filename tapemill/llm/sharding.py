"""Split a corpus into contiguous shards of nearly equal byte size using global prefix sums."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapemill.llm.balance import add_prefix_sums
from tapemill.llm.columns import PassthroughColumns


def stored_bytes(column: str = "text") -> Column:
    """Return a text's UTF-8 byte length (0 for null), plus one byte for its separator."""
    return F.coalesce(F.octet_length(column), F.lit(0)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    order_by: Sequence[str | Column] = ("doc_id",),
    size: Column | None = None,
) -> DataFrame:
    """Add each row's `size`, its `shard` from 0 to `num_shards - 1`, and its `slot` in that shard.

    Rows are sorted by `order_by` (use a seeded hash for a random order) and split into equal byte
    ranges. Each row is assigned to the shard containing its midpoint, so a shard deviates from the
    target size by less than the largest row. Slots are consecutive, start at 0 and follow the same
    order. `size` defaults to `stored_bytes()`; pass a precomputed column to avoid reading the text
    in the sizing passes.

    Null or empty texts have size 1, and a supplied size that is null or below 1 becomes 1. Rows
    larger than the target size are not split and may leave shards empty. Null keys sort first. Ties
    in `order_by` are broken by size, and duplicate rows get consecutive positions. Empty input
    produces empty output. Other columns pass through unless they share a name with an output column.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    sort_keys = {
        f"key_{n}": F.col(key) if isinstance(key, str) else key
        for n, key in enumerate(order_by)
    }
    size = stored_bytes() if size is None else F.greatest(size.cast("long"), F.lit(1))
    passthrough = PassthroughColumns(docs, **sort_keys, size=size)
    offsets_df, totals = add_prefix_sums(
        passthrough.rows, [*sort_keys, "size"], start=F.col("size"), rank=F.lit(1)
    )

    # Use DECIMAL because the byte offset times the shard count can overflow 64 bits.
    shard_expr = f"(2 * CAST(start AS DECIMAL(20)) + size) * {num_shards} DIV {2 * totals['start'] or 1}"
    sharded_df = offsets_df.withColumn("shard", F.expr(shard_expr).cast("int"))
    first_ranks_df = sharded_df.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    result_df = sharded_df.join(F.broadcast(first_ranks_df), "shard")
    result_df = result_df.withColumn("slot", F.col("rank") - F.col("first_rank"))
    return passthrough.unload(result_df, "size", "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str, part_slots: int = 250_000) -> None:
    """Write the output of `assign_shards` to a new Parquet directory, partitioned by shard.

    A shard of up to `part_slots` rows is written as one file. Larger shards are split across tasks
    in chunks of that many rows. Reading a shard's files in name order yields its rows in slot order.
    """
    partitioned_df = sharded_df.repartitionByRange(
        "shard", F.expr(f"slot DIV {part_slots:d}")
    )
    partitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
