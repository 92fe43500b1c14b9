"""Skew-resistant joins, sampling and prefix sums.

Implemented with built-in DataFrame functions only.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapemill.functions import array_literal

# Groups are hash-partitioned, so several small ones per task balance better than one large one.
GROUPS_PER_TASK = 4
MIN_GROUP_ROWS = 32
SAMPLES_PER_RANGE = 16


class PrefixSumResult(NamedTuple):
    rows: DataFrame
    totals: dict[str, int]


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_skew_threshold(spark: SparkSession, total_rows: int) -> int:
    """Return the maximum number of rows a group can have without skewing a shuffle."""
    return max(
        total_rows // (GROUPS_PER_TASK * get_shuffle_partitions(spark)), MIN_GROUP_ROWS
    )


def salted_join(
    df: DataFrame, groups: DataFrame, key: str, size_col: str, by: str
) -> DataFrame:
    """Join `df` with materialized `groups`, which has one row per `key` with its row count.

    Keys whose `size_col` exceeds the skew threshold are salted with a hash of `df`'s column `by`.
    There are at most `GROUPS_PER_TASK` such hot keys per task, so they can be broadcast. The result
    is partitioned by the join key and the `salt` column.
    """
    threshold = compute_skew_threshold(
        df.sparkSession, groups.agg(F.sum(size_col)).first()[0] or 0
    )
    num_salts = F.ceil(F.col(size_col) / threshold)
    hot_keys = groups.where(num_salts > 1).select(key, num_salts.alias("salts"))
    salted_df = df.join(F.broadcast(hot_keys), key, "left").withColumn(
        "salt", F.pmod(F.xxhash64(by), F.coalesce("salts", F.lit(1)))
    )
    replicated_groups = groups.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.drop("salts").join(replicated_groups.hint("merge"), [key, "salt"])


def bounded_sample(df: DataFrame, row_hash: Column, limit: int) -> DataFrame:
    """Sample the `limit` rows ranked lowest by a 64-bit hash, filtering most others at the scan."""
    sort_key = F.pmod(row_hash, F.lit(2**53))
    fraction = min(2 * (limit + 16) / max(df.count(), 1), 1.0)
    return df.where(sort_key < fraction * 2**53).orderBy(sort_key).limit(limit)


def add_prefix_sums(
    df: DataFrame, order_by: Sequence[str], /, **values: Column
) -> PrefixSumResult:
    """Add an exclusive prefix sum of each integer column in `values`, named by its keyword.

    Rows are range-partitioned on `order_by`. One pass totals each range, the totals are accumulated
    on the driver, and a window within each range starts from the sum of the preceding ranges. Rows
    are shuffled once, and each task sees only its own ranges. Nulls sort first; ties are ordered
    arbitrarily. The column name `part` is reserved for the range ID.
    """
    ranged_df = df.withColumns({"part": _range_partition_id(df, order_by), **values})
    sums = (
        ranged_df.groupBy("part")
        .agg(*(F.sum(name).alias(name) for name in values))
        .collect()
    )
    window = (
        Window.partitionBy("part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums, totals = {}, {}
    for name in values:
        sum_by_part = {row.part: row[name] for row in sums}
        ordered_sums = [
            sum_by_part.get(part, 0) for part in range(max(sum_by_part, default=0) + 1)
        ]
        offsets = array_literal(list(accumulate(ordered_sums, initial=0)), "BIGINT")
        prefix_sums[name] = (
            F.get(offsets, "part") + F.sum(name).over(window) - F.col(name)
        )
        totals[name] = sum(ordered_sums)
    return PrefixSumResult(ranged_df.withColumns(prefix_sums).drop("part"), totals)


def _range_partition_id(df: DataFrame, order_by: Sequence[str]) -> Column:
    """Return each row's range ID by binary search over bounds taken from a bounded sample.

    The bounds are literals in the plan, so partitioning is deterministic across task retries.
    The choice of bounds does not affect the results.
    """
    key = F.struct(*order_by)
    total_rows = df.count()
    fraction = SAMPLES_PER_RANGE / compute_skew_threshold(df.sparkSession, total_rows)
    sample = df.select(*order_by).sample(fraction, seed=0).select(key.alias("key"))
    sorted_keys = F.sort_array(F.collect_list("key"))
    split_points = F.filter(
        sorted_keys, lambda _, index: (index + 1) % SAMPLES_PER_RANGE == 0
    )
    bounds_json, num_bounds = sample.agg(
        F.to_json(split_points), F.size(split_points)
    ).first()
    bounds_type = f"ARRAY<{sample.schema['key'].dataType.simpleString()}>"
    bounds = F.sort_array(F.from_json(F.lit(bounds_json), bounds_type))
    steps = array_literal(
        [2**power for power in reversed(range(num_bounds.bit_length()))], "INT"
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(bounds, acc + step - 1) <= key, acc + step
        ).otherwise(acc),
    )
