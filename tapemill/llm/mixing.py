"""Mix sources to target weights, fitting each source's token budget by subset sum."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapemill.functions import array_literal, derive, to_named_columns
from tapemill.llm.balance import compute_skew_threshold, add_prefix_sums
from tapemill.llm.columns import PassthroughColumns, word_count
from tapemill.operators.joins import fits_broadcast
from tapemill.session import materialize

# Number of tokens in each budget reserved for the knapsack solver.
KNAPSACK_TOKENS = 2**14


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), repeating `weight_cycle` over sources in code point order, null last."""
    sources = docs.select(F.col("source").cast("string")).distinct()
    sources = materialize(derive(sources, unnamed="source IS NULL"))
    ranked = add_prefix_sums(sources, ["unnamed", "source"], rank=F.lit(1)).rows
    weight = F.get(
        array_literal(list(weight_cycle), "DOUBLE"),
        (F.col("rank") % len(weight_cycle)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each row's `size`, its source's `source_size` and `target`, and its `copies` in the mix.

    The budget, `share` of all tokens, is split across sources by `weights` (source, weight). Each
    target is capped at `max_epochs` times the source size, and the excess is redistributed until no
    target exceeds its cap. A source is repeated for as many full epochs as fit its target. For the
    remainder, its documents are counted by exact size, `fit_budget` picks how many of each size to
    sample, and those with the lowest hash of `seed` and `doc_id` get an extra copy. A source thus
    meets its target exactly whenever its document sizes allow, and the result is deterministic.
    `size` defaults to the word count.

    Null or empty texts have size 0 and get one copy per full epoch. Long texts are never truncated.
    A null source is treated as a separate source, and sources without a positive weight get no
    copies. Duplicate rows and rows with a null id are counted individually. Empty input gives empty
    output. Other columns pass through unless their name collides with an output column.
    """
    passthrough = _add_sampling_columns(docs, size, seed)
    planned = _assign_copy_counts(
        passthrough.rows,
        _compute_quotas(passthrough.rows, weights, share, max_epochs, seed),
    )
    return passthrough.unload(planned, "size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus: each row repeated according to `plan_mix`, with only its input columns.

    Sampling uses only sizes and hashes. It reduces to one cutoff per source and size, which is
    broadcast to avoid shuffling the texts. Falls back to a shuffle, with the same result, only if
    the cutoffs are too large to broadcast or one of them falls between duplicate rows.
    """
    passthrough = _add_sampling_columns(docs, size, seed)
    sampling_keys = materialize(
        passthrough.rows.select("source", "size", "draw", "tie")
    )
    quotas = _compute_quotas(sampling_keys, weights, share, max_epochs, seed)
    if (
        fits_broadcast(quotas)
        and (cutoffs := _compute_sampling_cutoffs(sampling_keys, quotas))
        .where("tied")
        .isEmpty()
    ):
        planned = derive(
            passthrough.rows.join(F.broadcast(cutoffs), ["source", "size"]),
            copies="epochs + if(struct(draw, tie) <= last_chosen, 1, 0)",
        )
    else:
        planned = _assign_copy_counts(passthrough.rows, quotas)
    return passthrough.unload(
        derive(planned, copy="explode(array_repeat(0, int(copies)))")
    )


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each size, up to `counts`, to select to get closest to `budget`.

    All but `KNAPSACK_TOKENS` of the budget is allocated proportionally across sizes, preserving the
    length distribution. A bounded knapsack fills the rest, so its table does not grow with the budget.
    """
    selected = np.zeros_like(counts)
    total_tokens = int(sizes @ counts)
    proportional_budget = max(budget - KNAPSACK_TOKENS, 0)
    cumulative_tokens = allocated = 0
    longest_first = np.argsort(-sizes)[: np.count_nonzero(sizes)]
    for index in longest_first:
        size = int(sizes[index])
        count = int(counts[index])
        cumulative_tokens += size * count
        selected[index] = min(
            (cumulative_tokens * proportional_budget // total_tokens - allocated)
            // size,
            count,
        )
        allocated += size * int(selected[index])
    order = np.random.default_rng(seed).permutation(longest_first)
    selected[order] += _solve_knapsack(
        sizes[order], (counts - selected)[order], budget - allocated
    )
    return selected


def _solve_knapsack(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Return item counts, up to `counts`, whose total size is closest to `budget`; ties round down.

    Uses binary splitting: each count becomes bundles of 1, 2, 4 and so on. For every sum, the table
    records the first bundle that reached it, which is enough to backtrack.
    """
    max_sum = 2 * budget
    bundles = []
    for index, count in enumerate(np.minimum(counts, max_sum // sizes).tolist()):
        bundle_size = 1
        while count:
            bundles.append((index, min(bundle_size, count)))
            count = max(count - bundle_size, 0)
            bundle_size = 2 * bundle_size
    reachable = np.arange(max_sum + 1) == 0
    reached_by = np.zeros(max_sum + 1, np.int32)
    for bundle_index, (index, num_items) in enumerate(bundles):
        if reachable[budget]:
            break
        step = num_items * sizes[index]
        new_sums = step + np.flatnonzero(reachable[:-step] > reachable[step:])
        reachable[new_sums], reached_by[new_sums] = True, bundle_index

    sums = np.flatnonzero(reachable)
    remaining = sums[np.abs(sums - budget).argmin()]
    selected = np.zeros_like(counts)
    while remaining:
        index, num_items = bundles[reached_by[remaining]]
        selected[index] += num_items
        remaining -= num_items * sizes[index]
    return selected


def _add_sampling_columns(
    docs: DataFrame, size: Column | None, seed: int
) -> PassthroughColumns:
    return PassthroughColumns(
        docs,
        source=_null_safe_source_key(),
        size=F.greatest(
            (word_count() if size is None else size).cast("long"), F.lit(0)
        ),
        draw=F.xxhash64(F.lit(seed), "doc_id"),
        tie=F.xxhash64("text") if "text" in docs.columns else F.lit(0),
    )


def _null_safe_source_key() -> Column:
    """Encode `source` as a null-safe join key, so that null matches only null."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _compute_quotas(
    df: DataFrame, weights: DataFrame, share: float, max_epochs: int, seed: int
) -> DataFrame:
    """Compute the full `epochs` and the `quota` of rows that get an extra copy, per source and size."""
    if share < 0 or max_epochs < 1:
        raise ValueError("share may not be negative, and max_epochs must be at least 1")
    size_counts = materialize(
        df.groupBy("source", "size").agg(F.count("*").alias("documents"))
    )
    targets = _compute_token_targets(size_counts, weights, share, max_epochs)

    def fit_source_budget(table: pa.Table) -> pa.Table:
        sizes = table["size"].to_numpy()
        counts = table["documents"].to_numpy()
        budget = round(table["target"][0].as_py())
        epochs, remainder = divmod(budget, table["source_size"][0].as_py() or 1)
        table = table.append_column("epochs", pa.array(np.full_like(counts, epochs)))
        return table.append_column(
            "quota", pa.array(fit_budget(sizes, counts, remainder, seed))
        )

    # A source of n tokens has at most sqrt(2n) + 1 distinct sizes, regardless of its document count.
    quotas = (
        size_counts.join(targets, "source")
        .groupBy("source")
        .applyInArrow(
            fit_source_budget,
            "source STRING, size BIGINT, documents BIGINT, source_size BIGINT, target DOUBLE,"
            " epochs BIGINT, quota BIGINT",
        )
    )
    return materialize(quotas)


def _compute_token_targets(
    size_counts: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute token targets by water-filling until the budget is allocated or every source is capped."""
    weights = weights.where((F.col("weight") > 0) & (F.col("weight") < float("inf")))
    weights = weights.groupBy(_null_safe_source_key().alias("source")).agg(
        *to_named_columns(weight="max(weight)")
    )
    sources = size_counts.groupBy("source").agg(
        *to_named_columns(source_size="sum(size * documents)")
    )
    sources = sources.join(weights, "source", "left")
    sources = materialize(derive(sources, weight="coalesce(double(weight), 0)"))
    cap = max_epochs * F.col("source_size")
    tokens_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = tokens_per_weight * F.col("weight") >= cap
        total_tokens, num_capped, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            target = F.least(tokens_per_weight * F.col("weight"), cap.cast("double"))
            return sources.select("source", "source_size", target.alias("target"))
        tokens_per_weight = (share * total_tokens - capped_tokens) / uncapped_weight
        prev_num_capped = num_capped


def _assign_copy_counts(df: DataFrame, quotas: DataFrame) -> DataFrame:
    """Add `copies`, with an extra copy for the `quota` rows with the lowest `draw` per source and size.

    Skewed keys are range-bucketed on `draw`. Bucket counts give rank offsets, so each bucket ranks
    only its own rows. There are only a few skewed keys and buckets per task, so they are broadcast.
    """
    keys = ["source", "size"]
    skew_threshold = compute_skew_threshold(
        df.sparkSession, quotas.agg(F.sum("documents")).first()[0] or 0
    )
    skewed_keys = quotas.where(F.col("documents") > skew_threshold).select(
        *keys, *to_named_columns(cells=f"ceil(documents / {skew_threshold})")
    )
    bucketed = derive(
        df.join(F.broadcast(skewed_keys), keys, "left"),
        cell="shiftright(shiftright(draw, 32) * coalesce(cells, 0), 32)",
    )
    offset_expr = (
        "sum(members) OVER (PARTITION BY source, size ORDER BY cell) - members"
    )
    bucket_offsets = (
        bucketed.where("cells IS NOT NULL")
        .groupBy(*keys, "cell")
        .agg(F.count("*").alias("members"))
        .select(*keys, "cell", *to_named_columns(ahead=offset_expr))
    )
    bucket_quotas = quotas.join(F.broadcast(bucket_offsets), keys, "left").fillna(
        0, ["cell", "ahead"]
    )
    rank = F.row_number().over(Window.partitionBy(*keys, "cell").orderBy("draw", "tie"))
    is_sampled = F.col("ahead") + rank <= F.col("quota")
    joined = bucketed.join(bucket_quotas.hint("shuffle_hash"), [*keys, "cell"])
    return joined.withColumn("copies", F.col("epochs") + is_sampled.cast("long"))


def _compute_sampling_cutoffs(sampling_keys: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return the `last_chosen` sampling key per source and size, and whether the next is `tied` with it."""
    boundary_aggs = to_named_columns(
        last_chosen="max(struct(draw, tie)) FILTER (WHERE copies > epochs)",
        first_left="min(struct(draw, tie)) FILTER (WHERE copies = epochs)",
    )
    boundaries = (
        _assign_copy_counts(sampling_keys, quotas)
        .groupBy("source", "size", "epochs")
        .agg(*boundary_aggs)
    )
    return materialize(
        derive(boundaries, tied="last_chosen = first_left").drop("first_left")
    )
