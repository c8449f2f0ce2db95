"""Mix sources according to target weights by sampling whole documents to fit each source's budget.

Each source's target is split into full passes (epochs) and a remainder. To fill the remainder, documents are counted
by exact length. Most of it is allocated by stratified sampling over the lengths, so short and long documents are
equally likely to be selected, and a bounded knapsack fills the rest exactly. A seeded hash then determines which
documents of each length are selected.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    expr,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from sleetmart.functions.conditions import case_when
from sleetmart.llm.blocks import temp_column_name, with_struct_fields
from sleetmart.llm.scratch import ScratchSpace, store
from sleetmart.operators.checkpoints import build_lookup
from sleetmart.operators.keys import rank_rows

# Portion of the remainder reserved for the knapsack solver, whose DP table has one entry per unit of size.
KNAPSACK_BUDGET = 1 << 16

# Number of hash buckets per source and length, so no task has to rank a window partition larger than one bucket.
NUM_BUCKETS = 256

Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text: str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(
        regexp_count(col(text).cast("string"), lit(r"[^\x20\x09-\x0D]+")), lit(0)
    ).cast("bigint")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    size: Column,
    budget_share: float = 1.0,
    max_passes: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each row appears in the mix. ``docs`` must have ``doc_id`` and ``source`` columns.

    ``size`` is a row's length in tokens or words. A budget of ``budget_share`` times the total size is split across
    sources by weight. Each target is capped at ``max_passes`` times its source's size, and the excess is redistributed.
    ``weights`` is either a mapping from source to weight (missing sources default to 0) or a sequence that is cycled
    over the sorted sources, nulls last.

    Adds ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (size times copies), replacing existing columns
    with the same names. The result is deterministic for given rows and seed. A null source is its own group, a null
    size counts as 0, zero-size rows are included only in full passes, and duplicate rows are separate documents. If
    whole documents cannot meet a target exactly, the source gets the closest total the knapsack solver can reach.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min([budget_share, max_passes, *weight_values]) < 0:
        raise ValueError(
            "Weights must be given, and neither they nor the budget and the passes may be negative"
        )
    doc_hash = xxhash64(lit(seed), "doc_id")
    bucket = struct(
        col("source").cast("string").alias("source"),
        coalesce(size.cast("bigint"), lit(0)).alias("size"),
        pmod(doc_hash, lit(NUM_BUCKETS)).alias("lot"),
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        bucket_counts = scratch.store(
            docs.select(bucket.alias("lot"))
            .select("lot.*")
            .groupBy("source", "size", "lot")
            .count()
        )
        targets = allocate_source_targets(
            scratch.store(_compute_source_weights(bucket_counts, weights)),
            budget_share,
            max_passes,
        )
        quotas = store(_compute_bucket_quotas(bucket_counts, targets, seed))

    key_col = temp_column_name()
    plan_col = temp_column_name()
    joined_df = docs.withColumn(key_col, _bucket_key(bucket)).join(
        quotas.toDF(key_col, plan_col), key_col
    )
    bucket_rank = row_number().over(
        Window.partitionBy(key_col).orderBy(doc_hash, "doc_id")
    )
    allocation = struct(
        col(plan_col)["size"].alias("size"),
        col(plan_col)["source_size"].alias("source_size"),
        col(plan_col)["target"].alias("target"),
        (
            col(plan_col)["passes"]
            + (bucket_rank <= col(plan_col)["quota"]).cast("int")
        ).alias("copies"),
    )
    return (
        with_struct_fields(joined_df, allocation)
        .drop(key_col, plan_col)
        .withColumn("taken", col("size") * col("copies"))
    )


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Explode the output of ``mix_sources`` into one row per copy, with a 1-based ``copy_no``."""
    return (
        mixed_df.filter("copies > 0")
        .withColumn("copy_no", explode(sequence(lit(1), "copies")))
        .drop("taken")
    )


def allocate_source_targets(
    sources: DataFrame, budget_share: float, max_passes: int
) -> DataFrame:
    """Add a ``target`` column based on ``source_size`` and ``weight``. Budget beyond the sources' caps is unallocated.

    Uses water-filling: the allocation per unit of weight is raised until the set of capped sources stops changing.
    """
    cap = max_passes * col("source_size")
    weight = col("weight")
    level, prev_active_count = 0.0, None
    while True:
        is_active = (weight > 0) & (cap > level * weight)
        is_capped = cap <= level * weight
        total_size, capped_size, active_weight, active_count = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(is_active, weight)),
            count_if(is_active),
        ).first()
        if active_count in (0, prev_active_count):
            return sources.withColumn(
                "target", least(cap.cast("double"), level * weight)
            )
        level = max(
            level, (budget_share * total_size - (capped_size or 0)) / active_weight
        )
        prev_active_count = active_count


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many documents of each positive size to sample, up to ``counts``, for a total closest to ``budget``."""
    stratified_budget = max(budget - KNAPSACK_BUDGET, 0)
    expected_counts = counts * (stratified_budget / (sizes @ counts))
    selected_counts = np.floor(expected_counts).astype(np.int64)

    # Round up in a random order that favours larger fractions, so rare long documents can still be selected.
    remaining_budget = stratified_budget - int(sizes @ selected_counts)
    fractions = expected_counts - selected_counts
    for index in np.argsort(-fractions / (1 - rng.random(len(sizes)))):
        if fractions[index] > 0 and sizes[index] <= remaining_budget:
            selected_counts[index] += 1
            remaining_budget -= int(sizes[index])
    return selected_counts + bounded_knapsack(
        sizes, counts - selected_counts, budget - int(sizes @ selected_counts), rng
    )


def bounded_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Select up to ``counts`` items of each positive size for a total closest to ``budget``. Ties use the lower total."""
    bundles = []
    for index in np.flatnonzero(sizes < 2 * budget):
        # Binary splitting: bundles of 1, 2, 4, ... items plus a remainder can represent any item count.
        remaining = min(int(counts[index]), budget // int(sizes[index]) + 1)
        num_items = 1
        while remaining:
            bundles.append((index, min(num_items, remaining)))
            remaining = remaining - min(num_items, remaining)
            num_items = 2 * num_items

    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    last_bundle = np.zeros(len(reachable), np.int32)
    for bundle_index in rng.permutation(len(bundles)):
        index, num_items = bundles[bundle_index]
        bundle_size = int(sizes[index]) * num_items
        new_totals = (
            np.flatnonzero(reachable[:-bundle_size] & ~reachable[bundle_size:])
            + bundle_size
        )
        reachable[new_totals], last_bundle[new_totals] = True, bundle_index
        if reachable[budget]:
            break

    totals = np.flatnonzero(reachable)
    total = totals[np.abs(totals - budget).argmin()]
    selected_counts = np.zeros(len(sizes), np.int64)
    while total:
        index, num_items = bundles[last_bundle[total]]
        selected_counts[index] += num_items
        total -= sizes[index] * num_items
    return selected_counts


def _compute_source_weights(bucket_counts: DataFrame, weights: Weights) -> DataFrame:
    sizes = bucket_counts.groupBy("source").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    if isinstance(weights, Mapping):
        weight = case_when(
            (col("source").eqNullSafe(name), value) for name, value in weights.items()
        ).otherwise(0)
    else:
        weight = get(
            lit([float(value) for value in weights]),
            (col("source_no") % len(weights)).cast("int"),
        )
    return rank_rows(sizes, "source_no", col("source").asc_nulls_last()).withColumn(
        "weight", weight.cast("double")
    )


def _compute_bucket_quotas(
    bucket_counts: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Return each bucket's join key, its source's statistics and its document quota for the remainder."""

    def fit_source_budget(histogram: pa.Table) -> pa.Table:
        # A source of n words has fewer than sqrt(2n) distinct lengths, regardless of its document count.
        histogram = histogram.sort_by("size")
        rng = np.random.default_rng([abs(seed), histogram["source_no"][0].as_py()])
        sizes = histogram["size"].to_numpy()
        counts = histogram["count"].to_numpy()
        selected_counts = fit_budget(
            sizes, counts, histogram["remainder"][0].as_py(), rng
        )
        return pa.table(
            {
                "source_no": histogram["source_no"],
                "size": sizes,
                "wanted": selected_counts,
            }
        )

    rounded_target = "bigint(round(target))"
    pass_size = "greatest(source_size, 1)"
    pass_columns = {
        "passes": expr(f"int({rounded_target} DIV {pass_size})"),
        "remainder": expr(f"{rounded_target} % {pass_size}"),
    }
    source_lookup = build_lookup(
        targets.withColumns(pass_columns).withColumnRenamed("source", "name")
    )
    bucket_counts = bucket_counts.join(
        source_lookup.table, col("source").eqNullSafe(col("name"))
    )
    size_quotas = (
        bucket_counts.filter("size > 0 AND remainder > 0")
        .groupBy("source_no", "remainder", "size")
        .agg(F.sum("count").alias("count"))
        .groupBy("source_no")
        .applyInArrow(fit_source_budget, "source_no bigint, size bigint, wanted bigint")
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("source_no", "size").orderBy("lot")
    ) - col("count")
    quota = coalesce("wanted", lit(0)) - preceding_count
    return bucket_counts.join(size_quotas, ["source_no", "size"], "left").select(
        _bucket_key(struct("source", "size", "lot")).alias("key"),
        struct("size", "source_size", "target", "passes", quota.alias("quota")).alias(
            "plan"
        ),
    )


def _bucket_key(bucket: Column) -> Column:
    """Build a non-null string key for a bucket, so the join and the ranking window share one shuffle of the documents."""
    return concat_ws(":", bucket["lot"], bucket["size"], bucket["source"])
