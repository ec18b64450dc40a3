"""Sharding by best-fit-decreasing bin packing, which keeps each group of rows in one shard.

Spark computes group sizes and counts groups per size class. Packing runs on that histogram, which
has fewer than 110,000 rows for any corpus, and Spark joins the result back to the groups by rank.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    desc,
    greatest,
    length,
    lit,
    pmod,
    struct,
)

from tallyhaul.llm.balanced_tree import BalancedTree
from tallyhaul.llm.ranks import join_by_rank
from tallyhaul.operators.joins import lookup_join
from tallyhaul.operators.ordering import add_row_positions
from tallyhaul.sources.scratch import materialize

# Sizes are rounded up to this many significant bits: exact up to 4096, within 0.05% above that.
_SIZE_PRECISION_BITS = 12


class Placement(NamedTuple):
    """Assignment of a run of consecutive groups, in descending size order, to a shard."""

    groups: int
    shard: int


def assign_shards(
    rows: DataFrame,
    group: Column,
    size: Column,
    order: Column,
    *,
    capacity: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Assign each row a `shard` and a `slot` within it by `order`, both from 0 without gaps.

    Pass either the `capacity` per shard, to pack into few shards, or the number of `shards`, to
    search for the smallest capacity that needs no more, which gives shards of nearly equal size.

    A group larger than the capacity gets its own shard. Rows with a null group key form one group,
    a null or negative size counts as 0, and duplicate rows each get a slot. Groups of equal size
    are assigned in key order, and rows that tie on `order` get adjacent slots. Empty input returns
    no rows. All other columns are preserved and shuffled, so pass only those you need.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    keyed_rows = materialize(
        rows.select(
            struct(group.alias("value")).alias("group"),
            greatest(size.cast("long"), lit(0)).alias("size"),
            order.alias("order"),
            struct("*").alias("row"),
        )
    )
    groups = materialize(
        keyed_rows.groupBy("group").agg(_size_class(F.sum("size")).alias("size"))
    )
    histogram = dict(groups.groupBy("size").count().collect())
    plan = best_fit_decreasing(
        histogram, capacity or find_shard_capacity(histogram, shards)
    )
    assignments = join_by_rank(groups, [desc("size"), "group"], plan, ["shard"])
    with_slots = _assign_slots(
        lookup_join(keyed_rows, assignments.select("group", "shard"), "group")
    )
    row = col("row").withField("shard", col("shard").cast("int"))
    return with_slots.select(row.withField("slot", col("slot")).alias("row")).select(
        "row.*"
    )


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign each group, largest first, to the shard with the least free space that fits it.

    That shard remains the best fit while the size still fits, so equal sizes are assigned in bulk.
    """
    plan = []
    by_free_space = BalancedTree()
    num_shards = 0
    for size, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space, shard = by_free_space.pop_at_least((size, 0)) or (
                max(capacity, size),
                num_shards,
            )
            num_shards = max(num_shards, shard + 1)
            assigned = min(remaining, free_space // size) if size else remaining
            by_free_space.add((free_space - assigned * size, shard))
            remaining -= assigned
            already_assigned = (
                plan.pop().groups if plan and plan[-1].shard == shard else 0
            )
            plan.append(Placement(already_assigned + assigned, shard))
    return plan


def find_shard_capacity(histogram: Mapping[int, int], shards: int) -> int:
    """Binary search for a capacity that needs at most `shards`, where capacity - 1 needs more."""
    low = 0
    high = max(1, sum(size * count for size, count in histogram.items()))
    while high - low > 1:
        mid = (low + high) // 2
        if _fits(histogram, mid, shards):
            high = mid
        else:
            low = mid
    return high


def _fits(histogram: Mapping[int, int], capacity: int, shards: int) -> bool:
    total_size = sum(min(size, capacity) * count for size, count in histogram.items())
    if total_size > capacity * shards:
        return False
    return all(
        placement.shard < shards
        for placement in best_fit_decreasing(histogram, capacity)
    )


def _size_class(size: Column) -> Column:
    dropped_bits = greatest(length(F.bin(size)) - _SIZE_PRECISION_BITS, lit(0))
    return size + pmod(
        -size, call_function("shiftleft", lit(1).cast("long"), dropped_bits)
    )


def _assign_slots(df: DataFrame) -> DataFrame:
    """Number the rows of each shard. A window would send a whole shard through one task."""
    numbered, _ = add_row_positions(
        df.select("shard", "order", "row"), ["shard", "order"]
    )
    shard_offsets = materialize(
        numbered.groupBy("shard").agg(F.min("position").alias("first"))
    )
    slot = col("position") - col("first")
    return lookup_join(numbered, shard_offsets, "shard").withColumn("slot", slot)
