"""Skew-tolerant running totals and previous-row lookups within groups.

A window sorts each group in a single task, so a hot key, such as a suspense account with a third
of the feed, becomes a bottleneck. Large groups are therefore range-partitioned into slices that
run in parallel, each joined to the aggregate of its preceding slices. Other groups are not split.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from tallyhaul.functions import ColumnOrName
from tallyhaul.functions.aggregates import coalesce_zero
from tallyhaul.operators.grouping import (
    LARGE_GROUP_THRESHOLD,
    MAX_LISTED_KEYS,
    split_hot_keys,
    union_by_name,
)
from tallyhaul.sources.scratch import materialize


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amount_columns: Mapping[str, str],
    large_group_threshold: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Add cumulative sums per group, up to and including the current row.

    `amount_columns` maps output names to input columns. `order_by` must be unique within a group.
    Null amounts count as 0. If `keys` is empty, the whole DataFrame is one group.
    """
    sliced_df = _with_slice_prefix_aggregates(
        df, keys, order_by, amount_columns, F.sum, large_group_threshold
    )
    running_window = _slice_window(keys, order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = [
        (coalesce_zero(F.sum(amount).over(running_window)) + coalesce_zero(name)).alias(
            name
        )
        for name, amount in amount_columns.items()
    ]
    return sliced_df.select(*df.columns, *totals)


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    large_group_threshold: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Add `previous`, a struct of the preceding row's `order_by` columns.

    It is null for the first row of each group. `order_by` must be unique within a group.
    """
    sort_key = struct(*order_by)
    sliced_df = _with_slice_prefix_aggregates(
        df, keys, order_by, {"previous": sort_key}, F.max, large_group_threshold
    )
    previous = coalesce(lag(sort_key).over(_slice_window(keys, order_by)), "previous")
    return sliced_df.select(*df.columns, previous.alias("previous"))


def _slice_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, "_slice").orderBy(*order_by)


def _with_slice_prefix_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, ColumnOrName],
    agg_func: Callable[[ColumnOrName], Column],
    large_group_threshold: int,
) -> DataFrame:
    """Add `_slice` and, for each entry in `values`, its aggregate over the preceding slices."""
    df = materialize(df)
    # A small group whose hash collides with a large group's is also sliced, which is harmless.
    group_hash = xxhash64(lit(0), *keys)
    large_df, small_df, large_group_count = split_hot_keys(
        df, group_hash, large_group_threshold if keys else 0
    )

    sliced_df = large_df.repartitionByRange(*keys, *order_by).withColumns(
        {"_group": group_hash, "_slice": spark_partition_id()}
    )
    if large_group_count:
        # Range boundaries are resampled on every action, so materialize to keep the slices stable.
        sliced_df = materialize(sliced_df)

    group_window = Window.partitionBy("_group", *keys).orderBy("_slice")
    prefix_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    slice_key = struct(*keys, "_slice")
    prefix_df = (
        sliced_df.groupBy("_group", *keys, "_slice")
        .agg(*[agg_func(value).alias(name) for name, value in values.items()])
        .select(
            slice_key.alias("_to"),
            *[agg_func(name).over(prefix_window).alias(name) for name in values]
        )
    )
    # Broadcast size: one row per large group, plus one per shuffle partition.
    if large_group_count <= MAX_LISTED_KEYS:
        prefix_df = broadcast(prefix_df)
    return union_by_name(small_df, sliced_df.join(prefix_df, slice_key == col("_to")))
