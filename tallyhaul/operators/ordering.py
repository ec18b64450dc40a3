"""Global row numbering, equal-sized batching and ranking.

An unpartitioned window would send every row through one task. These operators instead
range-partition and sort the rows, number each partition independently, and add offsets computed
from the partition sizes.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from tallyhaul.functions import ColumnOrName
from tallyhaul.operators.joins import lookup_join
from tallyhaul.sources.scratch import materialize

# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
_ROW_BITS = 33


def add_row_positions(
    rows: DataFrame, order: Sequence[ColumnOrName]
) -> tuple[DataFrame, int]:
    """Add a zero-based `position` in the given order, and return the result and its row count."""
    # Salt with the source partition ID so that a large group of duplicates spreads across range
    # partitions. Unlike a random salt, this is deterministic across task retries.
    sorted_df = (
        rows.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order, "_origin")
        .sortWithinPartitions(*order)
        .drop("_origin")
    )
    # Range boundaries are resampled on every action, so the numbering must be materialized.
    numbered_df = materialize(
        sorted_df.withColumns(
            {
                "_range": spark_partition_id(),
                "position": monotonically_increasing_id() % 2**_ROW_BITS,
            }
        )
    )
    # Safe to collect: only one row per partition.
    partition_counts = dict(numbered_df.groupBy("_range").count().collect())
    sizes = [
        partition_counts.get(index, 0)
        for index in range(max(partition_counts, default=0) + 1)
    ]
    offset = lit([0, *accumulate(sizes)])[col("_range")]
    return numbered_df.withColumn("position", col("position") + offset).drop(
        "_range"
    ), sum(sizes)


def batch_for_position(position: Column, row_count: int, batches: int) -> Column:
    """Map a position to its one-based batch. Batch sizes differ by at most one, largest first."""
    if batches < 1:
        raise ValueError(f"rows cannot be cut into {batches} batches")
    base_size, remainder = divmod(row_count, batches)
    large_batch_idx = call_function("div", position, lit(base_size + 1))
    small_batch_idx = call_function("div", position - remainder, lit(max(base_size, 1)))
    batch_idx = when(position < remainder * (base_size + 1), large_batch_idx).otherwise(
        small_batch_idx
    )
    return (batch_idx + 1).cast("int")


def assign_batches(
    rows: DataFrame, order: Sequence[ColumnOrName], batches: int
) -> DataFrame:
    """Add a `batch` column equivalent to a global `ntile(batches)` in the given order."""
    numbered_df, row_count = add_row_positions(rows, order)
    batch = batch_for_position(col("position"), row_count, batches)
    return numbered_df.withColumn("batch", batch).drop("position")


def rank_descending(rows: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add `rank_col`, the global `rank()` by descending `value_col`. Nulls get a null rank."""
    numbered_df, _ = add_row_positions(rows, [desc_nulls_last(value_col)])
    ranks_df = numbered_df.groupBy(value_col).agg(
        (F.min("position") + 1).alias(rank_col)
    )
    return lookup_join(numbered_df.drop("position"), ranks_df, value_col, "left")
