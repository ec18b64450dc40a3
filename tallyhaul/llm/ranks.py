"""Rank-based join of a plan computed from a histogram back to the underlying rows."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, explode, lit, sequence

from tallyhaul.functions import ColumnOrName
from tallyhaul.operators.ordering import add_row_positions


def join_by_rank(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    plan: Sequence[tuple],
    plan_cols: Sequence[str],
) -> DataFrame:
    """Assign rows, sorted by `order_by`, to consecutive entries of a plan.

    Each entry is a row count followed by one integer per name in `plan_cols`. Each row gets these
    as columns, and its position within the entry as `rank`. Rows are numbered by range partition,
    so skew in the leading sort column is not a problem.
    """
    numbered, row_count = add_row_positions(df, order_by)
    columns = {
        name: pa.array([entry[index] for entry in plan], pa.int64())
        for index, name in enumerate(["takes", *plan_cols])
    }
    stop = pa.array(columns["takes"].to_numpy().cumsum())
    entries = df.sparkSession.createDataFrame(pa.table({**columns, "stop": stop}))
    start = col("stop") - col("takes")

    # Binned range join: with about one bin per entry, a row is compared to two entries on average.
    def to_bin(position: ColumnOrName) -> Column:
        return call_function("div", position, lit(row_count // (len(plan) + 1) + 1))

    overlapping_bins = explode(sequence(to_bin(start), to_bin(col("stop") - 1)))
    return (
        numbered.withColumn("stretch", to_bin("position"))
        .join(entries.withColumn("stretch", overlapping_bins), "stretch")
        .withColumn("rank", col("position") - start)
        .where((col("rank") >= 0) & (col("rank") < col("takes")))
        .select(*df.columns, *plan_cols, "rank")
    )
