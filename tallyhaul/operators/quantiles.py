"""Exact percentiles of groups that are too large for one task."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tallyhaul.operators.joins import lookup_join
from tallyhaul.operators.running import running_totals


def exact_percentiles(
    df: DataFrame,
    key: str,
    value_col: str,
    percentiles: Mapping[str, int],
    weight_col: str | None = None,
) -> DataFrame:
    """Compute exact nearest-rank percentiles of `value_col` for each key.

    `percentiles` maps output column names to percentages. Each row is weighted by `weight_col`, or
    by 1 if it is omitted. `row_count` is the weighted row count per key, and `value_count` is the
    weighted count of non-null values. Null keys form their own group.

    Spark's built-in exact percentile holds all of a group's distinct values in one task's memory.
    This version builds a histogram and computes a distributed cumulative sum over its counts.
    """
    histogram_df = (
        df.groupBy(key, value_col)
        .agg(F.sum(weight_col or lit(1)).alias("_rows"))
        .withColumn("_values", when(col(value_col).isNull(), 0).otherwise(col("_rows")))
    )
    cumulative_df = running_totals(
        histogram_df, [key], [value_col], {"_reached": "_values"}
    )
    cumulative_df = cumulative_df.withColumn("_group", struct(key))
    group_sizes_df = cumulative_df.groupBy("_group").agg(
        F.sum("_rows").alias("row_count"), F.sum("_values").alias("value_count")
    )

    def percentile_expr(percent: int) -> Column:
        meets_threshold = col("_reached") * 100 >= col("value_count") * percent
        return F.min(when(meets_threshold, col(value_col)))

    return (
        lookup_join(cumulative_df, group_sizes_df, "_group")
        .groupBy(key, "row_count", "value_count")
        .agg(
            *[
                percentile_expr(percent).alias(name)
                for name, percent in percentiles.items()
            ]
        )
    )
