"""Estimate feed volume and skew with sketches, in one scan and without shuffling loan numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    xxhash64,
)

from tallyhaul.functions.aggregates import coalesce_zero
from tallyhaul.functions.dates import parse_date_key, week_ending
from tallyhaul.functions.text import normalize_text
from tallyhaul.operators.grouping import union_by_name
from tallyhaul.sources.catalog import Source, Tables

# 2**15 HyperLogLog registers give a standard error of about 0.6%.
_REGISTER_BITS = 15

# Number of tasks that merge the per-partition sketches before the final merge.
_MERGE_GROUPS = 256


def approx_paying_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct loans with payments, per week and overall (null `week_end`).

    Row counts are exact. The estimates are usually within 1%.
    """
    payments = Tables.of(spark, source).payments.select(
        parse_date_key("date_text").alias("paid_on"),
        normalize_text("source_account").alias("loan"),
    )
    # Hash first, because the sketch ignores empty strings, which count as a loan number here.
    sketch = hll_sketch_agg(xxhash64("loan"), _REGISTER_BITS)
    weekly = (
        payments.dropna()
        .groupBy(week_ending("paid_on").alias("week_end"))
        .agg(count("*").alias("payment_rows"), sketch.alias("sketch"))
    )
    overall = weekly.agg(
        coalesce_zero(F.sum("payment_rows")).alias("payment_rows"),
        hll_union_agg("sketch").alias("sketch"),
    )
    return union_by_name(weekly, overall).select(
        "week_end",
        "payment_rows",
        hll_sketch_estimate("sketch").alias("account_estimate"),
    )


def approx_heavy_accounts(
    spark: SparkSession, source: Source, *, one_in: int = 1000
) -> DataFrame:
    """Return loans with at least `1 / one_in` of the feed's rows, and their estimated row counts.

    These heavy hitters would dominate an upload batch. A frequent-items sketch with `20 * one_in`
    counters has an error below a fifth of that share. Filtering at three quarters of the share
    therefore finds every heavy hitter and includes no loan below half of it.
    """
    max_items_tracked, top_k = 20 * one_in, 2 * one_in
    loans = Tables.of(spark, source).payments.select(
        normalize_text("source_account").alias("loan"),
        (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
    )
    partial_sketch = call_function(
        "approx_top_k_accumulate", "loan", lit(max_items_tracked)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", "sketch", lit(max_items_tracked)
    )
    top_loans = call_function("approx_top_k_estimate", "sketch", lit(top_k))
    return (
        loans.where(col("loan").isNotNull())
        .groupBy("merge_group")
        .agg(partial_sketch.alias("sketch"), count("*").alias("total_rows"))
        # Group by a constant: Spark cannot merge zero sketches, which a global aggregation
        # would attempt on an empty partition.
        .groupBy(lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("total_rows").alias("total_rows"))
        .select(inline(top_loans).alias("source_account", "row_estimate"), "total_rows")
        .where(col("row_estimate") * 4 * one_in >= col("total_rows") * 3)
    )
