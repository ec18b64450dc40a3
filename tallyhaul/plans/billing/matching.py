"""Assign dispatches to billing weeks and join them to their truck's branch.

Billing counts every join match: a dispatch whose truck is listed twice is billed twice. To avoid
join fan-out, the side with duplicate keys is pre-aggregated. Each joined row stores the number of
row pairs it represents in `matches`, which reports use to weight their counts and sums.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, when

from tallyhaul.functions.dates import week_ending
from tallyhaul.functions.text import normalize_text, null_safe_concat_key
from tallyhaul.operators.joins import build_id_range_filter, lookup_join
from tallyhaul.periods import ALL_WEEKS, Weeks


def weight_by_matches(column_name: str) -> Column:
    """Multiply a column by the row's match count."""
    return col(column_name) * col("matches")


def matches_where(condition: Column) -> Column:
    """Return the row's match count if `condition` is true, otherwise null."""
    return when(condition, col("matches"))


def in_weeks(dispatches: DataFrame, weeks: Weeks = ALL_WEEKS) -> DataFrame:
    """Filter dispatches to the given weeks by service date and add `week_end`."""
    filtered_df = dispatches.where(weeks.hold("service_date"))
    return filtered_df.withColumn("week_end", week_ending("service_date"))


def in_dispatch_id_range(dispatches: DataFrame, weeks: Weeks) -> Column:
    """Return a predicate that checks whether `dispatch_id` is in the given weeks' ID range.

    Stops and charges have no service date, but IDs increase over time. Applying this filter before
    the join avoids scanning and shuffling their full history when processing only a few weeks.
    """
    if weeks == ALL_WEEKS:
        return lit(True)
    return build_id_range_filter(in_weeks(dispatches, weeks), "dispatch_id")


def name_instance_key() -> Column:
    """Concatenate truck name and instance ID with no separator, so ('T1', 11) and ('T11', 1) collide."""
    return null_safe_concat_key("truck_name", "instance_id")


def join_truck_branches(
    dispatches: DataFrame,
    trucks: DataFrame,
    branches: DataFrame,
    truck_key: Column | None = None,
) -> DataFrame:
    """Join each dispatch row to every branch listing its truck, adding branch columns and `matches`.

    The default join key is the normalized truck name, ignoring instance. `truck_key` overrides it.
    """
    truck_key = normalize_text("truck_name") if truck_key is None else truck_key
    listing_counts_df = count_truck_listings(trucks, branches, truck_key)
    keyed_df = dispatches.withColumn("truck_key", truck_key)
    return lookup_join(keyed_df, listing_counts_df, "truck_key").drop("truck_key")


def count_truck_listings(
    trucks: DataFrame, branches: DataFrame, truck_key: Column
) -> DataFrame:
    """Count truck listings per `truck_key` and branch as `matches`, keeping all branch columns."""
    return (
        lookup_join(trucks, branches, "branch_id")
        .groupBy(truck_key.alias("truck_key"), *branches.columns)
        .agg(count("*").alias("matches"))
    )
