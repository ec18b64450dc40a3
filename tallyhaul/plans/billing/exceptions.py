"""Billable delivery exceptions: failed stops and dock delays."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from tallyhaul.functions.aggregates import count_or_null, total
from tallyhaul.functions.text import normalize_text
from tallyhaul.operators.grouping import union_by_name, sum_by_name_two_phase
from tallyhaul.operators.joins import lookup_join
from tallyhaul.periods import ALL_WEEKS, Weeks
from tallyhaul.plans.billing.feeds import DISPATCH_LEVEL, get_typed_charges
from tallyhaul.plans.billing.matching import (
    join_truck_branches,
    in_weeks,
    in_dispatch_id_range,
    weight_by_matches,
)
from tallyhaul.sources.catalog import Source, Tables

# Billable stop failure reason codes, and the charge type IDs of the two dock delays.
REFUSED = 3
NOT_AT_HOME = 7
DELAY_TYPES = {"delayed_30": 53, "delayed_60": 54}

EXCEPTION_COUNTS = ("failed_stops", *DELAY_TYPES)


def is_failed() -> Column:
    """Return a predicate for refused or not-at-home stops; null if `failure_reason` is null."""
    return col("failure_reason").isin(REFUSED, NOT_AT_HOME)


def deduplicate_stops(stops: DataFrame) -> DataFrame:
    """Deduplicate by dispatch and stop ID, setting `failed` if any of the stop's rows failed."""
    any_failed = (count_if(is_failed()) > 0).alias("failed")
    return stops.groupBy("dispatch_id", "stop_id").agg(any_failed)


def count_stops_per_dispatch(stops: DataFrame) -> DataFrame:
    """Count stop rows per dispatch, including duplicates, in total and by billable failure reason."""
    return stops.groupBy("dispatch_id").agg(
        count("*").alias("stop_count"),
        count_if(col("failure_reason") == REFUSED).alias("refused"),
        count_if(col("failure_reason") == NOT_AT_HOME).alias("not_at_home"),
    )


def get_dock_delays(charges: DataFrame, rates: DataFrame) -> DataFrame:
    """Return dispatch-level dock delay charges with their `type_id`."""
    delay_rates_df = rates.where(col("type_id").isin(*DELAY_TYPES.values()))
    return get_typed_charges(charges, delay_rates_df, DISPATCH_LEVEL)


def count_delays_per_dispatch(charges: DataFrame, rates: DataFrame) -> DataFrame:
    """Return delay counts by duration (null if none) and total `amount` per delayed dispatch."""
    grouped_delays = get_dock_delays(charges, rates).groupBy("dispatch_id")
    return grouped_delays.agg(
        *_delay_count_exprs(), F.sum("client_rate").alias("amount")
    )


def count_exceptions_per_dispatch(
    stops: DataFrame, charges: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return counts by type (null if none) and the latest load time per dispatch with exceptions.

    `stops` and `charges` may be streaming DataFrames.
    """
    events_df = union_by_name(
        stops.where(is_failed()).select("dispatch_id", "loaded_at"),
        get_dock_delays(charges, rates).select("dispatch_id", "loaded_at", "type_id"),
    )
    return (
        events_df.where(col("dispatch_id").isNotNull())
        .groupBy("dispatch_id")
        .agg(
            count_or_null(col("type_id").isNull()).alias("failed_stops"),
            *_delay_count_exprs(),
            F.max("loaded_at").alias("updated_at"),
        )
    )


def _delay_count_exprs() -> list[Column]:
    charge_type = col("type_id")
    return [
        count_or_null(charge_type == type_id).alias(name)
        for name, type_id in DELAY_TYPES.items()
    ]


def _join_dispatch_locations(
    tables: Tables, weeks: Weeks, dispatch_metrics: DataFrame
) -> DataFrame:
    """Join per-dispatch metrics to each matching dispatch row and its truck's branch."""
    metrics_df = dispatch_metrics.where(in_dispatch_id_range(tables.dispatches, weeks))
    dispatches_df = lookup_join(
        in_weeks(tables.dispatches, weeks), metrics_df, "dispatch_id"
    )
    return join_truck_branches(dispatches_df, tables.trucks, tables.branches)


def failed_stop_rates(
    spark: SparkSession, source: Source, *, weeks: Weeks = ALL_WEEKS
) -> DataFrame:
    """Compute refused and not-at-home stop counts and the failure rate per week and location.

    A high rate indicates poor delivery notification or scheduling.
    """
    tables = Tables.of(spark, source)
    dispatches_df = _join_dispatch_locations(
        tables, weeks, count_stops_per_dispatch(tables.stops)
    )
    weighted_exprs = {
        name: weight_by_matches(name)
        for name in ("stop_count", "refused", "not_at_home")
    }
    counts_df = sum_by_name_two_phase(
        dispatches_df, ["week_end"], ["location"], weighted_exprs
    )
    failed_count = col("refused") + col("not_at_home")
    return counts_df.withColumn("failure_rate", failed_count / col("stop_count"))


def dock_delay_summary(
    spark: SparkSession, source: Source, *, weeks: Weeks = ALL_WEEKS
) -> DataFrame:
    """Aggregate dock delay counts and costs by week and truck location.

    The invoice attributes a delay to its rate's location; this report shows where it occurred.
    """
    tables = Tables.of(spark, source)
    return (
        _join_dispatch_locations(
            tables,
            weeks,
            count_delays_per_dispatch(tables.charges, tables.charge_rates),
        )
        .groupBy("week_end", normalize_text("location").alias("place"))
        .agg(
            F.min("location").alias("location"),
            *[F.sum(weight_by_matches(name)).alias(name) for name in DELAY_TYPES],
            count_distinct("dispatch_id").alias("delayed_dispatches"),
            total(weight_by_matches("amount")).alias("amount"),
        )
        .drop("place")
    )
