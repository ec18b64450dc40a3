"""Audits for unbilled, cross-branch, duplicate and outlier charges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, when

from tallyhaul.defaults import INVOICED_DIVISION, INVOICED_INSTANCE
from tallyhaul.functions.aggregates import cast_total, sum_or_zero
from tallyhaul.functions.text import normalize_text, isin_normalized
from tallyhaul.operators.grouping import get_latest_records, union_by_name
from tallyhaul.operators.joins import lookup_join
from tallyhaul.operators.quantiles import exact_percentiles
from tallyhaul.plans.billing.feeds import (
    ACCESSORIALS,
    DISPATCH_LEVEL,
    HIGH_VALUE_STOP,
    STOP_LEVEL,
    filter_by_level,
    group_by_charge,
)
from tallyhaul.sources.catalog import Source, Tables
from tallyhaul.sources.scratch import materialize


def unbilled_charges(
    spark: SparkSession,
    source: Source,
    *,
    instance: int = INVOICED_INSTANCE,
    division: int = INVOICED_DIVISION,
) -> DataFrame:
    """Total dispatch and stop charges by the first reason they are not invoiced, or as 'billable'.

    The result shows how much revenue is lost and which reference data needs fixing.
    """
    tables = Tables.of(spark, source)
    dispatches_df = (
        tables.dispatches.where(col("service_date").isNotNull())
        .groupBy("dispatch_id")
        .agg(bool_or(col("instance_id").eqNullSafe(instance)).alias("clients_run"))
        .withColumn("dated", lit(True))
    )
    stops_df = (
        lookup_join(tables.stops, dispatches_df, "dispatch_id")
        .select("stop_id", "dated")
        .distinct()
    )

    def join_charges(level: str, parent_df: DataFrame, join_key: str) -> DataFrame:
        charges_df = filter_by_level(tables.charges, level).withColumn(
            "charge_level", lit(level)
        )
        return lookup_join(charges_df, parent_df, join_key, "left")

    rate_totals_df = (
        union_by_name(
            join_charges(DISPATCH_LEVEL, dispatches_df, "dispatch_id"),
            join_charges(STOP_LEVEL, stops_df, "stop_id"),
        )
        .groupBy("charge_level", "rate_id", "dated", "clients_run")
        .agg(count("*").alias("charges"), F.sum("client_rate").alias("amount"))
    )
    rates_df = lookup_join(tables.charge_rates, tables.branches, "branch_id", "left")

    is_stop_charge = col("charge_level") == STOP_LEVEL
    in_division = col("division_id").eqNullSafe(division)
    is_client_charge = when(is_stop_charge, in_division).otherwise(col("clients_run"))
    is_billable_type = isin_normalized("type_name", ACCESSORIALS.values()) & (
        ~is_stop_charge | col("type_id").eqNullSafe(HIGH_VALUE_STOP)
    )
    reason = (
        when(col("type_name").isNull(), "unknown_rate")
        .when(col("location").isNull(), "no_location")
        .when(col("dated").isNull(), "no_dispatch")
        .when(~is_client_charge, "other_client")
        .when(~is_billable_type, "unlisted_type")
        .otherwise("billable")
    )
    return (
        rate_totals_df.join(rates_df, "rate_id", "left")
        .groupBy("charge_level", reason.alias("reason"))
        .agg(
            F.sum("charges").alias("charge_count"),
            sum_or_zero("amount").alias("amount"),
        )
    )


def cross_branch_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Total the dispatch charges that one location bills for another location's trucks.

    These occur when a dispatch uses another branch's rate, and they shift revenue between invoices.
    """
    tables = Tables.of(spark, source)
    branches_df = tables.branches.where(col("location").isNotNull())
    truck_columns = [normalize_text("truck_name").alias("truck_name"), "instance_id"]

    truck_locations_df = lookup_join(tables.trucks, branches_df, "branch_id")
    truck_locations_df = truck_locations_df.select(
        *truck_columns, normalize_text("location").alias("truck_location")
    ).distinct()
    charges_df = lookup_join(
        filter_by_level(tables.charges, DISPATCH_LEVEL), tables.charge_rates, "rate_id"
    )
    billed_df = lookup_join(charges_df, branches_df, "branch_id").select(
        "dispatch_id", "client_rate", normalize_text("location").alias("rate_location")
    )
    dispatches_df = get_latest_records(
        tables.dispatches, "dispatch_id", ["truck_name", "instance_id"]
    )
    truck_charges_df = lookup_join(
        billed_df, dispatches_df.select("dispatch_id", *truck_columns), "dispatch_id"
    )
    return (
        lookup_join(truck_charges_df, truck_locations_df, ["truck_name", "instance_id"])
        .where(col("truck_location") != col("rate_location"))
        .groupBy("truck_location", "rate_location")
        .agg(
            count("*").alias("charge_count"), sum_or_zero("client_rate").alias("amount")
        )
    )


def duplicate_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicated charges and adjustments, with the excess amount the duplicates would add.

    Charges have no primary key, so invoices bill every duplicate.
    """
    row_count = count("*")
    return (
        group_by_charge(Tables.of(spark, source).charges)
        .agg(
            row_count.alias("copies"),
            cast_total(col("client_rate") * (row_count - 1)).alias("excess_amount"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(col("copies") > 1)
    )


def charge_outliers(
    spark: SparkSession, source: Source, *, factor: int = 10
) -> DataFrame:
    """Return charges above `factor` times the median for their type, such as decimal point errors.

    Review these before invoicing. Amounts are compared by absolute value, and zeros are excluded.
    """
    tables = Tables.of(spark, source)
    rates_df = tables.charge_rates.where(col("type_id").isNotNull())
    charges_df = lookup_join(
        tables.charges.where(col("client_rate") != 0), rates_df, "rate_id"
    )
    abs_amounts_df = charges_df.withColumn("size", F.abs("client_rate"))
    medians_df = exact_percentiles(
        abs_amounts_df, "type_id", "size", {"typical_amount": 50}
    )
    # Materialize the medians so their small size is known, which avoids shuffling the charges.
    joined_df = lookup_join(abs_amounts_df, materialize(medians_df), "type_id")
    return joined_df.where(col("size") > col("typical_amount") * factor).select(
        "rate_id",
        "dispatch_id",
        "stop_id",
        "loaded_at",
        "type_id",
        "client_rate",
        "typical_amount",
    )
