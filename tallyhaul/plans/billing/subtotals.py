"""Standalone reports for each invoice component across all weeks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhaul.functions.aggregates import pivot_terms
from tallyhaul.operators.grouping import union_by_name, sum_by_name_two_phase
from tallyhaul.periods import ALL_WEEKS, Weeks
from tallyhaul.plans.billing import feeds
from tallyhaul.plans.billing.feeds import (
    ACCESSORIALS,
    DISPATCH_LEVEL,
    STOP_LEVEL,
    InvoiceScope,
)
from tallyhaul.plans.billing.matching import (
    join_truck_branches,
    in_weeks,
    weight_by_matches,
)
from tallyhaul.sources.catalog import Source, Tables


def delivery_subtotals(
    spark: SparkSession, source: Source, *, weeks: Weeks = ALL_WEEKS
) -> DataFrame:
    """Sum delivery revenue, guarantees and dispatch matches by week, client system and location.

    `truck_count` counts joined dispatch-truck row pairs, not distinct trucks.
    """
    tables = Tables.of(spark, source)
    return sum_by_name_two_phase(
        join_truck_branches(
            in_weeks(tables.dispatches, weeks), tables.trucks, tables.branches
        ),
        ["week_end", "instance_id"],
        ["location"],
        {
            "delivery_subtotal": weight_by_matches("client_total"),
            "guarantees": weight_by_matches("client_guarantee"),
            "truck_count": "matches",
        },
    )


def dispatch_charge_totals(
    spark: SparkSession, source: Source, *, scope: InvoiceScope = InvoiceScope()
) -> DataFrame:
    """Sum the invoiced client's dispatch charges by week, billing location and charge type.

    Includes every charge type, even those that have no column on the invoice.
    """
    return _sum_by_charge_type(
        feeds.get_extra_charges(Tables.of(spark, source), scope, [DISPATCH_LEVEL])
    )


def stop_charge_totals(
    spark: SparkSession, source: Source, *, scope: InvoiceScope = InvoiceScope()
) -> DataFrame:
    """Sum the invoiced division's high-value stop charges by week and billing location.

    Includes charges on any client's dispatches, as well as charges on failed stops.
    """
    return _sum_by_charge_type(
        feeds.get_extra_charges(Tables.of(spark, source), scope, [STOP_LEVEL])
    )


def guarantee_totals(
    spark: SparkSession, source: Source, *, scope: InvoiceScope = InvoiceScope()
) -> DataFrame:
    """Sum the top-ups to the client's guaranteed minimum by week and truck location."""
    return _sum_by_charge_type(feeds.guarantees(Tables.of(spark, source), scope)).drop(
        "charge_count"
    )


def _sum_by_charge_type(charges: DataFrame) -> DataFrame:
    measures = {"charge_count": "matches", "amount": weight_by_matches("client_rate")}
    return sum_by_name_two_phase(
        charges, ["week_end"], ["location", "type_name"], measures
    )


def invoice_adjustments(
    spark: SparkSession, source: Source, *, scope: InvoiceScope = InvoiceScope()
) -> DataFrame:
    """Sum invoiced adjustments by week and location, including locations with no deliveries.

    An adjustment is included only if it is dated on the week-ending Saturday.
    """
    adjustments = feeds.get_adjustments(Tables.of(spark, source), scope)
    measures = {"adjustment_count": lit(1), "amount": "client_rate"}
    return sum_by_name_two_phase(adjustments, ["week_end"], ["location"], measures)


def accessorial_matrix(
    spark: SparkSession, source: Source, *, scope: InvoiceScope = InvoiceScope()
) -> DataFrame:
    """Pivot the five invoiced accessorial charge types into columns by week and location.

    Includes locations with no deliveries. Charges in rows with no invoice are never billed.
    """
    tables = Tables.of(spark, source)
    charges = union_by_name(
        feeds.get_extra_charges(tables, scope), feeds.guarantees(tables, scope)
    )
    measures = pivot_terms("type_name", weight_by_matches("client_rate"), ACCESSORIALS)
    return sum_by_name_two_phase(charges, ["week_end"], ["location"], measures)
