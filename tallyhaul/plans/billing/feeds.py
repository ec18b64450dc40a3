"""Location invoice feeds: deliveries, guarantees, dispatch and stop charges, and adjustments.

Deliveries and guarantees take their location from the truck's branch; charges and adjustments take
it from the rate's branch. Every feed except adjustments includes `matches` and `timely_matches`.
The latter counts matches whose source rows were all loaded before their week was invoiced.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, lit, when

from tallyhaul.defaults import INVOICED_DIVISION, INVOICED_INSTANCE
from tallyhaul.functions import ColumnOrName, as_column
from tallyhaul.functions.aggregates import sum_terms
from tallyhaul.functions.dates import is_saturday, invoice_issue_time
from tallyhaul.functions.text import normalize_text, equals_normalized
from tallyhaul.operators.grouping import union_by_name
from tallyhaul.operators.joins import build_id_range_filter, lookup_join
from tallyhaul.periods import ALL_WEEKS, Weeks
from tallyhaul.plans.billing.matching import (
    join_truck_branches,
    in_weeks,
    in_dispatch_id_range,
)
from tallyhaul.sources.catalog import Tables
from tallyhaul.sources.schemas import SCHEMAS

# Charge levels, and the type ID of the only invoiced stop charge.
DISPATCH_LEVEL = "dispatch"
STOP_LEVEL = "stop"
ADJUSTMENT_LEVEL = "adjustment"
HIGH_VALUE_STOP = 63

# Maps each accessorial (extra charge) invoice column to the name of the charge type it sums.
ACCESSORIALS = {
    "custom_quote": "Custom Quote",
    "off_day_loading": "Off Day Loading",
    "dock_delay_1_hour": "Transfer/Dock Delay 1 Hour",
    "stops_over_3000": "Stops Over $3000",
    "guarantees": "Guarantees",
}

_CHARGE_FEED_COLUMNS = [
    "week_end",
    "location",
    "type_name",
    "client_rate",
    "matches",
    "timely_matches",
]


@dataclass(frozen=True)
class InvoiceScope:
    """Filters that select the records included in an invoice.

    Attributes:
        weeks: the billing weeks.
        instance: the client system whose deliveries and dispatch charges are invoiced.
        division: the division whose stop charges and adjustments are invoiced.
    """

    weeks: Weeks = ALL_WEEKS
    instance: int = INVOICED_INSTANCE
    division: int = INVOICED_DIVISION


def is_late() -> Column:
    """Return a predicate for rows loaded at or after the invoice issue time for their `week_end`."""
    return col("loaded_at") >= invoice_issue_time("week_end")


def filter_by_level(charges: DataFrame, level: str) -> DataFrame:
    """Filter charges to the given charge level."""
    return charges.where(equals_normalized("charge_level", level))


def group_by_charge(charges: DataFrame) -> GroupedData:
    """Group duplicate charges on all schema columns except `loaded_at`, normalizing `charge_level`."""
    key_columns = [name for name in SCHEMAS["charges"].names if name != "loaded_at"]
    return charges.withColumn("charge_level", normalize_text("charge_level")).groupBy(
        key_columns
    )


def get_typed_charges(charges: DataFrame, rates: DataFrame, level: str) -> DataFrame:
    """Join charges at the given level to their rates, keeping only rates with a known type."""
    typed_rates_df = rates.where(col("type_name").isNotNull())
    return lookup_join(filter_by_level(charges, level), typed_rates_df, "rate_id")


def deliveries(tables: Tables, scope: InvoiceScope) -> DataFrame:
    """Return the invoiced client's dispatch rows joined to their truck's branch."""
    dispatches_df = join_truck_branches(
        _get_client_dispatches(tables, scope), tables.trucks, tables.branches
    )
    return dispatches_df.withColumn("timely_matches", _zero_if_late("matches"))


def guarantees(tables: Tables, scope: InvoiceScope) -> DataFrame:
    """Return delivery top-ups to the guaranteed minimum, using the charge feed schema."""
    return (
        deliveries(tables, scope)
        .withColumn("type_name", lit(ACCESSORIALS["guarantees"]))
        .withColumnRenamed("client_guarantee", "client_rate")
        .select(_CHARGE_FEED_COLUMNS)
    )


def get_extra_charges(
    tables: Tables,
    scope: InvoiceScope,
    levels: Sequence[str] = (DISPATCH_LEVEL, STOP_LEVEL),
) -> DataFrame:
    """Return invoiced charges at the given levels, with their week and their rate's location."""
    feed_builders = {
        DISPATCH_LEVEL: _get_dispatch_charges,
        STOP_LEVEL: _get_stop_charges,
    }
    dispatch_id_filter = in_dispatch_id_range(tables.dispatches, scope.weeks)
    return union_by_name(
        *[feed_builders[level](tables, scope, dispatch_id_filter) for level in levels]
    )


def _get_dispatch_charges(
    tables: Tables, scope: InvoiceScope, may_belong: Column
) -> DataFrame:
    """Return the invoiced client's dispatch charges, assigned to each week the dispatch appears in."""
    typed_charges_df = get_typed_charges(
        tables.charges.where(may_belong), tables.charge_rates, DISPATCH_LEVEL
    )
    charges_df = lookup_join(typed_charges_df, tables.branches, "branch_id")
    dispatch_weeks_df = _aggregate_dispatch_weeks(_get_client_dispatches(tables, scope))
    return _to_charge_feed(lookup_join(charges_df, dispatch_weeks_df, "dispatch_id"))


def _get_stop_charges(
    tables: Tables, scope: InvoiceScope, may_belong: Column
) -> DataFrame:
    """Return the division's high-value stop charges across all clients' dispatches."""
    rates_df = tables.charge_rates.where(col("type_id") == HIGH_VALUE_STOP)
    charges_df = _join_division_branches(
        get_typed_charges(tables.charges, rates_df, STOP_LEVEL), tables, scope
    )
    stops_df = tables.stops.where(may_belong)
    if scope.weeks == ALL_WEEKS:
        # Few stops have a high-value charge, so semi-join first to reduce the dispatch join input.
        stops_df = lookup_join(
            stops_df, charges_df.select("stop_id").distinct(), "stop_id", "left_semi"
        )
    else:
        charges_df = charges_df.where(build_id_range_filter(stops_df, "stop_id"))
    dispatch_weeks_df = _aggregate_dispatch_weeks(
        in_weeks(tables.dispatches, scope.weeks)
    )
    stop_weeks_df = (
        lookup_join(stops_df, dispatch_weeks_df, "dispatch_id")
        .groupBy("stop_id", "week_end")
        .agg(
            *sum_terms(
                {
                    "matches": "matches",
                    "timely_matches": _zero_if_late("timely_matches"),
                }
            )
        )
    )
    return _to_charge_feed(lookup_join(charges_df, stop_weeks_df, "stop_id"))


def get_adjustments(tables: Tables, scope: InvoiceScope) -> DataFrame:
    """Return the division's invoiced adjustments, keeping only those dated on a week-ending Saturday."""
    invoiced_df = tables.charges.where(
        col("is_invoiced")
        & scope.weeks.hold("adjustment_date")
        & is_saturday("adjustment_date")
    )
    typed_charges_df = get_typed_charges(
        invoiced_df, tables.charge_rates, ADJUSTMENT_LEVEL
    )
    adjustments_df = _join_division_branches(typed_charges_df, tables, scope)
    return adjustments_df.select(
        col("adjustment_date").alias("week_end"), "location", "client_rate"
    )


def _get_client_dispatches(tables: Tables, scope: InvoiceScope) -> DataFrame:
    return in_weeks(
        tables.dispatches.where(col("instance_id") == scope.instance), scope.weeks
    )


def _aggregate_dispatch_weeks(dispatches: DataFrame) -> DataFrame:
    match_exprs = {"matches": lit(1), "timely_matches": _zero_if_late(lit(1))}
    return dispatches.groupBy("dispatch_id", "week_end").agg(*sum_terms(match_exprs))


def _zero_if_late(matches: ColumnOrName) -> Column:
    return when(is_late(), 0).otherwise(as_column(matches))


def _to_charge_feed(charges: DataFrame) -> DataFrame:
    return charges.withColumn("timely_matches", _zero_if_late("timely_matches")).select(
        _CHARGE_FEED_COLUMNS
    )


def _join_division_branches(
    charges: DataFrame, tables: Tables, scope: InvoiceScope
) -> DataFrame:
    branches_df = tables.branches.where(col("division_id") == scope.division)
    return lookup_join(charges, branches_df, "branch_id")
