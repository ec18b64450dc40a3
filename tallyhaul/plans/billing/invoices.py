"""Weekly location invoices: publishing, backfill and adjustments."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from tallyhaul.defaults import CLOSE_DATE, INVOICED_DIVISION, INVOICED_INSTANCE
from tallyhaul.functions.aggregates import cast_total, pivot_terms, sum_terms, total
from tallyhaul.functions.text import normalize_text
from tallyhaul.operators.grouping import sum_by_name_two_phase
from tallyhaul.periods import Weeks, get_billed_week_end
from tallyhaul.plans.backfill import WEEKS_PER_STEP, backfill_weeks
from tallyhaul.plans.billing import feeds
from tallyhaul.plans.billing.feeds import ACCESSORIALS, InvoiceScope
from tallyhaul.plans.billing.matching import weight_by_matches
from tallyhaul.sources.catalog import Source, Tables
from tallyhaul.sources.formats import Csv
from tallyhaul.sources.handoff import ExportFolder
from tallyhaul.sources.scratch import Output, resolve_output_folder

# CSV format and column headers for the client-facing invoice.
INVOICE_FILE = Csv(
    {
        "location": "Location",
        "delivery_subtotal": "Delivery Subtotal",
        "truck_count": "#Trucks",
        **ACCESSORIALS,
        "invoice_adjustments": "Invoice Adjustments",
        "invoice_total": "Invoice Total",
    }
)


def build_invoice_rows(tables: Tables, scope: InvoiceScope) -> DataFrame:
    """Build one invoice row per week and location with deliveries, dropping unmatched charges.

    Branches with a null location are grouped into one row with deliveries but no extra charges.
    """
    delivery_totals_df = sum_by_name_two_phase(
        feeds.deliveries(tables, scope),
        ["week_end"],
        ["location"],
        {
            "delivery_subtotal": weight_by_matches("client_total"),
            "truck_count": "matches",
            "topped_up": when(
                col("location").isNotNull(), weight_by_matches("client_guarantee")
            ),
        },
    )
    charges_df = feeds.get_extra_charges(tables, scope)
    charge_aggs = sum_terms(
        pivot_terms("type_name", weight_by_matches("client_rate"), ACCESSORIALS)
    )
    # Guarantees have two sources: dispatch top-ups and the "Guarantees" charge type.
    guarantee_total = coalesce(
        col("guarantees") + col("topped_up"), "guarantees", "topped_up"
    )
    return (
        _join_feed_aggregates(delivery_totals_df, charges_df, charge_aggs)
        .withColumn("guarantees", guarantee_total)
        .select(
            "week_end",
            "location",
            "delivery_subtotal",
            "truck_count",
            *[cast_total(name).alias(name) for name in ACCESSORIALS],
        )
    )


def _join_feed_aggregates(
    delivery_totals: DataFrame, feed: DataFrame, aggregates: list[Column]
) -> DataFrame:
    """Aggregate a feed by week and normalized location, then left-join it onto the delivery totals."""
    location_key = normalize_text("location").alias("place")
    feed_totals_df = feed.groupBy("week_end", location_key).agg(*aggregates)
    return (
        delivery_totals.select("*", location_key)
        .join(feed_totals_df, ["week_end", "place"], "left")
        .drop("place")
    )


def issue_location_invoice(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    run_date: date | None = None,
    instance: int = INVOICED_INSTANCE,
    division: int = INVOICED_DIVISION,
    adjusted: bool = False,
) -> DataFrame:
    """Invoice each location's deliveries and extra charges for the week before `run_date`.

    `run_date` defaults to today. If `adjusted` is true, adds columns for the week's invoiced
    adjustments and the adjusted subtotal. Returns the invoice read back from the published file.
    """
    tables = Tables.of(spark, source)
    scope = InvoiceScope(Weeks.only(get_billed_week_end(run_date)), instance, division)
    invoice_df = build_invoice_rows(tables, scope)
    if adjusted:
        invoice_df = _with_adjustments(invoice_df, tables, scope)
    export_folder = ExportFolder(
        resolve_output_folder(spark, output), "invoice", INVOICE_FILE
    )
    return export_folder.publish(invoice_df.drop("week_end"))


def location_invoice(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Publish each location's deliveries, truck count and extra charges as of the close date."""
    return issue_location_invoice(spark, source, output, run_date=CLOSE_DATE)


def location_invoice_backfill(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    scope: InvoiceScope = InvoiceScope(),
    weeks_per_step: int = WEEKS_PER_STEP,
) -> DataFrame:
    """Backfill invoices for the weeks in `scope` (default: all) into a table partitioned by week.

    Includes late-arriving rows. Use `invoice_restatement` to compare against the issued totals.
    """
    tables = Tables.of(spark, source)
    return backfill_weeks(
        resolve_output_folder(spark, output) / "location_invoices",
        lambda batch_weeks: build_invoice_rows(
            tables, replace(scope, weeks=batch_weeks)
        ),
        tables.dispatches,
        scope.weeks,
        weeks_per_step,
    )


def invoice_totals(
    spark: SparkSession, source: Source, *, scope: InvoiceScope = InvoiceScope()
) -> DataFrame:
    """Add invoiced adjustments to each weekly delivery subtotal; the total is null if there are none."""
    tables = Tables.of(spark, source)
    subtotal_exprs = {"delivery_subtotal": weight_by_matches("client_total")}
    subtotals_df = sum_by_name_two_phase(
        feeds.deliveries(tables, scope), ["week_end"], ["location"], subtotal_exprs
    )
    return _with_adjustments(subtotals_df, tables, scope)


def _with_adjustments(
    invoices: DataFrame, tables: Tables, scope: InvoiceScope
) -> DataFrame:
    adjustment_aggs = [total("client_rate").alias("invoice_adjustments")]
    return _join_feed_aggregates(
        invoices, feeds.get_adjustments(tables, scope), adjustment_aggs
    ).withColumn(
        "invoice_total",
        cast_total(col("delivery_subtotal") + col("invoice_adjustments")),
    )
