"""Restate issued invoices to account for late-arriving data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, when

from tallyhaul.functions.aggregates import cast_total, coalesce_zero, sum_or_zero
from tallyhaul.functions.text import normalize_text, isin_normalized
from tallyhaul.operators.grouping import union_by_name
from tallyhaul.plans.billing import feeds
from tallyhaul.plans.billing.feeds import ACCESSORIALS, InvoiceScope
from tallyhaul.sources.catalog import Source, Tables
from tallyhaul.sources.scratch import Output, materialize, resolve_output_folder
from tallyhaul.sources.stored import StoredTable


def invoice_restatement(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    scope: InvoiceScope = InvoiceScope(),
) -> DataFrame:
    """Update the invoice totals table and return the totals changed by late-arriving rows.

    New week partitions are initialized with their issued totals. Each run then upserts new or
    changed totals, leaving the table untouched if there are none.
    """
    totals_df = materialize(
        _compute_issued_and_current_totals(Tables.of(spark, source), scope)
    )
    table = StoredTable(
        resolve_output_folder(spark, output) / "invoice_totals", partition_by="week_end"
    )

    partition_exists = col("week_end").cast("string").isin(table.partitions())
    new_invoices_df = totals_df.where(
        col("issued_total").isNotNull() & ~partition_exists
    )
    table.append(new_invoices_df.withColumn("current_total", col("issued_total")))

    latest_totals_df = totals_df.withColumn(
        "issued_total", cast_total(coalesce_zero("issued_total"))
    )
    table.upsert(latest_totals_df.subtract(table.read()), ["week_end", "location"])

    difference = cast_total(col("current_total") - col("issued_total"))
    restated_df = table.read().where(scope.weeks.hold("week_end") & (difference != 0))
    return restated_df.withColumn("difference", difference)


def _compute_issued_and_current_totals(
    tables: Tables, scope: InvoiceScope
) -> DataFrame:
    """Compute issued and current totals in one pass. `issued_total` is null if all delivery rows are late."""
    # As on the invoice, branches with a null location are billed for deliveries only.
    has_location = col("location").isNotNull()
    price = coalesce_zero("client_total") + coalesce_zero(
        when(has_location, col("client_guarantee"))
    )
    deliveries_df = feeds.deliveries(tables, scope).withColumns(
        {"client_rate": price, "is_delivery": lit(True)}
    )
    charges_df = feeds.get_extra_charges(tables, scope)
    accessorials_df = charges_df.where(
        has_location & isin_normalized("type_name", ACCESSORIALS.values())
    )

    def invoice_total_expr(matches: Column) -> Column:
        has_deliveries = bool_or(col("is_delivery") & (matches > 0))
        return when(has_deliveries, sum_or_zero(col("client_rate") * matches))

    return (
        union_by_name(deliveries_df, accessorials_df)
        .groupBy("week_end", normalize_text("location").alias("location"))
        .agg(
            invoice_total_expr(col("timely_matches")).alias("issued_total"),
            invoice_total_expr(col("matches")).alias("current_total"),
        )
        .where(col("current_total").isNotNull())
    )
