"""Invoiced delivery revenue: organizational rollups, data completeness and weekly trends."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_sub,
    datediff,
    expr,
    grouping,
    lag,
    lead,
    posexplode,
    sequence,
    try_divide,
    when,
)

from tallyhaul.functions.aggregates import cast_total, sum_or_zero
from tallyhaul.functions.text import normalize_text
from tallyhaul.plans.billing.feeds import InvoiceScope, deliveries
from tallyhaul.plans.billing.matching import weight_by_matches
from tallyhaul.sources.catalog import Source, Tables


def revenue_rollup(
    spark: SparkSession, source: Source, *, scope: InvoiceScope = InvoiceScope()
) -> DataFrame:
    """Roll up delivery revenue, dispatch and contractor counts by week, location, division and overall.

    `level` distinguishes nulls in subtotal rows from null divisions or locations in the data.
    """
    # Pre-aggregate by contractor because rollup replicates its input once per grouping level.
    contractor_totals_df = (
        deliveries(Tables.of(spark, source), scope)
        .withColumns(
            {name: normalize_text(name) for name in ("division_name", "location")}
        )
        .groupBy("division_name", "location", "week_end", "business_uid")
        .agg(
            F.sum("matches").alias("runs"),
            F.sum(weight_by_matches("client_total")).alias("revenue"),
        )
    )
    level = (
        when(grouping("division_name") == 1, "total")
        .when(grouping("location") == 1, "division")
        .when(grouping("week_end") == 1, "location")
        .otherwise("week")
    )
    rollup_df = contractor_totals_df.rollup(
        "division_name", "location", "week_end"
    ).agg(
        F.sum("runs").alias("truck_count"),
        count_distinct("business_uid").alias("contractor_count"),
        sum_or_zero("revenue").alias("delivery_subtotal"),
        level.alias("level"),
    )
    return rollup_df.select("level", *rollup_df.columns[:-1])


def invoice_completeness(
    spark: SparkSession, source: Source, *, scope: InvoiceScope = InvoiceScope()
) -> DataFrame:
    """Compute each week's cumulative delivery revenue by load date to show how early it can be invoiced.

    `days_after` is the number of days since the week-ending Saturday. `share_so_far` is the fraction
    of the week's matched dispatches loaded by the end of that day. `revenue_share_so_far` is the
    equivalent fraction of revenue, or null if the week has no revenue.
    """
    days_after = datediff(col("loaded_at").cast("date"), "week_end").alias("days_after")
    daily_totals_df = (
        deliveries(Tables.of(spark, source), scope)
        .groupBy("week_end", days_after)
        .agg(
            F.sum("matches").alias("truck_count"),
            sum_or_zero(weight_by_matches("client_total")).alias("delivery_subtotal"),
        )
    )
    # Window partitions stay small because each week has only one row per load date.
    week_window = Window.partitionBy("week_end")
    cumulative_window = week_window.orderBy("days_after")
    revenue = F.sum("delivery_subtotal")
    cumulative_revenue = revenue.over(cumulative_window)
    weekly_revenue = revenue.over(week_window)
    return daily_totals_df.withColumns(
        {
            "subtotal_so_far": cast_total(cumulative_revenue),
            "share_so_far": F.sum("truck_count").over(cumulative_window)
            / F.sum("truck_count").over(week_window),
            "revenue_share_so_far": try_divide(
                cumulative_revenue.cast("double"), weekly_revenue.cast("double")
            ),
        }
    )


def compute_weekly_revenue(tables: Tables, scope: InvoiceScope) -> DataFrame:
    """Compute `delivery_subtotal` for each non-null location and week with deliveries."""
    return (
        deliveries(tables, scope)
        .where(col("location").isNotNull())
        .groupBy(normalize_text("location").alias("location"), "week_end")
        .agg(sum_or_zero(weight_by_matches("client_total")).alias("delivery_subtotal"))
    )


def location_revenue_trend(
    spark: SparkSession, source: Source, *, scope: InvoiceScope = InvoiceScope()
) -> DataFrame:
    """Return each location's weekly subtotal, week-over-week change and rolling four-week total.

    Gaps between active weeks are filled with 0. An invoice that deviates sharply from its
    location's recent weeks should be reviewed before it is issued.
    """
    # Window partitions stay small because each location has only one row per week.
    location_window = Window.partitionBy("location").orderBy("week_end")
    range_end = coalesce(
        date_sub(lead("week_end").over(location_window), 7), "week_end"
    )
    week_ranges_df = compute_weekly_revenue(Tables.of(spark, source), scope).withColumn(
        "until", range_end
    )
    week_sequence = sequence("week_end", "until", expr("INTERVAL 7 DAYS"))
    gap_filled_df = week_ranges_df.select(
        "location",
        posexplode(week_sequence).alias("weeks_idle", "week_end"),
        "delivery_subtotal",
    )
    subtotal = cast_total(
        when(col("weeks_idle") == 0, col("delivery_subtotal")).otherwise(0)
    )
    return gap_filled_df.select(
        "location",
        "week_end",
        subtotal.alias("delivery_subtotal"),
        cast_total(subtotal - lag(subtotal).over(location_window)).alias(
            "weekly_change"
        ),
        cast_total(F.sum(subtotal).over(location_window.rowsBetween(-3, 0))).alias(
            "four_week_total"
        ),
    )
