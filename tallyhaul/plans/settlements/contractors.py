"""Contractor reports: statements, deposit balances, missing records and performance."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit, when

from tallyhaul.functions.aggregates import (
    sum_columns,
    cast_total,
    coalesce_zero,
    sum_terms,
    sum_or_zero,
)
from tallyhaul.functions.text import normalize_text
from tallyhaul.operators.grouping import get_latest_records, union_by_name
from tallyhaul.operators.ordering import rank_descending
from tallyhaul.periods import ALL_WEEKS, Weeks
from tallyhaul.plans.billing.exceptions import deduplicate_stops, get_dock_delays
from tallyhaul.plans.billing.matching import in_weeks
from tallyhaul.plans.settlements import lines
from tallyhaul.plans.settlements.lines import BOOKINGS, TabletFee
from tallyhaul.sources.catalog import Source, Tables


def contractor_statements(
    spark: SparkSession,
    source: Source,
    *,
    weeks: Weeks = ALL_WEEKS,
    fee: TabletFee = TabletFee()
) -> DataFrame:
    """Return weekly contractor statements with the seven charge types as columns, plus a total.

    Contractors are keyed by business code, as in accounting. Types with no charges default to 0.
    """
    tables = Tables.of(spark, source)
    charges = union_by_name(
        lines.get_withholdings(tables, weeks),
        lines.build_tablet_lines(tables, weeks, fee).withColumnRenamed(
            "price", "tablets"
        ),
        lines.build_premium_lines(tables, weeks).withColumnRenamed(
            "price", "insurance"
        ),
    )
    return (
        charges.groupBy(
            "week_end", normalize_text("business_code").alias("business_code")
        )
        .agg(*[sum_or_zero(charge).alias(charge) for charge in BOOKINGS])
        .withColumn("total", sum_columns(BOOKINGS))
    )


def contractor_deposit_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Return each contractor's weekly running totals of vehicle deposit, bond and debt repaid.

    Deposits are refundable when a contractor leaves. Weeks without a settlement have no row.
    """
    balance_columns = {
        "vehicle_deposit_held": "vehicle_deposit",
        "bond_held": "bond_deposit",
        "debt_repaid": "payback",
    }
    tables = Tables.of(spark, source)
    weekly = (
        tables.compensation.where(col("week_end").isNotNull())
        .groupBy("business_uid", "week_end")
        .agg(*sum_terms(balance_columns))
    )
    # With one row per contractor and week, the week count limits skew in the join and the window.
    running_window = Window.partitionBy("business_uid").orderBy("week_end")
    return weekly.join(tables.businesses, "business_uid").select(
        "business_uid",
        "business_code",
        "week_end",
        *[
            cast_total(coalesce_zero(F.sum(name).over(running_window))).alias(name)
            for name in balance_columns
        ],
    )


def contractor_week_gaps(
    spark: SparkSession, source: Source, *, weeks: Weeks = ALL_WEEKS
) -> DataFrame:
    """Find weeks where a contractor has only some of dispatch, settlement and insurance records.

    These show who drove without insurance or a settlement, and who was charged without driving.
    """
    tables = Tables.of(spark, source)

    def count_weekly_rows(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("business_uid", "week_end").agg(count("*").alias(name))

    by_uid = union_by_name(
        count_weekly_rows(in_weeks(tables.dispatches, weeks), "dispatch_rows"),
        count_weekly_rows(
            tables.compensation.where(weeks.hold("week_end")), "compensation_rows"
        ),
    )
    by_code = union_by_name(
        by_uid.join(tables.businesses, "business_uid"),
        lines.build_premium_lines(tables, weeks).withColumn("insurance_rows", lit(1)),
    )
    count_columns = ["dispatch_rows", "compensation_rows", "insurance_rows"]
    return (
        by_code.where(col("business_code").isNotNull())
        .groupBy(normalize_text("business_code").alias("business_code"), "week_end")
        .agg(*[coalesce_zero(F.sum(name)).alias(name) for name in count_columns])
        .where(least(*count_columns) == 0)
    )


def contractor_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Rank contractors by revenue, with miles, failed stops and delays. Duplicates count once.

    Used to decide which contractors get more work. Revenue ties share a rank.
    """
    tables = Tables.of(spark, source)
    stop_counts = (
        deduplicate_stops(tables.stops)
        .groupBy("dispatch_id")
        .agg(count("*").alias("stop_count"), count_if("failed").alias("failed_stops"))
    )
    delays = get_dock_delays(tables.charges, tables.charge_rates)
    delay_counts = delays.groupBy("dispatch_id").agg(count("*").alias("delays"))
    metrics = (
        get_latest_records(
            tables.dispatches, "dispatch_id", ["business_uid", "miles", "client_total"]
        )
        .join(stop_counts, "dispatch_id", "left")
        .join(delay_counts, "dispatch_id", "left")
        .groupBy("business_uid")
        .agg(
            count("*").alias("dispatch_count"),
            sum_or_zero(when(col("miles") >= 0, col("miles")), scale=1).alias("miles"),
            sum_or_zero("client_total").alias("revenue"),
            coalesce_zero(F.sum("stop_count")).alias("stop_count"),
            coalesce_zero(F.sum("failed_stops")).alias("failed_stops"),
            (F.sum("failed_stops") / F.sum("stop_count")).alias("failure_rate"),
            count("delays").alias("delayed_dispatches"),
        )
    )
    scorecard = tables.businesses.join(metrics, "business_uid")
    return rank_descending(scorecard, "revenue", "revenue_rank")
