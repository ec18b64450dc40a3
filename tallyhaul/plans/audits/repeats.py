"""Audits that quantify the cost of counting duplicate and superseded rows in the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tallyhaul.defaults import INVOICED_INSTANCE
from tallyhaul.functions.aggregates import (
    sum_columns,
    cast_total,
    coalesce_zero,
    sum_or_zero,
)
from tallyhaul.functions.dates import is_saturday
from tallyhaul.functions.text import normalize_text
from tallyhaul.operators.grouping import get_latest_records, union_by_name
from tallyhaul.operators.joins import lookup_join
from tallyhaul.periods import ALL_WEEKS, Weeks
from tallyhaul.plans.billing.matching import (
    join_truck_branches,
    in_weeks,
    matches_where,
    weight_by_matches,
)
from tallyhaul.plans.payments.backlog import count_mappings_per_loan, get_pending_rows
from tallyhaul.plans.payments.feed import FeedRules, applied_amount
from tallyhaul.plans.settlements.lines import (
    WITHHOLDING_COLUMNS,
    build_premium_lines,
    get_withholdings,
)
from tallyhaul.sources.catalog import Source, Tables


def repeated_dispatch_overbilling(
    spark: SparkSession, source: Source, *, instance: int = INVOICED_INSTANCE
) -> DataFrame:
    """Return the amount billed for superseded dispatch rows, per week and location.

    Invoices count every row, so both the original and the corrected dispatch are billed.
    """
    tables = Tables.of(spark, source)
    columns = ["service_date", "truck_name", "instance_id", "client_total"]
    billed_and_due_df = union_by_name(
        tables.dispatches.select(*columns, lit(False).alias("due")),
        get_latest_records(tables.dispatches, "dispatch_id", columns).withColumn(
            "due", lit(True)
        ),
    )
    client_dispatches_df = in_weeks(
        billed_and_due_df.where(col("instance_id") == instance)
    )
    is_due = col("due")
    price = weight_by_matches("client_total")
    return (
        join_truck_branches(client_dispatches_df, tables.trucks, tables.branches)
        .groupBy("week_end", normalize_text("location").alias("location"))
        .agg(
            F.sum(matches_where(~is_due)).alias("billed_count"),
            coalesce_zero(F.sum(matches_where(is_due))).alias("due_count"),
            sum_or_zero(when(~is_due, price)).alias("billed_total"),
            sum_or_zero(when(is_due, price)).alias("due_total"),
        )
        .where(col("billed_count") != col("due_count"))
        .withColumn("overbilled", cast_total(col("billed_total") - col("due_total")))
    )


def multiplied_payments(
    spark: SparkSession, source: Source, *, rules: FeedRules = FeedRules()
) -> DataFrame:
    """Return pending payments that would be uploaded as multiple records, with their total amount.

    This happens when an id has multiple `feed_rows` or a loan is mapped more than once.
    """
    tables = Tables.of(spark, source)
    pending_df = get_pending_rows(tables.payments, tables.postings, rules)
    upload_amount = F.abs(applied_amount(rules.scale)) * col("mappings")
    return (
        lookup_join(pending_df, count_mappings_per_loan(tables.accounts), "account_key")
        .groupBy("transaction_id")
        .agg(
            count("*").alias("feed_rows"),
            F.sum("mappings").alias("records"),
            sum_or_zero(upload_amount, rules.scale).alias("amount_total"),
        )
        .where(col("records") > 1)
    )


def repeated_withholdings(
    spark: SparkSession, source: Source, *, weeks: Weeks = ALL_WEEKS
) -> DataFrame:
    """Return weeks in which a contractor is charged for compensation or insurance more than once.

    Contractors are keyed by business code, as in accounting, so duplicate registrations appear too.
    """
    tables = Tables.of(spark, source)
    entries_df = union_by_name(
        get_withholdings(tables, weeks).withColumns(
            {
                "charged_from": lit("compensation"),
                "price": sum_columns(WITHHOLDING_COLUMNS),
            }
        ),
        build_premium_lines(tables, weeks).withColumn("charged_from", lit("insurance")),
    )
    return (
        entries_df.where(is_saturday("week_end") & col("business_code").isNotNull())
        .groupBy(
            "week_end",
            normalize_text("business_code").alias("business_code"),
            "charged_from",
        )
        .agg(count("*").alias("entries"), sum_or_zero("price").alias("amount"))
        .where(col("entries") > 1)
    )
