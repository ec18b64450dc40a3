"""Payment history per loan in date order, deduplicated to the latest record per payment."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, struct, when

from tallyhaul.functions.aggregates import cast_total
from tallyhaul.functions.dates import parse_date_key
from tallyhaul.functions.money import CENTS, is_numeric, parse_amount, round_amount
from tallyhaul.functions.text import normalize_text, is_blank, equals_normalized
from tallyhaul.operators.grouping import get_latest_records
from tallyhaul.operators.joins import lookup_join
from tallyhaul.operators.running import running_totals, with_previous_row
from tallyhaul.plans.payments.feed import AMOUNT_FIELDS, is_unreversed
from tallyhaul.sources.catalog import Source, Tables
from tallyhaul.sources.scratch import materialize

_PAYMENT_SORT_COLUMNS = ["payment_date", "transaction_id"]


def _get_dated_payments(payments_df: DataFrame, predicate: Column) -> DataFrame:
    """Return typed payments that match `predicate` and have a loan and a valid date.

    `predicate` must ensure that the amounts used downstream are numeric.
    """
    columns = [
        "source_account",
        "date_text",
        *AMOUNT_FIELDS,
        "reversal_flag",
        "reversal_code",
    ]
    latest_df = get_latest_records(payments_df, "transaction_id", columns)
    typed_df = latest_df.where(predicate).select(
        "transaction_id",
        normalize_text("source_account").alias("source_account"),
        parse_date_key("date_text").alias("payment_date"),
        round_amount("amount_text", CENTS).alias("amount"),
        round_amount("interest_text", CENTS).alias("interest"),
        round_amount("current_text", CENTS).alias("current"),
    )
    return typed_df.dropna(subset=["source_account", "payment_date"])


def account_running_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each loan's unreversed payments with running totals of interest and balance paid.

    Totals accumulate by date and then by id, so a loan's last row holds its overall totals.
    """
    is_applied = (
        is_unreversed() & is_numeric("interest_text") & is_numeric("current_text")
    )
    payments_df = _get_dated_payments(
        Tables.of(spark, source).payments, is_applied
    ).drop("amount")
    total_columns = {"interest_to_date": "interest", "current_to_date": "current"}
    return running_totals(
        payments_df, ["source_account"], _PAYMENT_SORT_COLUMNS, total_columns
    ).select(
        "transaction_id",
        "source_account",
        "payment_date",
        (col("interest") + col("current"))
        .cast("decimal(18,2)")
        .alias("applied_amount"),
        *[cast_total(name, CENTS).alias(name) for name in total_columns],
    )


def near_duplicate_payments(
    spark: SparkSession, source: Source, *, max_days: int = 3
) -> DataFrame:
    """Find payments within `max_days` of a previous payment with the same loan and amount.

    These are likely duplicates that the submission misses, because it only deduplicates payments
    with the same date and the same raw amount string.
    """
    output_columns = ["transaction_id", "source_account", "payment_date", "amount"]
    is_incoming = is_unreversed() & (parse_amount("amount_text") > 0)
    payments_df = _get_dated_payments(
        Tables.of(spark, source).payments, is_incoming
    ).select(output_columns)
    return (
        with_previous_row(
            payments_df, ["source_account", "amount"], _PAYMENT_SORT_COLUMNS
        )
        .select(
            *output_columns,
            col("previous.transaction_id").alias("previous_id"),
            datediff("payment_date", "previous.payment_date").alias("days_apart"),
        )
        .where(col("days_apart") <= max_days)
    )


def reversal_matching(spark: SparkSession, source: Source) -> DataFrame:
    """Match each reversal to the latest flagged payment on or before its date, by loan and amount.

    The feed does not link reversals to their original payments. Ties on date are broken by the
    highest id, and one payment can match several reversals.
    """
    is_reversal = ~is_blank("reversal_code") & (parse_amount("amount_text") < 0)
    is_original = equals_normalized("reversal_flag", "Y") & (
        parse_amount("amount_text") > 0
    )
    payments_df = _get_dated_payments(
        Tables.of(spark, source).payments, is_reversal | is_original
    )
    # Materialize this small subset of the feed because it is used twice.
    candidates_df = materialize(
        payments_df.drop("interest", "current").withColumn("size", F.abs("amount"))
    )

    # Pre-aggregate by day to bound the window partition size, regardless of a loan's volume.
    daily_keys = ["source_account", "size", "payment_date"]
    daily_df = candidates_df.groupBy(daily_keys).agg(
        F.max(when(col("amount") > 0, col("transaction_id"))).alias("original_id")
    )
    original_struct = when(
        col("original_id").isNotNull(), struct("payment_date", "original_id")
    )
    running_window = Window.partitionBy("source_account", "size").orderBy(
        "payment_date"
    )
    latest_df = daily_df.select(
        *daily_keys, F.max(original_struct).over(running_window).alias("original")
    )

    return lookup_join(
        candidates_df.where(col("amount") < 0), latest_df, daily_keys, "left"
    ).select(
        col("transaction_id").alias("reversal_id"),
        col("payment_date").alias("reversal_date"),
        "amount",
        "original.original_id",
        datediff("payment_date", "original.payment_date").alias("days_later"),
    )
