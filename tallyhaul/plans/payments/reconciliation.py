"""Reconcile the payment feed with the ledger, using the latest record per payment."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    explode,
    lit,
    sequence,
    when,
)

from tallyhaul.defaults import AGING_DATE, DEALER
from tallyhaul.functions.aggregates import coalesce_zero, total, sum_or_zero
from tallyhaul.functions.dates import parse_date_key, seconds_between, week_ending
from tallyhaul.functions.money import CENTS, is_numeric, parse_amount
from tallyhaul.functions.text import normalize_text
from tallyhaul.operators.grouping import get_latest_records
from tallyhaul.operators.joins import lookup_join
from tallyhaul.operators.quantiles import exact_percentiles
from tallyhaul.plans.payments.feed import is_unreversed
from tallyhaul.plans.payments.ledger import PLACEHOLDER, is_live, get_posted_ids
from tallyhaul.sources.catalog import Source, Tables


def ledger_reconciliation(
    spark: SparkSession, source: Source, *, dealer: str = DEALER
) -> DataFrame:
    """Return the reconciliation status of each reference in the feed or the ledger.

    Every `status` but 'matched' needs following up: 'no_payment', 'unposted', 'posted_again' and
    'amount_differs'. Postings without a reference are handled by `placeholder_posting_match`.
    """
    tables = Tables.of(spark, source)
    keyed_df = tables.payments.withColumn(
        "reference", col("transaction_id").cast("string")
    )
    payments_df = get_latest_records(
        keyed_df.drop("transaction_id"), "reference", ["amount_text"]
    ).select(
        "reference",
        parse_amount("amount_text").alias("paid_amount"),
        lit(True).alias("in_feed"),
    )
    postings_df = (
        tables.postings.where(
            is_live(dealer) & ~normalize_text("reference_number").isin("", PLACEHOLDER)
        )
        .groupBy(normalize_text("reference_number").alias("reference"))
        .agg(
            count("*").alias("live_postings"),
            total("posted_amount").alias("posted_amount"),
        )
    )
    status = (
        when(col("in_feed").isNull(), "no_payment")
        .when(col("live_postings").isNull(), "unposted")
        .when(col("live_postings") > 1, "posted_again")
        .when(col("paid_amount") == col("posted_amount"), "matched")
        .otherwise("amount_differs")
    )
    return payments_df.join(postings_df, "reference", "full").select(
        "reference",
        "paid_amount",
        coalesce_zero("live_postings").alias("live_postings"),
        "posted_amount",
        status.alias("status"),
    )


def _get_unposted_payments(
    tables: Tables, dealer: str, columns: list[str]
) -> DataFrame:
    latest_df = get_latest_records(tables.payments, "transaction_id", columns)
    return latest_df.join(
        get_posted_ids(tables.postings, dealer), "transaction_id", "left_anti"
    )


def placeholder_posting_match(
    spark: SparkSession, source: Source, *, dealer: str = DEALER, max_days: int = 7
) -> DataFrame:
    """Match placeholder postings to unposted payments by amount, with a `max_days` lookback.

    Those payments would otherwise be resubmitted. A posting gets a `transaction_id` only if
    exactly one payment matches. Both sides are pre-aggregated by amount and day to avoid a
    many-to-many join explosion on common amounts.
    """
    tables = Tables.of(spark, source)
    # Enough precision and scale for the amounts on both sides of the join.
    amount_type = "decimal(20,4)"
    postings_df = tables.postings.where(
        is_live(dealer) & (normalize_text("reference_number") == PLACEHOLDER)
    ).select(
        "loaded_at",
        "posted_amount",
        col("posted_amount").cast(amount_type).alias("amount"),
        col("loaded_at").cast("date").alias("posted_on"),
    )
    candidates_df = (
        _get_unposted_payments(tables, dealer, ["date_text", "amount_text"])
        .groupBy(
            parse_amount("amount_text").cast(amount_type).alias("amount"),
            parse_date_key("date_text").alias("paid_on"),
        )
        .agg(count("*").alias("candidates"), F.max("transaction_id").alias("candidate"))
    )
    days_before = explode(sequence(lit(0), lit(max_days))).alias("days_before")
    join_keys_df = (
        postings_df.select("amount", "posted_on")
        .distinct()
        .select("*", days_before)
        .withColumn("paid_on", date_sub("posted_on", "days_before"))
    )
    matches_df = (
        join_keys_df.join(candidates_df, ["amount", "paid_on"])
        .groupBy("amount", "posted_on")
        .agg(
            F.sum("candidates").alias("candidates"),
            F.max("candidate").alias("candidate"),
        )
    )
    return lookup_join(postings_df, matches_df, ["amount", "posted_on"], "left").select(
        "loaded_at",
        "posted_amount",
        coalesce_zero("candidates").alias("candidates"),
        when(col("candidates") == 1, col("candidate")).alias("transaction_id"),
    )


def unposted_payment_aging(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AGING_DATE,
    dealer: str = DEALER,
) -> DataFrame:
    """Sum each loan's unposted, unreversed payments by aging bucket.

    The older a payment is, the longer its borrower has gone without being credited.
    """
    columns = [
        "source_account",
        "date_text",
        "amount_text",
        "reversal_flag",
        "reversal_code",
    ]
    unposted_df = _get_unposted_payments(Tables.of(spark, source), dealer, columns)
    open_payments_df = unposted_df.where(
        is_unreversed() & is_numeric("amount_text")
    ).select(
        normalize_text("source_account").alias("source_account"),
        parse_amount("amount_text").alias("amount"),
        datediff(lit(as_of), parse_date_key("date_text")).alias("age"),
    )
    age = col("age")
    aging_buckets = {
        "up_to_30": age <= 30,
        "days_31_60": age.between(31, 60),
        "over_60": age > 60,
        "undated": age.isNull(),
    }
    return open_payments_df.groupBy("source_account").agg(
        count("*").alias("open_payments"),
        *[
            sum_or_zero(when(in_bucket, col("amount")), CENTS).alias(name)
            for name, in_bucket in aging_buckets.items()
        ],
    )


def posting_lag_percentiles(
    spark: SparkSession, source: Source, *, dealer: str = DEALER
) -> DataFrame:
    """Compute posted payment counts and posting lag percentiles, in seconds, per arrival week.

    The percentiles are exact. The lag is negative if a payment reached the ledger before the feed.
    """
    tables = Tables.of(spark, source)
    arrivals_df = (
        tables.payments.where(col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.min("loaded_at").alias("arrived_at"))
    )
    lags_df = arrivals_df.join(
        get_posted_ids(tables.postings, dealer), "transaction_id", "left"
    ).select(
        week_ending(col("arrived_at").cast("date")).alias("week_end"),
        seconds_between("arrived_at", "first_posted_at").alias("lag"),
    )
    percentiles_df = exact_percentiles(
        lags_df, "week_end", "lag", {f"lag_p{p}": p for p in (50, 90, 99)}
    )
    return percentiles_df.withColumnsRenamed(
        {"row_count": "payment_count", "value_count": "posted_count"}
    )
