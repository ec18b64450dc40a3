"""Identify payments already posted to the lender's ledger."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhaul.defaults import DEALER
from tallyhaul.functions.money import parse_id
from tallyhaul.functions.text import is_blank, equals_normalized
from tallyhaul.sources.catalog import Source, Tables

# Sentinel value the ledger uses for a missing transaction id.
PLACEHOLDER = "NA"


def is_live(dealer: str) -> Column:
    """Return whether a posting belongs to the dealer and has not been reversed."""
    return equals_normalized("dealer_number", dealer) & is_blank("reversal_indicator")


def with_transaction_id(postings_df: DataFrame) -> DataFrame:
    """Parse `transaction_id` from the reference number and drop postings without one.

    This filters out the placeholder, by far the ledger's most frequent value, before any shuffle.
    """
    parsed_df = postings_df.withColumn("transaction_id", parse_id("reference_number"))
    return parsed_df.where(col("transaction_id").isNotNull())


def live_postings(postings_df: DataFrame, dealer: str) -> DataFrame:
    """Return the dealer's unreversed postings that have a valid `transaction_id`."""
    return with_transaction_id(postings_df.where(is_live(dealer)))


def get_posted_ids(postings_df: DataFrame, dealer: str) -> DataFrame:
    """Return one row per posted `transaction_id`, with `live_postings` and `first_posted_at`."""
    return (
        live_postings(postings_df, dealer)
        .groupBy("transaction_id")
        .agg(
            count("*").alias("live_postings"),
            F.min("loaded_at").alias("first_posted_at"),
        )
    )


def posted_payments(
    spark: SparkSession, source: Source, *, dealer: str = DEALER
) -> DataFrame:
    """Return the unreversed posting count and first posting time for each posted feed payment.

    These payments must not be resubmitted. A reversed posting does not cancel a live one.
    """
    tables = Tables.of(spark, source)
    feed_ids_df = tables.payments.select("transaction_id").distinct()
    return get_posted_ids(tables.postings, dealer).join(feed_ids_df, "transaction_id")
