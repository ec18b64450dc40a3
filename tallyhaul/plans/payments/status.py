"""Maintain a payment status table from incremental loads of the feed and the ledger."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tallyhaul.defaults import DEALER, LOAD_CUTOFFS
from tallyhaul.functions.text import is_blank, equals_normalized
from tallyhaul.operators.grouping import union_by_name
from tallyhaul.periods import Load, split_load_windows
from tallyhaul.plans.loads import merge_loads
from tallyhaul.plans.payments.ledger import with_transaction_id
from tallyhaul.sources.catalog import Source, Tables
from tallyhaul.sources.scratch import Output, resolve_output_folder


def payment_status_merge(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    loads: Sequence[Load] = split_load_windows(LOAD_CUTOFFS),
    dealer: str = DEALER,
) -> DataFrame:
    """Upsert the loads and return each payment's status: posted, reversed or unposted.

    Loads can be merged in any order. The stored table also holds IDs seen only in the ledger,
    which are excluded from the result until their payment arrives.
    """
    tables = Tables.of(spark, source)

    def get_load_updates(load: Load) -> DataFrame:
        in_window = load.holds()
        return _build_status_updates(
            tables.payments.where(in_window), tables.postings.where(in_window), dealer
        )

    folder = resolve_output_folder(spark, output) / "status"
    merged = merge_loads(
        folder,
        "transaction_id",
        loads,
        get_load_updates,
        _merge_updates_by_id,
        "updated_at",
    )
    status = (
        when(col("live"), "posted").when(~col("live"), "reversed").otherwise("unposted")
    )
    return merged.where(col("payment").isNotNull()).select(
        "transaction_id",
        "payment.source_account",
        "payment.amount_text",
        status.alias("status"),
        "updated_at",
    )


def _build_status_updates(
    payments: DataFrame, postings: DataFrame, dealer: str
) -> DataFrame:
    """Build update rows whose column-wise maximum per transaction ID gives the current state."""
    updated_at = col("loaded_at").alias("updated_at")
    payment = struct("loaded_at", "source_account", "date_text", "amount_text").alias(
        "payment"
    )
    payments_with_id = payments.where(col("transaction_id").isNotNull())
    dealer_postings = with_transaction_id(
        postings.where(equals_normalized("dealer_number", dealer))
    )
    return union_by_name(
        payments_with_id.select("transaction_id", updated_at, payment),
        dealer_postings.select(
            "transaction_id", updated_at, is_blank("reversal_indicator").alias("live")
        ),
    )


def _merge_updates_by_id(news: DataFrame) -> DataFrame:
    max_exprs = [F.max(name).alias(name) for name in ("updated_at", "payment", "live")]
    return news.groupBy("transaction_id").agg(*max_exprs)
