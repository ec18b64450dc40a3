"""Identify payments pending submission and the reasons other payments are excluded.

Status is determined per transaction id, so rows that share an id are included or excluded together.
An id is pending if it is not in the ledger and has an eligible row with no eligible duplicate.

A single pass can evaluate several cutoffs. Each covers the rows that arrived before it, or all rows
if it is None. A set of cutoffs is encoded as a bitmask, with the lowest bit for the first cutoff.
"""

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import partial, reduce
from operator import add, or_
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    col,
    count_if,
    getbit,
    lit,
    max_by,
    when,
)

from tallyhaul.functions.aggregates import coalesce_zero
from tallyhaul.functions.text import normalize_text
from tallyhaul.operators.grouping import union_by_name
from tallyhaul.operators.joins import lookup_join
from tallyhaul.periods import Load
from tallyhaul.plans.payments import feed
from tallyhaul.plans.payments.feed import FeedRules
from tallyhaul.plans.payments.ledger import live_postings
from tallyhaul.sources.catalog import Source, Tables
from tallyhaul.sources.scratch import Output, materialize, resolve_output_folder
from tallyhaul.sources.stored import publish

# Processing stages, in order. An id's stage is the maximum across its rows and postings.
_ELIGIBLE, _CLEAN, _POSTED = 1, 2, 3

_IDENTITY_COLUMNS = ("transaction_id", "source_account", "date_text", "amount_text")

# Maximum cutoffs per pass. Each needs one bit of an integer mask and one counter per key.
MOST_CUTOFFS = 16


def get_unambiguous_ids(
    payments: DataFrame, rules: FeedRules, cutoffs: Sequence[datetime | None] = (None,)
) -> DataFrame:
    """Return the ids of eligible rows with no duplicate as of the cutoffs in the `clean_at` mask.

    All copies of a duplicated row are excluded. A unique key has a single id, taken from the row
    visible at the most cutoffs, so the aggregation can return it without joining back.
    Rows with a null key are grouped by id instead, so all of them are retained.
    """
    eligible = _filter_visible_rows(payments, cutoffs).where(
        feed.is_eligible(rules.scale)
    )
    keyed = eligible.withColumn("match_key", feed.match_key(rules.compare_fields))
    is_null_key = col("match_key").isNull()
    # Identical cutoffs use the same bit so that Spark computes a single count for them.
    counts = [
        count_if(getbit("seen_at", lit(cutoffs.index(ts))) == 1) for ts in cutoffs
    ]
    clean_mask = _to_bitmask(
        (count == 1) | (is_null_key & (count > 1)) for count in counts
    )
    first_id = max_by("transaction_id", "seen_at")
    return (
        keyed.groupBy("match_key", when(is_null_key, col("transaction_id")))
        .agg(first_id.alias("transaction_id"), clean_mask.alias("clean_at"))
        .where(col("clean_at") != 0)
        .select("transaction_id", "clean_at")
    )


def get_pending_rows(
    payments: DataFrame,
    postings: DataFrame,
    rules: FeedRules,
    sent: DataFrame | None = None,
    *,
    among: DataFrame | None = None,
    cutoffs: Sequence[datetime | None] = (None,),
    with_backlog: bool = False,
) -> DataFrame:
    """Return parseable rows for pending ids, with the normalized source account as `account_key`.

    Ids in `sent` are in flight to the ledger and are treated as posted. `among` restricts the
    result to its ids, but duplicate detection still covers the entire feed.

    A row pending at any cutoff is returned once. `turn` is the index of the first such cutoff.
    `is_late` is true if the id was pending at an earlier cutoff, before the row arrived.

    `with_backlog` appends a final cutoff that covers all rows and ignores `sent`. Rows pending at
    that cutoff are flagged `in_backlog`, regardless of their `turn`.
    """
    sent_mask = lit(2 ** len(cutoffs) - 1)
    if with_backlog:
        cutoffs = [*cutoffs, None]
    posted = live_postings(_filter_visible_rows(postings, cutoffs), rules.dealer)
    posted = posted.select("transaction_id", col("seen_at").alias("posted_at"))
    if sent is not None:
        posted = posted.union(sent.select("transaction_id", sent_mask))
    pending_mask = bit_or("clean_at").bitwiseAND(
        bitwise_not(coalesce_zero(bit_or("posted_at")))
    )
    pending_ids = (
        union_by_name(get_unambiguous_ids(payments, rules, cutoffs), posted)
        .groupBy("transaction_id")
        .agg(pending_mask.alias("pending_at"))
        .where(col("pending_at") != 0)
    )
    if among is not None:
        # Materialize the ids so Spark knows their size and can avoid shuffling the feed if small.
        pending_ids = materialize(
            lookup_join(pending_ids, among, "transaction_id", "left_semi")
        )
    parseable = _filter_visible_rows(payments, cutoffs).where(
        feed.has_parseable_amounts()
    )
    due_mask = col("pending_at").bitwiseAND(col("seen_at"))
    pending = lookup_join(parseable, pending_ids, "transaction_id").where(due_mask != 0)
    in_backlog = (getbit(due_mask, lit(len(cutoffs) - 1)) == 1).alias("in_backlog")
    return pending.select(
        *payments.columns,
        normalize_text("source_account").alias("account_key"),
        _lowest_set_bit_index(due_mask).alias("turn"),
        (
            _lowest_set_bit_index(due_mask) > _lowest_set_bit_index(col("pending_at"))
        ).alias("is_late"),
        *([in_backlog] if with_backlog else []),
    )


def _filter_visible_rows(
    df: DataFrame, cutoffs: Sequence[datetime | None]
) -> DataFrame:
    """Keep rows visible at any cutoff, adding a `seen_at` bitmask of those cutoffs."""
    predicates = [Load(end=cutoff).holds() for cutoff in cutoffs]
    return df.where(reduce(or_, predicates)).withColumn(
        "seen_at", _to_bitmask(predicates)
    )


def _to_bitmask(flags: Iterable[Column]) -> Column:
    return reduce(
        add, [when(flag, 2**bit).otherwise(0) for bit, flag in enumerate(flags)]
    )


def _lowest_set_bit_index(mask: Column) -> Column:
    """Return the index of the lowest set bit."""
    return bit_count(mask.bitwiseAND(-mask) - 1)


def with_account_numbers(pending: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the lender's `account_number`, returning each pending row once per account mapping."""
    mappings = accounts.select(
        normalize_text("source_account").alias("account_key"), "account_number"
    )
    return lookup_join(pending, mappings, "account_key")


def filter_mapped_payments(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Keep payments whose loan has an account mapping, without duplicating rows."""
    join_key = normalize_text("source_account").alias("account_key")
    keyed = payments.select("*", join_key)
    account_keys = accounts.select(join_key)
    return lookup_join(keyed, account_keys, "account_key", "left_semi").drop(
        "account_key"
    )


def get_mapped_backlog(
    tables: Tables,
    rules: FeedRules,
    among: DataFrame | None = None,
    *,
    payments: DataFrame | None = None,
    **kwargs: Any,
) -> DataFrame:
    """Return each pending row once per account mapping, optionally limited to the ids in `among`.

    `payments` is the feed with extra passthrough columns. `kwargs` is passed to `get_pending_rows`.
    """
    payments = tables.payments if payments is None else payments
    pending = get_pending_rows(payments, tables.postings, rules, among=among, **kwargs)
    return with_account_numbers(pending, tables.accounts)


def count_mappings_per_loan(accounts: DataFrame) -> DataFrame:
    """Return one row per `account_key`, with the loan's mapping count as `mappings`."""
    by_loan = accounts.groupBy(normalize_text("source_account").alias("account_key"))
    return by_loan.agg(F.count("*").alias("mappings"))


def _get_max_stage(ids_by_stage: dict[int, DataFrame]) -> DataFrame:
    stage_dfs = [
        ids.select("transaction_id", lit(stage).alias("stage"))
        for stage, ids in ids_by_stage.items()
    ]
    return (
        union_by_name(*stage_dfs)
        .groupBy("transaction_id")
        .agg(F.max("stage").alias("stage"))
    )


def eligible_payments(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    rules: FeedRules = FeedRules(),
) -> DataFrame:
    """Stage non-zero, unreversed payments with their applied amount and payment type.

    The result is written to storage and registered as the `eligible_payments` temp view.
    """
    payments = Tables.of(spark, source).payments
    folder = resolve_output_folder(spark, output)
    eligible = payments.where(feed.is_eligible(rules.scale)).select(
        *_IDENTITY_COLUMNS,
        feed.applied_amount(rules.scale).alias("applied_amount"),
        feed.payment_type(rules.scale).alias("payment_type"),
    )
    publish_eligible = partial(publish, eligible, folder / "eligible")
    staged = feed.run_with_quarantine(payments, folder, rules, publish_eligible)
    staged.createOrReplaceTempView("eligible_payments")
    return staged


def ambiguous_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Return all eligible rows withheld as duplicates on date, account and amount.

    These need manual review because the feed cannot distinguish two identical payments from one
    payment sent twice. Duplicates that are already posted are counted too.
    """
    duplicates = _join_duplicate_keys(Tables.of(spark, source).payments, "inner")
    return duplicates.select("match_key", "copies", *_IDENTITY_COLUMNS)


def unambiguous_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Return eligible rows, excluding every row with a duplicated match key.

    A row with a null date or account has a null key, never counts as a duplicate and is retained.
    """
    unambiguous = _join_duplicate_keys(Tables.of(spark, source).payments, "left_anti")
    return unambiguous.select(*_IDENTITY_COLUMNS, "match_key")


def _join_duplicate_keys(payments: DataFrame, how: str) -> DataFrame:
    keyed = payments.where(feed.is_eligible()).withColumn("match_key", feed.match_key())
    key_counts = keyed.groupBy("match_key").agg(F.count("*").alias("copies"))
    return lookup_join(keyed, key_counts.where(col("copies") > 1), "match_key", how)


def pending_payments(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    rules: FeedRules = FeedRules(),
) -> DataFrame:
    """Publish the full backlog of unambiguous, unposted payments with the lender's account number.

    These are the rows the next submission would upload, with their original feed values.
    """
    tables = Tables.of(spark, source)
    folder = resolve_output_folder(spark, output)
    backlog = get_mapped_backlog(tables, rules).select(
        "transaction_id",
        "source_account",
        "account_number",
        "date_text",
        "amount_text",
        "txn_code",
    )
    publish_backlog = partial(publish, backlog, folder / "pending")
    return feed.run_with_quarantine(tables.payments, folder, rules, publish_backlog)


def payment_disposition(
    spark: SparkSession, source: Source, *, rules: FeedRules = FeedRules()
) -> DataFrame:
    """Label each feed row with the first reason it is excluded from submission, or 'pending'.

    Use this to trace the outcome of a payment. The reasons, in order of precedence, are
    'malformed', 'no_id', 'posted', 'ineligible', 'ambiguous' and 'no_account'.
    """
    tables = Tables.of(spark, source)
    stages = _get_max_stage(
        {
            _ELIGIBLE: tables.payments.where(feed.is_eligible(rules.scale)),
            _CLEAN: get_unambiguous_ids(tables.payments, rules),
            _POSTED: live_postings(tables.postings, rules.dealer),
        }
    )
    output_columns = ["transaction_id", "source_account", "loaded_at"]
    df = tables.payments.select(
        *output_columns, feed.has_parseable_amounts().alias("readable")
    )
    df = lookup_join(df, stages, "transaction_id", "left")
    df = df.withColumn("account_key", normalize_text("source_account"))
    df = lookup_join(
        df, count_mappings_per_loan(tables.accounts), "account_key", "left"
    )
    disposition = (
        when(~col("readable"), "malformed")
        .when(col("transaction_id").isNull(), "no_id")
        .when(col("stage") == _POSTED, "posted")
        .when(col("stage").isNull(), "ineligible")
        .when(col("stage") == _ELIGIBLE, "ambiguous")
        .when(col("mappings").isNull(), "no_account")
        .otherwise("pending")
    )
    return df.select(*output_columns, disposition.alias("disposition"))
