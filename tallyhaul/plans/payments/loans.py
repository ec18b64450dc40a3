"""Loan-level reports on amounts omitted from uploads and on account mappings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from tallyhaul.functions.aggregates import cast_total, total
from tallyhaul.functions.money import CENTS, WHOLE_UNITS, parse_amount, round_amount
from tallyhaul.functions.text import normalize_text, is_blank
from tallyhaul.operators.components import find_component_roots
from tallyhaul.operators.joins import lookup_join
from tallyhaul.plans.payments.backlog import count_mappings_per_loan
from tallyhaul.plans.payments.feed import applied_amount, is_eligible
from tallyhaul.sources.catalog import Source, Tables
from tallyhaul.sources.scratch import materialize


def payment_rounding_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each loan's net difference from rounding submission amounts to whole units.

    A positive `drift` means that the rounded amounts add up to more than was paid.
    """
    eligible_df = Tables.of(spark, source).payments.where(is_eligible())
    loans_df = eligible_df.groupBy(
        normalize_text("source_account").alias("source_account")
    ).agg(
        count("*").alias("payment_rows"),
        F.sum(applied_amount(WHOLE_UNITS)).alias("rounded"),
        F.sum(applied_amount(CENTS)).alias("exact"),
    )
    return loans_df.select(
        "source_account",
        "payment_rows",
        cast_total("rounded", WHOLE_UNITS).alias("rounded_total"),
        cast_total("exact", CENTS).alias("exact_total"),
        cast_total(col("rounded") - col("exact"), CENTS).alias("drift"),
    )


def unapplied_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Sum each loan's eligible payment amounts applied to neither interest nor the balance.

    Upload records contain only those two components, so the rest is never reported to the lender.
    """
    eligible_df = Tables.of(spark, source).payments.where(is_eligible())
    paid = round_amount("amount_text", CENTS)
    applied = applied_amount(CENTS)
    return (
        eligible_df.where(paid != applied)
        .groupBy(normalize_text("source_account").alias("source_account"))
        .agg(
            count("*").alias("payment_rows"),
            total(paid, CENTS).alias("paid_total"),
            total(applied, CENTS).alias("applied_total"),
        )
        .withColumn(
            "unapplied", cast_total(col("paid_total") - col("applied_total"), CENTS)
        )
    )


def unmapped_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return loans whose payments cannot be submitted because they have no account mapping.

    The submission silently drops these payments, so this report lists the mappings to add.
    """
    tables = Tables.of(spark, source)
    loans_df = tables.payments.groupBy(
        normalize_text("source_account").alias("account_key")
    ).agg(
        count("*").alias("payment_rows"),
        total(parse_amount("amount_text"), CENTS).alias("amount_total"),
        F.min("loaded_at").alias("first_seen_at"),
        F.max("loaded_at").alias("last_seen_at"),
    )
    unmapped_df = loans_df.join(
        count_mappings_per_loan(tables.accounts), "account_key", "left_anti"
    )
    return unmapped_df.withColumnRenamed("account_key", "source_account")


def account_link_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Find connected components of loans that share account numbers, directly or transitively.

    The group id is the smallest loan id. Such links cause a payment to be submitted several times.
    """
    mappings_df = (
        Tables.of(spark, source)
        .accounts.where(~is_blank("source_account") & ~is_blank("account_number"))
        .select(
            normalize_text("source_account").alias("node"),
            normalize_text("account_number").alias("number"),
        )
        .distinct()
    )
    # Link each account number's loans to one representative (`holder`) to avoid all-pairs edges.
    representatives_df = mappings_df.groupBy("number").agg(
        F.min("node").alias("holder")
    )
    edges_df = materialize(
        lookup_join(mappings_df, representatives_df, "number").drop("number")
    )
    account_count = count_if(col("node") == col("holder")).alias("numbers_held")
    loans_df = (
        edges_df.groupBy("node")
        .agg(account_count)
        .join(find_component_roots(edges_df, "node", "holder"), "node", "left")
        .withColumn("group_id", coalesce("root", "node"))
    )
    groups_df = loans_df.groupBy("group_id").agg(
        count("*").alias("source_accounts"),
        F.sum("numbers_held").alias("account_numbers"),
    )
    members_df = loans_df.select(col("node").alias("source_account"), "group_id")
    return lookup_join(members_df, groups_df, "group_id")
