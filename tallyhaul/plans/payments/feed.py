"""Validation, eligibility and duplicate detection rules for the payment feed."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit, struct, when

from tallyhaul.defaults import DEALER
from tallyhaul.functions.money import WHOLE_UNITS, is_numeric, round_amount
from tallyhaul.functions.text import (
    normalize_text,
    is_blank,
    equals_normalized,
    isin_normalized,
    concat_key,
)
from tallyhaul.session import run_concurrently
from tallyhaul.sources.folders import Folder
from tallyhaul.sources.stored import publish

AMOUNT_FIELDS = ("amount_text", "interest_text", "current_text")

# Rows that match on these fields may be duplicates of the same payment.
MATCH_FIELDS = ("date_text", "source_account", "amount_text")

# The servicer's codes for principal adjustments, and the lender's payment types.
ADJUSTMENT_CODES = ("ST", "RT")
DEBIT_ADJUSTMENT = "PRNDRADJ"
CREDIT_ADJUSTMENT = "PRNCRADJ"
PAYMENT = "PAYMENT"


@dataclass(frozen=True)
class FeedRules:
    """Configuration for processing the payment feed.

    Attributes:
        dealer: the dealer whose ledger postings correspond to this feed's payments.
        scale: the number of decimal places each amount is rounded to before summing.
        compare_fields: detect duplicates field by field instead of on a concatenated key.
        strict: fail if any row is quarantined. Applies only to jobs that write a quarantine.
    """

    dealer: str = DEALER
    scale: int = WHOLE_UNITS
    compare_fields: bool = False
    strict: bool = False


class MalformedFeedError(ValueError):
    """Raised in strict mode when the feed contains unparseable amounts."""


def has_parseable_amounts() -> Column:
    """Return whether every amount field is numeric or null. The result is never null."""
    return reduce(
        and_, [col(name).isNull() | is_numeric(name) for name in AMOUNT_FIELDS]
    )


def is_unreversed() -> Column:
    """Return whether a row is neither reversed nor a reversal of another row."""
    return is_blank("reversal_flag") & is_blank("reversal_code")


def applied_amount(scale: int = WHOLE_UNITS) -> Column:
    """Sum a parseable row's interest and current amounts, each rounded first.

    For example, 10.40 and 89.40 sum to 99 at the default scale.
    """
    return round_amount("interest_text", scale) + round_amount("current_text", scale)


def is_eligible(scale: int = WHOLE_UNITS) -> Column:
    """Return whether a row is parseable and unreversed, with a non-zero amount and applied amount.

    For `amount_text`, only the string '0' counts as zero.
    """
    all_numeric = reduce(and_, [is_numeric(name) for name in AMOUNT_FIELDS])
    return (
        is_unreversed()
        & ~equals_normalized("amount_text", "0")
        & all_numeric
        & (applied_amount(scale) != 0)
    )


def match_key(compare_fields: bool = False) -> Column:
    """Build the duplicate detection key. It is null, and never matches, if any field is null."""
    concatenated_key = concat_key(*MATCH_FIELDS)
    if not compare_fields:
        return concatenated_key
    struct_key = struct(*[normalize_text(name).alias(name) for name in MATCH_FIELDS])
    return when(concatenated_key.isNotNull(), struct_key)


def payment_type(scale: int = WHOLE_UNITS) -> Column:
    """Map a parseable row to the lender's type. An adjustment that rounds to zero is a payment."""
    is_adjustment = isin_normalized("txn_code", ADJUSTMENT_CODES)
    adjustment_amount = when(is_adjustment, round_amount("amount_text", scale))
    return (
        when(adjustment_amount > 0, DEBIT_ADJUSTMENT)
        .when(adjustment_amount < 0, CREDIT_ADJUSTMENT)
        .otherwise(PAYMENT)
    )


def malformed_reason() -> Column:
    """What is wrong with a row that is not readable: 'not numeric: amount_text, current_text'."""
    invalid_fields = concat_ws(
        ", ", *[when(~is_numeric(name), name) for name in AMOUNT_FIELDS]
    )
    return concat(lit("not numeric: "), invalid_fields)


def get_malformed_rows(payments: DataFrame) -> DataFrame:
    """Return rows with an unparseable amount, unchanged except for an added `reason` column."""
    return payments.where(~has_parseable_amounts()).withColumn(
        "reason", malformed_reason()
    )


def quarantine(payments: DataFrame, folder: Folder, rules: FeedRules) -> DataFrame:
    """Write malformed rows to `quarantine` and return them. In strict mode, raise if any exist."""
    target = folder / "quarantine"
    quarantined = publish(get_malformed_rows(payments), target)
    if rules.strict and (count := quarantined.count()):
        raise MalformedFeedError(
            f"{count} payment rows have unreadable amounts; see {target.path}"
        )
    return quarantined


def run_with_quarantine(
    payments: DataFrame, folder: Folder, rules: FeedRules, job: Callable[[], DataFrame]
) -> DataFrame:
    """Run `job` and quarantine malformed rows concurrently. In strict mode, quarantine first."""
    if rules.strict:
        quarantine(payments, folder, rules)
        return job()
    result, _ = run_concurrently(
        folder.spark, job, lambda: quarantine(payments, folder, rules)
    )
    return result
