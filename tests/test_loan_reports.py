"""Tests for loan and payment reports against manually derived schemas and rows."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial

from tallyhaul.plans.payments import (
    backlog,
    history,
    ledger,
    loans,
    reconciliation,
    submission,
)
from tests.support import assert_result, payment, make_posting

day = partial(date, 2017, 11)
midnight = partial(datetime, 2017, 11)

IDENTITY_COLUMNS_DDL = (
    "transaction_id bigint, source_account string, date_text string, amount_text string"
)
COLLIDING_PAYMENTS = [
    payment(1, source_account="L1"),
    payment(None, source_account="l", amount_text="110 "),
    payment(3, source_account="L1", amount_text="10.00"),
    payment(4, source_account="L1", amount_text="10.00", reversal_flag="Y"),
    *[payment(5, date_text=None)] * 2,
]


def test_all_payments_with_duplicate_match_key_are_ambiguous(report):
    assert_result(
        report(backlog.ambiguous_payments, payments=COLLIDING_PAYMENTS),
        f"match_key string, copies bigint, {IDENTITY_COLUMNS_DDL}",
        ("20171101L110", 2, 1, "L1", "20171101", "10"),
        ("20171101L110", 2, None, "l", "20171101", "110 "),
    )


def test_payments_with_null_key_or_only_ineligible_duplicates_are_unambiguous(report):
    assert_result(
        report(backlog.unambiguous_payments, payments=COLLIDING_PAYMENTS),
        f"{IDENTITY_COLUMNS_DDL}, match_key string",
        (3, "L1", "20171101", "10.00", "20171101L110.00"),
        *[(5, "L5", None, "10", None)] * 2,
    )


def test_adjustment_type_depends_on_sign_of_rounded_amount(report):
    cases = [
        ("st ", "0.5"),
        ("RT", "-0.5"),
        ("ST", "0.49"),
        ("ST", None),
        (None, "5"),
        ("ST", "x"),
    ]
    payments = [
        payment(n, txn_code=code, amount_text=text)
        for n, (code, text) in enumerate(cases)
    ]
    assert_result(
        report(submission.classified_payments, payments=payments),
        "transaction_id bigint, txn_code string, amount_text string, payment_type string, "
        "payee_info string",
        (0, "st ", "0.5", "PRNDRADJ", "PRINCIPAL DEBIT ADJUSTMENT"),
        (1, "RT", "-0.5", "PRNCRADJ", "PRINCIPAL CREDIT ADJUSTMENT"),
        (2, "ST", "0.49", "PAYMENT", "LOAN PAYMENT"),
        (3, "ST", None, "PAYMENT", "LOAN PAYMENT"),
        (4, None, "5", "PAYMENT", "LOAN PAYMENT"),
    )


def test_submission_records_use_unvalidated_dates_and_absolute_amounts(report):
    payments = [
        payment(1, date_text="2017114", current_text="-9.5"),
        payment(2, date_text=None),
    ]
    common_fields = ("BLANK", "BLANK", "PAYMENT", "LOAN PAYMENT")
    assert_result(
        report(
            submission.submission_records,
            payments=payments,
            accounts=[("l1", "A"), ("L2", None)],
        ),
        "account_number string, transaction_date string, is_reversal int, amount decimal(19,0), "
        "reference bigint, comment string, deposit string, payment_type string, payee_info string",
        ("A", "2017-11-14", None, 9, 1, *common_fields),
        (None, None, None, 10, 2, *common_fields),
    )


def test_entire_account_is_assigned_to_batch_of_its_first_record(report):
    payments = [
        payment(n, source_account=loan, date_text=None)
        for n, loan in enumerate("aABbBC")
    ]
    assert_result(
        report(
            submission.account_batches, payments=payments, accounts=list(zip("ABC"))
        ),
        "source_account string, records bigint, batch int, was_split boolean",
        ("A", 2, 1, False),
        ("B", 3, 2, True),
        ("C", 1, 4, False),
    )


def test_only_active_postings_with_exact_id_match_are_counted(report):
    postings = [
        make_posting("1 ", loaded_at=midnight(3)),
        make_posting(1, loaded_at=midnight(4)),
        make_posting(1, reversal_indicator="R"),
        make_posting("02"),
        make_posting(2, reversal_indicator=None),
        make_posting(9),
    ]
    assert_result(
        report(
            ledger.posted_payments,
            payments=[*map(payment, [1, 1, 2])],
            postings=postings,
        ),
        "transaction_id bigint, live_postings bigint, first_posted_at timestamp_ntz",
        (1, 2, midnight(3)),
    )


def test_lags_truncate_toward_zero_and_are_null_for_weeks_without_postings(report):
    payments = [
        payment(n, loaded_at=midnight(load_day))
        for n, load_day in enumerate([4, 4, 4, 5])
    ]
    lags = {0: -1.9, 1: 2 * 86400}
    postings = [
        make_posting(n, loaded_at=midnight(4) + timedelta(0, lag))
        for n, lag in lags.items()
    ]
    assert_result(
        report(
            reconciliation.posting_lag_percentiles, payments=payments, postings=postings
        ),
        "week_end date, payment_count bigint, posted_count bigint, lag_p50 bigint, lag_p90 bigint, "
        "lag_p99 bigint",
        (day(4), 3, 2, -1, 172_800, 172_800),
        (day(11), 1, 0, None, None, None),
    )


def test_running_totals_use_latest_records_ordered_by_date_then_id(report):
    payments = [
        payment(1, source_account="l ", date_text="20171102", interest_text="-0.005"),
        payment(2, source_account="L", current_text="500"),
        payment(2, source_account="L", loaded_at=midnight(9)),
        payment(3, source_account="L", interest_text=None),
        payment(4, source_account=None),
    ]
    assert_result(
        report(history.account_running_totals, payments=payments),
        "transaction_id bigint, source_account string, payment_date date, "
        "applied_amount decimal(18,2), interest_to_date decimal(38,2), "
        "current_to_date decimal(38,2)",
        (2, "L", day(1), 10, 1, 9),
        (1, "L", day(2), Decimal("8.99"), Decimal("0.99"), 18),
    )


def test_near_duplicates_are_at_most_three_days_apart(report):
    cases = [
        ("01", "5"),
        ("04", "5.00"),
        ("08", "5"),
        ("08", None),
        ("09", "-5"),
        ("09", "-5"),
    ]
    payments = [
        payment(
            txn_id,
            source_account="L",
            date_text=f"201711{day_text}",
            amount_text=amount,
        )
        for txn_id, (day_text, amount) in enumerate(cases)
    ]
    assert_result(
        report(history.near_duplicate_payments, payments=payments),
        "transaction_id bigint, source_account string, payment_date date, amount decimal(18,2), "
        "previous_id bigint, days_apart int",
        (1, "L", day(4), 5, 0, 3),
    )


def test_rounding_drift_reflects_half_up_rounding(report):
    payments = [
        *[payment(1, source_account=None, interest_text="0.50", current_text="8.50")]
        * 2,
        payment(2, interest_text="10.40", current_text="89.49"),
        payment(3, interest_text="0.49", current_text="0.49"),
    ]
    assert_result(
        report(loans.payment_rounding_drift, payments=payments),
        "source_account string, payment_rows bigint, rounded_total decimal(38,0), "
        "exact_total decimal(38,2), drift decimal(38,2)",
        (None, 2, 20, 18, 2),
        ("L2", 1, 99, Decimal("99.89"), Decimal("-0.89")),
    )


def test_unapplied_amount_threshold_is_one_cent(report):
    payments = [
        payment(1, amount_text="10.004"),
        payment(2, source_account=None, amount_text="10.005"),
    ]
    assert_result(
        report(
            loans.unapplied_amounts, payments=[*payments, payment(3, amount_text=None)]
        ),
        "source_account string, payment_rows bigint, paid_total decimal(38,2), "
        "applied_total decimal(38,2), unapplied decimal(38,2)",
        (None, 1, Decimal("10.01"), 10, Decimal("0.01")),
    )


def test_account_mapping_ignores_null_join_keys_but_allows_null_account_numbers(report):
    payments = [
        payment(1),
        payment(2, source_account=None, amount_text="junk"),
        payment(3, source_account=" l1"),
        payment(4, source_account=" L1 ", reversal_flag="Y", loaded_at=midnight(7)),
    ]
    assert_result(
        report(
            loans.unmapped_accounts,
            payments=payments,
            accounts=[("l1 ", None), (None, "A")],
        ),
        "source_account string, payment_rows bigint, amount_total decimal(38,2), "
        "first_seen_at timestamp_ntz, last_seen_at timestamp_ntz",
        (None, 1, None, midnight(1), midnight(1)),
        (" L1", 2, 20, midnight(1), midnight(7)),
    )


def test_loans_are_linked_only_by_shared_account_numbers(report):
    accounts = [
        ("C", "x"),
        ("B", "X "),
        ("b", "Y"),
        ("A", "Y"),
        ("X", "A"),
        ("X", ""),
        ("D", None),
    ]
    assert_result(
        report(loans.account_link_groups, accounts=[*accounts, ("A", "")]),
        "source_account string, group_id string, source_accounts bigint, account_numbers bigint",
        *[(loan, "A", 3, 2) for loan in "ABC"],
        ("X", "X", 1, 1),
    )
