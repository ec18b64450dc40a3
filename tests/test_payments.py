"""Tests for the payment jobs against manually calculated results."""

import json
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest

from tallyhaul.plans.payments import (
    backlog,
    history,
    reconciliation,
    submission,
    validation,
)
from tallyhaul.plans.payments.feed import FeedRules, MalformedFeedError
from tallyhaul.plans.payments.status import payment_status_merge
from tallyhaul.plans.payments.submission import (
    ExportMismatchError,
    Payees,
    payment_submission,
)
from tallyhaul.sources.catalog import Tables
from tallyhaul.sources.folders import Folder
from tallyhaul.sources.formats import Csv
from tallyhaul.sources.schemas import SchemaMismatch
from tallyhaul.sources.stored import StoredTable
from tests.support import (
    to_multiset,
    read_csv_lines,
    payment,
    make_posting,
    write_tables,
)

RULES = FeedRules(dealer="D1")

# Maps each feed row to its expected disposition.
FEED = {
    (1, "001", "20240108", "100", "10.40", "89.40", "", "", "PY"): "pending",
    (2, "001", "20240109", "50", "0", "50", "", "", "PY"): "posted",
    (3, "001", "20240109", "50", "0", "50", "", "", "PY"): "ambiguous",
    (4, "002", "20240108", "25", "0", "25", "", "", "st"): "pending",
    (5, "002", "20240109", "-25", "0", "-24.50", "", "", "RT"): "pending",
    (6, "002", "20240110", "0.40", "1", "0", "", "", "ST"): "pending",
    (7, "003", "20240108", "0", "5", "5", "", "", "PY"): "ineligible",
    (8, "003", "20240109", "0.00", "5", "5", " ", "", "PY"): "pending",
    (9, "003", "20240110", "1", "0.40", "0.40", "", "", "PY"): "ineligible",
    (10, "001", "20240108", "100", "10", "90", "Y", "", "PY"): "ineligible",
    (11, "003", "20240111", "7", "0", "7", "", None, "PY"): "ineligible",
    (12, "003", None, "8", "0", "8", "", "", "PY"): "pending",
    (13, "003", None, "8", "0", "8", "", "", "PY"): "pending",
    (14, "004", "20240108", "9", "0", "9", "", "", "PY"): "no_account",
    (15, "003", "20240112", "6", "0", "6", "", "", "PY"): "posted",
    (16, "003", "20240113", "1e2", "0", "", "", "", "PY"): "malformed",
    (None, "003", "20240114", "4", "0", "4", "", "", "PY"): "no_id",
}
LEDGER = [
    ("2", "D1", ""),
    ("15", "D1", ""),
    ("4", "D1", "R"),
    ("5", "D2", ""),
    ("NA", "D1", ""),
]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    accounts = [("001", "AC1"), ("002", "AC2"), ("003", "AC3")]
    folder = tmp_path_factory.mktemp("payments")
    return write_tables(folder, payments=list(FEED), postings=LEDGER, accounts=accounts)


def stored(spark, path):
    return StoredTable(Folder(spark, str(path)))


def test_assigns_expected_disposition_to_each_row(spark, source):
    result_df = backlog.payment_disposition(spark, source, rules=RULES)
    expected = [(row[0], disposition) for row, disposition in FEED.items()]
    assert to_multiset(
        result_df.select("transaction_id", "disposition")
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("batch", "expected"),
    [
        (1, [(1, 99, "PAYMENT", "pay"), (4, 25, "PRNDRADJ", "debit")]),
        (2, [(5, 25, "PRNCRADJ", "credit"), (6, 1, "PAYMENT", "pay")]),
        (3, [(8, 10, "PAYMENT", "pay"), (12, 8, "PAYMENT", "pay")]),
    ],
)
def test_submission_rounds_classifies_and_batches_records(
    spark, source, batch, expected
):
    payees = Payees("pay", "debit", "credit")
    records_df = payment_submission(
        spark, source, rules=RULES, payees=payees, batch=batch
    )
    assert to_multiset(
        records_df.select("reference", "amount", "payment_type", "payee_info")
    ) == to_multiset(expected)


def test_submission_uploads_last_batch_and_quarantines_malformed_rows(
    spark, source, tmp_path
):
    payment_submission(spark, source, tmp_path, rules=RULES)
    assert read_csv_lines(tmp_path / "upload") == (
        "AccountNumber,TRDATE,IsReversal,Amount,Reference,Comment,Deposit,PaymentType,PayeeInfo,"
        "Batch",
        ["AC3,,,8,13,BLANK,BLANK,PAYMENT,LOAN PAYMENT,4"],
    )
    quarantined_df = (
        stored(spark, tmp_path / "quarantine").read().select("amount_text", "reason")
    )
    assert to_multiset(quarantined_df) == to_multiset(
        [("1e2", "not numeric: amount_text, current_text")]
    )


def test_strict_mode_fails_before_upload(spark, source, tmp_path):
    with pytest.raises(MalformedFeedError, match="1 payment rows"):
        payment_submission(spark, source, tmp_path, rules=FeedRules(strict=True))
    assert not (tmp_path / "upload").exists()


def test_rejects_out_of_range_batch_number(spark, source):
    with pytest.raises(ValueError, match="no batch 3 among 2"):
        payment_submission(spark, source, batches=2, batch=3)


def test_cent_precision_changes_eligibility_amounts_and_types(spark, source):
    records = submission.payment_submission_cents(
        spark, source, dealer=RULES.dealer
    ).collect()
    by_reference = {row.reference: (row.amount, row.payment_type) for row in records}
    assert by_reference[1] == (Decimal("99.80"), "PAYMENT")
    assert by_reference[6] == (Decimal("1.00"), "PRNDRADJ")
    assert by_reference[9] == (Decimal("0.80"), "PAYMENT")


@pytest.mark.parametrize(("compare_fields", "pending"), [(False, 0), (True, 2)])
def test_compare_fields_avoids_concatenated_key_collision(
    spark, tmp_path, compare_fields, pending
):
    feed = [
        payment(1, amount_text="10"),
        payment(2, source_account="L", amount_text="110"),
    ]
    tables = write_tables(tmp_path, payments=feed, accounts=[("L1", "A"), ("L", "B")])
    rules = FeedRules(compare_fields=compare_fields)
    assert backlog.pending_payments(spark, tables, rules=rules).count() == pending


def test_export_is_partitioned_by_batch_and_overwritten_on_rerun(
    spark, source, tmp_path
):
    submission.payment_batch_export(spark, source, tmp_path, rules=RULES)
    totals_df = submission.payment_batch_export(
        spark, source, tmp_path, rules=RULES, batches=2
    )
    assert to_multiset(totals_df) == to_multiset(
        [(1, 4, 2, 1, 1, 150, 2), (2, 3, 3, 0, 0, 26, 1)]
    )

    (manifest,) = (tmp_path / "batches").rglob("*.json")
    entries = json.loads(manifest.read_text())["batches"]
    counts = {entry["folder"]: entry["record_count"] for entry in entries}
    assert counts == {"batch_number=1": 4, "batch_number=2": 3}
    assert {
        path.name for path in (tmp_path / "batches").iterdir() if path.is_dir()
    } == set(counts)
    exported_df = spark.read.csv(
        str(tmp_path / "batches"), header=True, inferSchema=True
    )
    expected = [(1, 1), (4, 1), (5, 1), (6, 1), (8, 2), (12, 2), (13, 2)]
    assert to_multiset(exported_df.select("Reference", "Batch")) == to_multiset(
        expected
    )
    assert exported_df.where("Batch <> batch_number").isEmpty()


def test_incomplete_export_is_not_published(spark, source, tmp_path, monkeypatch):
    export = partial(submission.payment_batch_export, spark, source, rules=RULES)
    export(tmp_path / "again")
    writer = Csv.writer
    monkeypatch.setattr(
        Csv, "writer", lambda csv, df: writer(csv, df.where("reference <> 8"))
    )
    for output in ("first", "again"):
        with pytest.raises(ExportMismatchError):
            export(tmp_path / output)
    assert not (tmp_path / "first/batches").exists()
    assert len(read_csv_lines(tmp_path / "again/batches")[1]) == 7


def test_eligible_payments_are_queryable_by_name(spark, source):
    backlog.eligible_payments(spark, source)
    staged_df = spark.sql(
        "SELECT applied_amount FROM eligible_payments WHERE transaction_id = 5"
    )
    assert to_multiset(staged_df) == to_multiset([(-25,)])


def test_validation_stores_findings_and_counts(spark, source, tmp_path):
    assert validation.payment_validation(spark, source, tmp_path).count() == 6
    assert to_multiset(
        stored(spark, tmp_path / "finding_counts").read()
    ) == to_multiset(
        [
            ("transaction_id", "missing", 1),
            ("date_text", "missing", 2),
            ("reversal_code", "missing", 1),
            ("amount_text", "malformed", 1),
            ("current_text", "malformed", 1),
        ]
    )


def test_validation_checks_schema_first(spark, source):
    missing_column_df = Tables.of(spark, source).payments.drop("txn_code")
    with pytest.raises(SchemaMismatch, match="payments.txn_code is missing"):
        validation.payment_validation(spark, {"payments": missing_column_df})


def test_load_time_ties_are_broken_by_date_before_amount(spark, tmp_path):
    feed = [
        payment(1, amount_text="9"),
        payment(1, date_text="20171102", amount_text="8"),
    ]
    tables = write_tables(
        tmp_path, payments=feed, postings=[make_posting(1, reversal_indicator="R")]
    )
    status_df = payment_status_merge(spark, tables).select(
        "amount_text", "status", "updated_at"
    )
    assert to_multiset(status_df) == to_multiset(
        [("8", "reversed", datetime(2017, 11, 2))]
    )
    assert reconciliation.ledger_reconciliation(spark, tables).first().paid_amount == 8


def test_reversal_matches_latest_preceding_flagged_payment(spark, tmp_path):
    def payment_on(day, transaction_id, **fields):
        return payment(
            transaction_id, source_account="L", date_text=f"201711{day:02}", **fields
        )

    flagged = [
        payment_on(day, n, reversal_flag="y")
        for n, day in {1: 3, 2: 5, 3: 5, 4: 9}.items()
    ]
    reversals = [
        payment_on(day, n, amount_text="-10.0", reversal_code="PY")
        for n, day in [(5, 7), (6, 2)]
    ]
    result_df = history.reversal_matching(
        spark, write_tables(tmp_path, payments=flagged + reversals)
    )
    pairs_df = result_df.select("reversal_id", "original_id", "days_later")
    assert to_multiset(pairs_df) == to_multiset([(5, 3, 2), (6, None, None)])


def test_placeholder_posting_matches_only_a_unique_candidate(spark, tmp_path):
    feed = [payment(1), payment(2, date_text="20171102"), payment(3)]
    placeholders = [
        make_posting("NA", loaded_at=datetime(2017, 11, day)) for day in (8, 9, 10)
    ]
    tables = write_tables(
        tmp_path, payments=feed, postings=[make_posting(3), *placeholders]
    )
    result_df = reconciliation.placeholder_posting_match(spark, tables).orderBy(
        "loaded_at"
    )
    assert [row[2:] for row in result_df.collect()] == [(2, None), (1, 2), (0, None)]


def test_aging_bucket_upper_bounds_are_inclusive(spark, tmp_path):
    amounts = {
        "20180401": 1,
        "20180301": 2,
        "20180228": 4,
        "20180130": 8,
        "20180129": 16,
        "": 32,
    }
    feed = [
        payment(amount, source_account="L", date_text=day, amount_text=str(amount))
        for day, amount in amounts.items()
    ]
    tables = write_tables(tmp_path, payments=feed)
    aging_df = reconciliation.unposted_payment_aging(
        spark, tables, as_of=date(2018, 3, 31)
    )
    assert to_multiset(aging_df) == to_multiset([("L", 6, 3, 12, 16, 32)])
