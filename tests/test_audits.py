"""Tests for the audit jobs, using hand-computed expected results."""

from datetime import date, datetime

from tallyhaul.plans.audits import charges, integrity, repeats, trucks
from tests.support import to_multiset, payment, write_tables

EARLIER_WEEK = date(2017, 10, 28)
WEEK = date(2017, 11, 4)
BRANCHES = [(1, "North"), (2, "South")]


def run(dispatch_id, service_date, price, truck="T1", arrived_on=6):
    return (
        dispatch_id,
        service_date,
        truck,
        11,
        7,
        50,
        price,
        None,
        datetime(2017, 11, arrived_on),
    )


def test_outliers_exceed_ten_times_lower_median(spark, tmp_path):
    amounts = [0, 0, 0, None, 1, 2, -3, 4, 30, -31]
    source_dir = write_tables(
        tmp_path,
        charge_rates=[(1, 51)],
        charges=[(1, "dispatch", None, None, amount) for amount in amounts],
    )
    outliers_df = charges.charge_outliers(spark, source_dir).select(
        "client_rate", "typical_amount"
    )
    assert to_multiset(outliers_df) == to_multiset([(-31, 3)])


def test_integrity_audit_counts_rows_dropped_and_duplicated_by_join(spark, tmp_path):
    truck_names = [None, "T9", "T1", "t2 ", "T2"]
    source_dir = write_tables(
        tmp_path,
        dispatches=[run(1, WEEK, 1, name) for name in truck_names],
        trucks=[(None,), ("T1",), ("T2",), ("T2",), ("t2",)],
    )
    audit_df = integrity.reference_integrity_audit(spark, source_dir)
    assert audit_df.where("link = 'dispatches.truck_name'").first()[1:] == (
        5,
        1,
        1,
        1,
        2,
        7,
    )


def test_detects_overbilling_from_shared_truck_names_and_duplicate_rows(
    spark, tmp_path
):
    source_dir = write_tables(
        tmp_path,
        branches=BRANCHES,
        trucks=[("T1", 11, 1), ("T1", 11, 1), ("T1", 7, 2)],
        dispatches=[run(1, WEEK, 100)],
    )
    assert to_multiset(trucks.truck_name_overbilling(spark, source_dir)) == to_multiset(
        [(WEEK, "NORTH", 2, 1, 200, 100, 100), (WEEK, "SOUTH", 1, 0, 100, 0, 100)]
    )


def test_superseded_dispatch_is_overbilled_in_its_original_week(spark, tmp_path):
    rescheduled = [run(1, EARLIER_WEEK, 100), run(1, WEEK, 100, arrived_on=7)]
    repriced = [run(2, WEEK, 500), run(2, WEEK, 50, arrived_on=7)]
    source_dir = write_tables(
        tmp_path,
        branches=BRANCHES,
        trucks=[("T1", 11, 1)],
        dispatches=rescheduled + repriced,
    )
    assert to_multiset(
        repeats.repeated_dispatch_overbilling(spark, source_dir)
    ) == to_multiset(
        [
            (EARLIER_WEEK, "NORTH", 1, 0, 100, 0, 100),
            (WEEK, "NORTH", 3, 2, 650, 150, 500),
        ]
    )


def test_detects_join_fanout_from_duplicate_payment_and_account_keys(spark, tmp_path):
    source_dir = write_tables(
        tmp_path,
        payments=[payment(1), payment(1, reversal_flag="Y"), payment(2), payment(3)],
        accounts=[
            ("L1", "AC1"),
            ("L1", "AC2"),
            ("L2", "AC3"),
            ("l2", "AC3"),
            ("L3", "AC4"),
        ],
    )
    assert to_multiset(repeats.multiplied_payments(spark, source_dir)) == to_multiset(
        [(1, 2, 4, 40), (2, 1, 2, 20)]
    )


def test_detects_duplicate_withholdings_for_contractor_registered_twice(
    spark, tmp_path
):
    source_dir = write_tables(
        tmp_path,
        businesses=[(1, "IC1"), (2, "ic1 ")],
        compensation=[(1, WEEK, 10, None, 1), (2, WEEK, 20), (1, EARLIER_WEEK, 40)],
        insurance=[("IC1", 201710, 45, [EARLIER_WEEK, WEEK])],
    )
    result_df = repeats.repeated_withholdings(spark, source_dir)
    assert to_multiset(result_df) == to_multiset([(WEEK, "IC1", "compensation", 2, 31)])
