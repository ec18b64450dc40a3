"""Tests for the three weekly delivery reports, using hand-computed results for one week."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhaul.plans.billing.dispatches import issue_dispatch_billing
from tallyhaul.plans.billing.invoices import issue_location_invoice
from tallyhaul.plans.settlements.expenses import contractor_expenses
from tallyhaul.plans.settlements.lines import TabletFee, tablet_fee_lines
from tests.support import to_multiset, read_csv_lines, write_tables

SUNDAY, TUESDAY, FRIDAY, SATURDAY, NEXT_SUNDAY = (
    date(2024, 1, day) for day in (7, 9, 12, 13, 14)
)
RUN_DATE = date(2024, 1, 17)

TYPES = {
    1: "Credit",
    51: "Custom Quote",
    53: "Dock Delay 30",
    54: "Transfer/Dock Delay 1 Hour",
    63: "Stops Over $3000",
    64: "Other",
}

# Rate IDs are branch * 100 + charge type. The truck name T2 is duplicated, and the keys
# ('T1', 11) and ('T11', 1) collide when concatenated.
NETWORK_ROWS = {
    "branches": [
        (1, "North", 5, "East"),
        (2, "South", 5, "East"),
        (3, "West", 5, "East"),
    ],
    "businesses": [(10, "IC10")],
    "trucks": [("T1", 11, 1), ("T2", 11, 2), ("T2", 7, 2), ("T11", 1, 2)],
    "charge_rates": [
        (branch * 100 + charge_type, charge_type, name, branch)
        for branch in (1, 2, 3)
        for charge_type, name in TYPES.items()
    ],
}


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("deliveries"),
        **NETWORK_ROWS,
        dispatches=[
            (100, SUNDAY, "T1", 11, 10, "200.9", 500, 40),
            (101, SATURDAY, "t1 ", 11, 10, 201, 300, None),
            (102, TUESDAY, "T2", 11, 10, 301, 200, None),
            (103, NEXT_SUNDAY, "T1", 11, 10, 50, 999, 9),
            (104, TUESDAY, "T1", 11, 10, None, 100, None),
        ],
        stops=[(1, 100, 3), (2, 100, 7), (3, 101, 1)],
        charges=[
            (153, "dispatch", 100, None, 30),
            (254, "dispatch", 100, None, 60),
            (351, "dispatch", 101, None, 70),
            (163, "stop", None, 1, 15),
            (164, "stop", None, 2, 5),
            (101, "adjustment", None, None, -50, SATURDAY, True),
            (101, "adjustment", None, None, -7, FRIDAY, True),
            (201, "adjustment", None, None, 9, SATURDAY, False),
        ],
    )


@pytest.fixture(scope="module")
def settlements(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("settlements"),
        **NETWORK_ROWS,
        dispatches=[
            (1, SUNDAY, "T11", 1, 10),
            (2, FRIDAY, "T2", 7, 10),
            (3, FRIDAY, "T1", 11, 10),
        ],
        compensation=[
            (10, SATURDAY, 20, 0, None, 15, 300),
            (99, SATURDAY, 1, 1, 1, 1, 1),
        ],
        insurance=[
            ("IC10", 202401, 45, [SATURDAY, date(2024, 1, 20)]),
            ("IC99", 202401, 12, [SATURDAY]),
            ("IC10", 202312, 44, [date(2024, 1, 6)]),
        ],
    )


def test_dispatch_billing_reports_mileage_bands_and_exceptions(
    spark, deliveries, tmp_path
):
    issue_dispatch_billing(
        spark, deliveries, tmp_path, run_date=RUN_DATE, branch_ids=[1, 1, 2]
    )
    assert read_csv_lines(tmp_path / "billing") == (
        "WeekendDate,Name,Location,Id,BusinessId,Miles,0 to <201,201 to <251,251 to <301,Quote,"
        "NotDeliveryReason,Delayed (+30),Delayed (+60)",
        [
            "20240113,East,North,100,IC10,200.9,1,,,,2,1,1",
            "20240113,East,North,101,IC10,201.0,,1,,,,,",
            "20240113,East,North,104,IC10,,,,,,,,",
            "20240113,East,South,102,IC10,301.0,,,,2,,,",
        ],
    )


def test_branches_and_band_edges_are_configurable(spark, deliveries):
    billing_df = issue_dispatch_billing(
        spark, deliveries, run_date=RUN_DATE, branch_ids=[2], edges=[0, 400]
    )
    assert to_multiset(
        billing_df.select("dispatch_id", "miles_0_400", "quote")
    ) == to_multiset([(102, 2, None)])


def test_charges_are_invoiced_to_rate_location_if_it_has_deliveries(
    spark, deliveries, tmp_path
):
    issue_location_invoice(spark, deliveries, tmp_path, run_date=RUN_DATE)
    assert read_csv_lines(tmp_path / "invoice") == (
        "Location,Delivery Subtotal,#Trucks,Custom Quote,Off Day Loading,"
        "Transfer/Dock Delay 1 Hour,Stops Over $3000,Guarantees",
        ["North,900.0000,3,,,,15.0000,40.0000", "South,400.0000,2,,,60.0000,,"],
    )


def test_adjusted_invoice_includes_adjustments(spark, deliveries):
    invoice_df = issue_location_invoice(
        spark, deliveries, run_date=RUN_DATE, adjusted=True
    )
    totals_df = invoice_df.select("location", "invoice_adjustments", "invoice_total")
    assert to_multiset(totals_df) == to_multiset(
        [("North", -50, 850), ("South", None, None)]
    )


def test_invoice_filters_by_instance_and_division(spark, deliveries):
    assert issue_location_invoice(
        spark, deliveries, run_date=RUN_DATE, instance=7
    ).isEmpty()
    invoice_df = issue_location_invoice(
        spark, deliveries, run_date=RUN_DATE, division=4
    )
    assert to_multiset(invoice_df.select("stops_over_3000")) == to_multiset(
        [(None,), (None,)]
    )


def test_all_seven_charge_types_produce_import_lines(spark, settlements, tmp_path):
    lines_df = contractor_expenses(spark, settlements, tmp_path, week_end=SATURDAY)
    assert to_multiset(
        lines_df.select("business_code", "ar_account", "price")
    ) == to_multiset(
        [
            ("IC10", "Debt Payback", 20),
            ("IC10", "Vehicle Security Deposit", 0),
            ("IC10", "IC Deposits:CPB", None),
            ("IC10", "Administration Fee", 15),
            ("IC10", "Vehicle Expense", 300),
            ("IC10", "IC Receivables:Tablets", 5),
            ("IC10", "IC Receivables:Tablets", 10),
            ("IC10", "IC Receivables:Insurance-WC", 45),
            ("IC99", "IC Receivables:Insurance-WC", 12),
        ]
    )
    header, csv_lines = read_csv_lines(tmp_path / "expenses")
    assert (
        header
        == "RefNumber,BusinessId,Transaction Date,Description,Item,Price,AR Account,Class"
    )
    assert csv_lines[-1] == (
        "WE 01/13/2024,IC99,01/13/2024,Settlements - Workers Compensation,"
        "CMS - IC Exp-Insurance-WC,12.0000,IC Receivables:Insurance-WC,"
        "Contractor Expense Passthrough"
    )


@pytest.mark.parametrize(
    ("fee", "expected"),
    [
        (TabletFee(rate=Decimal("2.5")), [("North", Decimal("2.5")), ("South", 5)]),
        (TabletFee(exempt_instance=7), [("North", 10), ("South", 10)]),
        (TabletFee(exact_truck=True), [("South", 10)]),
    ],
)
def test_tablet_fee_is_configurable(spark, settlements, fee, expected):
    lines_df = tablet_fee_lines(spark, settlements, fee=fee)
    assert to_multiset(lines_df.select("location", "price")) == to_multiset(expected)
