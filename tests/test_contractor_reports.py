"""Tests for the contractor reports, using hand-computed expected schemas and rows."""

from datetime import date, datetime

from tallyhaul.plans.settlements import contractors, expenses
from tests.support import assert_result

FRIDAY, SATURDAY, SUNDAY, NEXT = (date(2017, 11, day) for day in (3, 4, 5, 11))
MONEY = "decimal(38,4)"

INPUT_ROWS = {
    "businesses": [(1, "ic"), (2, "IC "), (3, None)],
    "branches": [(1, "North")],
    "trucks": [("T1", 7, 1)],
    "dispatches": [
        (1, SATURDAY, "T1", 7, 1),
        (2, SUNDAY, "T", 17, 2),
        (3, None, "T1", 7, 1),
    ],
    "compensation": [
        (1, SATURDAY, 10, 20, None, 1, 100),
        (1, FRIDAY, None, -50, 4),
        (3, FRIDAY),
        (1, None, 999),
        (9, SATURDAY, 999),
    ],
    "insurance": [("Ic", 201710, 30, [SATURDAY, None]), ("Ic", 201711, 999, [])],
}


def test_statements_use_stored_week_ends_and_treat_nulls_as_zero(report):
    amount_columns = "payback vehicle_deposit bond_deposit admin_fee truck_amount tablets insurance total"
    assert_result(
        report(contractors.contractor_statements, **INPUT_ROWS),
        "week_end date, business_code string, "
        + ", ".join(f"{name} {MONEY}" for name in amount_columns.split()),
        (FRIDAY, "IC", 0, -50, 4, 0, 0, 0, 0, -46),
        (FRIDAY, None, 0, 0, 0, 0, 0, 0, 0, 0),
        (SATURDAY, "IC", 10, 20, 0, 1, 100, 5, 30, 166),
        (NEXT, "IC", 0, 0, 0, 0, 0, 5, 0, 5),
    )


def test_running_balances_ignore_nulls_and_can_be_negative(report):
    assert_result(
        report(contractors.contractor_deposit_balances, **INPUT_ROWS),
        f"business_uid bigint, business_code string, week_end date, vehicle_deposit_held {MONEY}, "
        f"bond_held {MONEY}, debt_repaid {MONEY}",
        (1, "ic", FRIDAY, -50, 4, 0),
        (1, "ic", SATURDAY, -30, 4, 10),
        (3, None, FRIDAY, 0, 0, 0),
    )


def test_gaps_include_only_weeks_with_missing_records(report):
    assert_result(
        report(contractors.contractor_week_gaps, **INPUT_ROWS),
        "business_code string, week_end date, dispatch_rows bigint, compensation_rows bigint, "
        "insurance_rows bigint",
        ("IC", FRIDAY, 0, 1, 0),
        ("IC", NEXT, 1, 0, 0),
    )


def test_month_close_assigns_null_month_to_weeks_outside_calendar(report):
    passthrough = "Contractor Expense Passthrough"
    office = "Corporate Office:Information Technology"
    assert_result(
        report(expenses.settlement_month_close, **INPUT_ROWS),
        "level string, month int, class string, ar_account string, line_count bigint, "
        f"amount {MONEY}",
        ("account", 201710, passthrough, "Debt Payback", 1, 10),
        ("account", 201710, passthrough, "Vehicle Security Deposit", 1, 20),
        ("account", 201710, passthrough, "IC Deposits:CPB", 1, 0),
        ("account", 201710, passthrough, "Administration Fee", 1, 1),
        ("account", 201710, passthrough, "Vehicle Expense", 1, 100),
        ("account", 201710, passthrough, "IC Receivables:Insurance-WC", 1, 30),
        ("class", 201710, passthrough, None, 6, 161),
        ("account", 201710, office, "IC Receivables:Tablets", 1, 5),
        ("class", 201710, office, None, 1, 5),
        ("month", 201710, None, None, 7, 166),
        ("account", None, office, "IC Receivables:Tablets", 1, 5),
        ("class", None, office, None, 1, 5),
        ("month", None, None, None, 1, 5),
    )


def test_scorecard_counts_latest_dispatch_versions_and_ranks_ties_equally(report):
    def make_dispatch(dispatch_id, business_uid, miles, price, load_day=1):
        loaded_at = datetime(2017, 11, load_day)
        return dispatch_id, None, "T1", 11, business_uid, miles, price, None, loaded_at

    scorecard_df = report(
        contractors.contractor_scorecard,
        businesses=INPUT_ROWS["businesses"],
        dispatches=[
            make_dispatch(1, 3, 5, 999),
            make_dispatch(1, 1, 20, 60, load_day=2),
            make_dispatch(2, 1, -5, 40),
            make_dispatch(3, 2, 0, 100),
            make_dispatch(4, 3, None, None),
        ],
        stops=[(1, 1, None), (1, 1, 3), (2, 1, 4), (3, 2, 0), (4, 2, 0)],
        charge_rates=[(1, 53, "Wait"), (2, 54, None)],
        charges=[(1, "dispatch", 1), (1, "dispatch", 1), (2, "dispatch", 2)],
    )
    assert_result(
        scorecard_df,
        "business_uid bigint, business_code string, dispatch_count bigint, miles decimal(38,1), "
        f"revenue {MONEY}, stop_count bigint, failed_stops bigint, failure_rate double, "
        "delayed_dispatches bigint, revenue_rank bigint",
        (1, "ic", 2, 20, 100, 4, 1, 0.25, 1, 1),
        (2, "IC ", 1, 0, 100, 0, 0, None, 0, 1),
        (3, None, 1, 0, 0, 0, 0, None, 0, 3),
    )
