"""Tests for reports on a small delivery network against manually derived schemas and rows."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhaul.plans.audits import charges, trucks
from tallyhaul.plans.billing import (
    current,
    dispatches,
    exceptions,
    mileage,
    revenue,
    subtotals,
)
from tests.support import assert_result, write_tables

# The first week ends on FIRST. The second has no dispatches; the third runs from SUNDAY to THIRD.
FIRST, SECOND, SUNDAY, THIRD = (date(2017, 11, day) for day in (4, 11, 12, 18))
EARLY = datetime(2017, 11, 4, 23, 59)
LATE = datetime(2017, 11, 5)
SHORT, MONEY = Decimal("200.9"), "decimal(38,4)"
BANDS_DDL = (
    "miles_0_201 bigint, miles_201_251 bigint, miles_251_301 bigint, quote bigint"
)
TOTALS_BY_TYPE_DDL = f"week_end date, location string, type_name string, charge_count bigint, amount {MONEY}"
DELAY = "Transfer/Dock Delay 1 Hour"
HIGH_VALUE = "Stops Over $3000"


@pytest.fixture(scope="module")
def network(tmp_path_factory):
    """Write tables where dispatch 2 joins to two T2 rows and T3's branch has a null location."""
    return write_tables(
        tmp_path_factory.mktemp("network"),
        branches=[
            (1, "north", 5, "East"),
            (2, "North ", 5, "East"),
            (3, None, 2, None),
            (4, "South", 2, "West"),
        ],
        trucks=[
            ("T1", 11, 1),
            ("T2", 11, 2),
            ("t2", 7, 2),
            ("T3", 11, 3),
            ("T11", 1, None),
        ],
        businesses=[(1, "IC1"), (2, None)],
        dispatches=[
            (1, FIRST, "T1", 11, 1, SHORT, 100, 15, EARLY),
            (2, FIRST, "T2", 11, 2, 201, 200, None, LATE),
            (3, FIRST, "T3", 11, None, 0, None, None, LATE),
            (4, SUNDAY, "T1", 11, 1, -1, 0, None, LATE),
            (5, SUNDAY, "T1", None, 1, 301, 70, 9, LATE),
            (6, None, "T1", 11, 1, 500, 999, None, LATE),
        ],
        stops=[
            *[(10, 1, 3)] * 2,
            (11, 1, None),
            (20, 2, 7),
            (30, 3, 4),
            (50, 5, 0),
            (9, None, 3),
        ],
        charge_rates=[
            (1, 53, "Wait", 1),
            (2, 54, DELAY, 4),
            (3, 63, HIGH_VALUE, 1),
            (4, 63, HIGH_VALUE, 4),
            (5, 53, None, 1),
            (6, 51, "Custom Quote", 3),
        ],
        charges=[
            (1, "dispatch", 1, None, None),
            (2, "Dispatch ", 2, None, 60),
            (2, "dispatch", 6, None, 7),
            (5, "dispatch", 1, None, 8),
            (6, "dispatch", 1, None, 25),
            (3, "stop", None, 10, 40, None, None, EARLY),
            (3, "STOP", None, 10, 40, None, None, LATE),
            (3, "stop", None, 50, None),
            (4, "stop", None, 11, 5),
        ],
    )


def test_mileage_bands_include_only_lower_bound(spark, network):
    assert_result(
        dispatches.dispatch_mileage(spark, network),
        "dispatch_id bigint, week_end date, service_date date, miles decimal(9,1), "
        f"division_name string, location string, business_code string, {BANDS_DDL}",
        (1, FIRST, FIRST, SHORT, "East", "north", "IC1", 1, None, None, None),
        (2, FIRST, FIRST, 201, "East", "North ", None, None, 2, None, None),
        (4, THIRD, SUNDAY, -1, "East", "north", "IC1", None, None, None, None),
        (5, THIRD, SUNDAY, 301, "East", "north", "IC1", None, None, None, 1),
    )


def test_band_summary_groups_by_normalized_location_and_counts_unbanded_rows(
    spark, network
):
    assert_result(
        mileage.mileage_band_summary(spark, network),
        f"week_end date, division_name string, location string, {BANDS_DDL}, unbanded bigint",
        (FIRST, "East", "North ", 1, 2, None, None, None),
        (THIRD, "East", "north", None, None, None, 1, 1),
    )


def test_quantiles_are_weighted_by_join_matches_and_include_undated_dispatches(
    spark, network
):
    assert_result(
        mileage.approx_mileage_quantiles(spark, network),
        "location string, match_count bigint, "
        + ", ".join(
            f"miles_p{percentile} decimal(9,1)" for percentile in (50, 75, 90, 99)
        ),
        ("NORTH", 5, 201, 301, 500, 500),
        (None, 1, 0, 0, 0, 0),
    )


def test_failed_stops_are_counted_per_row_and_join_match(spark, network):
    assert_result(
        dispatches.failed_stop_counts(spark, network),
        "week_end date, dispatch_id bigint, failed_stops bigint, refused bigint, "
        "not_at_home bigint",
        (FIRST, 1, 2, 2, 0),
        (FIRST, 2, 2, 0, 2),
    )


def test_null_and_other_reason_codes_are_not_failures(spark, network):
    assert_result(
        exceptions.failed_stop_rates(spark, network),
        "week_end date, location string, stop_count bigint, refused bigint, not_at_home bigint, "
        "failure_rate double",
        (FIRST, "North ", 5, 2, 2, 0.8),
        (FIRST, None, 1, 0, 0, 0.0),
        (THIRD, "north", 1, 0, 0, 0.0),
    )


def test_delay_count_is_null_for_absent_delay_types(spark, network):
    assert_result(
        dispatches.dock_delay_counts(spark, network),
        "week_end date, dispatch_id bigint, delayed_30 bigint, delayed_60 bigint",
        (FIRST, 1, 1, None),
        (FIRST, 2, None, 2),
    )


def test_delays_are_attributed_to_truck_location(spark, network):
    assert_result(
        exceptions.dock_delay_summary(spark, network),
        "week_end date, location string, delayed_30 bigint, delayed_60 bigint, "
        f"delayed_dispatches bigint, amount {MONEY}",
        (FIRST, "North ", 1, 2, 2, 120),
    )


def test_invoice_detail_keeps_duplicate_charges_and_deduplicates_stops(spark, network):
    assert_result(
        current.dispatch_invoice_detail(spark, network),
        "dispatch_id bigint, service_date date, client_total decimal(19,4), "
        f"client_guarantee decimal(19,4), dispatch_charges {MONEY}, stop_count bigint, "
        f"stop_charges {MONEY}, billed_total {MONEY}",
        (1, FIRST, 100, 15, 33, 2, 85, 233),
        (2, FIRST, 200, None, 60, 1, 0, 260),
        (3, FIRST, None, None, 0, 1, 0, 0),
        (4, SUNDAY, 0, None, 0, 0, 0, 0),
        (5, SUNDAY, 70, 9, 0, 1, 0, 79),
        (6, None, 999, None, 7, 0, 0, 1006),
    )


def test_subtotals_start_weeks_on_sunday_and_group_null_keys(spark, network):
    assert_result(
        subtotals.delivery_subtotals(spark, network),
        f"week_end date, instance_id bigint, location string, delivery_subtotal {MONEY}, "
        f"guarantees {MONEY}, truck_count bigint",
        (FIRST, 11, "North ", 500, 15, 3),
        (FIRST, 11, None, None, None, 1),
        (THIRD, 11, "north", 0, None, 1),
        (THIRD, None, "north", 70, 9, 1),
    )


def test_dispatch_charges_are_attributed_to_rate_location(spark, network):
    assert_result(
        subtotals.dispatch_charge_totals(spark, network),
        TOTALS_BY_TYPE_DDL,
        (FIRST, "north", "Wait", 1, None),
        (FIRST, "South", DELAY, 1, 60),
        (FIRST, None, "Custom Quote", 1, 25),
    )


def test_stop_charges_fan_out_on_join_and_filter_by_division_not_client(spark, network):
    assert_result(
        subtotals.stop_charge_totals(spark, network),
        TOTALS_BY_TYPE_DDL,
        (FIRST, "north", HIGH_VALUE, 4, 160),
        (THIRD, "north", HIGH_VALUE, 1, None),
    )


def test_guarantee_totals_include_only_invoiced_client(spark, network):
    assert_result(
        subtotals.guarantee_totals(spark, network),
        f"week_end date, location string, type_name string, amount {MONEY}",
        (FIRST, "North ", "Guarantees", 15),
        (FIRST, None, "Guarantees", None),
        (THIRD, "north", "Guarantees", None),
    )


def test_accessorial_matrix_includes_locations_without_dispatches(spark, network):
    charge_types = (
        "custom_quote off_day_loading dock_delay_1_hour stops_over_3000 guarantees"
    )
    assert_result(
        subtotals.accessorial_matrix(spark, network),
        "week_end date, location string, "
        + ", ".join(f"{name} {MONEY}" for name in charge_types.split()),
        (FIRST, "North ", None, None, None, 160, 15),
        (FIRST, "South", None, None, 60, None, None),
        (FIRST, None, 25, None, None, None, None),
        (THIRD, "north", None, None, None, None, None),
    )


def test_rollup_distinguishes_null_keys_from_subtotals(spark, network):
    assert_result(
        revenue.revenue_rollup(spark, network),
        "level string, division_name string, location string, week_end date, truck_count bigint, "
        f"contractor_count bigint, delivery_subtotal {MONEY}",
        ("week", "EAST", "NORTH", FIRST, 3, 2, 500),
        ("week", "EAST", "NORTH", THIRD, 1, 1, 0),
        ("week", None, None, FIRST, 1, 0, 0),
        ("location", "EAST", "NORTH", None, 4, 2, 500),
        ("location", None, None, None, 1, 0, 0),
        ("division", "EAST", None, None, 4, 2, 500),
        ("division", None, None, None, 1, 0, 0),
        ("total", None, None, None, 5, 2, 500),
    )


def test_completeness_uses_calendar_days_and_null_share_for_zero_revenue(
    spark, network
):
    assert_result(
        revenue.invoice_completeness(spark, network),
        f"week_end date, days_after int, truck_count bigint, delivery_subtotal {MONEY}, "
        f"subtotal_so_far {MONEY}, share_so_far double, revenue_share_so_far double",
        (FIRST, 0, 1, 100, 100, 0.25, 0.2),
        (FIRST, 1, 3, 400, 500, 1.0, 1.0),
        (THIRD, -13, 1, 0, 0, 1.0, None),
    )


def test_revenue_trend_fills_missing_weeks_with_zero(spark, network):
    assert_result(
        revenue.location_revenue_trend(spark, network),
        f"location string, week_end date, delivery_subtotal {MONEY}, weekly_change {MONEY}, "
        f"four_week_total {MONEY}",
        ("NORTH", FIRST, 500, None, 500),
        ("NORTH", SECOND, 0, -500, 500),
        ("NORTH", THIRD, 0, 0, 500),
    )


def test_detects_collisions_in_concatenated_truck_keys(spark, network):
    assert_result(
        trucks.truck_key_collisions(spark, network),
        "truck_key string, truck_name string, instance_id bigint, identities bigint, "
        "dispatch_rows bigint",
        ("T111", "T1", 11, 2, 3),
        ("T111", "T11", 1, 2, 0),
    )


def test_charges_are_classified_by_first_matching_reason(spark, network):
    assert_result(
        charges.unbilled_charges(spark, network),
        f"charge_level string, reason string, charge_count bigint, amount {MONEY}",
        ("dispatch", "unknown_rate", 1, 8),
        ("dispatch", "no_location", 1, 25),
        ("dispatch", "no_dispatch", 1, 7),
        ("dispatch", "unlisted_type", 1, 0),
        ("dispatch", "billable", 1, 60),
        ("stop", "other_client", 1, 5),
        ("stop", "billable", 3, 80),
    )


def test_cross_branch_charges_exclude_rates_with_null_location(spark, network):
    assert_result(
        charges.cross_branch_charges(spark, network),
        f"truck_location string, rate_location string, charge_count bigint, amount {MONEY}",
        ("NORTH", "SOUTH", 2, 67),
    )


def test_duplicate_charge_detection_treats_nulls_as_equal(spark, network):
    assert_result(
        charges.duplicate_charges(spark, network),
        "rate_id bigint, charge_level string, dispatch_id bigint, stop_id bigint, "
        "client_rate decimal(19,4), adjustment_date date, is_invoiced boolean, copies bigint, "
        f"excess_amount {MONEY}, first_loaded_at timestamp_ntz, last_loaded_at timestamp_ntz",
        (3, "STOP", None, 10, 40, None, None, 2, 40, EARLY, LATE),
    )
