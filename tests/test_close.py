"""Tests for the weekly close: input scan counts and parity with the standalone reports."""

from datetime import date, datetime
from functools import partial

from tallyhaul.defaults import CLOSE_DATE
from tallyhaul.periods import get_billed_week_end
from tallyhaul.plans.billing.dispatches import dispatch_billing
from tallyhaul.plans.billing.invoices import location_invoice
from tallyhaul.plans.close import close_week, weekly_close
from tallyhaul.plans.payments.submission import payment_submission
from tallyhaul.plans.settlements.expenses import contractor_expenses
from tests.support import read_csv_lines, plan_of, measure_rows_read, write_tables


def test_dispatch_and_stop_history_is_scanned_once(spark, tmp_path):
    ids = range(1_000)
    loaded_at = datetime(2017, 11, 2)
    service_dates = {n: date(2017, 9, 1) for n in ids} | {500: date(2017, 11, 1)}
    source_dir = write_tables(
        tmp_path / "in",
        dispatches=[
            (n, service_dates[n], "T1", 11, 1, 90, 400, 0, loaded_at) for n in ids
        ],
        stops=[(n, n, 3, None, loaded_at) for n in ids],
        trucks=[("T1", 11, 1)],
        branches=[(1, "North", 5, "Retail")],
        businesses=[(1, "B1")],
    )
    run_close = partial(weekly_close, spark, source_dir, tmp_path / "out")
    run_log, rows_read = measure_rows_read(spark, run_close)
    totals = {row.report: row.control_total for row in run_log}
    assert (totals["dispatch_billing"], totals["location_invoice"]) == (90, 400)
    assert rows_read // len(ids) == 2
    _, rerun_rows_read = measure_rows_read(spark, run_close)
    assert rerun_rows_read == len(run_log)


def test_close_output_matches_standalone_reports(spark, dirty_tables, tmp_path):
    close_week(
        spark,
        dirty_tables,
        tmp_path / "close",
        run_date=CLOSE_DATE,
        settle_weeks_back=1,
    )
    settlement_week_end = get_billed_week_end(CLOSE_DATE, 1)
    for report, job in {
        "contractor_expenses": partial(
            contractor_expenses, week_end=settlement_week_end
        ),
        "dispatch_billing": dispatch_billing,
        "location_invoice": location_invoice,
    }.items():
        job(spark, dirty_tables, tmp_path / report)
        header, lines = read_csv_lines(tmp_path / report)
        assert lines and read_csv_lines(tmp_path / "close" / report) == (header, lines)


def test_payment_submission_parses_amounts_before_joins(spark, dirty_tables, written):
    payment_submission(spark, dirty_tables)
    (plan,) = [plan for plan in map(plan_of, written) if "rangepartitioning" in plan]
    after_joins, _, before_joins = plan.partition("Join")
    assert "current_text" in before_joins and "current_text" not in after_joins
