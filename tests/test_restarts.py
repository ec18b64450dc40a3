"""Tests for failure recovery, idempotency and incremental loads in jobs that persist results."""

import json
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql.functions import col

from tallyhaul.defaults import LOAD_CUTOFFS
from tallyhaul.periods import Weeks, split_load_windows
from tallyhaul.plans import close
from tallyhaul.plans import sql as close_sql
from tallyhaul.plans.backfill import backfill_weeks
from tallyhaul.plans.billing import sql as billing_sql
from tallyhaul.plans.billing.current import dispatch_upsert
from tallyhaul.plans.billing.dispatches import dispatch_billing_backfill
from tallyhaul.plans.billing.invoices import location_invoice_backfill
from tallyhaul.plans.billing.matching import in_weeks
from tallyhaul.plans.billing.restatement import invoice_restatement
from tallyhaul.plans.payments import sql as payments_sql
from tallyhaul.plans.payments.register import payment_submission_incremental
from tallyhaul.plans.payments.status import payment_status_merge
from tallyhaul.plans.settlements import sql as settlements_sql
from tallyhaul.plans.settlements.expenses import contractor_expenses_backfill
from tallyhaul.sources.catalog import Tables, resolve_table_locations
from tallyhaul.sources.folders import Folder
from tallyhaul.sources.schemas import SchemaMismatch
from tallyhaul.sources.stored import StoredTable
from tests.support import (
    assert_matches_sql,
    to_multiset,
    read_csv_lines,
    payment,
    make_posting,
    write_tables,
)

WEEK_END = date(2017, 11, 4)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(partial(job, **settings), statement, id=job.__name__)
        for job, settings, statement in [
            (dispatch_upsert, {}, billing_sql.DISPATCH_UPSERT),
            (invoice_restatement, {}, billing_sql.INVOICE_RESTATEMENT),
            (payment_status_merge, {}, payments_sql.PAYMENT_STATUS_MERGE),
            (
                payment_submission_incremental,
                {},
                payments_sql.PAYMENT_SUBMISSION_INCREMENTAL,
            ),
            (
                contractor_expenses_backfill,
                {"weeks_per_step": 3},
                settlements_sql.CONTRACTOR_EXPENSES_BACKFILL,
            ),
            (
                dispatch_billing_backfill,
                {"weeks_per_step": 4},
                billing_sql.DISPATCH_BILLING_BACKFILL,
            ),
            (
                location_invoice_backfill,
                {"weeks_per_step": 4},
                billing_sql.LOCATION_INVOICE_BACKFILL,
            ),
        ]
    ],
)
def test_commit_failures_do_not_affect_results(
    spark, dirty_tables, tmp_path, despite_stops, job, statement
):
    result_df = despite_stops(partial(job, spark, dirty_tables, tmp_path))
    assert_matches_sql(result_df, dirty_tables, statement)


def test_interrupted_close_publishes_same_output_as_clean_run(
    spark, dirty_tables, tmp_path, despite_stops
):
    log_df = despite_stops(
        partial(close.weekly_close, spark, dirty_tables, tmp_path), first_stop=1
    )
    assert_matches_sql(log_df, dirty_tables, close_sql.WEEKLY_CLOSE)
    entry = json.loads(
        (tmp_path / "run_log/2017-11-04/location_invoice.json").read_text()
    )
    assert (
        entry["row_count"]
        == log_df.where("report = 'location_invoice'").first().row_count
    )


def test_restarted_close_reruns_only_incomplete_reports(
    spark, dirty_tables, tmp_path, monkeypatch
):
    def fail(*_, **__):
        raise OSError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(close, "contractor_expenses", fail)
        close.weekly_close(spark, dirty_tables, tmp_path)
    for completed_job in (
        "payment_submission",
        "issue_dispatch_billing",
        "issue_location_invoice",
    ):
        monkeypatch.setattr(close, completed_job, fail)
    log_df = close.weekly_close(spark, dirty_tables, tmp_path)
    assert_matches_sql(log_df, dirty_tables, close_sql.WEEKLY_CLOSE)


def test_close_writes_nothing_on_schema_mismatch(spark, dirty_tables, tmp_path):
    insurance_df = Tables.of(spark, dirty_tables).insurance.drop("week_ends")
    with pytest.raises(SchemaMismatch):
        close.weekly_close(
            spark,
            resolve_table_locations(dirty_tables, insurance=insurance_df),
            tmp_path,
        )
    assert not list(tmp_path.iterdir())


def test_restarted_backfill_skips_completed_weeks(spark, sample_tables, tmp_path):
    dispatches_df = Tables.of(spark, sample_tables).dispatches
    requested_weeks = []

    def build_report(weeks):
        requested_weeks.append(weeks.first)
        if len(requested_weeks) == 2:
            raise OSError("stopped by the test")
        return in_weeks(dispatches_df, weeks).groupBy("week_end").count()

    week_ends = [date(2017, 10, day) for day in (14, 21, 28)]
    weeks = Weeks(week_ends[0], week_ends[2])
    run = partial(
        backfill_weeks,
        Folder(spark, str(tmp_path)),
        build_report,
        dispatches_df,
        weeks,
        1,
    )
    with pytest.raises(OSError):
        run()
    assert sorted(row.week_end for row in run().collect()) == week_ends
    assert requested_weeks == [week_ends[0], week_ends[1], week_ends[1], week_ends[2]]


@pytest.mark.parametrize(
    "job", [dispatch_billing_backfill, contractor_expenses_backfill]
)
def test_rerun_overwrites_only_requested_weeks(
    spark, dirty_tables, empty_tables, tmp_path, job
):
    original_rows = job(spark, dirty_tables, tmp_path).collect()
    other_week_rows = [
        row
        for row in original_rows
        if date.fromisoformat(str(row.week_end)) != WEEK_END
    ]
    assert 0 < len(other_week_rows) < len(original_rows)
    assert to_multiset(
        job(spark, empty_tables, tmp_path, weeks=Weeks.only(WEEK_END))
    ) == to_multiset(other_week_rows)
    assert to_multiset(
        job(spark, dirty_tables, tmp_path, weeks=Weeks.only(WEEK_END))
    ) == to_multiset(original_rows)


def test_backfill_handles_min_and_max_dates(spark, tmp_path):
    days = [date.min, WEEK_END, date.max]
    source = write_tables(tmp_path / "in", dispatches=list(enumerate(days)))
    dispatches_df = Tables.of(spark, source).dispatches
    folder = Folder(spark, str(tmp_path / "out"))
    for _ in range(2):
        result_df = backfill_weeks(
            folder, partial(in_weeks, dispatches_df), dispatches_df, Weeks(), 1
        )
        assert (
            sorted(day for (day,) in result_df.select("service_date").collect()) == days
        )


@pytest.mark.parametrize("order", [(2, 1, 3, 4), (4, 3, 2, 1), (1, 3, 3, 4, 1, 2)])
def test_upsert_handles_out_of_order_and_replayed_loads(
    spark, sample_tables, tmp_path, order
):
    loads = split_load_windows(LOAD_CUTOFFS)
    for load_number in order:
        result_df = dispatch_upsert(
            spark, sample_tables, tmp_path, loads=[loads[load_number - 1]]
        )
    assert_matches_sql(result_df, sample_tables, billing_sql.DISPATCH_UPSERT)


def test_load_window_is_merged_again_when_its_rows_change(
    spark, dirty_tables, tmp_path
):
    dispatches_df = Tables.of(spark, dirty_tables).dispatches
    for window in reversed(split_load_windows([datetime(2017, 10, 25)])):
        result_df = dispatch_upsert(
            spark, {"dispatches": dispatches_df.where(window.holds())}, tmp_path
        )
    assert_matches_sql(result_df, dirty_tables, billing_sql.DISPATCH_UPSERT)


def test_incremental_run_merges_only_missing_loads(
    spark, dirty_tables, tmp_path, written
):
    dispatch_upsert(
        spark, dirty_tables, tmp_path, loads=split_load_windows(LOAD_CUTOFFS)[::2]
    )
    result_df = dispatch_upsert(spark, dirty_tables, tmp_path)
    assert len(written) == 4
    assert_matches_sql(result_df, dirty_tables, billing_sql.DISPATCH_UPSERT)


def test_contractor_settlement_can_lag_invoice_by_one_week(
    spark, dirty_tables, tmp_path
):
    close.close_week(
        spark, dirty_tables, tmp_path, run_date=date(2017, 11, 6), settle_weeks_back=1
    )
    _, lines = read_csv_lines(tmp_path / "contractor_expenses/2017-11-04/expenses")
    assert {line[:13] for line in lines if line.startswith("WE ")} == {"WE 10/28/2017"}


def test_statuses_are_independent_of_load_window_boundaries(spark, dirty_tables):
    loads = split_load_windows([datetime(2017, 11, 5, 1, 30)])[::-1]
    status_df = payment_status_merge(spark, dirty_tables, loads=loads)
    assert_matches_sql(status_df, dirty_tables, payments_sql.PAYMENT_STATUS_MERGE)


def test_restatement_is_idempotent(spark, dirty_tables, tmp_path):
    table = StoredTable(Folder(spark, str(tmp_path)) / "invoice_totals")
    first_result = to_multiset(invoice_restatement(spark, dirty_tables, tmp_path))
    version = table.version()
    assert (
        to_multiset(invoice_restatement(spark, dirty_tables, tmp_path)) == first_result
    )
    assert table.version() == version


def test_totals_are_stored_as_issued_before_upsert(
    spark, dirty_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(StoredTable, "upsert", lambda *_: None)
    invoice_restatement(spark, dirty_tables, tmp_path)
    stored_rows = (
        StoredTable(Folder(spark, str(tmp_path)) / "invoice_totals").read().collect()
    )
    assert stored_rows and all(
        row.issued_total == row.current_total for row in stored_rows
    )


def test_incremental_restatement_matches_full_restatement(
    spark, sample_tables, tmp_path
):
    tables = Tables.of(spark, sample_tables)
    before_cutoff = col("loaded_at") < "2017-10-19"
    snapshot = {
        name: tables.read(name).where(before_cutoff)
        for name in ("dispatches", "stops", "charges")
    }
    invoice_restatement(
        spark, resolve_table_locations(sample_tables, **snapshot), tmp_path
    )
    restated_df = invoice_restatement(spark, sample_tables, tmp_path)
    assert_matches_sql(restated_df, sample_tables, billing_sql.INVOICE_RESTATEMENT)


def test_each_payment_is_uploaded_in_exactly_one_run(spark, tmp_path, despite_stops):
    day = partial(datetime, 2017, 11)
    source = write_tables(
        tmp_path / "in",
        payments=[
            payment(1),
            payment(1, loaded_at=day(8)),
            payment(2, loaded_at=day(4)),
        ],
        postings=[make_posting(1, loaded_at=day(9))],
        accounts=[("L1", "AC1"), ("L2", "AC2"), ("L2", "AC3")],
    )
    submit = partial(payment_submission_incremental, spark, source, tmp_path / "out")
    despite_stops(partial(submit, cutoffs=[day(3)]))
    despite_stops(partial(submit, cutoffs=[day(6)]))
    assert to_multiset(submit(cutoffs=[day(3), day(6), None])) == to_multiset(
        [(1, 1, 1), (2, 2, 2)]
    )

    run_dirs = sorted((tmp_path / "out/runs").iterdir())
    uploaded = [
        [line[:3] for line in read_csv_lines(run_dir / "upload")[1]]
        for run_dir in run_dirs
    ]
    assert uploaded == [["AC1"], ["AC2", "AC3"], []]
