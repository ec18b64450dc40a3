"""Tests that compare each job that has a SQL equivalent with that query on three datasets."""

import importlib
import re
from datetime import date

import pytest

from tallyhaul.cli.commands import BATCH_JOBS
from tallyhaul.cli.options import get_job_settings
from tallyhaul.periods import Weeks
from tallyhaul.plans.billing.dispatches import dispatch_billing
from tallyhaul.plans.billing.feeds import InvoiceScope
from tallyhaul.plans.billing.invoices import location_invoice
from tallyhaul.plans.close import weekly_close
from tests.support import assert_matches_sql, plan_of, run_sql


def statement_of(job):
    """Return the reference query named after the job in its sibling `sql` module, or None."""
    package = job.__module__.rpartition(".")[0]
    if not package.startswith("tallyhaul.plans"):
        return None
    return getattr(
        importlib.import_module(f"{package}.sql"), job.__name__.upper(), None
    )


JOBS_WITH_SQL = [
    weekly_close,
    dispatch_billing,
    location_invoice,
    *filter(statement_of, BATCH_JOBS),
]
WEEKLY_JOBS = [
    job for job in JOBS_WITH_SQL if {"weeks", "scope"} & get_job_settings(job).keys()
]


@pytest.mark.parametrize("tables", ["sample_tables", "empty_tables"])
@pytest.mark.parametrize("job", JOBS_WITH_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, request, job, tables):
    source_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, source_dir), source_dir, statement_of(job))


@pytest.mark.parametrize("job", JOBS_WITH_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql_on_dirty_data_with_scalable_plan(
    spark, dirty_tables, configure, written, job
):
    # Simulate cluster-scale data: nothing is small enough to broadcast or coalesce into one task.
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    result_df = job(spark, dirty_tables)
    for plan in map(plan_of, [*written, result_df]):
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|Python|Pandas|ExistingRDD", plan
        )
        assert not re.search(
            r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan
        )
    assert_matches_sql(result_df, dirty_tables, statement_of(job))


@pytest.mark.parametrize("job", WEEKLY_JOBS, ids=lambda job: job.__name__)
def test_job_filters_by_week_range(spark, sample_tables, job):
    weeks = Weeks(date(2017, 9, 23), date(2017, 10, 7))
    kwargs = (
        {"weeks": weeks}
        if "weeks" in get_job_settings(job)
        else {"scope": InvoiceScope(weeks)}
    )
    format_week_filter = (
        "replace({}::VARCHAR, '-', '') BETWEEN '20170917' AND '20171007'".format
    )
    if job.__name__ in ("revenue_rollup", "location_revenue_trend"):
        # These jobs aggregate across weeks, so filter the input instead of the output.
        input_query = f"FROM main.dispatches WHERE {format_week_filter('service_date')}"
        query = f"WITH dispatches AS ({input_query}) FROM ({statement_of(job)})"
    else:
        query = f"FROM ({statement_of(job)}) WHERE {format_week_filter('week_end')}"
    assert_matches_sql(job(spark, sample_tables, **kwargs), sample_tables, query)


@pytest.mark.parametrize("tables", ["sample_tables", "dirty_tables"])
def test_every_reference_query_returns_rows(request, tables):
    source_dir = request.getfixturevalue(tables)
    assert [
        job.__name__
        for job in JOBS_WITH_SQL
        if not run_sql(source_dir, statement_of(job))[1]
    ] == []


def test_only_jobs_with_dedicated_tests_lack_reference_sql():
    assert {job.__name__ for job in BATCH_JOBS if job not in JOBS_WITH_SQL} == {
        "close_week",
        "issue_dispatch_billing",
        "issue_location_invoice",
        "load_payment_files",
        "load_dispatch_extract",
        "approx_paying_accounts",
        "approx_heavy_accounts",
        "failed_stop_risk_model",
        "dispatch_price_model",
        "contractor_segments",
        "location_revenue_forecast",
    }
