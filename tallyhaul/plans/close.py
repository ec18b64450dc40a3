"""Orchestration of the four weekly close reports for a run date, and the billing calendar."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, explode, lit

from tallyhaul.defaults import (
    CLOSE_DATE,
    INVOICED_DIVISION,
    INVOICED_INSTANCE,
    RERATED_BRANCHES,
)
from tallyhaul.functions.aggregates import coalesce_zero, sum_or_zero
from tallyhaul.functions.dates import (
    format_date_key,
    last_week_ending,
    week_ending,
    format_week_label,
)
from tallyhaul.operators.joins import lookup_join
from tallyhaul.periods import Weeks, get_billed_week_end
from tallyhaul.plans.billing.dispatches import issue_dispatch_billing
from tallyhaul.plans.billing.invoices import issue_location_invoice
from tallyhaul.plans.billing.matching import in_weeks, in_dispatch_id_range
from tallyhaul.plans.payments.feed import FeedRules
from tallyhaul.plans.payments.submission import BATCHES, Payees, payment_submission
from tallyhaul.plans.settlements.expenses import contractor_expenses
from tallyhaul.plans.settlements.lines import TabletFee
from tallyhaul.session import run_concurrently
from tallyhaul.sources.catalog import Source, Tables
from tallyhaul.sources.folders import Folder
from tallyhaul.sources.schemas import SCHEMAS
from tallyhaul.sources.scratch import Output, materialized, resolve_output_folder

_log = logging.getLogger(__name__)

# Column summed to compute each report's control total.
_CONTROL_COLUMNS = {
    "payment_submission": "amount",
    "contractor_expenses": "price",
    "dispatch_billing": "miles",
    "location_invoice": "delivery_subtotal",
}

_DELIVERY_REPORTS = ("contractor_expenses", "dispatch_billing", "location_invoice")

_INPUTS = [name for name in SCHEMAS if name != "upload_acknowledgements"]

_LOG_ENTRY = (
    "report string, week_end date, row_count bigint, control_total decimal(38,4)"
)


def close_week(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    run_date: date | None = None,
    rules: FeedRules = FeedRules(),
    payees: Payees = Payees(),
    batches: int = BATCHES,
    batch: int | None = None,
    fee: TabletFee = TabletFee(),
    settle_weeks_back: int = 0,
    branch_ids: Sequence[int] = RERATED_BRANCHES,
    instance: int = INVOICED_INSTANCE,
    division: int = INVOICED_DIVISION,
) -> DataFrame:
    """Publish the four reports for the week before `run_date` (default: today); return the run log.

    Each report is written to `<output>/<report>/<week end>`. On completion, its row count and
    control total are computed from the published files and logged to `<output>/run_log/<week end>`.
    A restart skips reports that are already logged. `settle_weeks_back` delays contractor
    settlement by that many weeks after the client invoice, to capture more late-arriving rows.
    """
    run_date = run_date or date.today()
    week_end = get_billed_week_end(run_date)
    settlement_week_end = get_billed_week_end(run_date, settle_weeks_back)
    tables = Tables.of(spark, source)
    tables.check(*_INPUTS)
    source_dfs = {name: tables.read(name) for name in _INPUTS}
    folder = resolve_output_folder(spark, output)
    run_log = folder / "run_log" / str(week_end)

    def build_publish_task(
        report: str, report_fn: Callable[..., DataFrame], inputs: Source, **options
    ) -> Callable[[], None]:
        publish = partial(
            report_fn, spark, inputs, folder / report / str(week_end), **options
        )
        return partial(_publish_once, report, week_end, publish, run_log)

    def publish_delivery_reports() -> None:
        all_published = all(
            run_log.has(f"{report}.json") for report in _DELIVERY_REPORTS
        )
        weeks = Weeks.only(week_end), Weeks.only(settlement_week_end)
        with (
            nullcontext({}) if all_published else _stage_deliveries(tables, *weeks)
        ) as staged_dfs:
            inputs = source_dfs | staged_dfs
            run_concurrently(
                spark,
                build_publish_task(
                    "contractor_expenses",
                    contractor_expenses,
                    inputs,
                    week_end=settlement_week_end,
                    fee=fee,
                ),
                build_publish_task(
                    "dispatch_billing",
                    issue_dispatch_billing,
                    inputs,
                    run_date=run_date,
                    branch_ids=branch_ids,
                ),
                build_publish_task(
                    "location_invoice",
                    issue_location_invoice,
                    inputs,
                    run_date=run_date,
                    instance=instance,
                    division=division,
                ),
            )

    run_concurrently(
        spark,
        build_publish_task(
            "payment_submission",
            payment_submission,
            source_dfs,
            rules=rules,
            payees=payees,
            batches=batches,
            batch=batch,
        ),
        publish_delivery_reports,
    )
    return spark.read.json(run_log.path, _LOG_ENTRY, multiLine=True, mode="FAILFAST")


@contextmanager
def _stage_deliveries(
    tables: Tables, billed: Weeks, settled: Weeks
) -> Iterator[dict[str, DataFrame]]:
    """Stage `dispatches` for both weeks and `stops` for the billed week in scratch tables.

    The reports read these repeatedly, so staging avoids rescanning the history each time.
    """
    in_scope = tables.dispatches.where(
        billed.hold("service_date") | settled.hold("service_date")
    )
    with materialized(tables.spark, in_scope) as dispatches:
        # Avoid a broadcast join, since the number of ids grows with weekly volume.
        billed_ids = (
            in_weeks(dispatches, billed).select("dispatch_id").distinct().hint("merge")
        )
        # No report uses driver_note, so prune it to avoid scanning and storing it.
        in_range = tables.stops.where(in_dispatch_id_range(dispatches, billed)).drop(
            "driver_note"
        )
        billed_stops = lookup_join(in_range, billed_ids, "dispatch_id", "left_semi")
        with materialized(tables.spark, billed_stops) as stops:
            null_note = lit(None).cast("string")
            yield {
                "dispatches": dispatches,
                "stops": stops.withColumn("driver_note", null_note),
            }


def _publish_once(
    report: str, week_end: date, publish: Callable[[], DataFrame], run_log: Folder
) -> None:
    if run_log.has(f"{report}.json"):
        _log.info("%s is already published for the week ending %s", report, week_end)
        return
    totals = publish().agg(count("*"), sum_or_zero(_CONTROL_COLUMNS[report]))
    row_count, control_total = totals.first()
    entry = {
        "report": report,
        "week_end": str(week_end),
        "row_count": row_count,
        "control_total": f"{control_total:f}",
    }
    run_log.add_record(f"{report}.json", entry)
    _log.info("published %s", entry)


def weekly_close(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Publish the four reports as of the close date, and return their counts and control totals."""
    return close_week(spark, source, output, run_date=CLOSE_DATE)


def billing_weeks(spark: SparkSession, source: Source) -> DataFrame:
    """Return the billed and prior weeks, with dispatch counts, for a run on each service date.

    Use this to preview the week and labels a close would use before running it.
    """
    dispatches = Tables.of(spark, source).dispatches.where(
        col("service_date").isNotNull()
    )
    daily_counts = dispatches.groupBy(col("service_date").alias("run_date")).count()
    by_week = daily_counts.groupBy(week_ending("run_date").alias("week_end"))
    weekly_counts = by_week.agg(F.sum("count").alias("rows"))
    return (
        daily_counts.select("run_date", explode(lit([0, 1])).alias("weeks_back"))
        .withColumn("week_end", last_week_ending("run_date", "weeks_back"))
        .join(weekly_counts, "week_end", "left")
        .select(
            "run_date",
            "weeks_back",
            date_sub("week_end", 6).alias("week_start"),
            "week_end",
            format_date_key("week_end").alias("week_end_key"),
            format_week_label("week_end").alias("ref_number"),
            coalesce_zero("rows").alias("dispatch_rows"),
        )
    )
