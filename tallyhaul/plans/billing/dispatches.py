"""Per-dispatch billing at mileage band rates: weekly report, backfill and three component reports."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhaul.defaults import CLOSE_DATE, RERATED_BRANCHES
from tallyhaul.functions.dates import format_date_key
from tallyhaul.operators.grouping import sum_by_normalized_name
from tallyhaul.operators.joins import lookup_join
from tallyhaul.periods import ALL_WEEKS, Weeks, get_billed_week_end
from tallyhaul.plans.backfill import WEEKS_PER_STEP, backfill_weeks
from tallyhaul.plans.billing.exceptions import (
    EXCEPTION_COUNTS,
    count_delays_per_dispatch,
    count_exceptions_per_dispatch,
    is_failed,
    count_stops_per_dispatch,
)
from tallyhaul.plans.billing.matching import (
    join_truck_branches,
    in_weeks,
    in_dispatch_id_range,
    weight_by_matches,
)
from tallyhaul.plans.billing.mileage import BAND_EDGES, mileage_band_exprs
from tallyhaul.sources.catalog import Source, Tables
from tallyhaul.sources.formats import Csv
from tallyhaul.sources.handoff import ExportFolder
from tallyhaul.sources.scratch import Output, resolve_output_folder

# Column headers for the client-facing report. Band headers are generated, e.g. "0 to <201".
_COLUMN_HEADERS = {
    "week_end": "WeekendDate",
    "division_name": "Name",
    "location": "Location",
    "dispatch_id": "Id",
    "business_code": "BusinessId",
    "miles": "Miles",
    "quote": "Quote",
    "failed_stops": "NotDeliveryReason",
    "delayed_30": "Delayed (+30)",
    "delayed_60": "Delayed (+60)",
}


def billing_file_format(edges: Sequence[int] = BAND_EDGES) -> Csv:
    """Return the report's CSV format for the given band edges."""
    band_headers = {
        f"miles_{low}_{high}": f"{low} to <{high}" for low, high in pairwise(edges)
    }
    return Csv(_COLUMN_HEADERS | band_headers)


def build_billing_rows(
    tables: Tables, weeks: Weeks, branch_ids: Sequence[int] | None, edges: Sequence[int]
) -> DataFrame:
    """Return dispatches with mileage bands and exception counts for `branch_ids` (all if None).

    Only matches with a known contractor and division are returned, but exception counts are
    weighted by all of the dispatch's matches in the week.
    """
    bands_df = _aggregate_mileage_bands(
        _get_branch_dispatches(tables, weeks, branch_ids), tables, edges
    )
    exceptions_df = count_exceptions_per_dispatch(
        tables.stops, tables.charges, tables.charge_rates
    )
    weighted_counts_df = _scale_counts_by_matches(
        exceptions_df.drop("updated_at"), tables, weeks, branch_ids
    )
    return lookup_join(
        bands_df, weighted_counts_df, ["week_end", "dispatch_id"], "left"
    ).select(
        format_date_key("week_end").alias("week_end"),
        "division_name",
        "location",
        "dispatch_id",
        "business_code",
        "miles",
        *mileage_band_exprs(edges),
        *EXCEPTION_COUNTS,
    )


def _get_branch_dispatches(
    tables: Tables, weeks: Weeks, branch_ids: Sequence[int] | None
) -> DataFrame:
    branches_df = tables.branches
    if branch_ids is not None:
        branches_df = branches_df.where(col("branch_id").isin(list(branch_ids)))
    return join_truck_branches(
        in_weeks(tables.dispatches, weeks), tables.trucks, branches_df
    )


def _aggregate_mileage_bands(
    branch_dispatches: DataFrame, tables: Tables, edges: Sequence[int]
) -> DataFrame:
    known_division_df = branch_dispatches.where(col("division_name").isNotNull())
    return sum_by_normalized_name(
        lookup_join(known_division_df, tables.businesses, "business_uid"),
        ["dispatch_id", "week_end", "service_date", "miles"],
        ["division_name", "location", "business_code"],
        mileage_band_exprs(edges),
    )


def _scale_counts_by_matches(
    counts: DataFrame, tables: Tables, weeks: Weeks, branch_ids: Sequence[int] | None
) -> DataFrame:
    """Multiply per-dispatch counts by the dispatch's match count in each week."""
    dispatches_df = _get_branch_dispatches(tables, weeks, branch_ids)
    match_counts_df = dispatches_df.groupBy("dispatch_id", "week_end").agg(
        F.sum("matches").alias("matches")
    )
    counts = counts.where(in_dispatch_id_range(tables.dispatches, weeks))
    weighted_cols = [
        weight_by_matches(name).alias(name)
        for name in counts.columns
        if name != "dispatch_id"
    ]
    return match_counts_df.join(counts, "dispatch_id").select(
        "week_end", "dispatch_id", *weighted_cols
    )


def issue_dispatch_billing(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    run_date: date | None = None,
    branch_ids: Sequence[int] = RERATED_BRANCHES,
    edges: Sequence[int] = BAND_EDGES,
) -> DataFrame:
    """Publish the given branches' billing report for the week before `run_date` (default: today).

    Returns the report read back from the published file.
    """
    billing_week = Weeks.only(get_billed_week_end(run_date))
    report_df = build_billing_rows(
        Tables.of(spark, source), billing_week, branch_ids, edges
    )
    return ExportFolder(
        resolve_output_folder(spark, output), "billing", billing_file_format(edges)
    ).publish(report_df)


def dispatch_billing(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Publish the billing report for the re-rated branches as of the close date."""
    return issue_dispatch_billing(spark, source, output, run_date=CLOSE_DATE)


def dispatch_billing_backfill(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    weeks: Weeks = ALL_WEEKS,
    edges: Sequence[int] = BAND_EDGES,
    weeks_per_step: int = WEEKS_PER_STEP,
) -> DataFrame:
    """Backfill dispatch billing for all branches over the given weeks, partitioned by week.

    This is needed when more branches move to band rates, or when the band edges change.
    """
    tables = Tables.of(spark, source)
    return backfill_weeks(
        resolve_output_folder(spark, output) / "dispatch_billing",
        lambda batch_weeks: build_billing_rows(tables, batch_weeks, None, edges),
        tables.dispatches,
        weeks,
        weeks_per_step,
    )


def dispatch_mileage(
    spark: SparkSession,
    source: Source,
    *,
    weeks: Weeks = ALL_WEEKS,
    branch_ids: Sequence[int] | None = None,
    edges: Sequence[int] = BAND_EDGES,
) -> DataFrame:
    """Return each billable dispatch's mileage band, plus the service date the billing report omits."""
    tables = Tables.of(spark, source)
    return _aggregate_mileage_bands(
        _get_branch_dispatches(tables, weeks, branch_ids), tables, edges
    )


def failed_stop_counts(
    spark: SparkSession,
    source: Source,
    *,
    weeks: Weeks = ALL_WEEKS,
    branch_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Count billed failed stops per dispatch, broken down into refused and not-at-home."""
    tables = Tables.of(spark, source)
    counts_df = count_stops_per_dispatch(tables.stops.where(is_failed()))
    failed_counts_df = counts_df.withColumnRenamed("stop_count", "failed_stops")
    return _scale_counts_by_matches(failed_counts_df, tables, weeks, branch_ids)


def dock_delay_counts(
    spark: SparkSession,
    source: Source,
    *,
    weeks: Weeks = ALL_WEEKS,
    branch_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Count billed 30- and 60-minute dock delays per dispatch."""
    tables = Tables.of(spark, source)
    delay_counts_df = count_delays_per_dispatch(
        tables.charges, tables.charge_rates
    ).drop("amount")
    return _scale_counts_by_matches(delay_counts_df, tables, weeks, branch_ids)
