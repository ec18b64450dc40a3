"""Resumable backfills of weekly reports, run in multi-week steps."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame

from tallyhaul.functions.dates import week_ending
from tallyhaul.periods import Weeks
from tallyhaul.sources.folders import Folder
from tallyhaul.sources.stored import StoredTable

# Each step does a full scan of stop charges, trucks and contractors. Half a year per step limits
# the number of scans and caps the work lost to an interruption.
WEEKS_PER_STEP = 26

# Sentinel dates such as 9999-12-31 create no step boundary. They fall in the first or last step.
_PLAUSIBLE_WEEKS = Weeks(date(1900, 1, 6), date(2200, 1, 4))


def backfill_weeks(
    folder: Folder,
    report: Callable[[Weeks], DataFrame],
    dispatches: DataFrame,
    weeks: Weeks,
    weeks_per_step: int = WEEKS_PER_STEP,
) -> DataFrame:
    """Write a report for the given weeks to a table partitioned by `week_end`; return the table.

    Each step computes multiple weeks in one plan and overwrites exactly those partitions, including
    any that are now empty. An interrupted backfill resumes at its unfinished weeks; a completed one
    starts over. Dispatch dates only determine step boundaries: the steps always cover all `weeks`.
    """
    if weeks_per_step < 1:
        raise ValueError("a step must cover at least one week")
    table = StoredTable(folder, partition_by="week_end")
    progress_key = f"next week of {weeks.first or '..'}/{weeks.last or '..'}"
    resume_at = table.progress(progress_key)
    remaining_weeks = (
        Weeks(date.fromisoformat(resume_at), weeks.last) if resume_at else weeks
    )

    steps = _plan_backfill_steps(dispatches, remaining_weeks, weeks_per_step)
    for step, next_step in zip(steps, [*steps[1:], None]):
        stale_partitions = [
            week for week in table.partitions() if _parse_partition_week(week) in step
        ]
        progress = {progress_key: next_step.first.isoformat() if next_step else None}
        table.replace_partitions(report(step), stale_partitions, progress)
    return table.read()


def _plan_backfill_steps(
    dispatches: DataFrame, weeks: Weeks, weeks_per_step: int
) -> list[Weeks]:
    in_range_df = dispatches.where(
        weeks.hold("service_date") & _PLAUSIBLE_WEEKS.hold("service_date")
    )
    service_weeks_df = in_range_df.select(week_ending("service_date"))
    week_ends = sorted(
        week_end for (week_end,) in service_weeks_df.distinct().collect()
    )
    step_starts = week_ends[weeks_per_step::weeks_per_step]
    step_ends = [start - timedelta(weeks=1) for start in step_starts]
    return [
        Weeks(*bounds)
        for bounds in zip([weeks.first, *step_starts], [*step_ends, weeks.last])
    ]


def _parse_partition_week(partition: str) -> date:
    try:
        return date.fromisoformat(partition)
    except ValueError:
        # The week containing 9999-12-31 ends after Python's maximum date.
        return date.max
