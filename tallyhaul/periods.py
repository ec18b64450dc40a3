"""Time ranges that jobs process: billing weeks and load windows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from tallyhaul.functions.dates import timestamp_ntz_literal

_SATURDAY = 5


@dataclass(frozen=True)
class Weeks:
    """An inclusive range of Sunday-to-Saturday billing weeks, by end date; None is unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        for week_end in (self.first, self.last):
            if week_end is not None and week_end.weekday() != _SATURDAY:
                raise ValueError(
                    f"a billing week ends on a Saturday, and {week_end} is not one"
                )
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"the first week, {self.first}, is after the last, {self.last}"
            )

    @classmethod
    def only(cls, week_end: date) -> Weeks:
        """Return the single-week range that ends on the given Saturday."""
        return cls(week_end, week_end)

    def __contains__(self, week_end: date) -> bool:
        return (self.first or date.min) <= week_end <= (self.last or date.max)

    def hold(self, date_column: str) -> Column:
        """Return a predicate for dates in this range that can be pushed down to the file scan."""
        in_range = col(date_column).isNotNull()
        if self.first:
            in_range &= col(date_column) >= self.first - timedelta(days=6)
        if self.last:
            in_range &= col(date_column) <= self.last
        return in_range


ALL_WEEKS = Weeks()


def get_billed_week_end(run_date: date | None = None, weeks_back: int = 0) -> date:
    """Return the Saturday of the last week completed before `run_date` (default: today).

    A run on a Saturday bills the week that ended seven days earlier.
    """
    run_date = run_date or date.today()
    days_into_week = run_date.isoweekday() % 7 + 1
    return run_date - timedelta(days=days_into_week, weeks=weeks_back)


@dataclass(frozen=True)
class Load:
    """A half-open interval [`start`, `end`) of row arrival times; None is unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    @classmethod
    def spanning(cls, loads: Sequence[Load]) -> Load:
        """Return the smallest window that covers all the given windows."""
        starts = [load.start for load in loads]
        ends = [load.end for load in loads]
        return cls(
            None if None in starts else min(starts), None if None in ends else max(ends)
        )

    @property
    def name(self) -> str:
        """The window as an ISO 8601 interval, which tables record as the load's identifier."""
        return "/".join(
            bound.isoformat() if bound else ".." for bound in (self.start, self.end)
        )

    def holds(self, timestamp_column: str = "loaded_at") -> Column:
        """Return a predicate for rows that arrived in this window."""
        in_window = lit(True)
        if self.start:
            in_window &= col(timestamp_column) >= timestamp_ntz_literal(self.start)
        if self.end:
            in_window &= col(timestamp_column) < timestamp_ntz_literal(self.end)
        return in_window


def split_load_windows(cutoffs: Iterable[datetime]) -> tuple[Load, ...]:
    """Split the full timeline into load windows. Each cutoff belongs to the later window."""
    return tuple(
        Load(start, end) for start, end in pairwise([None, *sorted(set(cutoffs)), None])
    )
