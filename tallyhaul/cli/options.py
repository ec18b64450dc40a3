"""Map job settings to command-line options.

A job's settings are its keyword-only parameters, with dataclass parameters expanded into their
fields. A setting has the same name, and therefore the same option, in every job.
"""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Mapping
from dataclasses import fields, is_dataclass, replace
from datetime import date, datetime, timedelta
from decimal import Decimal, InvalidOperation
from typing import Any

from tallyhaul.periods import Load


def day(text: str) -> date:
    """Parse an ISO date such as 2017-11-06."""
    return date.fromisoformat(text)


def parse_timestamp(text: str) -> datetime:
    """Parse a naive ISO timestamp such as 2017-11-06T12:00. A date alone means midnight."""
    parsed = datetime.fromisoformat(text)
    if parsed.tzinfo:
        raise ValueError("arrival times have no time zone")
    return parsed


def cutoff(text: str) -> datetime | None:
    """Parse a cutoff timestamp, or return None (no cutoff) for 'all'."""
    return None if text == "all" else parse_timestamp(text)


def window(text: str) -> Load:
    """Parse a START/END load window, where '..' means unbounded, as in '2017-11-01/..'."""
    start, end = (
        None if bound == ".." else parse_timestamp(bound) for bound in text.split("/")
    )
    return Load(start, end)


def days(text: str) -> timedelta:
    """Parse a duration in days."""
    return timedelta(days=float(text))


def amount(text: str) -> Decimal:
    """Parse a monetary amount as an exact decimal."""
    try:
        return Decimal(text)
    except InvalidOperation as error:
        raise ValueError(f"{text!r} is not an amount") from error


def _option(flag: str, help_text: str, **kwargs: Any) -> tuple[str, dict[str, Any]]:
    return flag, {"help": help_text, **kwargs}


def _boolean_option(flag: str, help_text: str) -> tuple[str, dict[str, Any]]:
    return _option(flag, help_text, action="store_true")


# The library's default dates are fixed to a past season, so the CLI requires explicit values.
_OPTIONS = {
    # Dates and periods
    "run_date": _option(
        "--run-date", "bill the week before this day, or before today", type=day
    ),
    "week_end": _option(
        "--week-end", "the Saturday that ends the week", type=day, required=True
    ),
    "first": _option(
        "--first-week", "leave out the weeks before this Saturday's", type=day
    ),
    "last": _option("--last-week", "leave out the weeks after this Saturday", type=day),
    "as_of": _option(
        "--as-of", "the day up to which ages count", type=day, required=True
    ),
    "days": _option("--days", "load only these days", type=day, nargs="+"),
    "loads": _option(
        "--loads",
        "when each load's rows arrived, such as 2017-10-01/2017-11-01 or 2017-11-01/..",
        type=window,
        nargs="+",
        required=True,
    ),
    "cutoffs": _option(
        "--cutoffs",
        "for each run, the moment before which its rows arrived, or 'all'",
        type=cutoff,
        nargs="*",
        required=True,
    ),
    "weeks_per_step": _option(
        "--weeks-per-step", "weeks to finish at a time", type=int
    ),
    # Payments
    "dealer": _option("--dealer", "the dealer whose postings stand for the feed"),
    "scale": _option(
        "--scale", "decimal places to round amounts to", type=int, choices=(0, 2)
    ),
    "compare_fields": _boolean_option(
        "--compare-fields", "match repeated payments field by field"
    ),
    "strict": _boolean_option(
        "--strict", "stop on unreadable amounts, after storing their rows"
    ),
    "payment": _option("--payee", "the payee of payments"),
    "debit_adjustment": _option("--debit-payee", "the payee of debit adjustments"),
    "credit_adjustment": _option("--credit-payee", "the payee of credit adjustments"),
    "batches": _option("--batches", "how many equal batches to cut", type=int),
    "batch": _option("--batch", "the batch to deliver, if not the last", type=int),
    "max_days": _option(
        "--max-days", "the most days that may lie between a pair", type=int
    ),
    "one_in": _option(
        "--one-in", "report loans that hold one in so many rows", type=int
    ),
    # Settlements
    "rate": _option("--tablet-rate", "the tablet fee per route", type=amount),
    "exempt_instance": _option(
        "--exempt-instance", "the client whose routes are free", type=int
    ),
    "exact_truck": _boolean_option(
        "--exact-truck", "match a truck's name and instance separately"
    ),
    "settle_weeks_back": _option(
        "--settle-weeks-back", "weeks that settlements lag", type=int
    ),
    # Billing
    "rate_card": _option(
        "--rate-card",
        "CSV files of branch_id, band, start_date and price",
        required=True,
    ),
    "instance": _option("--instance", "the client system that is invoiced", type=int),
    "division": _option("--division", "the division that serves the client", type=int),
    "branch_ids": _option(
        "--branches", "the branches to bill by mileage", type=int, nargs="+"
    ),
    "edges": _option(
        "--band-edges", "the miles at which each band begins", type=int, nargs="+"
    ),
    "adjusted": _boolean_option(
        "--adjusted", "show the adjustments and the total including them"
    ),
    "factor": _option(
        "--factor", "flag charges above so many times the median", type=int
    ),
    # Models
    "trained_through": _option(
        "--trained-through", "the last day to learn from", type=day, required=True
    ),
    "weeks_ahead": _option("--weeks-ahead", "how many weeks to forecast", type=int),
    "segments": _option("--segments", "how many segments to form", type=int),
    # Streams
    "within": _option("--within-days", "how far apart a pair may arrive", type=days),
    "disorder": _option(
        "--disorder-days", "how far out of order a row may arrive", type=days
    ),
    "allowed": _option(
        "--allowed-days", "how long the ledger may take to post", type=days
    ),
    "interval": _option(
        "--interval", "keep running, and look for files this often: '1 minute'"
    ),
    "files_per_batch": _option(
        "--files-per-batch", "the most files to take at once", type=int
    ),
    "state_partitions": _option(
        "--state-partitions", "tasks to spread the state over", type=int
    ),
}


def get_job_settings(job: Callable[..., Any]) -> dict[str, Any]:
    """Return a job's keyword-only parameters mapped to their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }


def add_options(parser: ArgumentParser, settings: Mapping[str, Any]) -> None:
    """Add one option to the parser for each setting."""
    for name, default in _flatten_settings(settings):
        flag, kwargs = _OPTIONS[name]
        option = parser.add_argument(flag, dest=name, default=default, **kwargs)
        if option.nargs == 0:
            continue
        if not option.choices:
            option.metavar = option.type.__name__.upper() if option.type else "TEXT"
        if default is not None and not option.required:
            option.help += f" (default: {_format_option_value(default)})"


def resolve_settings(
    arguments: Namespace, settings: Mapping[str, Any]
) -> dict[str, Any]:
    """Return the settings populated from the parsed command-line arguments."""
    return {
        name: (
            replace(default, **resolve_settings(arguments, _get_field_values(default)))
            if is_dataclass(default)
            else getattr(arguments, name)
        )
        for name, default in settings.items()
    }


def _format_option_value(value: Any) -> str:
    if isinstance(value, tuple):
        return " ".join(map(str, value))
    return str(value.days if isinstance(value, timedelta) else value)


def _flatten_settings(settings: Mapping[str, Any]) -> Iterator[tuple[str, Any]]:
    for name, default in settings.items():
        if is_dataclass(default):
            yield from _flatten_settings(_get_field_values(default))
        else:
            yield name, default


def _get_field_values(config: Any) -> dict[str, Any]:
    return {field.name: getattr(config, field.name) for field in fields(config)}
