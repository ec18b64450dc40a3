"""String comparison that ignores case and trailing spaces, matching the operational databases."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, rtrim, upper

from tallyhaul.functions import ColumnOrName, as_column


def normalize_text(text: ColumnOrName) -> Column:
    """Uppercase and trim trailing spaces, preserving leading spaces, tabs and accents."""
    return upper(rtrim(text))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is empty or contains only spaces. Null input returns null."""
    return rtrim(text) == ""


def equals_normalized(text: ColumnOrName, value: str) -> Column:
    """Check whether a string equals `value` after normalizing both sides."""
    return normalize_text(text) == normalize_text(lit(value))


def isin_normalized(text: ColumnOrName, values: Iterable[str]) -> Column:
    """Check whether a string is in `values` after normalizing both sides."""
    return normalize_text(text).isin([normalize_text(lit(value)) for value in values])


def concat_key(*parts: ColumnOrName) -> Column:
    """Concatenate the parts into a normalized key, returning null if any part is null."""
    return normalize_text(concat(*parts))


def null_safe_concat_key(*parts: ColumnOrName) -> Column:
    """Concatenate the parts as strings into a normalized key, treating nulls as empty strings."""
    return normalize_text(
        concat_ws("", *[as_column(part).cast("string") for part in parts])
    )
