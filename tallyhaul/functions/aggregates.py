"""Aggregates with the reports' types and null handling, plus conditional aggregation helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import pairwise
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import DecimalType

from tallyhaul.functions import ColumnOrName, as_column
from tallyhaul.functions.text import equals_normalized


def cast_total(amount: ColumnOrName, scale: int = 4) -> Column:
    """Cast an amount to the maximum-precision decimal type used for all reported totals."""
    return as_column(amount).cast(DecimalType(38, scale))


def coalesce_zero(column: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(column, lit(0))


def sum_columns(amounts: Iterable[ColumnOrName]) -> Column:
    """Sum amount columns row-wise, treating nulls as 0."""
    return cast_total(reduce(add, [coalesce_zero(amount) for amount in amounts]))


def total(amount: ColumnOrName, scale: int = 4) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return cast_total(F.sum(amount), scale)


def sum_or_zero(amount: ColumnOrName, scale: int = 4) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return cast_total(coalesce_zero(F.sum(amount)), scale)


def count_or_null(condition: Column) -> Column:
    """Count matching rows, returning null instead of 0 so that reports leave the cell empty."""
    return F.sum(when(condition, lit(1)))


def sum_terms(terms: Mapping[str, ColumnOrName]) -> list[Column]:
    """Sum each expression and alias the result with its key."""
    return [F.sum(term).alias(name) for name, term in terms.items()]


def band_terms(
    col_name: str, edges: Sequence[int], top_band: str, weight: Column
) -> dict[str, Column]:
    """Build one expression per band: `weight` if the column's value is in the band, else null.

    Bands are half-open intervals [low, high) named `<col_name>_<low>_<high>`. `top_band` names the
    unbounded band starting at the last edge. Nulls and values below the first edge match no band.
    """
    if not edges or any(low >= high for low, high in pairwise(edges)):
        raise ValueError(f"band edges must rise, but got {list(edges)}")
    column = col(col_name)
    bands = {
        f"{col_name}_{low}_{high}": when((column >= low) & (column < high), weight)
        for low, high in pairwise(edges)
    }
    return {**bands, top_band: when(column >= edges[-1], weight)}


def pivot_terms(
    pivot_col: str, amount: Column, labels: Mapping[str, str]
) -> dict[str, Column]:
    """Build one expression per output column: `amount` if the row has its label, else null.

    `labels` maps output column names to values of `pivot_col`; unlisted values are ignored. Summing
    the expressions pivots in one shuffle, whereas `GroupedData.pivot` needs two.
    """
    return {
        name: when(equals_normalized(pivot_col, label), amount)
        for name, label in labels.items()
    }
