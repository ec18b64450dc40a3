"""Skew-tolerant joins, and a range filter that prunes non-matching rows before a join."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, greatest, lit

_JOINS_DROPPING_UNMATCHED = {"inner", "left_semi"}
_JOINS_KEEPING_UNMATCHED = {"left", "left_anti"}

_NUM_ID_RANGES = 16


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join a potentially skewed DataFrame to a lookup table with few rows per key.

    Spark broadcasts the lookup if it is small enough. Otherwise, adaptive query execution (AQE)
    splits hot keys across tasks, but only if both sides read directly from a shuffle and nothing
    downstream relies on the join's partitioning. A lookup just grouped by the join key violates the
    first condition, and grouping by the key after the join violates the second. Joining on an
    expression of the key forces dedicated shuffles, so both conditions always hold.

    Null keys never match.
    """
    if how not in _JOINS_DROPPING_UNMATCHED | _JOINS_KEEPING_UNMATCHED:
        raise ValueError(f"a {how!r} join cannot be split on its left side")
    join_conditions = []
    for key in [on] if isinstance(on, str) else on:
        if how in _JOINS_DROPPING_UNMATCHED:
            df = df.where(col(key).isNotNull())
        lookup_df = lookup_df.where(col(key).isNotNull()).withColumnRenamed(
            key, f"_lookup_{key}"
        )
        join_conditions.append(
            _optimizer_barrier(key) == _optimizer_barrier(f"_lookup_{key}")
        )
    lookup_keys = [name for name in lookup_df.columns if name.startswith("_lookup_")]
    return df.join(lookup_df, join_conditions, how).drop(*lookup_keys)


def build_id_range_filter(df: DataFrame, key: str) -> Column:
    """Build a range predicate that matches every ID in `df` and, if they are clustered, few others.

    Unlike a join, the predicate can be pushed down to another table's file scan for data skipping.
    It uses multiple ranges so that an outlier ID does not widen the range covering the rest.
    """
    ids_df = df.select(key).dropna()
    min_id, max_id = ids_df.agg(F.min(key), F.max(key)).first()
    if min_id is None:
        return lit(False)
    bucket = call_function(
        "div", col(key), lit((max_id - min_id) // _NUM_ID_RANGES + 1)
    )
    ranges = sorted(ids_df.groupBy(bucket).agg(F.min(key), F.max(key)).collect())
    if 2 * sum(high - low for _, low, high in ranges) > max_id - min_id:
        # The gaps are too small to justify a separate predicate per range.
        return col(key).between(min_id, max_id)
    return reduce(or_, [col(key).between(low, high) for _, low, high in ranges])


def _optimizer_barrier(key: str) -> Column:
    """Wrap the key in an identity expression that the optimizer does not simplify away."""
    return greatest(key, key)
