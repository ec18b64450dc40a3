"""Grouping operators that reduce data map-side before the shuffle."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, row_number
from pyspark.sql.types import DecimalType

from tallyhaul.functions import ColumnOrName
from tallyhaul.functions.aggregates import cast_total, sum_terms
from tallyhaul.functions.text import normalize_text
from tallyhaul.operators.joins import lookup_join
from tallyhaul.sources.scratch import materialize

# Groups with at most this many rows are not worth splitting across tasks.
LARGE_GROUP_THRESHOLD = 50_000

# Maximum number of hot keys to collect for an `isin` filter. Above this, a join is used instead.
MAX_LISTED_KEYS = 10_000


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def split_hot_keys(
    df: DataFrame, key: Column, more_than: int = LARGE_GROUP_THRESHOLD
) -> tuple[DataFrame, DataFrame, int]:
    """Return the rows with hot keys, the remaining rows, and the number of hot keys.

    A key is hot if its row count exceeds `more_than`. `key` must be a non-null numeric column.
    """
    hot_keys_df = df.groupBy(key.alias("_hot")).count().where(col("count") > more_than)
    hot_keys = [
        value for value, _ in hot_keys_df.orderBy("_hot").take(MAX_LISTED_KEYS + 1)
    ]
    if len(hot_keys) <= MAX_LISTED_KEYS:
        return (
            df.where(key.isin(hot_keys)),
            df.where(~key.isin(hot_keys)),
            len(hot_keys),
        )
    hot_keys_df = materialize(hot_keys_df)
    hot_df, remaining_df = (
        lookup_join(df.withColumn("_hot", key), hot_keys_df, "_hot", how).drop("_hot")
        for how in ("left_semi", "left_anti")
    )
    return hot_df, remaining_df, hot_keys_df.count()


def sum_by_name_two_phase(
    df: DataFrame,
    keys: Sequence[str],
    name_cols: Sequence[str],
    measures: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Run `sum_by_normalized_name` with pre-aggregation, for large inputs with few groups.

    Spark uses sort-based aggregation for `min` on strings. Pre-aggregating by the raw names means
    only the subtotals need sorting.
    """
    subtotals_df = df.groupBy(*keys, *name_cols).agg(*sum_terms(measures))
    return sum_by_normalized_name(
        subtotals_df, keys, name_cols, {name: name for name in measures}
    )


def sum_by_normalized_name(
    df: DataFrame,
    keys: Sequence[str],
    name_cols: Sequence[str],
    measures: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Sum measures by key and normalized name, keeping each group's minimum raw name."""
    totals_df = df.groupBy(
        *keys, *[normalize_text(name).alias(f"_{name}") for name in name_cols]
    ).agg(*[F.min(name).alias(name) for name in name_cols], *sum_terms(measures))
    decimal_casts = {
        field.name: cast_total(field.name, field.dataType.scale)
        for field in totals_df.schema
        if field.name in measures and isinstance(field.dataType, DecimalType)
    }
    return totals_df.withColumns(decimal_casts).select(*keys, *name_cols, *measures)


def get_latest_records(
    df: DataFrame, key: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest record for each non-null key, with the key and `columns` (default: all).

    Ties on `loaded_at` are broken by the remaining columns in schema order, descending with nulls
    last. The result is therefore deterministic regardless of input order.
    """
    columns = [name for name in columns or df.columns if name != key]
    order_cols = [
        "loaded_at",
        *[name for name in df.columns if name not in (key, "loaded_at")],
    ]
    # Columns after the last selected one would only break ties between identical output rows.
    order_cols = order_cols[: max(order_cols.index(name) for name in columns) + 1]
    latest_first = Window.partitionBy(key).orderBy(
        *[desc_nulls_last(name) for name in order_cols]
    )
    # Spark applies the row_number limit both before and after the shuffle, so each task shuffles
    # only one row per key, even for hot keys.
    return (
        df.where(col(key).isNotNull())
        .withColumn("_place", row_number().over(latest_first))
        .where(col("_place") == 1)
        .select(key, *columns)
    )
