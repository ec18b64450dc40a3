"""Upsert incremental loads into a table with one row per id."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, when, xxhash64

from tallyhaul.periods import Load
from tallyhaul.sources.blocks import IdBlockTable
from tallyhaul.sources.folders import Folder


def merge_loads(
    folder: Folder,
    id_column: str,
    loads: Sequence[Load],
    read_window: Callable[[Load], DataFrame],
    deduplicate: Callable[[DataFrame], DataFrame],
    arrival_column: str = "loaded_at",
) -> DataFrame:
    """Upsert unprocessed loads into the table at `folder` and return the table.

    `read_window` returns the rows whose `arrival_column` falls in a window, which may span several
    loads. `deduplicate` reduces the existing and incoming rows to one row per id. If its result is
    unaffected by row order and duplicates, the merge is idempotent and independent of load order.

    The table records each load's row count and checksum, keyed by its window. A load is skipped
    only if both still match. If the rows in the window have changed, it is merged again.
    """
    target = IdBlockTable(folder, id_column)

    def upsert(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return deduplicate(existing_df.unionByName(incoming_df))

    if not loads:
        return target.read()
    df = read_window(Load.spanning(loads))
    metrics = {"rows": count("*"), "checksum": F.sum(_null_safe_row_hash(df))}
    layout = target.layout()
    stats = _aggregate_per_load(
        df, loads, arrival_column, **metrics, placement=target.placement()
    )
    fingerprints = {
        load: {name: int(stats[load][name]) if load in stats else 0 for name in metrics}
        for load in loads
    }
    for i, load in enumerate(loads):
        progress_key = f"load {load.name}"
        fingerprint = fingerprints[load]
        if target.table.progress(progress_key) == fingerprint:
            continue
        if target.layout() != layout:
            # The previous merge created new blocks, so recompute placement for the remaining loads.
            layout = target.layout()
            stats = _aggregate_per_load(
                df, loads[i:], arrival_column, placement=target.placement()
            )
        placement = stats[load].placement if load in stats else []
        target.merge(
            read_window(load),
            fingerprint["rows"],
            upsert,
            {progress_key: fingerprint},
            placement,
        )
    return target.read()


def _aggregate_per_load(
    source: DataFrame, loads: Sequence[Load], arrival_column: str, **aggregates: Column
) -> dict[Load, Row]:
    """Compute the aggregates for each non-empty load in a single scan. Loads may overlap."""
    predicates = [load.holds(arrival_column) for load in loads]
    load_indices = array(
        *[when(predicate, i) for i, predicate in enumerate(predicates)]
    )
    stats_df = (
        source.where(reduce(or_, predicates))
        .withColumn("_load", explode(load_indices))
        .where(col("_load").isNotNull())
        .groupBy("_load")
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
    )
    return {loads[row["_load"]]: row for row in stats_df.collect()}


def _null_safe_row_hash(df: DataFrame) -> Column:
    """Hash all columns along with their null flags, since Spark's hash skips nulls."""
    null_flags = [col(name).isNull() for name in df.columns]
    return xxhash64(*df.columns, *null_flags).cast("decimal(20,0)")
