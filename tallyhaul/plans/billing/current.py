"""Current dispatches after all corrections: the latest record for each id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyhaul.defaults import LOAD_CUTOFFS
from tallyhaul.functions.aggregates import sum_columns, cast_total, coalesce_zero
from tallyhaul.operators.grouping import get_latest_records
from tallyhaul.operators.joins import lookup_join
from tallyhaul.periods import Load, split_load_windows
from tallyhaul.plans.billing.feeds import DISPATCH_LEVEL, STOP_LEVEL, filter_by_level
from tallyhaul.plans.loads import merge_loads
from tallyhaul.sources.catalog import Source, Tables
from tallyhaul.sources.scratch import Output, resolve_output_folder


def dispatch_invoice_detail(spark: SparkSession, source: Source) -> DataFrame:
    """Return each current dispatch's full price, including dispatch-level and stop-level charges.

    This is the supporting detail sent to the client when they query an invoice.
    """
    tables = Tables.of(spark, source)

    def sum_charges(level: str, key: str) -> DataFrame:
        charges_df = filter_by_level(tables.charges, level)
        return charges_df.groupBy(key).agg(F.sum("client_rate").alias("amount"))

    stops_df = tables.stops.select("dispatch_id", "stop_id").dropna().distinct()
    stop_charges_df = (
        lookup_join(stops_df, sum_charges(STOP_LEVEL, "stop_id"), "stop_id", "left")
        .groupBy("dispatch_id")
        .agg(count("*").alias("stop_count"), F.sum("amount").alias("stop_charges"))
    )
    dispatch_charges_df = sum_charges(DISPATCH_LEVEL, "dispatch_id").withColumnRenamed(
        "amount", "dispatch_charges"
    )
    dispatch_columns = [
        "dispatch_id",
        "service_date",
        "client_total",
        "client_guarantee",
    ]
    amount_columns = (
        "client_total",
        "client_guarantee",
        "dispatch_charges",
        "stop_charges",
    )
    return (
        get_latest_records(tables.dispatches, "dispatch_id", dispatch_columns)
        .join(dispatch_charges_df, "dispatch_id", "left")
        .join(stop_charges_df, "dispatch_id", "left")
        .select(
            *dispatch_columns,
            cast_total(coalesce_zero("dispatch_charges")).alias("dispatch_charges"),
            coalesce_zero("stop_count").alias("stop_count"),
            cast_total(coalesce_zero("stop_charges")).alias("stop_charges"),
            sum_columns(amount_columns).alias("billed_total"),
        )
    )


def dispatch_upsert(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    loads: Sequence[Load] = split_load_windows(LOAD_CUTOFFS),
) -> DataFrame:
    """Upsert the loads, in any order, into the current dispatches table and return it.

    The table is organized by id rather than by week, so a correction that moves a dispatch to
    another week leaves no stale row.
    """
    dispatches_df = Tables.of(spark, source).dispatches
    return merge_loads(
        resolve_output_folder(spark, output) / "current_dispatches",
        "dispatch_id",
        loads,
        lambda load: dispatches_df.where(load.holds()),
        lambda df: get_latest_records(df, "dispatch_id"),
    )
