"""Mileage band pricing from an effective-dated rate card, compared with the billed amounts."""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from tallyhaul.defaults import RATE_CARD
from tallyhaul.functions.aggregates import cast_total, sum_or_zero
from tallyhaul.periods import ALL_WEEKS, Weeks
from tallyhaul.plans.backfill import WEEKS_PER_STEP, backfill_weeks
from tallyhaul.plans.billing.mileage import (
    BAND_EDGES,
    UNBANDED,
    get_billable_matches,
    mileage_band_exprs,
)
from tallyhaul.sources.catalog import Source, Tables
from tallyhaul.sources.formats import Csv
from tallyhaul.sources.schemas import RATE_CARD_SCHEMA
from tallyhaul.sources.scratch import Output, materialize, resolve_output_folder

# Rows of (branch_id, band, start_date, price) as tuples, a DataFrame or CSV files with that header.
# A row with a null branch applies to every branch.
RateCard = Sequence[tuple] | DataFrame | str | os.PathLike


class ConflictingRatesError(ValueError):
    """Raised when a rate card has two prices for the same branch, band and start date."""


def band_rate_billing(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    rate_card: RateCard = RATE_CARD,
    weeks: Weeks = ALL_WEEKS,
    edges: Sequence[int] = BAND_EDGES,
    weeks_per_step: int = WEEKS_PER_STEP,
) -> DataFrame:
    """Price each dispatch at its branch's band rate and total the difference from what was billed.

    A dispatch uses the latest rate effective on or before its service date, and is unpriced if
    there is none. Every match is written to `band_lines`; a rerun overwrites the weeks it covers.
    Totals are per week, branch and band, and `difference` includes only priced dispatches.
    """
    tables = Tables.of(spark, source)
    rates_df = _build_rate_periods(_load_rate_card(spark, rate_card), tables.branches)
    lines_df = backfill_weeks(
        resolve_output_folder(spark, output) / "band_lines",
        lambda step: _price_lines(get_billable_matches(tables, step), rates_df, edges),
        tables.dispatches,
        weeks,
        weeks_per_step,
    )
    is_priced = col("price").isNotNull()
    billed_amount = col("client_total")
    return (
        lines_df.where(weeks.hold("week_end"))
        .groupBy("week_end", "branch_id", "band", "location")
        .agg(
            count("*").alias("dispatch_count"),
            count("price").alias("priced_count"),
            sum_or_zero("price").alias("band_total"),
            sum_or_zero(when(is_priced, billed_amount)).alias("billed_total"),
            sum_or_zero(when(~is_priced, billed_amount)).alias("unpriced_total"),
        )
        .withColumn("difference", cast_total(col("band_total") - col("billed_total")))
    )


def _load_rate_card(spark: SparkSession, rate_card: RateCard) -> DataFrame:
    if isinstance(rate_card, DataFrame):
        return rate_card.to(RATE_CARD_SCHEMA)
    if isinstance(rate_card, str | os.PathLike):
        return Csv().read(spark.read, RATE_CARD_SCHEMA, [os.fspath(rate_card)])
    rate_array = array(*[struct(*map(lit, rate)) for rate in rate_card])
    typed_array = rate_array.cast(ArrayType(RATE_CARD_SCHEMA))
    return spark.range(1, numPartitions=1).select(inline(typed_array))


def _build_rate_periods(rate_card_df: DataFrame, branches_df: DataFrame) -> DataFrame:
    """Deduplicate rates, drop incomplete ones and add the next rate's start as `end_date`."""
    rate_window = Window.partitionBy("branch_id", "band").orderBy("start_date")
    all_branch_ids = branches_df.agg(collect_list("branch_id")).scalar()
    target_branch_ids = when(col("branch_id").isNull(), all_branch_ids).otherwise(
        array("branch_id")
    )
    exploded_df = rate_card_df.withColumn("meant", target_branch_ids).withColumn(
        "branch_id", explode("meant")
    )
    rates_df = exploded_df.drop("meant").dropna().distinct()
    periods_df = materialize(
        rates_df.withColumn("end_date", lead("start_date").over(rate_window))
    )
    if conflict := periods_df.where(col("start_date") == col("end_date")).first():
        raise ConflictingRatesError(
            f"branch {conflict.branch_id} has two prices for {conflict.band} "
            f"from {conflict.start_date}"
        )
    return periods_df


def _price_lines(
    matches_df: DataFrame, rates_df: DataFrame, edges: Sequence[int]
) -> DataFrame:
    band_labels = [
        when(expr.isNotNull(), name) for name, expr in mileage_band_exprs(edges).items()
    ]
    dispatches_df = matches_df.withColumn(
        "band", coalesce(*band_labels, lit(UNBANDED))
    ).alias("run")
    join_conditions = [
        col("run.branch_id") == col("rate.branch_id"),
        col("run.band") == col("rate.band"),
        col("service_date") >= col("start_date"),
        col("end_date").isNull() | (col("service_date") < col("end_date")),
    ]
    return dispatches_df.join(rates_df.alias("rate"), join_conditions, "left").select(
        "week_end",
        "run.branch_id",
        "location",
        "dispatch_id",
        "service_date",
        explode(sequence(lit(1), "matches")).alias("listing"),
        "run.band",
        "price",
        "client_total",
    )
