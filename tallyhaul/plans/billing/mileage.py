"""Dispatch counts per mileage band, and mileage percentiles for choosing band edges."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhaul.functions.aggregates import band_terms
from tallyhaul.functions.text import normalize_text
from tallyhaul.operators.grouping import sum_by_name_two_phase
from tallyhaul.operators.joins import lookup_join
from tallyhaul.operators.quantiles import exact_percentiles
from tallyhaul.periods import ALL_WEEKS, Weeks
from tallyhaul.plans.billing.matching import (
    join_truck_branches,
    in_weeks,
    matches_where,
)
from tallyhaul.sources.catalog import Source, Tables

# Lower bound of each band, in miles. Dispatches at or above the last edge are quoted manually.
BAND_EDGES = (0, 201, 251, 301)
UNBANDED = "unbanded"


def mileage_band_exprs(edges: Sequence[int]) -> dict[str, Column]:
    """Build one expression per band, returning the row's match count if its mileage is in that band."""
    return band_terms("miles", edges, "quote", col("matches"))


def get_billable_matches(tables: Tables, weeks: Weeks) -> DataFrame:
    """Join known contractors' dispatches to their truck's branches that have a known division."""
    dispatches_df = in_weeks(tables.dispatches, weeks)
    known_contractor_df = lookup_join(
        dispatches_df, tables.businesses, "business_uid", "left_semi"
    )
    branches_df = tables.branches.where(col("division_name").isNotNull())
    return join_truck_branches(known_contractor_df, tables.trucks, branches_df)


def mileage_band_summary(
    spark: SparkSession,
    source: Source,
    *,
    weeks: Weeks = ALL_WEEKS,
    edges: Sequence[int] = BAND_EDGES,
) -> DataFrame:
    """Count billable dispatches per mileage band for each week, division and location.

    Band rates are billed on these volumes. `unbanded` counts dispatches that no rate covers
    because their mileage is null or below the first band.
    """
    is_unbanded = col("miles").isNull() | (col("miles") < edges[0])
    return sum_by_name_two_phase(
        get_billable_matches(Tables.of(spark, source), weeks),
        ["week_end"],
        ["division_name", "location"],
        {**mileage_band_exprs(edges), UNBANDED: matches_where(is_unbanded)},
    )


def approx_mileage_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute median and upper mileage percentiles per location, for choosing band edges.

    An approximation would suffice, but mileage is recorded in tenths of a mile, so computing exact
    percentiles from value counts is just as cheap.
    """
    tables = Tables.of(spark, source)
    valid_mileage_df = tables.dispatches.where(col("miles") >= 0)
    dispatches_df = join_truck_branches(
        valid_mileage_df, tables.trucks, tables.branches
    )
    percentiles = {
        f"miles_p{percentile}": percentile for percentile in (50, 75, 90, 99)
    }
    quantiles_df = exact_percentiles(
        dispatches_df.withColumn("location", normalize_text("location")),
        "location",
        "miles",
        percentiles,
        "matches",
    )
    return quantiles_df.select(
        "location", col("row_count").alias("match_count"), *percentiles
    )
