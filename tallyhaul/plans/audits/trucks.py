"""Audits that quantify the cost of joining on non-unique truck names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from tallyhaul.defaults import INVOICED_INSTANCE
from tallyhaul.functions.aggregates import cast_total, sum_or_zero
from tallyhaul.functions.text import normalize_text
from tallyhaul.operators.grouping import union_by_name
from tallyhaul.operators.joins import lookup_join
from tallyhaul.plans.billing.matching import (
    in_weeks,
    name_instance_key,
    weight_by_matches,
)
from tallyhaul.sources.catalog import Source, Tables


def truck_key_collisions(spark: SparkSession, source: Source) -> DataFrame:
    """Return distinct trucks whose concatenated name and instance collide, doubling tablet fees.

    `dispatch_rows` counts each truck's dispatches, which helps decide which to rename first.
    """
    tables = Tables.of(spark, source)
    truck_refs_df = union_by_name(
        tables.trucks.select("truck_name", "instance_id", lit(True).alias("listed")),
        tables.dispatches.select(
            "truck_name", "instance_id", lit(False).alias("listed")
        ),
    )
    trucks_df = (
        truck_refs_df.groupBy(
            name_instance_key().alias("truck_key"),
            normalize_text("truck_name").alias("truck_name"),
            "instance_id",
        )
        .agg(
            bool_or("listed").alias("listed"),
            count_if(~col("listed")).alias("dispatch_rows"),
        )
        .where("listed")
    )
    colliding_keys_df = (
        tables.trucks.groupBy(name_instance_key().alias("truck_key"))
        .agg(
            count_distinct(struct(normalize_text("truck_name"), "instance_id")).alias(
                "identities"
            )
        )
        .where(col("identities") > 1)
    )
    return lookup_join(trucks_df, colliding_keys_df, "truck_key").select(
        "truck_key", "truck_name", "instance_id", "identities", "dispatch_rows"
    )


def truck_name_overbilling(
    spark: SparkSession, source: Source, *, instance: int = INVOICED_INSTANCE
) -> DataFrame:
    """Return the amount billed beyond one match to the client's own trucks, per week and location.

    Invoices join trucks on name alone, so the same name in another client system bills a dispatch
    again.
    """
    tables = Tables.of(spark, source)
    truck_key = normalize_text("truck_name").alias("truck_key")
    is_client_instance = col("instance_id") == instance
    truck_matches_df = (
        lookup_join(tables.trucks, tables.branches, "branch_id")
        .groupBy(truck_key, normalize_text("location").alias("location"))
        .agg(count("*").alias("matches"), bool_or(is_client_instance).alias("due"))
    )
    dispatches_df = in_weeks(tables.dispatches.where(is_client_instance)).select(
        truck_key, "week_end", "client_total"
    )
    return (
        lookup_join(dispatches_df, truck_matches_df, "truck_key")
        .groupBy("week_end", "location")
        .agg(
            F.sum("matches").alias("billed_count"),
            count_if("due").alias("due_count"),
            sum_or_zero(weight_by_matches("client_total")).alias("billed_total"),
            sum_or_zero(when(col("due"), col("client_total"))).alias("due_total"),
        )
        .where(col("billed_count") != col("due_count"))
        .withColumn("overbilled", cast_total(col("billed_total") - col("due_total")))
    )
