"""Ingest dispatch system extracts into a table partitioned by billing week."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct
from pyspark.sql.types import StringType, StructField, StructType

from tallyhaul.functions.aggregates import total
from tallyhaul.functions.dates import parse_date_key, week_ending
from tallyhaul.operators.grouping import union_by_name
from tallyhaul.session import run_concurrently
from tallyhaul.sources.formats import Csv
from tallyhaul.sources.schemas import SCHEMAS
from tallyhaul.sources.scratch import Output, materialized, resolve_output_folder
from tallyhaul.sources.stored import StoredTable, publish

# The dispatch system exports its table with the service date as a yyyyMMdd key.
EXTRACT_FILE = Csv(delimiter="|", one_line=True)
EXTRACT_SCHEMA = StructType(
    [
        StructField("date_key", StringType()) if field.name == "service_date" else field
        for field in SCHEMAS["dispatches"]
    ]
)


def load_dispatch_extract(
    spark: SparkSession, inbox: str, output: Output = None
) -> DataFrame:
    """Load a directory of extract files into the `dispatches` table and return weekly totals.

    Only the week partitions present in the extract are overwritten. Rows without a valid date key
    are written to `quarantine/<inbox directory name>` and reported under a null `week_end`.
    """
    output_dir = resolve_output_folder(spark, output)
    table = StoredTable(output_dir / "dispatches", partition_by="week_end")
    quarantine_dir = output_dir / "quarantine" / inbox.rstrip("/").rpartition("/")[2]
    extract_df = (
        EXTRACT_FILE.read(spark.read, EXTRACT_SCHEMA, [inbox])
        .withColumn("service_date", parse_date_key("date_key", earliest_year=1))
        .withColumn("week_end", week_ending("service_date"))
    )
    has_valid_date = col("service_date").isNotNull()
    with materialized(spark, extract_df) as df:
        valid_df = df.where(has_valid_date).select(
            *SCHEMAS["dispatches"].names, "week_end"
        )
        invalid_df = df.where(~has_valid_date).select(EXTRACT_SCHEMA.names)
        loaded_weeks, quarantined_df = run_concurrently(
            spark,
            lambda: table.replace_partitions(valid_df),
            lambda: publish(invalid_df, quarantine_dir),
        )
    return (
        union_by_name(table.read(loaded_weeks), quarantined_df)
        .groupBy("week_end")
        .agg(
            count("*").alias("row_count"),
            count_distinct("dispatch_id").alias("dispatch_count"),
            total("miles", scale=1).alias("miles_total"),
            total("client_total").alias("client_total"),
        )
    )
