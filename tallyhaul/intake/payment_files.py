"""Load the servicer's daily payment files into a typed table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_if,
    length,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tallyhaul.functions.aggregates import coalesce_zero, sum_or_zero
from tallyhaul.functions.dates import parse_date_key
from tallyhaul.functions.money import CENTS, round_amount
from tallyhaul.operators.grouping import union_by_name
from tallyhaul.plans.payments.feed import has_parseable_amounts, malformed_reason
from tallyhaul.sources.folders import Folder
from tallyhaul.sources.formats import Csv
from tallyhaul.sources.schemas import SCHEMAS
from tallyhaul.sources.scratch import Output, materialized, resolve_output_folder
from tallyhaul.sources.stored import StoredTable, create_empty_df

PAYMENT_FILE = Csv()

_DAY_FOLDER = "load_date="

# Memos contain line breaks, so files are not splittable and each is parsed by a single task.
# Rows are then repartitioned in chunks of this size to parallelize casting and writing.
_STRETCH_ROWS = 50_000


def load_payment_files(
    spark: SparkSession,
    inbox: str,
    output: Output = None,
    *,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Load the servicer's CSV files for the given days (default: all) and return daily totals.

    Files are read from `<inbox>/load_date=<day>/`. Valid rows are cast and written to the
    `accepted` table. Malformed rows are written as is to `quarantine` with a rejection reason.
    Reloading a day overwrites its partition in both tables.
    """
    inbox_folder = Folder(spark, inbox)
    if days is None:
        partition_dirs = [
            name for name in inbox_folder.names() if name.startswith(_DAY_FOLDER)
        ]
        days = [
            date.fromisoformat(name.removeprefix(_DAY_FOLDER))
            for name in partition_dirs
        ]
    matches_schema = col("raw_record").isNull()
    is_valid = matches_schema & has_parseable_amounts()
    reason = when(matches_schema, malformed_reason()).otherwise(
        "does not fit the file layout"
    )

    output_folder = resolve_output_folder(spark, output)
    accepted = StoredTable(
        output_folder / "accepted", partition_by="load_date", rebalance=False
    )
    quarantined = StoredTable(output_folder / "quarantine", partition_by="load_date")
    raw_df = _read_payment_rows(inbox_folder, days).withColumnRenamed(
        "_corrupt_record", "raw_record"
    )
    with materialized(spark, _repartition_payments(raw_df)) as df:
        accepted.replace_partitions(_cast_payments(df.where(is_valid)), days)
        quarantined.replace_partitions(
            df.where(~is_valid).withColumn("reason", reason), days
        )
    return _compute_daily_totals(accepted.read(days), quarantined.read(days))


def _read_payment_rows(inbox: Folder, days: Sequence[date]) -> DataFrame:
    extra_fields = [
        StructField("_corrupt_record", StringType()),
        StructField("load_date", DateType()),
    ]
    schema = StructType(SCHEMAS["payments"].fields + extra_fields)
    if not days:
        return create_empty_df(inbox.spark, schema)
    paths = [(inbox / f"{_DAY_FOLDER}{day}").path for day in sorted(set(days))]
    reader = inbox.spark.read.option("basePath", inbox.path)
    return PAYMENT_FILE.read(reader, schema, paths, mode="PERMISSIVE")


def _repartition_payments(df: DataFrame) -> DataFrame:
    """Repartition by load date and row chunk.

    Each file is parsed in a deterministic order, so a retried task produces the same chunks.
    """
    chunk_id = call_function("div", monotonically_increasing_id(), lit(_STRETCH_ROWS))
    return (
        df.withColumn("stretch", chunk_id)
        .repartition("load_date", "stretch")
        .drop("stretch")
    )


def _cast_payments(valid_df: DataFrame) -> DataFrame:
    return valid_df.select(
        "transaction_id",
        "source_account",
        parse_date_key("date_text").alias("payment_date"),
        round_amount("amount_text", CENTS).alias("amount"),
        round_amount("interest_text", CENTS).alias("interest"),
        round_amount("current_text", CENTS).alias("current"),
        "reversal_flag",
        "reversal_code",
        "txn_code",
        "memo",
        "loaded_at",
        "load_date",
    )


def _compute_daily_totals(accepted: DataFrame, quarantined: DataFrame) -> DataFrame:
    is_accepted = col("reason").isNull()
    combined_df = union_by_name(accepted, quarantined)
    return combined_df.groupBy("load_date").agg(
        count_if(is_accepted).alias("accepted"),
        count_if(~is_accepted).alias("quarantined"),
        count_if(is_accepted & col("payment_date").isNull()).alias("undated"),
        sum_or_zero("amount", CENTS).alias("amount_total"),
        coalesce_zero(F.sum(length("memo"))).alias("memo_chars"),
    )
