"""Detect feed values that would fail a submission, drop a row or corrupt a record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from tallyhaul.functions.dates import parse_date_key
from tallyhaul.functions.money import is_numeric
from tallyhaul.functions.text import is_blank
from tallyhaul.plans.payments.feed import AMOUNT_FIELDS
from tallyhaul.sources.catalog import Source, Tables
from tallyhaul.sources.scratch import Output, resolve_output_folder
from tallyhaul.sources.stored import publish


def find_invalid_values(payments: DataFrame) -> DataFrame:
    """Return one row per missing or malformed value in the feed."""
    always_false = lit(False)
    malformed_conditions = {
        "transaction_id": always_false,
        "source_account": is_blank("source_account"),
        "date_text": parse_date_key("date_text").isNull(),
        **{name: ~is_numeric(name) for name in AMOUNT_FIELDS},
        "reversal_flag": always_false,
        "reversal_code": always_false,
    }
    checks = [
        struct(
            lit(name).alias("column_name"),
            when(col(name).isNull(), "missing")
            .when(is_malformed, "malformed")
            .alias("problem"),
            col(name).cast("string").alias("raw_value"),
        )
        for name, is_malformed in malformed_conditions.items()
    ]
    check_results = payments.select(
        "transaction_id", "loaded_at", inline(array(*checks))
    )
    return check_results.where(col("problem").isNotNull())


def payment_validation(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Validate the feed's schema, publish invalid values and their counts, and return the values.

    Run this before a submission to give the servicer a list of values to fix.
    """
    tables = Tables.of(spark, source)
    folder = resolve_output_folder(spark, output)
    tables.check("payments")
    findings = publish(find_invalid_values(tables.payments), folder / "findings")
    counts = findings.groupBy("column_name", "problem").agg(
        count("*").alias("findings")
    )
    publish(counts, folder / "finding_counts")
    return findings
