"""Contractor charges in accounting format: weekly import lines and their monthly totals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, grouping, lit, when

from tallyhaul.defaults import CLOSE_DATE
from tallyhaul.functions.aggregates import sum_or_zero
from tallyhaul.functions.dates import format_us_date, is_saturday, format_week_label
from tallyhaul.operators.grouping import union_by_name
from tallyhaul.periods import ALL_WEEKS, Weeks, get_billed_week_end
from tallyhaul.plans.backfill import WEEKS_PER_STEP, backfill_weeks
from tallyhaul.plans.settlements import lines
from tallyhaul.plans.settlements.lines import TabletFee, booking_field
from tallyhaul.sources.catalog import Source, Tables
from tallyhaul.sources.formats import Csv
from tallyhaul.sources.handoff import ExportFolder
from tallyhaul.sources.scratch import Output, resolve_output_folder

# Column headers of the accounting import file, and the prefix for each description.
IMPORT_FILE = Csv(
    {
        "ref_number": "RefNumber",
        "business_code": "BusinessId",
        "transaction_date": "Transaction Date",
        "description": "Description",
        "item": "Item",
        "price": "Price",
        "ar_account": "AR Account",
        "class": "Class",
    }
)
DESCRIPTION_PREFIX = "Settlements - "


def _build_charge_lines(tables: Tables, weeks: Weeks, fee: TabletFee) -> DataFrame:
    """Union the lines of all seven charge types, dropping any whose `week_end` is not a Saturday."""
    all_charges = union_by_name(
        lines.build_withholding_lines(tables, weeks),
        lines.build_tablet_lines(tables, weeks, fee).withColumn(
            "charge", lit("tablets")
        ),
        lines.build_premium_lines(tables, weeks).withColumn("charge", lit("insurance")),
    )
    return all_charges.where(is_saturday("week_end"))


def build_expense_rows(tables: Tables, weeks: Weeks, fee: TabletFee) -> DataFrame:
    """Build the import lines for the given weeks, with `week_end` as the first column."""
    return _build_charge_lines(tables, weeks, fee).select(
        "week_end",
        format_week_label("week_end").alias("ref_number"),
        "business_code",
        format_us_date("week_end").alias("transaction_date"),
        concat(lit(DESCRIPTION_PREFIX), booking_field("kind")).alias("description"),
        booking_field("item").alias("item"),
        "price",
        booking_field("ar_account").alias("ar_account"),
        booking_field("accounting_class").alias("class"),
    )


def contractor_expenses(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    week_end: date = get_billed_week_end(CLOSE_DATE),
    fee: TabletFee = TabletFee(),
) -> DataFrame:
    """Write one week's contractor charges as an accounting import file, and return its lines.

    The lines cover five amounts withheld from compensation, tablet fees and insurance.
    """
    expense_rows = build_expense_rows(
        Tables.of(spark, source), Weeks.only(week_end), fee
    ).drop("week_end")
    return ExportFolder(
        resolve_output_folder(spark, output), "expenses", IMPORT_FILE
    ).publish(expense_rows)


def contractor_expenses_backfill(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    weeks: Weeks = ALL_WEEKS,
    fee: TabletFee = TabletFee(),
    weeks_per_step: int = WEEKS_PER_STEP,
) -> DataFrame:
    """Backfill the import lines for the given weeks into a table partitioned by week.

    Each partition matches the output of a single-week run on the current inputs.
    """
    tables = Tables.of(spark, source)
    return backfill_weeks(
        resolve_output_folder(spark, output) / "contractor_expenses",
        lambda step_weeks: build_expense_rows(tables, step_weeks, fee),
        tables.dispatches,
        weeks,
        weeks_per_step,
    )


def settlement_month_close(
    spark: SparkSession, source: Source, *, fee: TabletFee = TabletFee()
) -> DataFrame:
    """Roll up the import lines by accounting month, class and receivable account.

    The accounting calendar comes from the insurance invoices. Missing weeks get a null month.
    """
    tables = Tables.of(spark, source)
    premiums_by_week = lines.build_premium_lines(tables, ALL_WEEKS).groupBy("week_end")
    weekly = (
        _build_charge_lines(tables, ALL_WEEKS, fee)
        .groupBy("week_end", "charge")
        .agg(count("*").alias("lines"), F.sum("price").alias("price"))
        .join(
            premiums_by_week.agg(F.min("invoice_month").alias("month")),
            "week_end",
            "left",
        )
        .withColumn("class", booking_field("accounting_class"))
        .withColumn("ar_account", booking_field("ar_account"))
    )
    keys = ["month", "class", "ar_account"]
    level = (
        when(grouping("class") == 1, "month")
        .when(grouping("ar_account") == 1, "class")
        .otherwise("account")
    )
    totals = weekly.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        level.alias("level"),
        F.sum("lines").alias("line_count"),
        sum_or_zero("price").alias("amount"),
    )
    return totals.select("level", *keys, "line_count", "amount")
