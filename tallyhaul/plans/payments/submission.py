"""Build the lender's upload batches from pending payments."""

import json
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    from_json,
    inline,
    lit,
    when,
)
from pyspark.sql.types import ArrayType, DecimalType, StructType

from tallyhaul.defaults import DEALER
from tallyhaul.functions.aggregates import sum_or_zero
from tallyhaul.functions.dates import format_dashed_date
from tallyhaul.functions.money import CENTS, WHOLE_UNITS
from tallyhaul.functions.text import normalize_text
from tallyhaul.operators.ordering import assign_batches, batch_for_position
from tallyhaul.operators.running import running_totals
from tallyhaul.plans.payments import feed
from tallyhaul.plans.payments.backlog import (
    get_mapped_backlog,
    count_mappings_per_loan,
    get_pending_rows,
)
from tallyhaul.plans.payments.feed import FeedRules
from tallyhaul.sources.catalog import Source, Tables
from tallyhaul.sources.folders import Folder
from tallyhaul.sources.formats import Csv
from tallyhaul.sources.handoff import ExportFolder
from tallyhaul.sources.scratch import Output, resolve_output_folder

BATCHES = 4

# Column headers of the lender's upload file, and the placeholder it requires in unused fields.
UPLOAD_FILE = Csv(
    {
        "account_number": "AccountNumber",
        "transaction_date": "TRDATE",
        "is_reversal": "IsReversal",
        "amount": "Amount",
        "reference": "Reference",
        "comment": "Comment",
        "deposit": "Deposit",
        "payment_type": "PaymentType",
        "payee_info": "PayeeInfo",
        "batch": "Batch",
    }
)
FILLER = "BLANK"


@dataclass(frozen=True)
class Payees:
    """Payee labels used in upload records, one per payment type."""

    payment: str = "LOAN PAYMENT"
    debit_adjustment: str = "PRINCIPAL DEBIT ADJUSTMENT"
    credit_adjustment: str = "PRINCIPAL CREDIT ADJUSTMENT"

    def label(self) -> Column:
        """Return the payee label for a row's `payment_type`."""
        payment_type = col("payment_type")
        return (
            when(payment_type == feed.DEBIT_ADJUSTMENT, self.debit_adjustment)
            .when(payment_type == feed.CREDIT_ADJUSTMENT, self.credit_adjustment)
            .otherwise(self.payment)
        )


class ExportMismatchError(RuntimeError):
    """Raised when the record counts read back from an export differ from the counts written."""


def build_upload_records(
    mapped_payments: DataFrame, scale: int, payees: Payees, *extra_columns: str
) -> DataFrame:
    """Convert pending payments with mapped account numbers to the upload file layout."""
    return build_records_from_classified(
        with_amount_and_type(mapped_payments, scale), scale, payees, *extra_columns
    )


def with_amount_and_type(payments: DataFrame, scale: int) -> DataFrame:
    """Add `applied_amount` and `payment_type`, which are cheaper to shuffle than the raw strings.

    Returns the input unchanged if it already has `applied_amount`.
    """
    if "applied_amount" in payments.columns:
        return payments
    return payments.withColumns(
        {
            "applied_amount": feed.applied_amount(scale),
            "payment_type": feed.payment_type(scale),
        }
    )


def build_records_from_classified(
    classified: DataFrame, scale: int, payees: Payees, *extra_columns: str
) -> DataFrame:
    """Build upload records from the output of `with_amount_and_type`, keeping `extra_columns`."""
    return _to_upload_layout(
        _select_record_fields(classified, scale, *extra_columns), payees, *extra_columns
    )


def upload_amount(scale: int) -> Column:
    """Return the upload amount of a parseable row: the absolute value of its applied amount."""
    return _absolute_amount(feed.applied_amount(scale), scale)


def _absolute_amount(amount: Column, scale: int) -> Column:
    return F.abs(amount).cast(DecimalType(18, scale) if scale else DecimalType(19, 0))


def _select_record_fields(
    classified: DataFrame, scale: int, *extra_columns: str
) -> DataFrame:
    """Select the fields that distinguish upload records, in the sort order used for batching."""
    return classified.select(
        "account_key",
        col("transaction_id").alias("reference"),
        "account_number",
        format_dashed_date("date_text").alias("transaction_date"),
        _absolute_amount(col("applied_amount"), scale).alias("amount"),
        "payment_type",
        *extra_columns,
    )


def _to_upload_layout(
    records: DataFrame, payees: Payees, *extra_columns: str
) -> DataFrame:
    return records.select(
        "account_number",
        "transaction_date",
        lit(None).cast("int").alias("is_reversal"),
        "amount",
        "reference",
        lit(FILLER).alias("comment"),
        lit(FILLER).alias("deposit"),
        "payment_type",
        payees.label().alias("payee_info"),
        *extra_columns,
    )


def _build_batched_records(
    tables: Tables, folder: Folder, rules: FeedRules, payees: Payees, batches: int
) -> DataFrame:
    # Parse amounts before the joins, because the sort's sampling pass makes the last join run twice.
    classified = with_amount_and_type(tables.payments, rules.scale)
    records = _select_record_fields(
        get_mapped_backlog(tables, rules, payments=classified), rules.scale
    )
    # Sort by loan first. The other columns break ties, so batch boundaries are deterministic.
    build_batches = partial(assign_batches, records, records.columns, batches)
    batched = feed.run_with_quarantine(tables.payments, folder, rules, build_batches)
    return _to_upload_layout(batched, payees, "batch")


def payment_submission(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    rules: FeedRules = FeedRules(),
    payees: Payees = Payees(),
    batches: int = BATCHES,
    batch: int | None = None,
) -> DataFrame:
    """Split pending payments into equal batches and export one (the last by default) for upload.

    Returns the batch as read back from its file.
    """
    batch = batches if batch is None else batch
    if not 1 <= batch <= batches:
        raise ValueError(f"there is no batch {batch} among {batches}")
    folder = resolve_output_folder(spark, output)
    records = _build_batched_records(
        Tables.of(spark, source), folder, rules, payees, batches
    )
    return ExportFolder(folder, "upload", UPLOAD_FILE).publish(
        records.where(col("batch") == batch)
    )


def submission_records(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    rules: FeedRules = FeedRules(),
    payees: Payees = Payees(),
) -> DataFrame:
    """Export the whole backlog as one upload, avoiding the sort that batching requires."""
    tables = Tables.of(spark, source)
    folder = resolve_output_folder(spark, output)
    records = build_upload_records(
        get_mapped_backlog(tables, rules), rules.scale, payees
    )
    publish_upload = partial(
        ExportFolder(folder, "upload", UPLOAD_FILE).publish, records
    )
    return feed.run_with_quarantine(tables.payments, folder, rules, publish_upload)


def classified_payments(
    spark: SparkSession,
    source: Source,
    *,
    scale: int = WHOLE_UNITS,
    payees: Payees = Payees(),
) -> DataFrame:
    """Return every parseable feed row with the payment type and payee an upload would assign.

    This lets the lender check how the servicer's transaction codes are mapped.
    """
    parseable = Tables.of(spark, source).payments.where(feed.has_parseable_amounts())
    payment_type = feed.payment_type(scale).alias("payment_type")
    classified = parseable.select(
        "transaction_id", "txn_code", "amount_text", payment_type
    )
    return classified.withColumn("payee_info", payees.label())


def payment_submission_cents(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    dealer: str = DEALER,
    strict: bool = False,
    payees: Payees = Payees(),
    batches: int = BATCHES,
) -> DataFrame:
    """Export all batches with cent precision, detecting duplicates field by field."""
    rules = FeedRules(dealer, scale=CENTS, compare_fields=True, strict=strict)
    folder = resolve_output_folder(spark, output)
    records = _build_batched_records(
        Tables.of(spark, source), folder, rules, payees, batches
    )
    return ExportFolder(folder, "upload", UPLOAD_FILE).publish(records)


def payment_batch_export(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    rules: FeedRules = FeedRules(),
    payees: Payees = Payees(),
    batches: int = BATCHES,
) -> DataFrame:
    """Export each batch to its own upload folder and return control totals for the receiver.

    The totals are computed by reading the files back. The previous export in the `batches` folder
    is replaced only if every batch is complete. A manifest lists the folders and their totals.
    """
    folder = resolve_output_folder(spark, output)
    records = _build_batched_records(
        Tables.of(spark, source), folder, rules, payees, batches
    )
    export = ExportFolder(folder, "batches", UPLOAD_FILE, partition_by="batch_number")
    export.publish(
        records.withColumn("batch_number", col("batch")),
        partial(_verify_batch_counts, records),
    )
    manifest_schema = StructType().add(
        "batches", ArrayType(compute_control_totals(records).schema)
    )
    batch_totals = from_json(lit(json.dumps(export.manifest())), manifest_schema)[
        "batches"
    ]
    return spark.range(1, numPartitions=1).select(inline(batch_totals))


def _verify_batch_counts(records: DataFrame, read_back: DataFrame) -> dict[str, Any]:
    """Verify each exported batch's record count and return the manifest's batch entries."""
    totals = sorted(compute_control_totals(read_back).collect())
    expected_counts = dict(records.groupBy("batch").count().collect())
    actual_counts = {row.batch: row.record_count for row in totals}
    if actual_counts != expected_counts:
        raise ExportMismatchError(
            f"records per batch: wrote {expected_counts}, but read back {actual_counts}"
        )
    return {
        "batches": [
            row.asDict()
            | {
                "amount_total": f"{row.amount_total:f}",
                "folder": f"batch_number={row.batch}",
            }
            for row in totals
        ]
    }


def compute_control_totals(records: DataFrame) -> DataFrame:
    """Compute each batch's record counts by type, total amount and distinct account count."""
    payment_type = col("payment_type")
    return records.groupBy("batch").agg(
        count("*").alias("record_count"),
        count_if(payment_type == feed.PAYMENT).alias("payment_count"),
        count_if(payment_type == feed.DEBIT_ADJUSTMENT).alias("debit_count"),
        count_if(payment_type == feed.CREDIT_ADJUSTMENT).alias("credit_count"),
        sum_or_zero("amount", records.schema["amount"].dataType.scale).alias(
            "amount_total"
        ),
        count_distinct(normalize_text("account_number")).alias("account_count"),
    )


def account_batches(
    spark: SparkSession,
    source: Source,
    *,
    rules: FeedRules = FeedRules(),
    batches: int = BATCHES,
) -> DataFrame:
    """Assign each loan the batch of its first record, and flag loans that span multiple batches.

    Only the record count per loan is needed, so the records are never built or sorted.
    """
    tables = Tables.of(spark, source)
    pending = get_pending_rows(tables.payments, tables.postings, rules)
    rows_per_loan = pending.groupBy("account_key").count()
    loans = rows_per_loan.join(
        count_mappings_per_loan(tables.accounts), "account_key"
    ).select(
        col("account_key").alias("source_account"),
        (col("count") * col("mappings")).alias("records"),
    )
    running_counts = running_totals(
        loans, [], ["source_account"], {"reached": "records"}
    )
    record_count = running_counts.agg(F.sum("records")).first()[0] or 0
    first_batch = batch_for_position(
        col("reached") - col("records"), record_count, batches
    )
    last_batch = batch_for_position(col("reached") - 1, record_count, batches)
    return running_counts.select(
        "source_account",
        "records",
        first_batch.alias("batch"),
        (first_batch != last_batch).alias("was_split"),
    )
