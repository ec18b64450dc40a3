"""Follow-up jobs for submitted payments: lender acknowledgements and feed corrections.

Both jobs share the output folder of `payment_submission_incremental`, and first submit a run for
each cutoff missing from its register. With no cutoffs, they use the existing register as is.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    col,
    concat_ws,
    count,
    lit,
    struct,
    when,
)

from tallyhaul.defaults import SUBMISSION_CUTOFFS
from tallyhaul.functions.aggregates import cast_total, coalesce_zero
from tallyhaul.operators.grouping import get_latest_records, union_by_name
from tallyhaul.operators.joins import lookup_join
from tallyhaul.plans.payments import feed
from tallyhaul.plans.payments.backlog import get_mapped_backlog, filter_mapped_payments
from tallyhaul.plans.payments.feed import FeedRules
from tallyhaul.plans.payments.register import UploadRegister, submit_runs
from tallyhaul.plans.payments.submission import (
    Payees,
    upload_amount,
    build_upload_records,
)
from tallyhaul.sources.catalog import Source, Tables
from tallyhaul.sources.folders import Folder
from tallyhaul.sources.formats import Csv
from tallyhaul.sources.handoff import ExportFolder
from tallyhaul.sources.scratch import Output, materialize, resolve_output_folder
from tallyhaul.sources.stored import publish

_REQUIRED_ACK_FIELDS = ("reference", "run_number", "accepted")


def sent_payment_corrections(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    cutoffs: Sequence[datetime | None] = SUBMISSION_CUTOFFS,
    rules: FeedRules = FeedRules(),
    payees: Payees = Payees(),
) -> DataFrame:
    """Export the differences for payments whose amount changed in the feed after submission.

    The register prevents resubmission, so the lender would not otherwise see these changes.
    A payment whose latest record is ineligible (e.g. reversed) has a current amount of 0.
    """
    tables = Tables.of(spark, source)
    folder = resolve_output_folder(spark, output)
    feed.quarantine(tables.payments, folder, rules)
    register = submit_runs(tables, folder, cutoffs, rules, payees).register
    watermarks = lit([run["last_arrival"] for run in register.runs()]).cast(
        "array<timestamp_ntz>"
    )
    within_watermark = col("loaded_at") <= watermarks[col("run_number") - 1]
    amount = upload_amount(rules.scale)

    # Ids and load times identify payments updated after their run. Only those need more columns.
    recent_df = tables.payments.where(col("loaded_at") > array_min(watermarks))
    updates_df = lookup_join(recent_df, register.sent(), "transaction_id").where(
        ~within_watermark
    )
    changed_ids_df = materialize(
        updates_df.select("transaction_id", "run_number").distinct()
    )
    history_df = lookup_join(
        tables.payments.drop("txn_code", "memo"), changed_ids_df, "transaction_id"
    )
    valid_df = materialize(history_df).where(feed.has_parseable_amounts())

    current_df = materialize(
        get_latest_records(valid_df.where(~within_watermark), "transaction_id").select(
            "transaction_id",
            coalesce_zero(when(feed.is_eligible(rules.scale), amount)).alias(
                "current_amount"
            ),
            col("loaded_at").alias("corrected_at"),
        )
    )
    as_of_run_df = lookup_join(valid_df, current_df, "transaction_id").where(
        within_watermark
    )
    difference = col("current_amount") - coalesce_zero(amount)
    comparison_df = get_latest_records(
        filter_mapped_payments(as_of_run_df, tables.accounts), "transaction_id"
    ).select(
        "transaction_id",
        "run_number",
        coalesce_zero(amount).alias("sent_amount"),
        "current_amount",
        difference.cast(current_df.schema["current_amount"].dataType).alias(
            "difference"
        ),
        "corrected_at",
    )
    corrections_df = comparison_df.where(col("difference") != 0)
    return ExportFolder(folder, "corrections", Csv()).publish(corrections_df)


def upload_acknowledgement_match(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    cutoffs: Sequence[datetime | None] = SUBMISSION_CUTOFFS,
    rules: FeedRules = FeedRules(),
    payees: Payees = Payees(),
) -> DataFrame:
    """Reconcile lender acknowledgements with the register and resend rejected payments.

    The latest acknowledgement per payment and run determines its status. A rejected payment is
    resent if it is still pending and was not accepted in another run. Resends are tracked in a
    separate register under `resends`, so each payment is resent only once across job reruns.
    """
    tables = Tables.of(spark, source)
    folder = resolve_output_folder(spark, output)
    malformed_df = feed.quarantine(tables.payments, folder, rules)
    register, backlog_df = submit_runs(
        tables,
        folder,
        cutoffs,
        rules,
        payees,
        malformed=malformed_df,
        keep_backlog=True,
    )
    acks_df = _validate_acknowledgements(tables.upload_acknowledgements, folder)
    statuses_df = publish(
        _compute_ack_statuses(register.sent(), acks_df), folder / "register_status"
    )

    is_rejected = col("status") == "rejected"
    needs_resend = bool_or(is_rejected) & ~bool_or("accepted")
    by_payment = statuses_df.groupBy(col("reference").alias("transaction_id"))
    resend_ids_df = materialize(
        by_payment.agg(needs_resend.alias("owed")).where("owed").drop("owed")
    )
    if backlog_df is None:
        # There is no backlog from a full-feed run to reuse, so compute the pending records.
        pending_df = build_upload_records(
            get_mapped_backlog(tables, rules, resend_ids_df), rules.scale, payees
        )
    else:
        pending_df = lookup_join(
            backlog_df, resend_ids_df.toDF("reference"), "reference", "left_semi"
        )
    records_df = materialize(pending_df)
    _resend(records_df, UploadRegister(folder / "resends"))

    resend_totals_df = records_df.groupBy("reference").agg(
        count("*").alias("records"), F.sum("amount").alias("amount")
    )
    rejected_df = lookup_join(
        statuses_df.where(is_rejected), resend_totals_df, "reference", "left"
    )
    return union_by_name(rejected_df, statuses_df.where(~is_rejected)).select(
        *statuses_df.columns,
        coalesce_zero("records").alias("resend_records"),
        cast_total(coalesce_zero("amount"), rules.scale).alias("resend_amount"),
    )


def _validate_acknowledgements(acks_df: DataFrame, folder: Folder) -> DataFrame:
    """Return rows with all required fields; quarantine the rest with their missing field names."""
    missing_fields = concat_ws(
        ", ", *[when(col(name).isNull(), name) for name in _REQUIRED_ACK_FIELDS]
    )
    incomplete_df = acks_df.withColumn("lacking", missing_fields).where(
        col("lacking") != ""
    )
    publish(incomplete_df, folder / "incomplete_answers")
    return acks_df.dropna(subset=_REQUIRED_ACK_FIELDS)


def _compute_ack_statuses(sent_df: DataFrame, acks_df: DataFrame) -> DataFrame:
    """Return the acknowledgement status for each payment and run.

    A union and one aggregation replace a full outer join and also deduplicate acknowledgements.
    """
    entries_df = sent_df.select(
        col("transaction_id").alias("reference"), "run_number", "records"
    )
    ack_struct = struct("loaded_at", "accepted", "reason").alias("answer")
    combined_df = (
        union_by_name(entries_df, acks_df.select("reference", "run_number", ack_struct))
        .groupBy("reference", "run_number")
        .agg(
            F.max("records").alias("records"),
            count("answer").alias("answers"),
            F.max("answer").alias("verdict"),
        )
    )
    ack_columns = ["verdict.accepted", "verdict.reason"]
    return combined_df.select(
        "reference",
        "run_number",
        "answers",
        *ack_columns,
        _ack_status_expr().alias("status"),
    )


def _ack_status_expr() -> Column:
    return (
        when(col("records").isNull(), "not_sent")
        .when(col("answers") == 0, "unanswered")
        .when(col("verdict.accepted"), "accepted")
        .otherwise("rejected")
    )


def _resend(records_df: DataFrame, register: UploadRegister) -> None:
    unsent_df = register.unsent(records_df)
    if not register.runs() or not unsent_df.isEmpty():
        register.send(unsent_df)
