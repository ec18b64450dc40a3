"""Incremental payment submission that prevents duplicate uploads while the ledger lags behind."""

from collections.abc import Sequence
from contextlib import ExitStack
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tallyhaul.defaults import SUBMISSION_CUTOFFS
from tallyhaul.operators.joins import lookup_join
from tallyhaul.periods import Load
from tallyhaul.plans.payments import feed
from tallyhaul.plans.payments.backlog import MOST_CUTOFFS, get_mapped_backlog
from tallyhaul.plans.payments.feed import FeedRules
from tallyhaul.plans.payments.submission import (
    UPLOAD_FILE,
    Payees,
    build_upload_records,
    with_amount_and_type,
)
from tallyhaul.sources.catalog import Source, Tables
from tallyhaul.sources.folders import Folder
from tallyhaul.sources.handoff import ExportFolder
from tallyhaul.sources.scratch import (
    Output,
    materialize,
    materialized,
    resolve_output_folder,
)
from tallyhaul.sources.stored import StoredTable


class UploadRegister:
    """Track numbered uploads under `runs` and record their payments in the `register` table.

    A run first commits its upload folder and then registers the ids it contains. If the job stops
    between these steps, opening the register recovers by registering the committed upload.
    """

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._table = StoredTable(folder / "register")
        if self._next_upload().is_complete():
            self._enter()

    def runs(self) -> list[dict[str, Any]]:
        """Return the metadata of each registered run, starting with run 1."""
        return self._table.progress("runs", [])

    def sent(self) -> DataFrame | None:
        """Return each sent `transaction_id` with `run_number` and `records`, or None if no runs."""
        return self._table.read() if self._table.exists() else None

    def unsent(self, records_df: DataFrame) -> DataFrame:
        """Return the upload records whose payment has not been sent in any run."""
        if (sent_df := self.sent()) is None:
            return records_df
        sent_ids_df = sent_df.select(col("transaction_id").alias("reference"))
        return lookup_join(records_df, sent_ids_df, "reference", "left_anti")

    def next_run(self) -> Folder:
        """Return the folder for the next run."""
        return self._folder / "runs" / f"run_{len(self.runs()) + 1}"

    def send(self, records_df: DataFrame, **metadata: Any) -> None:
        """Publish and register the upload records as the next run."""
        self._next_upload().publish(records_df, lambda _: {"run": metadata})
        self._enter()

    def _next_upload(self) -> ExportFolder:
        return ExportFolder(self.next_run(), "upload", UPLOAD_FILE)

    def _enter(self) -> None:
        upload = self._next_upload()
        runs = [*self.runs(), upload.manifest()["run"]]
        entries_df = (
            upload.read()
            .groupBy(col("reference").alias("transaction_id"))
            .agg(lit(len(runs)).alias("run_number"), count("*").alias("records"))
        )
        self._table.append(entries_df, {"runs": runs})


class SubmissionResult(NamedTuple):
    """The updated register and, if retained, the upload records of all pending payments."""

    register: UploadRegister
    backlog: DataFrame | None


def payment_submission_incremental(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    cutoffs: Sequence[datetime | None] = SUBMISSION_CUTOFFS,
    rules: FeedRules = FeedRules(),
    payees: Payees = Payees(),
) -> DataFrame:
    """Submit a run for each new cutoff and return the register of sent payments.

    Each run processes rows loaded before its cutoff. A cutoff of None covers all available data
    and always triggers a run.
    """
    tables = Tables.of(spark, source)
    folder = resolve_output_folder(spark, output)
    return submit_runs(tables, folder, cutoffs, rules, payees).register.sent()


def submit_runs(
    tables: Tables,
    folder: Folder,
    cutoffs: Sequence[datetime | None],
    rules: FeedRules,
    payees: Payees,
    *,
    malformed: DataFrame | None = None,
    keep_backlog: bool = False,
) -> SubmissionResult:
    """Submit pending runs, recording each load window (`seen`) and watermark (`last_arrival`).

    Pass the feed's `malformed` rows, if already stored, to avoid an extra scan. With
    `keep_backlog`, a run with no cutoff also returns the full backlog, including sent payments.
    """
    register = UploadRegister(folder)
    known_windows = {run["seen"] for run in register.runs()}
    pending_cutoffs = []
    for cutoff in cutoffs:
        window_name = Load(end=cutoff).name
        if cutoff is None or window_name not in known_windows:
            known_windows.add(window_name)
            pending_cutoffs.append(cutoff)
    backlog_df = None
    for start in range(0, len(pending_cutoffs), MOST_CUTOFFS):
        batch = pending_cutoffs[start : start + MOST_CUTOFFS]
        keep_batch_backlog = (
            keep_backlog
            and None in batch
            and start + MOST_CUTOFFS >= len(pending_cutoffs)
        )
        backlog_df = _submit_runs_in_one_pass(
            tables, register, batch, rules, payees, malformed, keep_batch_backlog
        )
    if not register.runs():
        raise ValueError(
            f"{folder.path} holds no run yet, so at least one cutoff is needed"
        )
    return SubmissionResult(register, backlog_df)


def _submit_runs_in_one_pass(
    tables: Tables,
    register: UploadRegister,
    cutoffs: Sequence[datetime | None],
    rules: FeedRules,
    payees: Payees,
    malformed: DataFrame | None,
    keep_backlog: bool,
) -> DataFrame | None:
    """Compute the records for a batch of runs in one pass over the history, then submit each run.

    A record can only be sent in the first run where it is pending, since its id is registered
    after that run either way. Only a late record's id can have been sent earlier in the batch.
    """
    mapped_df = get_mapped_backlog(
        tables,
        rules,
        payments=with_amount_and_type(tables.payments, rules.scale),
        sent=register.sent(),
        cutoffs=cutoffs,
        with_backlog=keep_backlog,
    )
    helper_columns = (
        ["turn", "is_late", "in_backlog"] if keep_backlog else ["turn", "is_late"]
    )
    candidates_df = build_upload_records(
        mapped_df, rules.scale, payees, *helper_columns
    )
    windows = [Load(end=cutoff) for cutoff in cutoffs]
    watermark_exprs = [
        F.max(when(window.holds(), col("loaded_at"))).cast("string")
        for window in windows
    ]
    watermarks = tables.payments.agg(*watermark_exprs).first()
    with ExitStack() as stack:

        def stage(df: DataFrame) -> DataFrame:
            return stack.enter_context(materialized(tables.spark, df))

        if malformed is None:
            malformed = stage(tables.payments.where(~feed.has_parseable_amounts()))
        staged_df = materialize(candidates_df) if keep_backlog else stage(candidates_df)
        on_time_df = staged_df.where(~col("is_late"))
        late_df = stage(staged_df.where("is_late"))
        for run_index, window in enumerate(windows):
            feed.quarantine(malformed.where(window.holds()), register.next_run(), rules)
            is_in_run = col("turn") == run_index
            records_df = on_time_df.where(is_in_run).unionByName(
                register.unsent(late_df.where(is_in_run))
            )
            register.send(
                records_df.drop(*helper_columns),
                seen=window.name,
                last_arrival=watermarks[run_index],
            )
    return staged_df.where("in_backlog").drop(*helper_columns) if keep_backlog else None
