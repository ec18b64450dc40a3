"""Streaming reconciliation of payments against the ledger: confirmations and overdue alerts."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    timestamp_diff,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhaul.defaults import DEALER
from tallyhaul.functions.dates import timestamp_ntz_literal
from tallyhaul.operators.grouping import union_by_name
from tallyhaul.plans.payments import feed
from tallyhaul.plans.payments.ledger import live_postings
from tallyhaul.session import run_concurrently
from tallyhaul.sources.folders import Folder
from tallyhaul.sources.stored import Progress, StoredTable
from tallyhaul.streaming import runtime
from tallyhaul.streaming.runtime import BatchLog, Pace, read_input_stream, has_batch

# Event times use epoch microseconds, which fit any sentinel date and are time zone independent.
_MICROSECOND = timedelta(microseconds=1)
_MICROS_PER_DAY = timedelta(days=1) // _MICROSECOND
_NEVER = -(2**62)

_FOLDERS_PER_DAY = 64


class PostingConfirmations:
    """Joins payments to live postings with the same transaction ID within a time window.

    Each micro-batch is joined to the stored rows of recent days with a regular batch join, so Spark
    can split skewed keys across tasks. A day's state is evicted once both inputs have advanced far
    enough that its rows can no longer match.

    Each input must arrive in `loaded_at` order, with `disorder` as the allowed lateness. A row that
    lags both inputs by more may have had its matches evicted, so it is quarantined in `late_rows`.
    """

    _INPUTS = ("payments", "postings")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        *,
        dealer: str = DEALER,
        within: timedelta = timedelta(days=14),
        disorder: timedelta = timedelta(days=1),
    ) -> None:
        folder = Folder(spark, output)
        self._spark = spark
        self._pairs = BatchLog(folder / "confirmations")
        self._late = BatchLog(folder / "late_rows")
        self._recent = StoredTable(
            folder / "recent", "day", keep_versions=runtime.KEPT_VERSIONS
        )
        self._dealer = dealer
        self._within = within // _MICROSECOND
        self._disorder = disorder // _MICROSECOND

    def start(self, inbox: str, pace: Pace = Pace()) -> list[StreamingQuery]:
        """Start streaming `payments` and `postings` from the inbox."""
        payments_df, postings_df = (
            read_input_stream(self._spark, inbox, name, pace).withColumn(
                "input", lit(name)
            )
            for name in self._INPUTS
        )
        events_df = union_by_name(
            payments_df, live_postings(postings_df, self._dealer)
        ).select("input", "transaction_id", "loaded_at", "posted_amount")
        keyed_df = events_df.dropna(subset="transaction_id")
        return [
            runtime.start_foreach_batch(
                keyed_df, self._match, self._recent.folder, pace
            )
        ]

    def read(self) -> DataFrame:
        """Return the matched payment and posting pairs."""
        return self._pairs.read()

    def quarantined(self) -> DataFrame:
        """Return the rows that arrived too late to be joined, with their source in `input`."""
        return self._late.read()

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        # The join state is committed last, so a retried batch sees the same state as before.
        if has_batch(self._recent, batch_id):
            return
        max_event_times = {
            name: self._recent.progress(name, _NEVER) for name in self._INPUTS
        }
        is_late = (
            _to_epoch_micros("loaded_at")
            < min(max_event_times.values()) - self._disorder
        )
        new_df = batch_df.where(~is_late)
        state_df = (
            self._recent.read().drop("day")
            if self._recent.exists()
            else new_df.limit(0)
        )
        matches_df = union_by_name(
            self._close_pairs(new_df, union_by_name(state_df, new_df)),
            self._close_pairs(state_df, new_df),
        )
        batch_max_times, *_ = run_concurrently(
            self._spark,
            batch_df.groupBy("input").agg(F.max(_to_epoch_micros("loaded_at"))).collect,
            lambda: self._pairs.add(matches_df, batch_id),
            lambda: self._late.add(batch_df.where(is_late), batch_id),
        )

        max_event_times |= {
            name: max(max_event_times[name], micros) for name, micros in batch_max_times
        }
        cutoff_day = (
            min(max_event_times.values()) - self._disorder - self._within
        ) // _MICROS_PER_DAY
        retained_df = new_df.withColumn("day", _to_epoch_day("loaded_at")).where(
            col("day") >= cutoff_day
        )
        expired_days = [
            day for day in self._recent.partitions() if int(day) < cutoff_day
        ]
        self._recent.append(
            retained_df, {"batch": batch_id, **max_event_times}, dropping=expired_days
        )
        self._recent.compact(_FOLDERS_PER_DAY)

    def _close_pairs(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        payments_df = left_df.where(col("input") == "payments").select(
            "transaction_id", col("loaded_at").alias("received_at")
        )
        postings_df = right_df.where(col("input") == "postings").select(
            "transaction_id", col("loaded_at").alias("posted_at"), "posted_amount"
        )
        time_diff = F.abs(
            _to_epoch_micros("posted_at") - _to_epoch_micros("received_at")
        )
        return payments_df.join(postings_df, "transaction_id").where(
            time_diff <= self._within
        )


class OverdueAlerts:
    """Emits one alert for each payment that is not posted to the ledger by its deadline.

    Each input must arrive in `loaded_at` order, but either may lag behind the other. Postings drive
    the watermark: once a posting later than a deadline arrives, that deadline can no longer be met.
    Open deadlines are partitioned by day, and each batch rewrites only the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        *,
        dealer: str = DEALER,
        allowed: timedelta = timedelta(days=7),
    ) -> None:
        self._spark = spark
        self._alerts = BatchLog(Folder(spark, output) / "alerts")
        self._waiting = StoredTable(
            Folder(spark, output) / "open_deadlines",
            "day",
            keep_versions=runtime.KEPT_VERSIONS,
        )
        self._dealer = dealer
        self._allowed = allowed

    def start(self, inbox: str, pace: Pace = Pace()) -> list[StreamingQuery]:
        """Start streaming `payments` and `postings` from the inbox."""
        payments_df = read_input_stream(self._spark, inbox, "payments", pace).where(
            feed.is_unreversed()
        )
        postings_df = live_postings(
            read_input_stream(self._spark, inbox, "postings", pace), self._dealer
        )
        events_df = union_by_name(
            payments_df.select("transaction_id", col("loaded_at").alias("received_at")),
            postings_df.select("transaction_id", col("loaded_at").alias("posted_at")),
        )
        status_df = (
            runtime.with_batch_time(events_df.dropna(subset="transaction_id"))
            .groupBy("transaction_id")
            .agg(
                F.min("received_at").alias("received_at"),
                F.min("posted_at").alias("first_posted_at"),
                F.max("posted_at").alias("last_posted_at"),
                runtime.is_first_match_in_batch(col("received_at").isNotNull()).alias(
                    "is_new"
                ),
            )
            .withColumn("due_at", col("received_at") + self._allowed)
        )
        return [
            runtime.start_foreach_update(
                status_df, self._advance, self._waiting.folder, pace
            )
        ]

    def finish(self) -> None:
        """Alert on all open deadlines. Call once the inputs have ended and the stream is stopped."""
        deadlines_df = self._waiting.read().drop("day")
        self._raise_alerts(deadlines_df, lit(True), self._waiting.partitions())

    def read(self) -> DataFrame:
        """Return the emitted alerts. A late posting does not retract an alert."""
        return self._alerts.read()

    def _advance(self, updates_df: DataFrame, batch_id: int) -> None:
        if has_batch(self._waiting, batch_id):
            return
        is_on_time = coalesce(col("first_posted_at") <= col("due_at"), lit(False))
        new_pending_df = updates_df.where(col("is_new") & ~is_on_time)
        pending_df = new_pending_df.select("transaction_id", "received_at", "due_at")
        changed_days, max_posted_micros = updates_df.agg(
            collect_set(when(col("is_new") != is_on_time, _to_epoch_day("due_at"))),
            coalesce(F.max(_to_epoch_micros("last_posted_at")), lit(_NEVER)),
        ).first()
        watermark = max(self._waiting.progress("clock", _NEVER), max_posted_micros)
        affected_days = [
            day
            for day in self._waiting.partitions()
            if int(day) in changed_days or int(day) <= watermark // _MICROS_PER_DAY
        ]
        if affected_days:
            state_df = self._waiting.read(affected_days).drop("day")
            pending_df = union_by_name(
                pending_df,
                state_df.join(
                    updates_df.where(is_on_time), "transaction_id", "left_anti"
                ),
            )
        progress = {"batch": batch_id, "clock": watermark}
        self._raise_alerts(
            pending_df, _to_epoch_micros("due_at") < watermark, affected_days, progress
        )

    def _raise_alerts(
        self,
        pending_df: DataFrame,
        is_overdue: Column,
        affected_days: list[str],
        progress: Progress | None = None,
    ) -> None:
        # Open deadlines are committed last, so a retried step sees the same state as before.
        # Their version number serves as the idempotency key for the step's alerts.
        step = self._waiting.version().number
        self._alerts.add(pending_df.where(is_overdue), step)
        open_df = pending_df.where(~is_overdue).withColumn(
            "day", _to_epoch_day("due_at")
        )
        # Recording the step forces a new version even if no deadline has changed.
        self._waiting.replace_partitions(
            open_df, affected_days, {**(progress or {}), "step": step}
        )


def _to_epoch_micros(timestamp_col: str) -> Column:
    return timestamp_diff(
        "microsecond", timestamp_ntz_literal(datetime(1970, 1, 1)), timestamp_col
    )


def _to_epoch_day(timestamp_col: str) -> Column:
    return unix_date(col(timestamp_col).cast("date"))
