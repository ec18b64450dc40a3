"""Tests for the streaming jobs, using small input batches with a restart between them."""

import itertools
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from tallyhaul.sources.folders import Folder
from tallyhaul.sources.stored import StoredTable
from tallyhaul.streaming import runtime
from tallyhaul.streaming.deliveries import ChargeJournal, ExceptionBoard, LiveSubtotals
from tallyhaul.streaming.ledger import OverdueAlerts, PostingConfirmations
from tallyhaul.streaming.payments import HoldList
from tallyhaul.streaming.runtime import BatchLog, Pace, await_all
from tests.support import (
    to_multiset,
    payment,
    plan_of,
    make_posting,
    write_rows,
    write_tables,
)

MICROSECOND = timedelta(microseconds=1)
SATURDAY = date(2017, 11, 4)


def day(offset):
    """Return midnight ``offset`` days after 2017-10-31."""
    return datetime(2017, 10, 31) + timedelta(offset)


def stored(spark, output, name):
    return StoredTable(Folder(spark, output) / name)


class Inbox:
    """A landing directory for streaming input files."""

    def __init__(self, folder):
        self.path = str(folder)
        self._numbers = itertools.count()

    def deliver(self, **tables):
        for table, rows in tables.items():
            # Write to a hidden file, which Spark ignores, so a stream never reads a partial file.
            staging_path = Path(self.path, table, ".draft")
            write_rows(staging_path, table, rows)
            staging_path.rename(
                staging_path.with_name(f"{next(self._numbers)}.parquet")
            )

    def drain(self, job, pace=Pace(state_partitions=2), **tables):
        """Write any given rows, then run the job until it has processed all available input."""
        self.deliver(**tables)
        queries = job.start(self.path, pace)
        await_all(queries)
        return queries


@pytest.fixture
def inbox(tmp_path):
    return Inbox(tmp_path / "inbox")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(scope="module")
def network(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("network"),
        branches=[(1, "north"), (2, "North "), (3, None)],
        trucks=[("T1", 11, 1), ("T2", 11, 2), ("T2", 7, 2), ("T3", 11, 3)],
        charge_rates=[
            (1, 53, "Wait", 1),
            (2, 54, "Wait", 3),
            (3, 53, None, 1),
            (4, 1, "Fee", 9),
        ],
    )


def test_confirms_pairs_within_fourteen_days_in_either_order(spark, inbox, output):
    job = PostingConfirmations(spark, output)
    inbox.drain(
        job,
        payments=[payment(txn_id, loaded_at=day(0)) for txn_id in (1, 1, 2, None)],
        postings=[
            make_posting(3, loaded_at=day(0)),
            make_posting(1, loaded_at=day(0), dealer_number="9"),
        ],
    )
    inbox.drain(
        job,
        payments=[
            payment(3, loaded_at=day(14)),
            payment(3, loaded_at=day(14) + MICROSECOND),
        ],
        postings=[
            make_posting(1, loaded_at=day(14)),
            make_posting(2, loaded_at=day(14) + MICROSECOND),
        ],
    )
    inbox.drain(job)
    assert to_multiset(job.read()) == to_multiset(
        [(1, day(0), day(14), 10)] * 2 + [(3, day(14), day(0), 10)]
    )


def test_payments_are_retained_while_ledger_lags(spark, inbox, output):
    job = PostingConfirmations(spark, output)
    inbox.drain(job, payments=[payment(1)], postings=[make_posting(9)])
    for offset in (60, 120):
        inbox.drain(job, payments=[payment(offset, loaded_at=day(offset))])
    inbox.drain(job, postings=[make_posting(1), make_posting(60, loaded_at=day(61))])
    assert to_multiset(job.read().select("transaction_id")) == to_multiset(
        [(1,), (60,)]
    )


def test_rows_with_placeholder_load_times_are_matched(spark, inbox, output):
    job = PostingConfirmations(spark, output)
    overrides = {"loaded_at": datetime(1900, 1, 1)}
    inbox.drain(
        job, payments=[payment(1, **overrides)], postings=[make_posting(1, **overrides)]
    )
    assert job.read().count() == 1


def test_expired_rows_are_evicted_from_state(spark, inbox, output):
    job = PostingConfirmations(spark, output)
    for offset in (0, 30, 31):
        inbox.drain(
            job,
            payments=[payment(offset, loaded_at=day(offset))],
            postings=[make_posting(offset, loaded_at=day(offset))],
        )
    state_df = stored(spark, output, "recent").read().select("transaction_id")
    assert to_multiset(state_df) == {(30,): 2, (31,): 2}
    assert job.read().count() == 3


def test_rows_behind_watermark_are_quarantined(spark, inbox, output, despite_stops):
    def make_pair(txn_id, loaded_at):
        rows = payment(txn_id, loaded_at=loaded_at), make_posting(
            txn_id, loaded_at=loaded_at
        )
        return {"payments": rows[:1], "postings": rows[1:]}

    job = PostingConfirmations(spark, output)
    inbox.drain(job, **make_pair(1, day(10)))
    inbox.deliver(**make_pair(2, day(9)))
    inbox.deliver(**make_pair(3, day(9) - MICROSECOND))
    despite_stops(lambda: inbox.drain(job))
    assert to_multiset(job.read().select("transaction_id")) == to_multiset([(1,), (2,)])
    late_df = job.quarantined().select("input", "transaction_id")
    assert to_multiset(late_df) == to_multiset([("payments", 3), ("postings", 3)])


def test_skewed_key_in_later_batch_is_joined_by_multiple_tasks(
    spark, inbox, output, configure, monkeypatch
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        }
    )
    job = PostingConfirmations(spark, output)
    original_add = BatchLog.add
    partition_ids = set()

    def spy_add(log, df, batch_id):
        partition_ids.update(to_multiset(df.selectExpr("spark_partition_id()")))
        original_add(log, df, batch_id)

    inbox.drain(job, payments=[payment(2)], postings=[make_posting(1)])
    for _ in range(4):
        inbox.deliver(payments=[payment(1)] * 5000)
    monkeypatch.setattr(BatchLog, "add", spy_add)
    inbox.drain(job)
    assert job.read().count() == 20_000 and len(partition_ids) > 1


def test_many_to_many_join_emits_each_pair_once(spark, inbox, output):
    job = PostingConfirmations(spark, output)
    counts = {1: (60, 2), 2: (1, 40), 3: (30, 30), 4: (2, 2)}
    feed = [
        payment(txn_id) for txn_id, (count, _) in counts.items() for _ in range(count)
    ]
    ledger = [
        make_posting(txn_id)
        for txn_id, (_, count) in counts.items()
        for _ in range(count)
    ]
    inbox.drain(job, payments=feed, postings=ledger)
    inbox.drain(job, payments=[payment(2)])
    inbox.drain(job, postings=[make_posting(1)])

    pairs_df = job.read()
    assert to_multiset(pairs_df.select("transaction_id")) == {
        (1,): 180,
        (2,): 80,
        (3,): 900,
        (4,): 4,
    }


def test_alerts_are_raised_when_ledger_time_passes_deadlines(
    spark, inbox, output, despite_stops
):
    job = OverdueAlerts(spark, output)
    inbox.drain(
        job,
        payments=[
            *[payment(txn_id, loaded_at=day(1)) for txn_id in (1, 2, 3)],
            payment(4, loaded_at=day(1), reversal_flag="Y"),
            payment(5, loaded_at=day(30)),
        ],
        postings=[make_posting(6, loaded_at=day(0)), make_posting(9, loaded_at=day(8))],
    )
    assert job.read().isEmpty()

    inbox.deliver(
        postings=[
            make_posting(1, loaded_at=day(8)),
            make_posting(2, loaded_at=day(8) + MICROSECOND),
        ]
    )
    despite_stops(lambda: inbox.drain(job))
    alerts = [(2, day(1), day(8)), (3, day(1), day(8))]
    assert to_multiset(job.read()) == to_multiset(alerts)

    later_payments = [payment(txn_id, loaded_at=day(40)) for txn_id in (3, 4, 6)]
    inbox.drain(
        job, payments=later_payments, postings=[make_posting(3, loaded_at=day(9))]
    )
    despite_stops(job.finish)
    job.finish()
    assert to_multiset(job.read()) == to_multiset(
        [*alerts, (4, day(40), day(47)), (5, day(30), day(37))]
    )


def test_alerts_resume_after_finish_with_no_open_deadlines(spark, inbox, output):
    job = OverdueAlerts(spark, output)
    inbox.drain(job, payments=[payment(1)], postings=[make_posting(1)])
    job.finish()
    inbox.drain(
        job, payments=[payment(2)], postings=[make_posting(9, loaded_at=day(30))]
    )
    assert to_multiset(job.read().select("transaction_id")) == to_multiset([(2,)])


def test_batch_rewrites_only_affected_deadline_partitions(spark, inbox, output):
    job = OverdueAlerts(spark, output)
    deadlines = stored(spark, output, "open_deadlines")
    inbox.drain(
        job,
        payments=[payment(n, loaded_at=day(n // 2)) for n in range(10)],
        postings=[],
    )
    paths_before = set(deadlines.paths())
    inbox.drain(job, postings=[make_posting(4, loaded_at=day(5))])
    assert (len(paths_before), len(paths_before - set(deadlines.paths()))) == (5, 1)
    assert deadlines.read().count() == 9


def test_batch_rewrites_only_affected_hold_list_partitions(
    spark, inbox, output, monkeypatch
):
    monkeypatch.setattr(runtime, "KEPT_VERSIONS", 1)
    job = HoldList(spark, output)
    hold_list = stored(spark, output, "hold_list")
    inbox.drain(
        job, payments=[payment(1, date_text=f"2017110{n}") for n in range(1, 6)] * 2
    )
    paths_before = set(hold_list.paths())
    for _ in range(3):
        inbox.drain(job, payments=[payment(1)])
    assert (len(paths_before), len(paths_before - set(hold_list.paths()))) == (5, 1)
    assert len(hold_list.superseded_paths()) == 1


def test_dispatches_are_aggregated_per_truck_before_lookup_join(
    spark, network, inbox, output, configure, monkeypatch, written
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    job = LiveSubtotals(spark, network, output)
    original_add = LiveSubtotals._add
    row_counts = []

    def spy_add(self, listings, per_truck_df, batch_id):
        row_counts.append(per_truck_df.count())
        original_add(self, listings, per_truck_df, batch_id)

    monkeypatch.setattr(LiveSubtotals, "_add", spy_add)
    for _ in range(2):
        inbox.deliver(
            dispatches=[(1, SATURDAY, "T1", 11, 7, 10, 1, None, day(4))] * 3000
        )
    inbox.drain(job, Pace(files_per_batch=1))
    assert row_counts == [1, 1]
    assert sum("branch_id:bigint>" in plan_of(df) for df in written) == 1
    assert to_multiset(job.read()) == to_multiset([(SATURDAY, "north", 6000, 6000, 0)])


def test_hold_list_accumulates_and_quarantines_malformed_rows(
    spark, inbox, output, despite_stops
):
    def make_duplicate(offset):
        return payment(offset, source_account="l", loaded_at=day(offset))

    job = HoldList(spark, output)
    undated = payment(7, date_text=None)
    inbox.drain(
        job,
        payments=[make_duplicate(50), undated, undated, payment(8, amount_text="1e2")],
    )
    assert job.read().isEmpty()
    inbox.drain(job, payments=[make_duplicate(400)])
    inbox.deliver(payments=[make_duplicate(1)])
    despite_stops(lambda: inbox.drain(job))
    assert to_multiset(job.read()) == to_multiset(
        [("20171101L10", 3, day(1), day(400))]
    )
    assert to_multiset(job.quarantined().select("reason")) == to_multiset(
        [("not numeric: amount_text",)]
    )


def test_subtotals_merge_late_rows_and_name_variants(
    spark, network, inbox, output, despite_stops
):
    def make_dispatch(truck, price, loaded_at):
        return 1, SATURDAY, truck, 11, 7, 10, price, None, loaded_at

    job = LiveSubtotals(spark, network, output)
    issued_at = datetime(2017, 11, 6, 12)
    inbox.drain(
        job,
        dispatches=[
            make_dispatch("T1", 100, issued_at - MICROSECOND),
            make_dispatch("T3", None, day(4)),
        ],
    )
    assert to_multiset(job.read()) == to_multiset(
        [(SATURDAY, "north", 100, 1, 0), (SATURDAY, None, None, 1, 0)]
    )
    inbox.deliver(
        dispatches=[
            make_dispatch("t2", 10, issued_at),
            make_dispatch("T3", 1, day(400)),
        ]
    )
    despite_stops(lambda: inbox.drain(job))
    assert to_multiset(job.read()) == to_multiset(
        [(SATURDAY, "North ", 120, 3, 2), (SATURDAY, None, 1, 2, 1)]
    )


def test_exception_board_aggregates_both_streams_without_restart(
    spark, network, inbox, output
):
    def make_delay(rate_id, dispatch_id, loaded_at):
        return rate_id, "Dispatch", dispatch_id, None, 30, None, None, loaded_at

    job = ExceptionBoard(spark, network, output)
    inbox.deliver(stops=[(1, 1, 3, None, day(5)), (2, 2, 1, None, day(5))], charges=[])
    (query,) = job.start(inbox.path, Pace("100 milliseconds", 1, state_partitions=2))
    try:
        query.processAllAvailable()
        assert to_multiset(job.read()) == to_multiset([(1, 1, None, None, day(5))])
        inbox.deliver(
            charges=[
                make_delay(1, 1, day(2)),
                make_delay(3, 1, day(9)),
                make_delay(1, None, day(9)),
            ]
        )
        inbox.deliver(charges=[make_delay(2, 2**40, day(3))] * 2)
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(job.read()) == to_multiset(
        [(1, 1, 1, None, day(5)), (2**40, None, None, 2, day(3))]
    )


def test_journal_deduplicates_charges(spark, network, inbox, output, despite_stops):
    def make_charge(rate_id, level, loaded_at):
        return rate_id, level, None, 7, None, None, None, loaded_at

    job = ChargeJournal(spark, network, output)
    inbox.drain(
        job, charges=[make_charge(1, "stop", day(2)), make_charge(1, "Stop ", day(1))]
    )
    inbox.deliver(
        charges=[
            make_charge(rate_id, "stop", day(400))
            for rate_id in (1, 2, 3, 4, None, None)
        ]
    )
    despite_stops(lambda: inbox.drain(job))
    assert to_multiset(job.read()) == to_multiset(
        [
            (*make_charge(1, "STOP", day(1)), "WAIT", "NORTH"),
            (*make_charge(2, "STOP", day(400)), "WAIT", None),
        ]
    )
    reasons = [(3, "unknown type"), (4, "unknown branch"), (None, "unknown rate")]
    assert to_multiset(job.quarantined().select("rate_id", "reason")) == to_multiset(
        reasons
    )


def test_batch_log_compacts_batches_and_ignores_replays(spark, output, monkeypatch):
    monkeypatch.setattr(BatchLog, "_BATCHES_PER_FOLDER", 3)
    log = BatchLog(Folder(spark, output))
    for batch_id in (0, 1, 1, 2, 2, 3):
        log.add(spark.range(batch_id, batch_id + 1).where("id <> 2"), batch_id)
    assert to_multiset(log.read()) == to_multiset([(0,), (1,), (3,)])
    assert len(log.table.paths()) == 2


def test_stream_preserves_session_config(spark, inbox, output):
    original_conf = spark.conf.getAll
    inbox.drain(HoldList(spark, output), payments=[])
    assert spark.conf.getAll == original_conf
