"""Tests for the output and shuffle volume of incremental submission runs and follow-up jobs."""

from datetime import datetime
from functools import partial
from uuid import uuid4

import pytest

from tallyhaul.plans.payments import register
from tallyhaul.plans.payments.followup import (
    sent_payment_corrections,
    upload_acknowledgement_match,
)
from tallyhaul.plans.payments.register import payment_submission_incremental
from tests.support import to_multiset, payment, plan_of, make_posting, write_tables

day = partial(datetime, 2017, 11)
PAYMENT_COUNT = 5_000


@pytest.fixture
def large_feed(tmp_path, configure):
    """Write a feed too large to broadcast. IDs 1 and 2 are rejected, 2 duplicated, 3 corrected."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    txn_ids = range(1, PAYMENT_COUNT + 1)
    return write_tables(
        tmp_path / "in",
        payments=[
            *map(payment, txn_ids),
            payment(0, source_account="L2", loaded_at=day(9)),
            payment(3, amount_text="5", current_text="4", loaded_at=day(9)),
        ],
        accounts=[(f"L{txn_id}", f"AC{txn_id}") for txn_id in txn_ids],
        upload_acknowledgements=[(1, 1, False, "", day(4)), (2, 1, False, "", day(4))],
    )


def measure_shuffled_rows(spark, job):
    """Run a job and return its rows and the total shuffle records written across its stages."""
    sc, group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        rows = job().collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    # In a long session, Spark evicts skipped stages from the status store first.
    stages = {
        stage
        for info in job_infos
        for stage in info.stageIds
        if tracker.getStageInfo(stage)
    }
    return rows, sum(
        store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages
    )


def test_resend_does_not_shuffle_unrelated_payment_records(spark, large_feed, tmp_path):
    payment_submission_incremental(spark, large_feed, tmp_path, cutoffs=[day(2)])
    match_job = partial(
        upload_acknowledgement_match, spark, large_feed, tmp_path, cutoffs=[]
    )
    rows, shuffled_count = measure_shuffled_rows(spark, match_job)
    rejected = [
        (row.reference, row.resend_records) for row in rows if row.status == "rejected"
    ]
    assert (len(rows), to_multiset(rejected)) == (
        PAYMENT_COUNT,
        to_multiset([(1, 1), (2, 0)]),
    )
    assert PAYMENT_COUNT < shuffled_count < 6 * PAYMENT_COUNT


def test_corrections_do_not_shuffle_feed_amount_columns(
    spark, large_feed, tmp_path, configure, written
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    payment_submission_incremental(spark, large_feed, tmp_path, cutoffs=[day(2)])
    written.clear()
    corrections_df = sent_payment_corrections(spark, large_feed, tmp_path, cutoffs=[])
    assert to_multiset(corrections_df) == to_multiset([(3, 1, 10, 5, -5, day(9))])
    plans = [plan for plan in map(plan_of, written) if "payments.parquet" in plan]
    amount_plans = [plan for plan in plans if "current_text" in plan]
    assert amount_plans and not any("hashpartitioning" in plan for plan in amount_plans)


def test_additional_runs_do_not_reshuffle_history(spark, large_feed):
    submit = partial(payment_submission_incremental, spark, large_feed)
    _, shuffled_one_run = measure_shuffled_rows(spark, partial(submit, cutoffs=[None]))
    cutoffs = [day(2), day(3), day(4), None]
    rows, shuffled_four_runs = measure_shuffled_rows(
        spark, partial(submit, cutoffs=cutoffs)
    )
    assert to_multiset(rows) == to_multiset(
        (txn_id, 1, 1) for txn_id in range(1, PAYMENT_COUNT + 1)
    )
    assert PAYMENT_COUNT < shuffled_four_runs < 1.5 * shuffled_one_run


@pytest.mark.parametrize("per_pass", [2, register.MOST_CUTOFFS])
@pytest.mark.parametrize(
    ("cutoffs", "expected"),
    [
        (
            [day(2), day(2), day(4), None],
            [(1, 1, 1), (3, 2, 1), (4, 1, 1), (5, 2, 2), (7, 1, 2), (8, 3, 1)],
        ),
        (
            [day(4), day(2), None],
            [(1, 2, 1), (3, 1, 1), (4, 2, 1), (5, 1, 2), (7, 1, 2), (8, 3, 1)],
        ),
    ],
    ids=["in order", "out of order"],
)
def test_each_run_uses_data_as_of_its_cutoff(
    spark, tmp_path, monkeypatch, per_pass, cutoffs, expected
):
    monkeypatch.setattr(register, "MOST_CUTOFFS", per_pass)
    source = write_tables(
        tmp_path,
        payments=[
            payment(1),
            payment(2, source_account="L1", loaded_at=day(3)),
            payment(3, source_account="unmapped"),
            payment(3, loaded_at=day(3)),
            payment(3, amount_text="11", loaded_at=day(5)),
            payment(4),
            payment(5, reversal_flag="Y"),
            payment(5, loaded_at=day(3)),
            payment(None, source_account="L6"),
            payment(6, loaded_at=day(3)),
            *[payment(7, date_text=None)] * 2,
            payment(8, loaded_at=day(5)),
        ],
        postings=[make_posting(4, loaded_at=day(3))],
        accounts=[(f"L{txn_id}", f"AC{txn_id}") for txn_id in range(1, 9)],
    )
    assert to_multiset(
        payment_submission_incremental(spark, source, cutoffs=cutoffs)
    ) == to_multiset(expected)
