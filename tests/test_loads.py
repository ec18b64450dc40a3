"""Tests for incremental merges: input scan counts and edge cases in rows and load windows."""

from datetime import datetime
from functools import partial

from pyspark.sql import functions as F

from tallyhaul.periods import Load, split_load_windows
from tallyhaul.plans.loads import merge_loads
from tallyhaul.plans.payments.status import payment_status_merge
from tallyhaul.sources.catalog import Tables
from tallyhaul.sources.folders import Folder
from tallyhaul.sources.stored import StoredTable
from tests.support import (
    to_multiset,
    payment,
    make_posting,
    measure_rows_read,
    write_tables,
)

day = partial(datetime, 2017, 11)
LOADS = split_load_windows([day(2), day(3), day(4)])


def test_input_is_scanned_once_per_load_plus_twice_overall(spark, tmp_path):
    other_postings = [
        make_posting(number, dealer_number="other") for number in range(1_000)
    ]
    payments = [payment(number, loaded_at=day(number)) for number in range(1, 5)]
    source = write_tables(tmp_path / "in", payments=payments, postings=other_postings)
    merge = partial(payment_status_merge, spark, source, tmp_path, loads=LOADS)
    rows, rows_read = measure_rows_read(spark, merge)
    assert (len(rows), rows_read // len(other_postings)) == (4, len(LOADS) + 2)
    rows, rows_read = measure_rows_read(spark, merge)
    assert (len(rows), rows_read // len(other_postings)) == (4, 1)


def test_overlapping_repeated_and_empty_loads_record_same_progress_as_single_loads(
    spark, tmp_path
):
    source = write_tables(
        tmp_path / "in",
        payments=[
            *[payment(1)] * 2,
            payment(None),
            payment(1, source_account=None, amount_text=None, loaded_at=day(3)),
            payment(2, loaded_at=day(5)),
        ],
        postings=[
            make_posting(1, reversal_indicator=None),
            make_posting(2),
            make_posting(3),
            make_posting(4, reference_number=None),
        ],
    )
    empty = Load(day(8), day(9))
    early = Load(end=day(4))
    late = Load(day(2), day(6))
    merge = partial(payment_status_merge, spark, source, tmp_path)
    assert to_multiset(
        merge(loads=[empty, late, early, late, Load(start=day(9))])
    ) == to_multiset(
        [(1, None, None, "unposted", day(3)), (2, "L2", "10", "posted", day(5))]
    )
    table = StoredTable(Folder(spark, str(tmp_path)) / "status")
    version = table.version()
    row_counts = [
        version.progress[f"load {load.name}"]["rows"] for load in (empty, early, late)
    ]
    assert (version.number, row_counts) == (4, [0, 6, 5])
    for load in (empty, early, late):
        merge(loads=[load])
    assert table.version() == version


def test_stored_rows_with_null_keys_are_included_in_later_merges(spark, tmp_path):
    rows = [
        payment(txn_id, loaded_at=day(load_day))
        for txn_id in (None, 1)
        for load_day in range(1, 5)
    ]
    payments_df = Tables.of(
        spark, write_tables(tmp_path / "in", payments=rows)
    ).payments
    merged_df = merge_loads(
        Folder(spark, str(tmp_path / "first_seen")),
        "transaction_id",
        LOADS,
        lambda load: payments_df.where(load.holds()).select(
            "transaction_id", "loaded_at"
        ),
        lambda df: df.groupBy("transaction_id").agg(
            F.min("loaded_at").alias("loaded_at")
        ),
    )
    assert to_multiset(merged_df) == to_multiset([(None, day(1)), (1, day(1))])
