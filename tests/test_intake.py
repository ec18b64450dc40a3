"""Tests for the file loaders, using handwritten files with synthetic data errors."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhaul.intake import payment_files
from tallyhaul.intake.dispatch_extracts import EXTRACT_SCHEMA, load_dispatch_extract
from tallyhaul.intake.payment_files import load_payment_files
from tallyhaul.sources.folders import Folder
from tallyhaul.sources.schemas import SCHEMAS
from tallyhaul.sources.stored import StoredTable
from tests.support import to_multiset, plan_of

FIRST = date(2017, 11, 1)
SECOND = date(2017, 11, 2)
PAYMENT_HEADER = ",".join(SCHEMAS["payments"].names)
EXTRACT_HEADER = "|".join(EXTRACT_SCHEMA.names)
VALID_PAYMENT_LINE = (
    '1, L1 ,20171030,10.005,1,9,"",,PY,"é, ""x""\ny",2017-11-01T08:00:00'
)


def deliver(folder, *lines):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / "file.csv").write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )
    return str(folder)


def stored(spark, path):
    return StoredTable(Folder(spark, str(path))).read()


def test_payments_are_parsed_or_quarantined_with_reason(spark, tmp_path):
    deliver(
        tmp_path / f"in/load_date={FIRST}",
        PAYMENT_HEADER,
        VALID_PAYMENT_LINE,
        '2,L2,20171131,,,,"","",PY,,2017-11-01T08:00:00',
        '3,L3,20171030,"1,204.50",1,"","","",PY,ab,2017-11-01T08:00:00',
        "cut,short",
    )
    totals_df = load_payment_files(spark, str(tmp_path / "in"), tmp_path)
    assert to_multiset(totals_df) == to_multiset(
        [(FIRST, 2, 2, 1, Decimal("10.01"), 10)]
    )

    row = stored(spark, tmp_path / "accepted").where("transaction_id = 1").first()
    assert row[1:4] == (" L1 ", date(2017, 10, 30), Decimal("10.01"))
    assert (row.reversal_flag, row.reversal_code, row.memo) == ("", None, 'é, "x"\ny')
    quarantine_df = stored(spark, tmp_path / "quarantine").select(
        "amount_text", "raw_record", "reason"
    )
    assert to_multiset(quarantine_df) == to_multiset(
        [
            ("1,204.50", None, "not numeric: amount_text, current_text"),
            (None, "cut,short", "does not fit the file layout"),
        ]
    )


def test_reloading_a_date_overwrites_its_partition_in_both_tables(spark, tmp_path):
    input_dir = tmp_path / "in"
    invalid_line = VALID_PAYMENT_LINE.replace("10.005", "1e2")
    for day in (FIRST, SECOND):
        deliver(
            input_dir / f"load_date={day}",
            PAYMENT_HEADER,
            VALID_PAYMENT_LINE,
            invalid_line,
        )
    load_payment_files(spark, str(input_dir), tmp_path)
    deliver(
        input_dir / f"load_date={SECOND}",
        PAYMENT_HEADER,
        VALID_PAYMENT_LINE,
        VALID_PAYMENT_LINE,
    )
    totals_df = load_payment_files(spark, str(input_dir), tmp_path, days=[SECOND])
    counts_df = totals_df.select("load_date", "accepted", "quarantined")
    assert to_multiset(counts_df) == to_multiset([(SECOND, 2, 0)])
    accepted_df, quarantine_df = (
        stored(spark, tmp_path / name) for name in ("accepted", "quarantine")
    )
    assert to_multiset(accepted_df.select("load_date")) == {(FIRST,): 1, (SECOND,): 2}
    assert to_multiset(quarantine_df.select("load_date")) == {(FIRST,): 1}


def count_csv_scans(dfs):
    return sum(plan_of(df).count("FileScan csv") for df in dfs)


def test_large_file_is_parsed_once_and_written_in_parallel(
    spark, tmp_path, written, many_tasks, monkeypatch
):
    monkeypatch.setattr(payment_files, "_STRETCH_ROWS", 500)
    lines = [f"{number}{VALID_PAYMENT_LINE[1:]}" for number in range(10_000)]
    deliver(tmp_path / f"in/load_date={FIRST}", PAYMENT_HEADER, *lines)
    load_payment_files(spark, str(tmp_path / "in"), tmp_path)
    accepted_df = stored(spark, tmp_path / "accepted")
    assert count_csv_scans(written) == 1 and len(accepted_df.inputFiles()) > 2
    expected = [(number, 'é, "x"\ny') for number in range(10_000)]
    assert to_multiset(accepted_df.select("transaction_id", "memo")) == to_multiset(
        expected
    )


def test_large_extract_is_parsed_once_in_parallel(spark, tmp_path, written, configure):
    configure({"spark.sql.files.maxPartitionBytes": "20k"})
    lines = [
        f"{n}|20171101|T%0A1%25|11|7|5|100||2017-11-06T08:00:00" for n in range(3000)
    ]
    extract_path = deliver(tmp_path / "in", EXTRACT_HEADER, *lines)
    load_dispatch_extract(spark, extract_path, tmp_path)
    partition_ids_df = written[0].selectExpr("spark_partition_id()")
    assert count_csv_scans(written) == 1 and len(to_multiset(partition_ids_df)) > 2
    loaded_df = stored(spark, tmp_path / "dispatches").select(
        "dispatch_id", "truck_name"
    )
    assert to_multiset(loaded_df) == to_multiset(
        (number, "T\n1%") for number in range(3000)
    )


def test_swapped_columns_fail_the_load(spark, tmp_path):
    swapped_header = PAYMENT_HEADER.replace(
        "interest_text,current_text", "current_text,interest_text"
    )
    deliver(tmp_path / f"in/load_date={FIRST}", swapped_header, VALID_PAYMENT_LINE)
    with pytest.raises(Exception, match="CSV header does not conform"):
        load_payment_files(spark, str(tmp_path / "in"), tmp_path)
    assert not StoredTable(Folder(spark, str(tmp_path / "accepted"))).exists()


def test_extract_overwrites_its_weeks_and_quarantines_invalid_date_keys(
    spark, tmp_path
):
    def make_line(dispatch_id, key):
        return f"{dispatch_id}|{key}|T1|11|7|-1.5|100||2017-11-06T08:00:00"

    date_keys = ["20171028", "20171029", "20171104", "", "20171131"]
    first_path = deliver(
        tmp_path / "first", EXTRACT_HEADER, *[make_line(1, key) for key in date_keys]
    )
    assert to_multiset(
        load_dispatch_extract(spark, first_path, tmp_path / "out")
    ) == to_multiset(
        [
            (date(2017, 10, 28), 1, 1, Decimal("-1.5"), 100),
            (date(2017, 11, 4), 2, 1, -3, 200),
            (None, 2, 1, -3, 200),
        ]
    )

    second_path = deliver(tmp_path / "second", EXTRACT_HEADER, make_line(2, "20171101"))
    load_dispatch_extract(spark, second_path, tmp_path / "out")
    loaded_df = stored(spark, tmp_path / "out/dispatches").select(
        "dispatch_id", "service_date"
    )
    assert to_multiset(loaded_df) == to_multiset([(1, date(2017, 10, 28)), (2, FIRST)])
    quarantine_df = stored(spark, tmp_path / "out/quarantine/first").select("date_key")
    assert to_multiset(quarantine_df) == to_multiset([(None,), ("20171131",)])
