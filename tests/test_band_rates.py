"""Tests for pricing with an effective-dated rate card, using hand-computed expected results."""

from datetime import date

import pytest

from tallyhaul.periods import Weeks
from tallyhaul.plans.billing.band_rates import ConflictingRatesError, band_rate_billing
from tallyhaul.sources.folders import Folder
from tallyhaul.sources.stored import StoredTable
from tests.support import assert_result, to_multiset, write_tables

MONDAY = date(2017, 10, 30)
TUESDAY = date(2017, 10, 31)
SATURDAY = date(2017, 11, 4)
NEXT = date(2017, 11, 11)
RATE_CARD = [
    (None, "miles_0_201", TUESDAY, 100),
    (1, "miles_0_201", TUESDAY, 100),
    (1, "miles_0_201", SATURDAY, 120),
    (1, "miles_0_201", NEXT, 130),
    (2, "miles_201_251", MONDAY, 999),
]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    dispatches = [
        (MONDAY, 0, 90),
        (TUESDAY, 0, 95),
        (SATURDAY, "200.9", None),
        (SATURDAY, 201, 7),
    ]
    return write_tables(
        tmp_path_factory.mktemp("band_rates"),
        branches=[(1, "North", 5, "East")],
        businesses=[(1, "IC1")],
        trucks=[("T1", 11, 1), ("T2", 11, 1), ("T2", 7, 1)],
        dispatches=[
            *[
                (n, day, "T1", 11, 1, miles, price)
                for n, (day, miles, price) in enumerate(dispatches)
            ],
            (8, NEXT, "T2", 11, 1, 5, 140),
            (9, NEXT, "T1", 11, 1, None, None),
        ],
    )


def test_each_dispatch_uses_latest_effective_rate(spark, source):
    total_columns = "band_total billed_total unpriced_total difference".split()
    assert_result(
        band_rate_billing(spark, source, rate_card=RATE_CARD),
        "week_end date, branch_id bigint, band string, location string, dispatch_count bigint, "
        "priced_count bigint, "
        + ", ".join(f"{name} decimal(38,4)" for name in total_columns),
        (SATURDAY, 1, "miles_0_201", "North", 3, 2, 220, 95, 90, 125),
        (SATURDAY, 1, "miles_201_251", "North", 1, 0, 0, 0, 7, 0),
        (NEXT, 1, "miles_0_201", "North", 2, 2, 260, 280, 0, -20),
        (NEXT, 1, "unbanded", "North", 1, 0, 0, 0, 0, 0),
    )


def test_rerun_with_csv_rate_card_overwrites_only_selected_weeks(
    spark, source, tmp_path
):
    rate_card_path = tmp_path / "card.csv"
    rate_card_path.write_text(
        "branch_id,band,start_date,price\n1,miles_0_201,2017-01-01,55\n"
    )
    band_rate_billing(spark, source, tmp_path, rate_card=RATE_CARD)
    band_rate_billing(
        spark, source, tmp_path, rate_card=rate_card_path, weeks=Weeks.only(NEXT)
    )
    lines_df = StoredTable(Folder(spark, str(tmp_path / "band_lines"))).read()
    expected = [(0, None), (1, 100), (2, 120), (3, None), (8, 55), (8, 55), (9, None)]
    assert to_multiset(lines_df.select("dispatch_id", "price")) == to_multiset(expected)


def test_conflicting_rates_raise_before_writing_output(spark, source, tmp_path):
    with pytest.raises(
        ConflictingRatesError, match="branch 1 has two prices for miles_0_201"
    ):
        band_rate_billing(
            spark,
            source,
            tmp_path,
            rate_card=[*RATE_CARD, (1, "miles_0_201", NEXT, 131)],
        )
    assert not list(tmp_path.iterdir())
