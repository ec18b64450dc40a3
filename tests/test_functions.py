"""Tests for column expressions and calendar helpers, validated against plain Python."""

import random
import re
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyhaul.functions import dates, money, text
from tallyhaul.functions.aggregates import band_terms
from tallyhaul.periods import Weeks, get_billed_week_end, split_load_windows
from tests.dirty_tables import EDGE_CASE_AMOUNTS, EDGE_CASE_DATE_KEYS


def evaluate(spark, expression, values, data_type="string"):
    """Evaluate an expression on a `value` column and return the results in input order."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(expression).collect()]


def test_normalize_text_only_uppercases_and_trims_trailing_spaces(spark):
    values = ["é ab  ", " a", "a\t", "  ", None]
    assert evaluate(spark, text.normalize_text("value"), values) == [
        "É AB",
        " A",
        "A\t",
        "",
        None,
    ]


def test_null_is_not_blank(spark):
    actual = evaluate(spark, text.is_blank("value"), ["", "  ", "\t", None])
    assert actual == [True, True, False, None]


def test_concat_key_propagates_nulls_and_null_safe_variant_skips_them(spark):
    names = ["t1 ", None]
    assert evaluate(spark, text.concat_key("value", lit("x ")), names) == ["T1 X", None]
    assert evaluate(spark, text.null_safe_concat_key("value", lit(11)), names) == [
        "T1 11",
        "11",
    ]


@pytest.mark.parametrize("scale", [money.WHOLE_UNITS, money.CENTS])
def test_amounts_parse_and_round_half_away_from_zero(spark, scale):
    # Fuzz the parser with synthetic amount strings.
    rng = random.Random(1)
    fuzzed = [
        "".join(rng.choices("0145599..+- e,", k=rng.randrange(7))) for _ in range(3000)
    ]

    def parse_in_python(amount):
        trimmed = (amount or "").strip(" ")
        if re.fullmatch(r"[+-]?([0-9]{1,15}(\.[0-9]*)?|\.[0-9]+)", trimmed):
            return Decimal(trimmed).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
        return None

    amounts = ["0.49", "0.5", "-2.5", "1.005", *EDGE_CASE_AMOUNTS, *fuzzed]
    actual = evaluate(spark, money.parse_amount("value", scale), amounts)
    assert actual == [parse_in_python(amount) for amount in amounts]


def test_parse_id_accepts_only_canonical_integers(spark):
    valid_ids = {"7": 7, "7  ": 7, "0": 0, "-7": -7, str(2**63 - 1): 2**63 - 1}
    invalid_ids = ["007", " 7", "+7", "7.0", "7\n", "-0", "NA", "", str(2**63), None]
    actual = evaluate(spark, money.parse_id("value"), [*valid_ids, *invalid_ids])
    assert actual == [*valid_ids.values(), *[None] * len(invalid_ids)]


def test_parse_date_key_accepts_only_valid_dates_from_1900(spark):
    actual = evaluate(spark, dates.parse_date_key("value"), EDGE_CASE_DATE_KEYS)
    assert {key: day for key, day in zip(EDGE_CASE_DATE_KEYS, actual) if day} == {
        "20160229": date(2016, 2, 29),
        "20171104 ": date(2017, 11, 4),
        "19000101": date(1900, 1, 1),
        "99991225": date(9999, 12, 25),
    }


def test_format_dashed_date_does_not_validate_input(spark):
    actual = evaluate(
        spark, dates.format_dashed_date("value"), ["20171131", "2017114", "", None]
    )
    assert actual == ["2017-11-31", "2017-11-14", "--", None]


def test_weeks_run_from_sunday_to_saturday(spark):
    week = [date(2017, 10, 29) + timedelta(days) for days in range(7)]
    assert set(evaluate(spark, dates.week_ending("value"), week, "date")) == {
        date(2017, 11, 4)
    }
    week_label = dates.format_week_label(dates.last_week_ending("value", lit(0)))
    assert set(evaluate(spark, week_label, week, "date")) == {"WE 10/28/2017"}


def test_seconds_between_ignores_dst_transitions(spark):
    saturday = dates.timestamp_ntz_literal(datetime(2017, 11, 4, 0, 0, 0, 1))
    issued_at = dates.invoice_issue_time(lit(date(2017, 11, 4)))
    actual = (
        spark.range(1)
        .select(issued_at, dates.seconds_between(issued_at, saturday))
        .first()
    )
    assert actual == (datetime(2017, 11, 6, 12), -(60 * 3600 - 1))


@pytest.mark.parametrize("edges", [(), (0, 0), (5, 1)])
def test_band_edges_must_be_strictly_increasing(spark, edges):
    with pytest.raises(ValueError, match="must rise"):
        band_terms("miles", edges, "quote", lit(1))


@given(st.dates(date(1990, 1, 1), date(2100, 1, 1)), st.integers(0, 3))
def test_billed_week_is_last_completed_week(run_date, weeks_back):
    week_end = get_billed_week_end(run_date, weeks_back)
    assert week_end.isoweekday() == 6
    assert 1 <= (run_date - week_end).days - 7 * weeks_back <= 7


def test_run_date_defaults_to_today():
    assert timedelta(0) < date.today() - get_billed_week_end() <= timedelta(7)


def test_week_range_requires_ordered_saturday_bounds():
    with pytest.raises(ValueError, match="Saturday"):
        Weeks.only(date(2017, 11, 3))
    with pytest.raises(ValueError, match="after the last"):
        Weeks(date(2017, 11, 11), date(2017, 11, 4))


def test_row_at_cutoff_belongs_to_later_load_window(spark):
    cutoff = datetime(2017, 11, 1)
    df = spark.range(1).select(dates.timestamp_ntz_literal(cutoff).alias("loaded_at"))
    in_window = df.select(
        [load.holds() for load in split_load_windows([cutoff, cutoff])]
    ).first()
    assert in_window == (False, True)
