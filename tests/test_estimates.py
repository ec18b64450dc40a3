"""Tests for approximate payment aggregations, validated against exact counts."""

from collections import Counter
from datetime import date

import pytest

from tallyhaul.functions.sql import fold, week_ending_sql, parse_date_key_sql
from tallyhaul.plans.payments.volume import (
    approx_heavy_accounts,
    approx_paying_accounts,
)
from tests.support import to_multiset, payment, run_sql, write_tables

ALL_TABLES = ["dirty_tables", "sample_tables", "empty_tables"]


def assert_heavy_accounts(actual, rows_per_loan):
    total = sum(rows_per_loan.values())
    reported = {row.source_account for row in actual}
    assert len(reported) == len(actual)
    assert reported >= {
        loan for loan, count in rows_per_loan.items() if count >= total / 1000
    }
    for loan, estimate, total_rows in actual:
        assert total_rows == total
        assert (
            rows_per_loan[loan] >= total / 2000 >= abs(estimate - rows_per_loan[loan])
        )


@pytest.mark.parametrize("tables", ALL_TABLES)
def test_paying_accounts_are_estimated_within_five_percent(spark, request, tables):
    folder = request.getfixturevalue(tables)
    _, exact = run_sql(
        folder,
        f"""
        SELECT week_end, count(*), count(DISTINCT loan)
        FROM (SELECT {week_ending_sql(parse_date_key_sql("date_text"))} AS week_end,
                     {fold("source_account")} AS loan FROM payments)
        WHERE week_end IS NOT NULL AND loan IS NOT NULL GROUP BY ROLLUP (week_end)
        """,
    )
    actual = approx_paying_accounts(spark, folder).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        row[:2] for row in exact
    )
    estimates = {row.week_end: row.account_estimate for row in actual}
    assert all(
        abs(estimates[week] - loans) <= max(2, loans / 20) for week, _, loans in exact
    )


def test_distinct_count_normalizes_accounts_and_includes_blanks(spark, tmp_path):
    payments = [payment(1, source_account=loan) for loan in ("a", "A ", "", " ", None)]
    result_df = approx_paying_accounts(spark, write_tables(tmp_path, payments=payments))
    assert to_multiset(result_df) == to_multiset(
        [(date(2017, 11, 4), 4, 2), (None, 4, 2)]
    )


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("tables", ALL_TABLES)
def test_heavy_accounts_are_all_found(spark, request, tables):
    folder = request.getfixturevalue(tables)
    counts_sql = f"SELECT {fold('source_account')} AS loan, count(*) FROM payments"
    _, exact = run_sql(folder, f"{counts_sql} WHERE loan IS NOT NULL GROUP BY 1")
    assert_heavy_accounts(approx_heavy_accounts(spark, folder).collect(), dict(exact))


def test_heavy_accounts_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    row_count = 400_000
    payments_df = spark.range(0, row_count, 1, 4).selectExpr(
        """CASE WHEN id % 1000 = 1 THEN 'JUST IN' WHEN id % 2001 = 2 THEN 'JUST OUT'
                WHEN id % 3 = 0 THEN 'HOT' ELSE string(id) END AS source_account""",
        *[
            f"NULL AS {name}"
            for name in [*payment(1), "memo"]
            if name != "source_account"
        ],
    )
    exact = Counter(loan for (loan,) in payments_df.select("source_account").collect())
    actual = approx_heavy_accounts(spark, {"payments": payments_df}).collect()
    assert_heavy_accounts(actual, exact)
    assert {row.source_account for row in actual} == {"HOT", "JUST IN"}
