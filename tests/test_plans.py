"""Tests for query plan properties that matter at scale but do not show up in small results."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when, xxhash64

from tallyhaul.operators.grouping import get_latest_records
from tallyhaul.operators.joins import lookup_join
from tallyhaul.periods import Weeks
from tallyhaul.plans.billing.dispatches import build_billing_rows
from tallyhaul.plans.billing.feeds import InvoiceScope
from tallyhaul.plans.billing.invoices import build_invoice_rows
from tallyhaul.plans.billing.matching import in_weeks
from tallyhaul.plans.payments.backlog import get_mapped_backlog
from tallyhaul.plans.payments.feed import FeedRules
from tallyhaul.plans.settlements.lines import compensation_lines
from tallyhaul.sources.catalog import Tables
from tests.support import to_multiset, plan_of


@pytest.fixture
def tables(spark, sample_tables, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    return Tables.of(spark, sample_tables)


@pytest.mark.parametrize(
    "other_keys", ["id", "nullif(id, 1)"], ids=["never null", "nullable"]
)
def test_skew_join_applies_between_aggregations_on_join_key(
    spark, configure, other_keys
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    key = when(col("id") % 3 == 0, 0).otherwise(expr(other_keys)).alias("key")
    skewed_df = spark.range(0, 90_000, 1, 8).select(key, xxhash64("id").alias("value"))
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key")
    summary_df = joined_df.groupBy("key").agg(
        F.max("value"), F.max("count").alias("copies")
    )
    hot_keys_df = summary_df.where("copies > 1")
    assert [row.copies for row in hot_keys_df.collect()] == [30_000]
    assert "skew=true" in plan_of(hot_keys_df)


def test_duplicate_ids_are_dropped_before_shuffle(tables):
    before_shuffle = plan_of(
        get_latest_records(tables.dispatches, "dispatch_id")
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in before_shuffle


def test_week_and_client_filters_are_pushed_down(tables):
    plan = plan_of(
        build_invoice_rows(tables, InvoiceScope(Weeks.only(date(2017, 11, 4))))
    )
    scans = [line for line in plan.splitlines() if "dispatches.parquet" in line]
    week_filter = "GreaterThanOrEqual(service_date,2017-10-29), LessThanOrEqual(service_date,2017-11-04)"
    assert scans and all(week_filter in scan for scan in scans)
    assert "EqualTo(instance_id,11)" in plan
    assert "driver_note" not in plan


def test_week_filter_prunes_daily_dispatch_partitions(spark, tables, tmp_path):
    tables.dispatches.write.partitionBy("service_date").parquet(
        str(tmp_path / "by_day")
    )
    week = Weeks.only(date(2017, 11, 4))
    result_df = in_weeks(
        Tables(spark, {"dispatches": tmp_path / "by_day"}).dispatches, week
    )
    assert re.search(
        r"PartitionFilters: [^]]*>= 2017-10-29[^]]*<= 2017-11-04", plan_of(result_df)
    )
    assert to_multiset(result_df) == to_multiset(in_weeks(tables.dispatches, week))


def test_weekly_run_pushes_id_range_down_to_stops_scan(tables):
    week = Weeks.only(date(2017, 11, 4))
    for report_df in (
        build_invoice_rows(tables, InvoiceScope(week)),
        build_billing_rows(tables, week, None, [0]),
    ):
        (scan,) = [
            line for line in plan_of(report_df).splitlines() if "stops.parquet" in line
        ]
        assert "GreaterThanOrEqual(dispatch_id," in scan


def test_weekly_invoice_pushes_id_ranges_down_to_charges_scans(tables):
    plan = plan_of(
        build_invoice_rows(tables, InvoiceScope(Weeks.only(date(2017, 11, 4))))
    )
    scans = [line for line in plan.splitlines() if "charges.parquet" in line]
    filter_columns = [
        re.search(r"GreaterThanOrEqual\((\w+),", scan)[1] for scan in scans
    ]
    assert sorted(filter_columns) == ["dispatch_id", "stop_id"]


def test_backlog_prunes_memo_column(tables):
    assert "memo" not in plan_of(
        get_mapped_backlog(tables, FeedRules()).select("account_number")
    )


def test_compensation_line_types_share_one_scan(spark, tables):
    assert plan_of(compensation_lines(spark, tables)).count("compensation.parquet") == 1
