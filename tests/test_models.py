"""Tests for model holdout accuracy, data leakage and robustness."""

import json
import math
from datetime import date, datetime, timedelta

import pandas as pd
import pytest

from tallyhaul.defaults import TRAINED_THROUGH
from tallyhaul.models.forecast import location_revenue_forecast
from tallyhaul.models.pricing import dispatch_price_model
from tallyhaul.models.segments import contractor_segments
from tallyhaul.models.stop_risk import failed_stop_risk_model
from tallyhaul.plans.billing.sql import CURRENT_DISPATCHES_CTE, LOCATION_REVENUE_TREND
from tallyhaul.sources.folders import Folder
from tallyhaul.sources.stored import StoredTable
from tests.support import to_multiset, run_sql, write_tables

EARLY = date(2017, 10, 2)
LATER = date(2017, 11, 20)
ARRIVED = datetime(2017, 12, 1)


def query_to_pandas(folder, query):
    columns, rows = run_sql(folder, query)
    return pd.DataFrame(rows, columns=list(columns))


def evaluation(output_dir):
    (metrics_path,) = output_dir.glob("*/*/evaluation.json")
    return json.loads(metrics_path.read_text())


def run(dispatch_id, service_date, price=100, miles=50):
    return dispatch_id, service_date, "T1", 11, 7, miles, price, None, ARRIVED


def test_stop_risk_beats_training_failure_rate_baseline(spark, sample_tables, tmp_path):
    examples = query_to_pandas(
        sample_tables,
        f"""
        WITH {CURRENT_DISPATCHES_CTE}
        SELECT stop_id, dispatch_id, count(*) FILTER (failure_reason IN (3, 7)) > 0 AS failed,
               service_date > DATE '{TRAINED_THROUGH}' AS later
        FROM stops JOIN current_runs USING (dispatch_id) WHERE later IS NOT NULL GROUP BY ALL
        """,
    )
    scores_df = failed_stop_risk_model(spark, sample_tables, tmp_path)
    holdout = examples[examples.later].drop(columns="later")
    assert to_multiset(scores_df.drop("risk")) == to_multiset(
        holdout.itertuples(index=False)
    )

    scores_pdf = scores_df.toPandas()
    error = ((scores_pdf.failed - scores_pdf.risk) ** 2).mean()
    baseline = (
        (scores_pdf.failed - examples[~examples.later].failed.mean()) ** 2
    ).mean()
    assert error <= 0.98 * baseline
    metrics = evaluation(tmp_path)
    assert (metrics["model"], metrics["baseline"]) == pytest.approx((error, baseline))


def test_price_model_beats_training_median_baseline(spark, sample_tables, tmp_path):
    dispatches = query_to_pandas(
        sample_tables,
        f"WITH {CURRENT_DISPATCHES_CTE} FROM current_runs WHERE service_date NOTNULL",
    )
    is_holdout = dispatches.service_date > TRAINED_THROUGH
    scores_df = dispatch_price_model(spark, sample_tables, tmp_path)
    holdout = dispatches[is_holdout][["dispatch_id", "client_total"]]
    assert to_multiset(scores_df.drop("expected_total")) == to_multiset(
        holdout.itertuples(index=False)
    )

    training = dispatches[~is_holdout].client_total.astype(float)
    scores_pdf = scores_df.where("client_total > 0").toPandas().astype(float)
    error = (scores_pdf.client_total - scores_pdf.expected_total).abs().median()
    baseline = (
        (scores_pdf.client_total - training[training > 0].median()).abs().median()
    )
    assert error <= 0.75 * baseline
    metrics = evaluation(tmp_path)
    assert (metrics["model"], metrics["baseline"]) == pytest.approx(
        (error, baseline), rel=0.01
    )


@pytest.mark.parametrize(
    ("model", "score", "highest"),
    [
        (failed_stop_risk_model, "risk", 1),
        (dispatch_price_model, "expected_total", 1e300),
    ],
)
def test_scores_stay_in_range_on_dirty_data(spark, dirty_tables, model, score, highest):
    scores = [row[score] for row in model(spark, dirty_tables).collect()]
    assert scores and all(0 <= value <= highest for value in scores)


def test_predicted_prices_are_finite_with_extreme_training_data(spark, tmp_path):
    dispatches = [
        run(1, EARLY, 1, 301),
        run(2, EARLY, 10**9, "301.1"),
        run(3, LATER, miles=900),
    ]
    scores_df = dispatch_price_model(
        spark, write_tables(tmp_path, dispatches=dispatches)
    )
    assert math.isfinite(scores_df.first().expected_total)


def predict_totals(spark, folder, training, holdout_miles, stops=()):
    holdout = [
        run(-number, LATER, miles=miles)
        for number, miles in enumerate(holdout_miles, 1)
    ]
    tables = write_tables(folder, dispatches=[*training, *holdout], stops=stops)
    scores_df = dispatch_price_model(spark, tables).orderBy(
        "dispatch_id", ascending=False
    )
    return [row.expected_total for row in scores_df.collect()]


def test_quotes_increase_with_mileage_despite_placeholder_values(spark, tmp_path):
    valid_rows = [run(miles, EARLY, 2 * miles, miles) for miles in range(301, 600)]
    placeholders = [run(number, EARLY, 700, "99999.9") for number in range(10)]
    prices = predict_totals(
        spark, tmp_path, valid_rows + placeholders, [999, 1001, 1500, "99999.9"]
    )
    assert prices == sorted(set(prices))
    assert prices == pytest.approx([1998, 2002, 3000, 200_000], rel=0.02)


def test_quotes_stay_flat_when_training_prices_decrease_with_mileage(spark, tmp_path):
    training = [run(miles, EARLY, 1000 - miles, miles) for miles in range(301, 400)]
    first_price, *other_prices = predict_totals(
        spark, tmp_path, training, [301, 999, 1500]
    )
    assert other_prices == pytest.approx([first_price, first_price])


def test_predicted_price_extrapolates_with_stop_count(spark, tmp_path):
    counts = {**{number: number for number in range(1, 9)}, -1: 9, -2: 20}
    stops = [
        (stop, dispatch_id)
        for dispatch_id, count in counts.items()
        for stop in range(count)
    ]
    training = [run(count, EARLY, 50 * (count + 1)) for count in range(1, 9)]
    prices = predict_totals(spark, tmp_path, training, [50, 50], stops)
    assert prices == pytest.approx([500, 1050], rel=0.01)


def test_stop_risk_increases_with_mileage_beyond_training_range(spark, tmp_path):
    holdout = [
        run(n, LATER, miles=miles) for n, miles in enumerate([600, 1500, "99999.9"], 3)
    ]
    stops = [(n, 1 + n % 2, 3 * (n % 4 == 1)) for n in range(400)]
    tables = write_tables(
        tmp_path,
        dispatches=[run(1, EARLY, miles=50), run(2, EARLY, miles=400), *holdout],
        stops=[*stops, (1, 3, 0), (1, 4, 0), (1, 5, 0)],
    )
    scores = failed_stop_risk_model(spark, tables).orderBy("dispatch_id").collect()
    assert 0 < scores[0].risk < scores[1].risk < scores[2].risk < 1


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        dispatches=[
            run(1, EARLY),
            *[run(number, LATER, 9000) for number in range(2, 9)],
        ],
        stops=[(1, 1, 0), *[(number, number, 3) for number in range(2, 9)]],
    )
    risks = [row.risk for row in failed_stop_risk_model(spark, tables).collect()]
    assert risks == pytest.approx([0] * 7, abs=0.01)
    prices = [
        row.expected_total for row in dispatch_price_model(spark, tables).collect()
    ]
    assert prices == pytest.approx([100] * 7)


def test_empty_training_period_returns_default_scores(spark, tmp_path, caplog):
    tables = write_tables(tmp_path, dispatches=[run(1, LATER)], stops=[(5, 1, 3)])
    assert to_multiset(failed_stop_risk_model(spark, tables)) == to_multiset(
        [(5, 1, True, 0.5)]
    )
    assert to_multiset(dispatch_price_model(spark, tables)) == to_multiset(
        [(1, 100, 0.0)]
    )
    assert caplog.text.count("the training period is empty") == 2


def test_segments_explain_most_of_the_variance(spark, sample_tables, tmp_path):
    profiles = query_to_pandas(
        sample_tables,
        """
        SELECT business_uid, count(*) AS rows,
               coalesce(avg(COLUMNS(* EXCLUDE (business_uid, week_end))), 0)
        FROM compensation WHERE business_uid IS NOT NULL GROUP BY 1 ORDER BY 1
        """,
    ).set_index("business_uid")
    result_pdf = contractor_segments(spark, sample_tables, tmp_path).toPandas()
    result_pdf = result_pdf.set_index("business_uid").sort_index()
    assert result_pdf.compensation_rows.to_dict() == profiles.pop("rows").to_dict()
    assert list(result_pdf.segment.unique()) == [1, 2, 3, 4]

    scaled = ((profiles - profiles.mean()) / profiles.std()).fillna(0)
    residuals = scaled - scaled.groupby(result_pdf.segment).transform("mean")
    assert (residuals**2).sum().sum() <= 0.4 * (scaled**2).sum().sum()
    sizes_df = StoredTable(Folder(spark, str(tmp_path)) / "segments").read()
    assert to_multiset(sizes_df.select("segment", "contractors")) == to_multiset(
        result_pdf.segment.value_counts().items()
    )


@pytest.mark.parametrize(
    ("paybacks", "segments"), [([], []), ([5], [1]), ([9, None, 9, 0], [1, 2, 1, 2])]
)
def test_equal_profiles_share_a_segment(spark, tmp_path, paybacks, segments):
    rows = [
        (None, EARLY, 1),
        *[(uid, None, payback) for uid, payback in enumerate(paybacks)],
    ]
    result_df = contractor_segments(spark, write_tables(tmp_path, compensation=rows))
    assert [
        row.segment for row in result_df.orderBy("business_uid").collect()
    ] == segments


def test_forecast_error_is_comparable_to_naive_baseline(spark, sample_tables, tmp_path):
    _, weekly_rows = run_sql(sample_tables, LOCATION_REVENUE_TREND)
    revenue = {
        (location, week_end): subtotal
        for location, week_end, subtotal, *_ in weekly_rows
    }
    known_locations = {
        location for location, week_end in revenue if week_end <= TRAINED_THROUGH
    }
    horizon = [TRAINED_THROUGH + timedelta(weeks=offset) for offset in (1, 2, 3, 4)]
    forecasts = location_revenue_forecast(spark, sample_tables, tmp_path).collect()
    expected = [
        (loc, week, revenue.get((loc, week), 0))
        for loc in known_locations
        for week in horizon
    ]
    assert to_multiset(row[:3] for row in forecasts) == to_multiset(expected)

    error = math.fsum(abs(float(row.actual) - row.forecast) for row in forecasts)
    baseline = math.fsum(
        abs(row.actual - revenue.get((row.location, TRAINED_THROUGH), 0))
        for row in forecasts
    )
    assert error <= 1.1 * baseline
    metrics = evaluation(tmp_path)
    assert (metrics["model"], metrics["baseline"]) == pytest.approx((error, baseline))


@pytest.mark.parametrize(
    ("history", "expected"),
    [
        ([], []),
        ([70], [70] * 4),
        ([10, 20, 30], [40, 50, 60, 70]),
        ([35, 25, 15], [5, 0, 0, 0]),
    ],
)
def test_forecast_extrapolates_trend_and_clips_at_zero(
    spark, tmp_path, history, expected
):
    dispatches = [
        run(weeks_back, TRAINED_THROUGH - timedelta(weeks=weeks_back), price)
        for weeks_back, price in enumerate(reversed(history))
    ]
    tables = write_tables(
        tmp_path,
        dispatches=[*dispatches, run(9, LATER, 9000)],
        trucks=[("T1", 11, 1)],
        branches=[(1, "North")],
    )
    forecasts = location_revenue_forecast(spark, tables).orderBy("week_end").collect()
    assert [row.forecast for row in forecasts] == pytest.approx(expected)


def test_forecast_uses_older_history(spark, tmp_path):
    def forecast_next_week(name, prices):
        dispatches = [
            run(n, TRAINED_THROUGH - timedelta(weeks=n), price)
            for n, price in prices.items()
        ]
        network = {"trucks": [("T1", 11, 1)], "branches": [(1, "North")]}
        tables = write_tables(tmp_path / name, dispatches=dispatches, **network)
        return location_revenue_forecast(spark, tables, weeks_ahead=1).first().forecast

    assert forecast_next_week("rising", dict.fromkeys(range(13), 100) | {13: 10}) > 105
    assert forecast_next_week("idle since", {20: 100}) == pytest.approx(100)


def test_forecasts_are_finite_and_non_negative_on_dirty_data(spark, dirty_tables):
    forecasts = [
        row.forecast for row in location_revenue_forecast(spark, dirty_tables).collect()
    ]
    assert forecasts and all(0 <= forecast < math.inf for forecast in forecasts)
