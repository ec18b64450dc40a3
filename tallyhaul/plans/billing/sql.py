"""What each billing job returns, stated as plainly as possible in DuckDB's SQL.

The statements spell out every matching pair, where the jobs count and weight. The tests hold the
two against each other.
"""

from tallyhaul.functions.sql import (
    fold,
    latest_per_key_sql,
    latest_first_sql,
    week_ending_sql,
    total,
)

_LATEST_DISPATCH_ORDER = latest_first_sql(
    "service_date truck_name instance_id business_uid miles client_total client_guarantee"
)

CURRENT_DISPATCHES_CTE = f"current_runs AS ({latest_per_key_sql('dispatches', 'dispatch_id', _LATEST_DISPATCH_ORDER)})"

MATCHES_CTE = f"""runs AS (SELECT *, {week_ending_sql("service_date")} AS week_end FROM dispatches),
depots AS (
    SELECT *, {fold("location")} AS place, {fold("division_name")} AS division FROM branches),
matches AS (
    SELECT r.*, b.*
    FROM runs r JOIN trucks t ON {fold("t.truck_name")} = {fold("r.truck_name")}
    JOIN depots b ON b.branch_id = t.branch_id)"""

DELAYS_CTE = f"""delays AS (
    SELECT * FROM charges JOIN charge_rates USING (rate_id)
    WHERE {fold("charge_level")} = 'DISPATCH' AND type_name IS NOT NULL AND type_id IN (53, 54))"""

# One row per amount that reaches an invoice, with when the last row behind it arrived.
_ITEMS_CTE = f"""{MATCHES_CTE},
rated AS (
    SELECT *, {fold("charge_level")} AS level
    FROM charges JOIN charge_rates USING (rate_id) JOIN depots USING (branch_id)
    WHERE type_name IS NOT NULL),
adjusted AS (
    FROM rated
    WHERE level = 'ADJUSTMENT' AND is_invoiced AND dayofweek(adjustment_date) = 6
      AND division_id = 5),
items AS (
    FROM (
        SELECT 'TRUCK' AS level, week_end, location, place, 'Guarantees' AS type_name,
               client_guarantee AS amount, client_total, loaded_at
        FROM matches WHERE instance_id = 11
        UNION ALL
        SELECT level, week_end, location, place, type_name, client_rate, NULL,
               greatest(c.loaded_at, r.loaded_at)
        FROM rated c JOIN runs r USING (dispatch_id) WHERE level = 'DISPATCH' AND instance_id = 11
        UNION ALL
        SELECT level, week_end, location, place, type_name, client_rate, NULL,
               greatest(c.loaded_at, s.loaded_at, r.loaded_at)
        FROM rated c JOIN stops s USING (stop_id) JOIN runs r ON r.dispatch_id = s.dispatch_id
        WHERE level = 'STOP' AND type_id = 63 AND division_id = 5)
    WHERE week_end IS NOT NULL)"""

_ACCESSORIAL_LABELS = {
    "custom_quote": "CUSTOM QUOTE",
    "off_day_loading": "OFF DAY LOADING",
    "dock_delay_1_hour": "TRANSFER/DOCK DELAY 1 HOUR",
    "stops_over_3000": "STOPS OVER $3000",
    "guarantees": "GUARANTEES",
}
IS_ACCESSORIAL = f"{fold('type_name')} IN {tuple(_ACCESSORIAL_LABELS.values())}"

_BAND_COUNTS_SQL = """nullif(count(*) FILTER (miles >= 0 AND miles < 201), 0) AS miles_0_201,
       nullif(count(*) FILTER (miles >= 201 AND miles < 251), 0) AS miles_201_251,
       nullif(count(*) FILTER (miles >= 251 AND miles < 301), 0) AS miles_251_301,
       nullif(count(*) FILTER (miles >= 301), 0) AS quote"""


def _build_accessorial_sums(where: str = "true") -> str:
    return ", ".join(
        f"sum(amount) FILTER ({fold('type_name')} = '{label}' AND {where}) AS {name}"
        for name, label in _ACCESSORIAL_LABELS.items()
    )


def _build_billing_ctes(where: str = "week_end IS NOT NULL") -> str:
    return f"""{MATCHES_CTE}, {DELAYS_CTE},
chosen AS (FROM matches WHERE {where}),
failures AS (
    SELECT week_end, dispatch_id, count(*) AS failed_stops,
           count(*) FILTER (failure_reason = 3) AS refused,
           count(*) FILTER (failure_reason = 7) AS not_at_home
    FROM chosen JOIN stops USING (dispatch_id) WHERE failure_reason IN (3, 7) GROUP BY ALL),
waits AS (
    SELECT week_end, dispatch_id, nullif(count(*) FILTER (type_id = 53), 0) AS delayed_30,
           nullif(count(*) FILTER (type_id = 54), 0) AS delayed_60
    FROM chosen JOIN delays USING (dispatch_id) GROUP BY ALL),
banded AS (
    SELECT dispatch_id, week_end, service_date, miles, min(division_name) AS division_name,
           min(location) AS location, min(business_code) AS business_code, {_BAND_COUNTS_SQL}
    FROM chosen JOIN businesses USING (business_uid) WHERE division IS NOT NULL
    GROUP BY 1, 2, 3, 4, division, place, {fold("business_code")})"""


def _build_billing_query(parts: str) -> str:
    return f"""
WITH {parts}
SELECT strftime(week_end, '%Y%m%d') AS week_end, division_name, location, dispatch_id,
       business_code, miles, miles_0_201, miles_201_251, miles_251_301, quote, failed_stops,
       delayed_30, delayed_60
FROM banded LEFT JOIN failures USING (week_end, dispatch_id)
            LEFT JOIN waits USING (week_end, dispatch_id)
"""


DISPATCH_BILLING = _build_billing_query(
    _build_billing_ctes("week_end = DATE '2017-11-04' AND branch_id BETWEEN 0 AND 12")
)

DISPATCH_BILLING_BACKFILL = _build_billing_query(_build_billing_ctes())

DISPATCH_MILEAGE = f"WITH {_build_billing_ctes()} SELECT * FROM banded"

FAILED_STOP_COUNTS = f"WITH {_build_billing_ctes()} SELECT * FROM failures"

DOCK_DELAY_COUNTS = f"WITH {_build_billing_ctes()} SELECT * FROM waits"

DISPATCH_UPSERT = f"WITH {CURRENT_DISPATCHES_CTE} SELECT * FROM current_runs"

DISPATCH_INVOICE_DETAIL = f"""
WITH {CURRENT_DISPATCHES_CTE},
visits AS (SELECT DISTINCT dispatch_id, stop_id FROM stops),
priced AS (
    SELECT dispatch_id, service_date, client_total, client_guarantee,
           (SELECT {total("client_rate")} FROM charges c
            WHERE c.dispatch_id = r.dispatch_id AND {fold("charge_level")} = 'DISPATCH'
           ) AS dispatch_charges,
           (SELECT count(*) FROM visits v WHERE v.dispatch_id = r.dispatch_id) AS stop_count,
           (SELECT {total("client_rate")} FROM visits v JOIN charges USING (stop_id)
            WHERE v.dispatch_id = r.dispatch_id AND {fold("charge_level")} = 'STOP') AS stop_charges
    FROM current_runs r)
SELECT *, coalesce(client_total, 0) + coalesce(client_guarantee, 0) + dispatch_charges
          + stop_charges AS billed_total
FROM priced
"""

LOCATION_INVOICE_BACKFILL = f"""
WITH {_ITEMS_CTE}
SELECT week_end, min(location) FILTER (level = 'TRUCK') AS location,
       sum(client_total) AS delivery_subtotal, count(*) FILTER (level = 'TRUCK') AS truck_count,
       {_build_accessorial_sums("place IS NOT NULL")}
FROM items GROUP BY week_end, place HAVING truck_count > 0
"""

LOCATION_INVOICE = f"""
SELECT * EXCLUDE (week_end) FROM ({LOCATION_INVOICE_BACKFILL}) WHERE week_end = DATE '2017-11-04'
"""

INVOICE_RESTATEMENT = f"""
WITH {_ITEMS_CTE},
valued AS (
    SELECT *, loaded_at < week_end + INTERVAL 60 HOURS AS on_time,
           coalesce(client_total, 0)
               + coalesce(CASE WHEN place IS NOT NULL AND {IS_ACCESSORIAL} THEN amount END, 0) AS worth
    FROM items),
totals AS (
    SELECT week_end, place AS location,
           if(bool_or(level = 'TRUCK' AND on_time), {total("worth", 4, "on_time")}, 0)
               AS issued_total,
           if(bool_or(level = 'TRUCK'), {total("worth")}, 0) AS current_total
    FROM valued GROUP BY week_end, place)
SELECT *, current_total - issued_total AS difference FROM totals WHERE current_total <> issued_total
"""

INVOICE_TOTALS = f"""
WITH {_ITEMS_CTE},
delivered AS (
    SELECT week_end, place, min(location) AS location, sum(client_total) AS delivery_subtotal
    FROM items WHERE level = 'TRUCK' GROUP BY week_end, place)
SELECT d.week_end, d.location, delivery_subtotal, sum(client_rate) AS invoice_adjustments,
       delivery_subtotal + sum(client_rate) AS invoice_total
FROM delivered d LEFT JOIN adjusted a ON a.adjustment_date = d.week_end AND a.place = d.place
GROUP BY 1, 2, 3
"""

INVOICE_ADJUSTMENTS = f"""
WITH {_ITEMS_CTE}
SELECT adjustment_date AS week_end, min(location) AS location, count(*) AS adjustment_count,
       sum(client_rate) AS amount
FROM adjusted GROUP BY adjustment_date, place
"""

DELIVERY_SUBTOTALS = f"""
WITH {MATCHES_CTE}
SELECT week_end, instance_id, min(location) AS location, sum(client_total) AS delivery_subtotal,
       sum(client_guarantee) AS guarantees, count(*) AS truck_count
FROM matches WHERE week_end IS NOT NULL GROUP BY week_end, instance_id, place
"""


def _build_totals_by_type_query(level: str) -> str:
    return f"""
WITH {_ITEMS_CTE}
SELECT week_end, min(location) AS location, min(type_name) AS type_name, count(*) AS charge_count,
       sum(amount) AS amount
FROM items WHERE level = '{level}' GROUP BY week_end, place, {fold("type_name")}
"""


DISPATCH_CHARGE_TOTALS = _build_totals_by_type_query("DISPATCH")

STOP_CHARGE_TOTALS = _build_totals_by_type_query("STOP")

GUARANTEE_TOTALS = (
    f"SELECT * EXCLUDE (charge_count) FROM ({_build_totals_by_type_query('TRUCK')})"
)

ACCESSORIAL_MATRIX = f"""
WITH {_ITEMS_CTE}
SELECT week_end, min(location) AS location, {_build_accessorial_sums()} FROM items GROUP BY week_end, place
"""

_REVENUE_AGGREGATES = f"""count(*) AS truck_count, count(DISTINCT business_uid) AS contractor_count,
       {total("client_total")} AS delivery_subtotal FROM invoiced"""

REVENUE_ROLLUP = f"""
WITH {MATCHES_CTE},
invoiced AS (FROM matches WHERE instance_id = 11 AND week_end IS NOT NULL)
SELECT 'week' AS level, division AS division_name, place AS location, week_end, {_REVENUE_AGGREGATES}
GROUP BY division, place, week_end
UNION ALL SELECT 'location', division, place, NULL, {_REVENUE_AGGREGATES} GROUP BY division, place
UNION ALL SELECT 'division', division, NULL, NULL, {_REVENUE_AGGREGATES} GROUP BY division
UNION ALL SELECT 'total', NULL, NULL, NULL, {_REVENUE_AGGREGATES} HAVING count(*) > 0
"""

INVOICE_COMPLETENESS = f"""
WITH {MATCHES_CTE},
invoiced AS (
    SELECT week_end, (loaded_at::DATE - week_end)::INTEGER AS arrived, client_total
    FROM matches WHERE instance_id = 11 AND week_end IS NOT NULL)
SELECT week_end, days_after, count(*) FILTER (arrived = days_after) AS truck_count,
       {total("client_total", where="arrived = days_after")} AS delivery_subtotal,
       {total("client_total", where="arrived <= days_after")} AS subtotal_so_far,
       count(*) FILTER (arrived <= days_after) / count(*) AS share_so_far,
       subtotal_so_far::DOUBLE / nullif(sum(client_total), 0)::DOUBLE AS revenue_share_so_far
FROM (SELECT DISTINCT week_end, arrived AS days_after FROM invoiced) JOIN invoiced USING (week_end)
GROUP BY week_end, days_after
"""

LOCATION_REVENUE_TREND = f"""
WITH {MATCHES_CTE},
invoiced AS (FROM matches WHERE instance_id = 11 AND week_end IS NOT NULL AND place IS NOT NULL),
calendar AS (
    SELECT place, unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAYS))::DATE
               AS week_end
    FROM invoiced GROUP BY place),
weekly AS (
    SELECT place AS location, week_end, {total("client_total")} AS delivery_subtotal
    FROM calendar LEFT JOIN invoiced USING (place, week_end) GROUP BY place, week_end)
SELECT *, delivery_subtotal - lag(delivery_subtotal) OVER by_week AS weekly_change,
       sum(delivery_subtotal) OVER (by_week ROWS 3 PRECEDING) AS four_week_total
FROM weekly WINDOW by_week AS (PARTITION BY location ORDER BY week_end)
"""

MILEAGE_BAND_SUMMARY = f"""
WITH {MATCHES_CTE}
SELECT week_end, min(division_name) AS division_name, min(location) AS location, {_BAND_COUNTS_SQL},
       nullif(count(*) FILTER (miles IS NULL OR miles < 0), 0) AS unbanded
FROM matches JOIN businesses USING (business_uid)
WHERE week_end IS NOT NULL AND division IS NOT NULL GROUP BY week_end, division, place
"""

BAND_RATE_BILLING = f"""
WITH {MATCHES_CTE},
lines AS (
    SELECT *, CASE WHEN miles >= 301 THEN 4 WHEN miles >= 251 THEN 3 WHEN miles >= 201 THEN 2
                   WHEN miles >= 0 THEN 1 ELSE 5 END AS step,
           ['miles_0_201', 'miles_201_251', 'miles_251_301', 'quote', 'unbanded'][step] AS band,
           CASE WHEN service_date >= '2017-11-01' AND branch_id BETWEEN 0 AND 12
                    THEN [450, 515, 585][step]
                WHEN service_date >= '2017-09-03' THEN [430, 490, 555][step] END AS price
    FROM matches JOIN businesses USING (business_uid)
    WHERE week_end IS NOT NULL AND division IS NOT NULL)
SELECT week_end, branch_id, band, location, count(*) AS dispatch_count,
       count(price) AS priced_count, {total("price")} AS band_total,
       {total("client_total", where="price IS NOT NULL")} AS billed_total,
       {total("client_total", where="price IS NULL")} AS unpriced_total,
       (band_total - billed_total)::DECIMAL(38, 4) AS difference
FROM lines GROUP BY week_end, branch_id, band, location
"""

APPROX_MILEAGE_QUANTILES = f"""
WITH {MATCHES_CTE},
ranked AS (
    SELECT place, miles, 100 * count(*) OVER (PARTITION BY place ORDER BY miles) AS reached,
           count(*) OVER (PARTITION BY place) AS n
    FROM matches WHERE miles >= 0)
SELECT place AS location, count(*) AS match_count,
       min(miles) FILTER (reached >= 50 * n) AS miles_p50,
       min(miles) FILTER (reached >= 75 * n) AS miles_p75,
       min(miles) FILTER (reached >= 90 * n) AS miles_p90,
       min(miles) FILTER (reached >= 99 * n) AS miles_p99
FROM ranked GROUP BY place
"""

FAILED_STOP_RATES = f"""
WITH {MATCHES_CTE}
SELECT week_end, min(location) AS location, count(*) AS stop_count,
       count(*) FILTER (failure_reason = 3) AS refused,
       count(*) FILTER (failure_reason = 7) AS not_at_home,
       (refused + not_at_home) / stop_count AS failure_rate
FROM matches JOIN stops USING (dispatch_id) WHERE week_end IS NOT NULL GROUP BY week_end, place
"""

DOCK_DELAY_SUMMARY = f"""
WITH {MATCHES_CTE}, {DELAYS_CTE}
SELECT week_end, min(location) AS location,
       nullif(count(*) FILTER (type_id = 53), 0) AS delayed_30,
       nullif(count(*) FILTER (type_id = 54), 0) AS delayed_60,
       count(DISTINCT dispatch_id) AS delayed_dispatches, sum(client_rate) AS amount
FROM matches JOIN delays USING (dispatch_id) WHERE week_end IS NOT NULL GROUP BY week_end, place
"""
