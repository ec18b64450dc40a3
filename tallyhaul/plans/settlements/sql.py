"""DuckDB reference queries that the tests use to verify each settlement job's output."""

from tallyhaul.functions.sql import fold, week_ending_sql, total
from tallyhaul.plans.billing.sql import CURRENT_DISPATCHES_CTE, DELAYS_CTE

_CHARGES = "payback vehicle_deposit bond_deposit admin_fee truck_amount tablets insurance".split()

_LINES_CTE = f"""withheld AS (
    SELECT week_end, business_code, charge, price
    FROM (FROM compensation JOIN businesses USING (business_uid) WHERE week_end IS NOT NULL)
    UNPIVOT INCLUDE NULLS (price FOR charge IN ({", ".join(_CHARGES[:5])}))),
tablets AS (
    SELECT {week_ending_sql("service_date")} AS week_end, min(location) AS location,
           min(business_code) AS business_code, count(*) AS route_count,
           (5 * count(*))::DECIMAL(19, 4) AS price
    FROM dispatches d JOIN businesses USING (business_uid)
    JOIN trucks t ON {fold("concat(t.truck_name, t.instance_id)")}
                   = {fold("concat(d.truck_name, d.instance_id)")}
    JOIN branches USING (branch_id)
    WHERE d.instance_id <> 11 AND service_date IS NOT NULL
    GROUP BY 1, {fold("location")}, {fold("business_code")}),
premiums AS (
    FROM (SELECT unnest(week_ends) AS week_end, invoice_month, business_code, weekly_amount AS price
          FROM insurance)
    WHERE week_end IS NOT NULL),
chart(charge, kind, item, ar_account) AS (VALUES
    ('payback', 'Debt Payback', NULL, NULL),
    ('vehicle_deposit', 'Vehicle Security Deposit', NULL, NULL),
    ('bond_deposit', 'Contractor Performance Bond', 'CMS - IC Exp-CPB', 'IC Deposits:CPB'),
    ('admin_fee', 'Admin Fee', NULL, 'Administration Fee'),
    ('truck_amount', 'Vehicle Expense', NULL, NULL),
    ('tablets', 'Tablets', 'IC Exp-Tablets', 'IC Receivables:Tablets'),
    ('insurance', 'Workers Compensation', 'CMS - IC Exp-Insurance-WC',
     'IC Receivables:Insurance-WC')),
lines AS (
    FROM (FROM withheld
          UNION ALL SELECT week_end, business_code, 'tablets', price FROM tablets
          UNION ALL SELECT week_end, business_code, 'insurance', price FROM premiums)
    JOIN chart USING (charge))"""

COMPENSATION_LINES = f"""
WITH {_LINES_CTE} SELECT week_end, business_code, kind, price FROM withheld JOIN chart USING (charge)
"""

TABLET_FEE_LINES = f"WITH {_LINES_CTE} SELECT * FROM tablets"

INSURANCE_LINES = f"WITH {_LINES_CTE} SELECT * FROM premiums"

CONTRACTOR_EXPENSES_BACKFILL = f"""
WITH {_LINES_CTE}
SELECT week_end, strftime(week_end, 'WE %m/%d/%Y') AS ref_number, business_code,
       strftime(week_end, '%m/%d/%Y') AS transaction_date, 'Settlements - ' || kind AS description,
       coalesce(item, kind) AS item, price, coalesce(ar_account, kind) AS ar_account,
       if(charge = 'tablets', 'Corporate Office:Information Technology',
          'Contractor Expense Passthrough') AS class
FROM lines WHERE dayofweek(week_end) = 6
"""

CONTRACTOR_EXPENSES = f"""
SELECT * EXCLUDE (week_end) FROM ({CONTRACTOR_EXPENSES_BACKFILL}) WHERE week_end = DATE '2017-11-04'
"""

_BOOKED_TOTALS_SQL = (
    f"count(*) AS line_count, {total('price')} AS amount FROM booked GROUP BY ALL"
)

SETTLEMENT_MONTH_CLOSE = f"""
WITH booked AS (
    SELECT *, (SELECT min(invoice_month) FROM insurance WHERE list_contains(week_ends, e.week_end))
               AS month
    FROM ({CONTRACTOR_EXPENSES_BACKFILL}) e)
SELECT 'account' AS level, month, class, ar_account, {_BOOKED_TOTALS_SQL}
UNION ALL SELECT 'class', month, class, NULL, {_BOOKED_TOTALS_SQL}
UNION ALL SELECT 'month', month, NULL, NULL, {_BOOKED_TOTALS_SQL}
"""

_PIVOTED_CHARGE_TOTALS = ", ".join(
    total("price", where=f"charge = '{charge}'") + f" AS {charge}"
    for charge in _CHARGES
)

CONTRACTOR_STATEMENTS = f"""
WITH {_LINES_CTE}
SELECT week_end, {fold("business_code")} AS business_code, {_PIVOTED_CHARGE_TOTALS},
       {total("price")} AS total
FROM lines GROUP BY 1, 2
"""

CONTRACTOR_DEPOSIT_BALANCES = f"""
SELECT w.business_uid, business_code, w.week_end,
       {total("vehicle_deposit")} AS vehicle_deposit_held,
       {total("bond_deposit")} AS bond_held, {total("payback")} AS debt_repaid
FROM (SELECT DISTINCT business_uid, week_end FROM compensation) w
JOIN businesses USING (business_uid)
JOIN compensation c ON c.business_uid = w.business_uid AND c.week_end <= w.week_end
GROUP BY 1, 2, 3
"""

CONTRACTOR_WEEK_GAPS = f"""
WITH seen AS (
    SELECT business_code, {week_ending_sql("service_date")} AS week_end, 'run' AS what
    FROM dispatches JOIN businesses USING (business_uid)
    UNION ALL
    SELECT business_code, week_end, 'settled' FROM compensation JOIN businesses USING (business_uid)
    UNION ALL
    SELECT business_code, unnest(week_ends), 'insured' FROM insurance)
SELECT {fold("business_code")} AS business_code, week_end,
       count(*) FILTER (what = 'run') AS dispatch_rows,
       count(*) FILTER (what = 'settled') AS compensation_rows,
       count(*) FILTER (what = 'insured') AS insurance_rows
FROM seen WHERE business_code IS NOT NULL AND week_end IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT what) < 3
"""

CONTRACTOR_SCORECARD = f"""
WITH {CURRENT_DISPATCHES_CTE}, {DELAYS_CTE},
driven AS (
    SELECT business_uid, business_code, count(*) AS dispatch_count,
           {total("miles", 1, "miles >= 0")} AS miles, {total("client_total")} AS revenue,
           count(*) FILTER (dispatch_id IN (SELECT dispatch_id FROM delays)) AS delayed_dispatches
    FROM current_runs JOIN businesses USING (business_uid) GROUP BY 1, 2),
visited AS (
    SELECT business_uid, count(DISTINCT (dispatch_id, stop_id)) AS visits,
           count(DISTINCT (dispatch_id, stop_id)) FILTER (failure_reason IN (3, 7)) AS failures
    FROM current_runs JOIN stops USING (dispatch_id) GROUP BY 1)
SELECT business_uid, business_code, dispatch_count, miles, revenue,
       coalesce(visits, 0) AS stop_count, coalesce(failures, 0) AS failed_stops,
       failures / visits AS failure_rate, delayed_dispatches,
       rank() OVER (ORDER BY revenue DESC) AS revenue_rank
FROM driven LEFT JOIN visited USING (business_uid)
"""
