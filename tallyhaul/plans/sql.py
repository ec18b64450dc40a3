"""DuckDB reference queries that the tests use to verify the weekly close and billing calendar."""

from tallyhaul.functions.sql import total
from tallyhaul.plans.billing.sql import DISPATCH_BILLING, LOCATION_INVOICE
from tallyhaul.plans.payments.sql import PAYMENT_SUBMISSION
from tallyhaul.plans.settlements.sql import CONTRACTOR_EXPENSES

WEEKLY_CLOSE = " UNION ALL ".join(
    f"""
SELECT '{report}' AS report, DATE '2017-11-04' AS week_end, count(*) AS row_count,
       {total(control_column)} AS control_total
FROM ({query})"""
    for report, query, control_column in [
        ("payment_submission", PAYMENT_SUBMISSION, "amount"),
        ("contractor_expenses", CONTRACTOR_EXPENSES, "price"),
        ("dispatch_billing", DISPATCH_BILLING, "miles"),
        ("location_invoice", LOCATION_INVOICE, "delivery_subtotal"),
    ]
)

BILLING_WEEKS = """
WITH billed AS (
    SELECT run_date, weeks_back,
           run_date - (dayofweek(run_date) + 1 + 7 * weeks_back)::INTEGER AS week_end
    FROM (SELECT DISTINCT service_date AS run_date, unnest([0, 1]) AS weeks_back
          FROM dispatches WHERE service_date IS NOT NULL))
SELECT run_date, weeks_back, week_end - 6 AS week_start, week_end,
       strftime(week_end, '%Y%m%d') AS week_end_key,
       strftime(week_end, 'WE %m/%d/%Y') AS ref_number,
       (SELECT count(*) FROM dispatches WHERE service_date BETWEEN week_end - 6 AND week_end)
           AS dispatch_rows
FROM billed
"""
