"""What each audit returns, in DuckDB's SQL. The tests hold the jobs against it."""

from tallyhaul.functions.sql import fold, week_ending_sql, total
from tallyhaul.plans.billing.sql import (
    CURRENT_DISPATCHES_CTE,
    IS_ACCESSORIAL,
    _LATEST_DISPATCH_ORDER,
)
from tallyhaul.plans.payments.sql import PENDING_CTE
from tallyhaul.plans.settlements.sql import CONTRACTOR_EXPENSES_BACKFILL


def _foreign_key_audit_sql(
    child: str, column: str, parent: str, where: str = "true"
) -> str:
    key = column if column.endswith("id") else fold(column)
    return f"""
SELECT '{child}.{column}' AS link, count(*) AS child_rows, count(*) FILTER (k IS NULL) AS null_keys,
       count(k) FILTER (n IS NULL) AS unmatched, count(*) FILTER (n = 1) AS matched_once,
       count(*) FILTER (n > 1) AS matched_many, coalesce(sum(n), 0)::BIGINT AS joined_rows
FROM (SELECT {key} AS k FROM {child} WHERE {where})
LEFT JOIN (SELECT {key} AS k, count(*) AS n FROM {parent} GROUP BY 1) USING (k)"""


REFERENCE_INTEGRITY_AUDIT = " UNION ALL ".join(
    [
        _foreign_key_audit_sql("payments", "source_account", "accounts"),
        _foreign_key_audit_sql("dispatches", "truck_name", "trucks"),
        _foreign_key_audit_sql("dispatches", "business_uid", "businesses"),
        _foreign_key_audit_sql("trucks", "branch_id", "branches"),
        _foreign_key_audit_sql("stops", "dispatch_id", "dispatches"),
        _foreign_key_audit_sql("charges", "rate_id", "charge_rates"),
        _foreign_key_audit_sql(
            "charges",
            "dispatch_id",
            "dispatches",
            f"{fold('charge_level')} = 'DISPATCH'",
        ),
        _foreign_key_audit_sql(
            "charges", "stop_id", "stops", f"{fold('charge_level')} = 'STOP'"
        ),
        _foreign_key_audit_sql("charge_rates", "branch_id", "branches"),
        _foreign_key_audit_sql("compensation", "business_uid", "businesses"),
        _foreign_key_audit_sql("insurance", "business_code", "businesses"),
    ]
)

_TRUCK_IDENTITY_COLUMNS = f"""{fold("concat(truck_name, instance_id)")} AS truck_key,
    {fold("truck_name")} AS truck_name, instance_id"""

TRUCK_KEY_COLLISIONS = f"""
WITH listed AS (SELECT DISTINCT {_TRUCK_IDENTITY_COLUMNS} FROM trucks),
driven AS (SELECT {_TRUCK_IDENTITY_COLUMNS} FROM dispatches)
SELECT *, count(*) OVER (PARTITION BY truck_key) AS identities,
       (SELECT count(*) FROM driven d
        WHERE d.truck_key = t.truck_key AND d.truck_name IS NOT DISTINCT FROM t.truck_name
          AND d.instance_id IS NOT DISTINCT FROM t.instance_id) AS dispatch_rows
FROM listed t QUALIFY identities > 1
"""

TRUCK_NAME_OVERBILLING = f"""
WITH runs AS (
    SELECT *, row_number() OVER () AS line FROM dispatches
    WHERE instance_id = 11 AND service_date IS NOT NULL),
pairs AS (
    SELECT {week_ending_sql("service_date")} AS week_end, {fold("location")} AS place, client_total,
           t.instance_id = 11
               AND row_number() OVER (PARTITION BY line, place, t.instance_id) = 1 AS due
    FROM runs r JOIN trucks t ON {fold("t.truck_name")} = {fold("r.truck_name")}
    JOIN branches USING (branch_id))
SELECT week_end, place AS location, count(*) AS billed_count, count(*) FILTER (due) AS due_count,
       {total("client_total")} AS billed_total, {total("client_total", where="due")} AS due_total,
       billed_total - due_total AS overbilled
FROM pairs GROUP BY 1, 2 HAVING billed_count <> due_count
"""

UNBILLED_CHARGES = f"""
WITH dated AS (FROM dispatches WHERE service_date IS NOT NULL),
judged AS (
    SELECT lower({fold("charge_level")}) AS level, client_rate, CASE
        WHEN type_name IS NULL THEN 'unknown_rate'
        WHEN location IS NULL THEN 'no_location'
        WHEN NOT if(level = 'stop',
                    EXISTS (FROM stops s JOIN dated USING (dispatch_id)
                            WHERE s.stop_id = c.stop_id),
                    EXISTS (FROM dated d WHERE d.dispatch_id = c.dispatch_id)) THEN 'no_dispatch'
        WHEN NOT if(level = 'stop', division_id IS NOT DISTINCT FROM 5,
                    EXISTS (FROM dated d WHERE d.dispatch_id = c.dispatch_id AND instance_id = 11))
            THEN 'other_client'
        WHEN NOT {IS_ACCESSORIAL} OR (level = 'stop' AND type_id IS DISTINCT FROM 63)
            THEN 'unlisted_type'
        ELSE 'billable' END AS reason
    FROM charges c LEFT JOIN charge_rates USING (rate_id) LEFT JOIN branches USING (branch_id))
SELECT level AS charge_level, reason, count(*) AS charge_count, {total("client_rate")} AS amount
FROM judged WHERE level IN ('dispatch', 'stop') GROUP BY 1, 2
"""

CROSS_BRANCH_CHARGES = f"""
WITH {CURRENT_DISPATCHES_CTE},
homes AS (
    SELECT DISTINCT dispatch_id, {fold("location")} AS truck_location
    FROM current_runs r
    JOIN trucks t ON {fold("t.truck_name")} = {fold("r.truck_name")}
                 AND t.instance_id = r.instance_id
    JOIN branches USING (branch_id))
SELECT truck_location, {fold("location")} AS rate_location, count(*) AS charge_count,
       {total("client_rate")} AS amount
FROM charges JOIN homes USING (dispatch_id) JOIN charge_rates USING (rate_id)
JOIN branches USING (branch_id)
WHERE {fold("charge_level")} = 'DISPATCH' AND truck_location <> rate_location GROUP BY 1, 2
"""

DUPLICATE_CHARGES = f"""
SELECT rate_id, {fold("charge_level")} AS charge_level, dispatch_id, stop_id, client_rate,
       adjustment_date, is_invoiced, count(*) AS copies,
       sum(client_rate) - client_rate AS excess_amount,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM charges GROUP BY 1, 2, 3, 4, 5, 6, 7 HAVING count(*) > 1
"""

CHARGE_OUTLIERS = """
WITH typed AS (
    FROM charges JOIN charge_rates USING (rate_id) WHERE client_rate <> 0 AND type_id IS NOT NULL),
typical AS (
    SELECT type_id, list_sort(list(abs(client_rate)))[(count(*) + 1) // 2] AS typical_amount
    FROM typed GROUP BY type_id)
SELECT rate_id, dispatch_id, stop_id, loaded_at, type_id, client_rate, typical_amount
FROM typed JOIN typical USING (type_id) WHERE abs(client_rate) > 10 * typical_amount
"""

REPEATED_DISPATCH_OVERBILLING = f"""
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY dispatch_id ORDER BY {_LATEST_DISPATCH_ORDER}) = 1 AS due
    FROM dispatches)
SELECT {week_ending_sql("service_date")} AS week_end, {fold("location")} AS location,
       count(*) AS billed_count, count(*) FILTER (due) AS due_count,
       {total("client_total")} AS billed_total, {total("client_total", where="due")} AS due_total,
       {total("client_total", where="NOT due")} AS overbilled
FROM runs r JOIN trucks t ON {fold("t.truck_name")} = {fold("r.truck_name")}
JOIN branches USING (branch_id)
WHERE r.instance_id = 11 AND service_date IS NOT NULL GROUP BY 1, 2 HAVING bool_or(NOT due)
"""

MULTIPLIED_PAYMENTS = f"""
WITH {PENDING_CTE}
SELECT transaction_id, count(DISTINCT line) AS feed_rows, count(*) AS records,
       {total("abs(applied)", 0)} AS amount_total
FROM pending GROUP BY 1 HAVING count(*) > 1
"""

REPEATED_WITHHOLDINGS = f"""
SELECT week_end, {fold("business_code")} AS business_code,
       if(description LIKE '%Workers Compensation', 'insurance', 'compensation') AS charged_from,
       count(*) // count(DISTINCT description) AS entries, {total("price")} AS amount
FROM ({CONTRACTOR_EXPENSES_BACKFILL})
WHERE business_code IS NOT NULL AND description NOT LIKE '%Tablets'
GROUP BY 1, 2, 3 HAVING entries > 1
"""
