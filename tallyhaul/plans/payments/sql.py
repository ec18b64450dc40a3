"""What each payment job returns, stated as plainly as possible in DuckDB's SQL.

The statements use whole-table windows and spell out every pair, which the jobs avoid. The tests
hold the two against each other.
"""

from tallyhaul.functions.sql import (
    amount,
    fold,
    latest_per_key_sql,
    latest_first_sql,
    is_numeric_sql,
    week_ending_sql,
    total,
    parse_date_key_sql,
)

_UNREVERSED = f"{fold('reversal_flag')} = '' AND {fold('reversal_code')} = ''"
_CONCATENATED_MATCH_KEY = fold("date_text || source_account || amount_text")
_COMPOSITE_MATCH_KEY = ", ".join(
    map(fold, ["date_text", "source_account", "amount_text"])
)
_LATEST_PAYMENT_ORDER = latest_first_sql(
    "source_account date_text amount_text interest_text current_text "
    "reversal_flag reversal_code txn_code memo"
)
_PAYEE = """MAP {'PAYMENT': 'LOAN PAYMENT', 'PRNDRADJ': 'PRINCIPAL DEBIT ADJUSTMENT',
                 'PRNCRADJ': 'PRINCIPAL CREDIT ADJUSTMENT'}[payment_type]"""


def _build_feed_cte(scale: int = 0, seen: str = "true") -> str:
    return f"""feed AS (
    SELECT *, row_number() OVER () AS line, {fold("source_account")} AS loan,
           {_CONCATENATED_MATCH_KEY} AS match_key,
           coalesce({is_numeric_sql("amount_text")}, true) AND coalesce({is_numeric_sql("interest_text")}, true)
               AND coalesce({is_numeric_sql("current_text")}, true) AS readable,
           {amount("interest_text", scale)} + {amount("current_text", scale)} AS applied,
           coalesce(readable AND {fold("amount_text")} <> '0' AND {_UNREVERSED} AND applied <> 0,
                    false) AS eligible,
           CASE sign({amount("amount_text", scale)}) * ({fold("txn_code")} IN ('ST', 'RT'))::INTEGER
               WHEN 1 THEN 'PRNDRADJ' WHEN -1 THEN 'PRNCRADJ' ELSE 'PAYMENT' END AS payment_type
    FROM payments WHERE {seen})"""


def _build_live_postings_cte(seen: str = "true") -> str:
    return f"""live AS (
    SELECT *, {fold("reference_number")} AS ref FROM postings
    WHERE {fold("dealer_number")} = '27506' AND {fold("reversal_indicator")} = '' AND {seen})"""


def _build_pending_ctes(
    scale: int = 0, alike: str = "match_key", seen: str = "true"
) -> str:
    return f"""{_build_feed_cte(scale, seen)}, {_build_live_postings_cte(seen)},
clean AS (
    SELECT * FROM feed WHERE eligible
    QUALIFY match_key IS NULL OR count(*) OVER (PARTITION BY {alike}) = 1),
pending AS (
    SELECT f.*, a.account_number
    FROM feed f JOIN accounts a ON {fold("a.source_account")} = f.loan
    WHERE f.readable AND EXISTS (FROM clean c WHERE c.transaction_id = f.transaction_id)
      AND NOT EXISTS (FROM live l WHERE l.ref = f.transaction_id::VARCHAR))"""


def _build_records_query(pending: str, amount_type: str) -> str:
    return f"""
WITH {pending},
shaped AS (
    SELECT loan, account_number,
           date_text[1:4] || '-' || date_text[5:6] || '-' || right(date_text, 2)
               AS transaction_date,
           NULL::INTEGER AS is_reversal, abs(applied)::{amount_type} AS amount,
           transaction_id AS reference, 'BLANK' AS comment, 'BLANK' AS deposit, payment_type,
           {_PAYEE} AS payee_info
    FROM pending)
SELECT * EXCLUDE (loan),
       ntile(4) OVER (ORDER BY loan, reference, account_number NULLS FIRST,
                      transaction_date NULLS FIRST, amount NULLS FIRST, payment_type
       )::INTEGER AS batch
FROM shaped"""


FEED_CTE = _build_feed_cte()
LIVE_POSTINGS_CTE = _build_live_postings_cte()
PENDING_CTE = _build_pending_ctes()

_CURRENT_PAYMENTS_CTE = f"""current_payments AS (
    SELECT *, {fold("source_account")} AS loan, {parse_date_key_sql("date_text")} AS paid_on,
           {amount("amount_text")} AS paid, {amount("interest_text")} AS to_interest,
           {amount("current_text")} AS to_balance, {_UNREVERSED} AS unreversed
    FROM ({latest_per_key_sql("payments", "transaction_id", _LATEST_PAYMENT_ORDER)}))"""

_UNPOSTED_CTE = f"""{_CURRENT_PAYMENTS_CTE}, {LIVE_POSTINGS_CTE},
unposted AS (
    SELECT * FROM current_payments p
    WHERE NOT EXISTS (FROM live l WHERE l.ref = p.transaction_id::VARCHAR))"""

_ALL_BATCHES = _build_records_query(PENDING_CTE, "DECIMAL(19, 0)")

PAYMENT_SUBMISSION = f"SELECT * FROM ({_ALL_BATCHES}) WHERE batch = 4"

SUBMISSION_RECORDS = f"SELECT * EXCLUDE (batch) FROM ({_ALL_BATCHES})"

PAYMENT_SUBMISSION_CENTS = _build_records_query(
    _build_pending_ctes(2, _COMPOSITE_MATCH_KEY), "DECIMAL(18, 2)"
)

PAYMENT_BATCH_EXPORT = f"""
SELECT batch, count(*) AS record_count,
       count(*) FILTER (payment_type = 'PAYMENT') AS payment_count,
       count(*) FILTER (payment_type = 'PRNDRADJ') AS debit_count,
       count(*) FILTER (payment_type = 'PRNCRADJ') AS credit_count,
       {total("amount", 0)} AS amount_total,
       count(DISTINCT {fold("account_number")}) AS account_count
FROM ({_ALL_BATCHES}) GROUP BY batch
"""

ACCOUNT_BATCHES = f"""
WITH {PENDING_CTE},
cut AS (SELECT loan, ntile(4) OVER (ORDER BY loan)::INTEGER AS part FROM pending)
SELECT loan AS source_account, count(*) AS records, min(part) AS batch,
       min(part) <> max(part) AS was_split
FROM cut GROUP BY loan
"""

_PENDING_BY_RUN_SQL = " UNION ALL ".join(
    f"""(WITH {_build_pending_ctes(seen=f"loaded_at < TIMESTAMP '{cutoff}'")}
    SELECT transaction_id, {number} AS run_number, count(*) AS records FROM pending GROUP BY 1)"""
    for number, cutoff in enumerate(
        ["2017-10-02", "2017-11-06", "2017-12-04", "infinity"], start=1
    )
)

PAYMENT_SUBMISSION_INCREMENTAL = f"""
SELECT * FROM ({_PENDING_BY_RUN_SQL}) QUALIFY run_number = min(run_number) OVER (PARTITION BY transaction_id)
"""

SENT_PAYMENT_CORRECTIONS = f"""
WITH register AS ({PAYMENT_SUBMISSION_INCREMENTAL}), {FEED_CTE},
known AS (
    SELECT *, loaded_at < ['2017-10-02', '2017-11-06', '2017-12-04', 'infinity'][run_number]
                          ::TIMESTAMP AS was_seen
    FROM feed JOIN register USING (transaction_id) WHERE readable),
went_out AS (FROM known WHERE was_seen AND loan IN (SELECT {fold("source_account")} FROM accounts)),
came_later AS (FROM known WHERE NOT was_seen)
SELECT transaction_id, s.run_number, coalesce(abs(s.applied), 0)::DECIMAL(19, 0) AS sent_amount,
       if(c.eligible, abs(c.applied), 0)::DECIMAL(19, 0) AS current_amount,
       (current_amount - sent_amount)::DECIMAL(19, 0) AS difference, c.loaded_at AS corrected_at
FROM ({latest_per_key_sql("went_out", "transaction_id", _LATEST_PAYMENT_ORDER)}) s
JOIN ({latest_per_key_sql("came_later", "transaction_id", _LATEST_PAYMENT_ORDER)}) c USING (transaction_id)
WHERE difference <> 0
"""

UPLOAD_ACKNOWLEDGEMENT_MATCH = f"""
WITH register AS (
    SELECT transaction_id AS reference, run_number, records
    FROM ({PAYMENT_SUBMISSION_INCREMENTAL})),
verdicts AS (
    SELECT *, count(*) OVER (PARTITION BY reference, run_number) AS answer_count
    FROM upload_acknowledgements
    WHERE reference IS NOT NULL AND run_number IS NOT NULL AND accepted IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY reference, run_number ORDER BY {latest_first_sql("accepted reason")}) = 1),
statuses AS (
    SELECT reference, run_number, coalesce(answer_count, 0) AS answers, accepted, reason,
           CASE WHEN records IS NULL THEN 'not_sent' WHEN accepted IS NULL THEN 'unanswered'
                WHEN accepted THEN 'accepted' ELSE 'rejected' END AS status
    FROM register FULL JOIN verdicts USING (reference, run_number)),
resendable AS (
    SELECT reference, amount, 'rejected' AS status FROM ({_ALL_BATCHES})
    WHERE reference NOT IN (SELECT reference FROM verdicts WHERE accepted))
SELECT s.*, count(r.reference) AS resend_records, {total("r.amount", 0)} AS resend_amount
FROM statuses s LEFT JOIN resendable r ON r.reference = s.reference AND r.status = s.status
GROUP BY ALL
"""

POSTED_PAYMENTS = f"""
WITH {LIVE_POSTINGS_CTE}
SELECT transaction_id, count(*) AS live_postings, min(loaded_at) AS first_posted_at
FROM (SELECT DISTINCT transaction_id FROM payments) JOIN live ON ref = transaction_id::VARCHAR
GROUP BY 1
"""

ELIGIBLE_PAYMENTS = f"""
WITH {FEED_CTE}
SELECT transaction_id, source_account, date_text, amount_text,
       applied::DECIMAL(19, 0) AS applied_amount, payment_type
FROM feed WHERE eligible
"""

AMBIGUOUS_PAYMENTS = f"""
WITH {FEED_CTE}
SELECT match_key, count(*) OVER (PARTITION BY match_key) AS copies, transaction_id,
       source_account, date_text, amount_text
FROM feed WHERE eligible AND match_key IS NOT NULL QUALIFY copies > 1
"""

UNAMBIGUOUS_PAYMENTS = f"""
WITH {PENDING_CTE}
SELECT transaction_id, source_account, date_text, amount_text, match_key FROM clean
"""

CLASSIFIED_PAYMENTS = f"""
WITH {FEED_CTE}
SELECT transaction_id, txn_code, amount_text, payment_type, {_PAYEE} AS payee_info
FROM feed WHERE readable
"""

PENDING_PAYMENTS = f"""
WITH {PENDING_CTE}
SELECT transaction_id, source_account, account_number, date_text, amount_text, txn_code FROM pending
"""

PAYMENT_DISPOSITION = f"""
WITH {PENDING_CTE}
SELECT transaction_id, source_account, loaded_at, CASE
    WHEN NOT readable THEN 'malformed'
    WHEN transaction_id IS NULL THEN 'no_id'
    WHEN EXISTS (FROM live l WHERE l.ref = f.transaction_id::VARCHAR) THEN 'posted'
    WHEN NOT bool_or(eligible) OVER (PARTITION BY transaction_id) THEN 'ineligible'
    WHEN NOT EXISTS (FROM clean c WHERE c.transaction_id = f.transaction_id) THEN 'ambiguous'
    WHEN NOT EXISTS (FROM accounts a WHERE {fold("a.source_account")} = f.loan) THEN 'no_account'
    ELSE 'pending' END AS disposition
FROM feed f
"""

PAYMENT_STATUS_MERGE = f"""
WITH {_CURRENT_PAYMENTS_CTE}
SELECT p.transaction_id, p.source_account, p.amount_text,
       CASE WHEN bool_or({fold("g.reversal_indicator")} = '') THEN 'posted'
            WHEN count(g.reversal_indicator) > 0 THEN 'reversed' ELSE 'unposted' END AS status,
       greatest(max(p.loaded_at), coalesce(max(g.loaded_at), max(p.loaded_at))) AS updated_at
FROM current_payments p LEFT JOIN (FROM postings WHERE {fold("dealer_number")} = '27506') g
  ON {fold("g.reference_number")} = p.transaction_id::VARCHAR
GROUP BY 1, 2, 3
"""

_MALFORMED_IF = {
    "transaction_id": "false",
    "source_account": f"{fold('source_account')} = ''",
    "date_text": f"{parse_date_key_sql('date_text')} IS NULL",
    "amount_text": f"NOT {is_numeric_sql('amount_text')}",
    "interest_text": f"NOT {is_numeric_sql('interest_text')}",
    "current_text": f"NOT {is_numeric_sql('current_text')}",
    "reversal_flag": "false",
    "reversal_code": "false",
}

PAYMENT_VALIDATION = " UNION ALL ".join(
    f"""
SELECT transaction_id, loaded_at, '{name}' AS column_name,
       if({name} IS NULL, 'missing', 'malformed') AS problem, {name}::VARCHAR AS raw_value
FROM payments WHERE {name} IS NULL OR {malformed}"""
    for name, malformed in _MALFORMED_IF.items()
)

LEDGER_RECONCILIATION = f"""
WITH {_CURRENT_PAYMENTS_CTE}, {LIVE_POSTINGS_CTE},
ledger AS (
    SELECT ref, count(*) AS n, sum(posted_amount) AS posted
    FROM live WHERE ref NOT IN ('', 'NA') GROUP BY ref)
SELECT coalesce(transaction_id::VARCHAR, ref) AS reference, paid AS paid_amount,
       coalesce(n, 0) AS live_postings, posted AS posted_amount,
       CASE WHEN transaction_id IS NULL THEN 'no_payment' WHEN n IS NULL THEN 'unposted'
            WHEN n > 1 THEN 'posted_again' WHEN paid = posted THEN 'matched'
            ELSE 'amount_differs' END AS status
FROM current_payments FULL JOIN ledger ON ref = transaction_id::VARCHAR
"""

PLACEHOLDER_POSTING_MATCH = f"""
WITH {_UNPOSTED_CTE},
placeholders AS (SELECT *, row_number() OVER () AS line FROM live WHERE ref = 'NA')
SELECT g.loaded_at, g.posted_amount, count(p.transaction_id) AS candidates,
       CASE WHEN count(p.transaction_id) = 1 THEN min(p.transaction_id) END AS transaction_id
FROM placeholders g LEFT JOIN unposted p
  ON p.paid = g.posted_amount AND g.loaded_at::DATE BETWEEN p.paid_on AND p.paid_on + 7
GROUP BY g.line, g.loaded_at, g.posted_amount
"""

UNPOSTED_PAYMENT_AGING = f"""
WITH {_UNPOSTED_CTE}
SELECT loan AS source_account, count(*) AS open_payments,
       {total("paid", 2, "days <= 30")} AS up_to_30,
       {total("paid", 2, "days > 30 AND days <= 60")} AS days_31_60,
       {total("paid", 2, "days > 60")} AS over_60, {total("paid", 2, "days IS NULL")} AS undated
FROM (SELECT *, DATE '2017-12-04' - paid_on AS days FROM unposted)
WHERE unreversed AND paid IS NOT NULL GROUP BY loan
"""

POSTING_LAG_PERCENTILES = f"""
WITH {LIVE_POSTINGS_CTE},
lags AS (
    SELECT {week_ending_sql("min(p.loaded_at)::DATE")} AS week_end,
           (epoch_us(min(l.loaded_at)) - epoch_us(min(p.loaded_at))) // 1000000 AS seconds
    FROM payments p LEFT JOIN live l ON l.ref = p.transaction_id::VARCHAR
    WHERE p.transaction_id IS NOT NULL GROUP BY p.transaction_id),
ranked AS (
    SELECT *, 100 * count(seconds) OVER (PARTITION BY week_end ORDER BY seconds) AS reached,
           count(seconds) OVER (PARTITION BY week_end) AS n
    FROM lags)
SELECT week_end, count(*) AS payment_count, count(seconds) AS posted_count,
       min(seconds) FILTER (reached >= 50 * n) AS lag_p50,
       min(seconds) FILTER (reached >= 90 * n) AS lag_p90,
       min(seconds) FILTER (reached >= 99 * n) AS lag_p99
FROM ranked GROUP BY week_end
"""

ACCOUNT_RUNNING_TOTALS = f"""
WITH {_CURRENT_PAYMENTS_CTE}
SELECT transaction_id, loan AS source_account, paid_on AS payment_date,
       (to_interest + to_balance)::DECIMAL(18, 2) AS applied_amount,
       sum(to_interest) OVER so_far AS interest_to_date,
       sum(to_balance) OVER so_far AS current_to_date
FROM current_payments
WHERE unreversed AND loan IS NOT NULL AND paid_on IS NOT NULL
  AND to_interest IS NOT NULL AND to_balance IS NOT NULL
WINDOW so_far AS (PARTITION BY loan ORDER BY paid_on, transaction_id)
"""

NEAR_DUPLICATE_PAYMENTS = f"""
WITH {_CURRENT_PAYMENTS_CTE}
SELECT transaction_id, loan AS source_account, paid_on AS payment_date, paid AS amount,
       lag(transaction_id) OVER alike AS previous_id,
       (paid_on - lag(paid_on) OVER alike)::INTEGER AS days_apart
FROM current_payments WHERE unreversed AND loan IS NOT NULL AND paid_on IS NOT NULL AND paid > 0
WINDOW alike AS (PARTITION BY loan, paid ORDER BY paid_on, transaction_id)
QUALIFY days_apart <= 3
"""

REVERSAL_MATCHING = f"""
WITH {_CURRENT_PAYMENTS_CTE},
usable AS (FROM current_payments WHERE loan IS NOT NULL AND paid_on IS NOT NULL)
SELECT r.transaction_id AS reversal_id, r.paid_on AS reversal_date, r.paid AS amount,
       o.transaction_id AS original_id, (r.paid_on - o.paid_on)::INTEGER AS days_later
FROM usable r LEFT JOIN (FROM usable WHERE {fold("reversal_flag")} = 'Y') o
  ON o.loan = r.loan AND o.paid = -r.paid AND o.paid_on <= r.paid_on
WHERE r.paid < 0 AND {fold("r.reversal_code")} <> ''
QUALIFY row_number() OVER (PARTITION BY r.transaction_id
                           ORDER BY o.paid_on DESC, o.transaction_id DESC) = 1
"""

PAYMENT_ROUNDING_DRIFT = f"""
WITH {FEED_CTE}
SELECT loan AS source_account, count(*) AS payment_rows, sum(applied) AS rounded_total,
       sum({amount("interest_text")} + {amount("current_text")}) AS exact_total,
       (rounded_total - exact_total)::DECIMAL(38, 2) AS drift
FROM feed WHERE eligible GROUP BY loan
"""

UNAPPLIED_AMOUNTS = f"""
WITH {FEED_CTE}
SELECT loan AS source_account, count(*) AS payment_rows, sum(paid) AS paid_total,
       sum(parts) AS applied_total, sum(paid - parts) AS unapplied
FROM (SELECT *, {amount("amount_text")} AS paid,
             {amount("interest_text")} + {amount("current_text")} AS parts
      FROM feed)
WHERE eligible AND paid <> parts GROUP BY loan
"""

UNMAPPED_ACCOUNTS = f"""
WITH {FEED_CTE}
SELECT loan AS source_account, count(*) AS payment_rows,
       sum({amount("amount_text")}) AS amount_total,
       min(loaded_at) AS first_seen_at, max(loaded_at) AS last_seen_at
FROM feed f WHERE NOT EXISTS (FROM accounts a WHERE {fold("a.source_account")} = f.loan)
GROUP BY loan
"""

ACCOUNT_LINK_GROUPS = f"""
WITH RECURSIVE mapped AS (
    SELECT DISTINCT {fold("source_account")} AS loan, {fold("account_number")} AS number
    FROM accounts WHERE loan <> '' AND number <> ''),
reach(loan, other) AS (
    SELECT loan, loan FROM mapped
    UNION
    SELECT r.loan, b.loan
    FROM reach r JOIN mapped a ON a.loan = r.other JOIN mapped b ON b.number = a.number),
named AS (SELECT loan, min(other) AS group_id FROM reach GROUP BY loan),
sized AS (
    SELECT group_id, count(DISTINCT loan) AS source_accounts,
           count(DISTINCT number) AS account_numbers
    FROM named JOIN mapped USING (loan) GROUP BY group_id)
SELECT loan AS source_account, group_id, source_accounts, account_numbers
FROM named JOIN sized USING (group_id)
"""
