"""DuckDB SQL reference queries for accounts receivable."""

from ledgermatch.plans.reports_sql import LEDGER_CTES

PAYMENT_TIMING = """
SELECT payment_id, invoice_id, (due_date - invoice_date)::INT AS term_days,
       (payment_date - invoice_date)::INT AS lag_days, (payment_date - due_date)::INT AS days_late,
       term_days = 30 AS usual_term, lag_days BETWEEN 0 AND 45 AS usual_lag
FROM raw_payments JOIN raw_invoices USING (invoice_id)
"""

INVOICE_SETTLEMENT = f"""
WITH {LEDGER_CTES}
SELECT invoice_id, i.currency, i.amount AS invoice_amount,
       count(*) FILTER (p.currency = i.currency) AS payment_count,
       coalesce(sum(p.amount) FILTER (p.currency = i.currency), 0) AS paid_amount,
       max(payment_date) FILTER (p.currency = i.currency) AS last_payment_date,
       i.amount - paid_amount AS open_amount,
       CASE WHEN payment_count = 0 THEN 'unpaid' WHEN open_amount = 0 THEN 'settled'
            WHEN open_amount > 0 THEN 'underpaid' ELSE 'overpaid' END AS settlement,
       count(*) FILTER (p.currency != i.currency) AS other_currency_payments
FROM invoices i LEFT JOIN payments p USING (invoice_id)
GROUP BY invoice_id, i.currency, i.amount
"""

PAYMENT_RUNNING_BALANCE = f"""
WITH {LEDGER_CTES},
balances AS (
    SELECT payment_id, invoice_id, row_number() OVER in_order AS payment_number,
           sum(p.amount) OVER in_order AS paid_so_far, i.amount - paid_so_far AS open_amount
    FROM payments p JOIN invoices i USING (invoice_id, currency)
    WINDOW in_order AS (PARTITION BY invoice_id ORDER BY payment_date, payment_id))
SELECT *, payment_number IS NOT DISTINCT FROM
          min(if(open_amount <= 0, payment_number, NULL)) OVER (PARTITION BY invoice_id)
          AS first_covers
FROM balances
"""

RECEIVABLES_AGING = f"""
WITH {LEDGER_CTES},
balances AS (
    SELECT customer_id, currency, DATE '2025-12-31' - due_date AS age,
           amount - (SELECT coalesce(sum(p.amount), 0) FROM payments p
                     WHERE p.invoice_id = i.invoice_id AND p.currency = i.currency
                       AND payment_date <= DATE '2025-12-31') AS owed
    FROM invoices i WHERE invoice_date <= DATE '2025-12-31')
SELECT customer_id, currency, count(*) AS open_invoices, sum(owed) AS open_amount,
       sum(if(age <= 0, owed, 0)) AS not_due,
       sum(if(age BETWEEN 1 AND 30, owed, 0)) AS days_1_30,
       sum(if(age BETWEEN 31 AND 60, owed, 0)) AS days_31_60,
       sum(if(age BETWEEN 61 AND 90, owed, 0)) AS days_61_90,
       sum(if(age > 90, owed, 0)) AS days_over_90
FROM balances WHERE owed > 0 GROUP BY ALL
"""

UNAPPLIED_CASH_AGING = f"""
WITH {LEDGER_CTES},
unapplied AS (
    SELECT p.currency, p.amount, DATE '2025-12-31' - payment_date AS age,
           if(i.amount IS NULL, 'missing_invoice', 'currency_mismatch') AS reconciliation_status
    FROM payments p
    LEFT JOIN invoices i ON i.invoice_id = p.invoice_id AND invoice_date <= DATE '2025-12-31'
    WHERE age >= 0 AND i.currency IS DISTINCT FROM p.currency)
SELECT currency, reconciliation_status, count(*) AS payment_count, sum(amount) AS unapplied_amount,
       sum(if(age <= 30, amount, 0)) AS days_0_30,
       sum(if(age BETWEEN 31 AND 90, amount, 0)) AS days_31_90,
       sum(if(age > 90, amount, 0)) AS days_over_90
FROM unapplied GROUP BY ALL
"""

RECEIVABLES_ROLLFORWARD = f"""
WITH {LEDGER_CTES},
movements AS (
    SELECT currency, date_trunc('month', invoice_date)::DATE AS month_start, 'invoiced' AS kind,
           amount
    FROM invoices
    UNION ALL
    SELECT currency, date_trunc('month', payment_date)::DATE,
           if(i.amount IS NULL, 'unapplied', 'applied'), p.amount
    FROM payments p LEFT JOIN invoices i USING (invoice_id, currency)),
months AS (
    SELECT currency, unnest(generate_series(min(month_start), max(month_start),
                                            INTERVAL 1 MONTH))::DATE AS month_start
    FROM movements GROUP BY currency),
monthly AS (
    SELECT currency, month_start, sum(if(kind = 'invoiced', amount, 0)) AS invoiced,
           sum(if(kind = 'applied', amount, 0)) AS applied,
           sum(if(kind = 'unapplied', amount, 0)) AS unapplied
    FROM months LEFT JOIN movements USING (currency, month_start) GROUP BY ALL)
SELECT currency, month_start,
       coalesce(sum(invoiced - applied) OVER (
           PARTITION BY currency ORDER BY month_start
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS opening_balance,
       invoiced, applied, opening_balance + invoiced - applied AS closing_balance, unapplied
FROM monthly
"""

CUSTOMER_SCORECARD = f"""
WITH {LEDGER_CTES}
SELECT customer_id, count(DISTINCT invoice_id) AS invoice_count,
       count(*) FILTER (reconciliation_status = 'matched') AS matched_rows,
       count(*) FILTER (reconciliation_status = 'missing_payment') AS missing_payment_rows,
       count(*) FILTER (reconciliation_status = 'amount_mismatch') AS amount_mismatch_rows,
       count(*) FILTER (reconciliation_status = 'currency_mismatch') AS currency_mismatch_rows,
       (count(*) - matched_rows) / count(*) AS exception_rate,
       avg(greatest(payment_date - due_date, 0)) FILTER (payment_id IS NOT NULL) AS mean_days_late
FROM results WHERE reconciliation_status != 'missing_invoice' GROUP BY customer_id
"""

CUSTOMER_STATEMENT = f"""
WITH {LEDGER_CTES},
entries AS (
    SELECT 'invoice' AS entry_type, invoice_id AS entry_id, customer_id, currency,
           invoice_date AS entry_date, amount AS signed_amount
    FROM invoices
    UNION ALL
    SELECT 'payment', payment_id, customer_id, p.currency, payment_date, -p.amount
    FROM payments p JOIN invoices USING (invoice_id))
SELECT entry_type, entry_id, customer_id, currency, row_number() OVER in_order AS line_number,
       entry_date, signed_amount, sum(signed_amount) OVER in_order AS balance
FROM entries
WINDOW in_order AS (PARTITION BY customer_id, currency ORDER BY entry_date, entry_type, entry_id)
"""

OLDEST_FIRST_ALLOCATION = f"""
WITH {LEDGER_CTES},
owed AS (
    SELECT *, sum(amount) OVER (PARTITION BY customer_id, currency
                                ORDER BY due_date, invoice_id) AS reach
    FROM invoices WHERE amount > 0),
paid AS (
    SELECT p.*, customer_id, sum(p.amount) OVER (PARTITION BY customer_id, p.currency
                                                 ORDER BY payment_date, payment_id) AS reach
    FROM payments p JOIN invoices USING (invoice_id) WHERE p.amount > 0)
SELECT payment_id, i.invoice_id, customer_id, currency,
       (least(i.reach, p.reach) - greatest(i.reach - i.amount, p.reach - p.amount))::DECIMAL(12, 2)
           AS allocated
FROM paid p JOIN owed i USING (customer_id, currency)
WHERE i.reach > p.reach - p.amount AND p.reach > i.reach - i.amount
"""

COLLECTION_CURVE = f"""
WITH {LEDGER_CTES},
per_invoice AS (
    SELECT *, (SELECT coalesce(sum(p.amount), 0) FROM payments p
               WHERE p.invoice_id = i.invoice_id AND p.currency = i.currency
                 AND payment_date - invoice_date <= within_days) AS paid
    FROM (SELECT *, unnest([15, 30, 45, 60, 90]) AS within_days FROM invoices WHERE amount > 0) i)
SELECT date_trunc('month', invoice_date)::DATE AS month_start, currency, within_days,
       sum(amount) AS invoiced, sum(paid) AS collected,
       collected::DOUBLE / invoiced::DOUBLE AS collected_share
FROM per_invoice GROUP BY 1, 2, 3
"""

WRITE_OFF_PROPOSALS = f"""
WITH {LEDGER_CTES},
residuals AS (
    SELECT invoice_id, customer_id, currency, due_date, i.amount - sum(p.amount) AS residual
    FROM invoices i JOIN payments p USING (invoice_id, currency)
    GROUP BY invoice_id, customer_id, currency, due_date, i.amount
    HAVING sum(p.amount) > 0 AND residual > 0 AND residual <= 25)
SELECT invoice_id, customer_id, currency, residual,
       sum(residual) OVER (PARTITION BY customer_id ORDER BY residual, due_date, invoice_id)
           AS running_total,
       running_total <= 100 AS proposed
FROM residuals
"""
