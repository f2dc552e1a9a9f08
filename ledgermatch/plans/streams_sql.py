"""The final state of each streaming job, as a batch query in plain DuckDB SQL."""

from ledgermatch.plans.history_sql import MERGED_CTES, is_usable_sql
from ledgermatch.plans.reports_sql import LEDGER_CTES, TOTALS, results_sql
from ledgermatch.plans.uploads_sql import UPLOADS_CTES
from ledgermatch.schemas import INVOICES, PAYMENTS

STREAM_PAYMENT_STATUS = f"""
WITH {LEDGER_CTES}
SELECT payment_id, invoice_id, customer_id, reconciliation_status, amount_difference
FROM results WHERE payment_id IS NOT NULL
"""

STREAM_EXCEPTION_RATES = f"""
WITH {LEDGER_CTES}
SELECT span_start, payment_method, count(*) AS payment_count,
       count(*) FILTER (reconciliation_status != 'matched') AS exception_count,
       count(*) FILTER (reconciliation_status = 'missing_invoice') AS orphan_count,
       exception_count / payment_count AS exception_rate
FROM (SELECT *, payment_date - unnest(range(7))::INT AS span_start FROM results)
WHERE payment_id IS NOT NULL GROUP BY span_start, payment_method
"""

STREAM_TWO_SIDED_MATCHING = f"""
WITH {LEDGER_CTES},
pairs AS (SELECT * FROM results WHERE payment_date - invoice_date BETWEEN 0 AND 45)
SELECT invoice_id, payment_id, reconciliation_status, amount_difference FROM pairs
UNION ALL
SELECT invoice_id, payment_id, 'missing_invoice', amount
FROM payments ANTI JOIN pairs USING (payment_id)
UNION ALL
SELECT invoice_id, NULL, 'missing_payment', -amount FROM invoices ANTI JOIN pairs USING (invoice_id)
"""

STREAM_OVERDUE_ALERTS = f"""
WITH {LEDGER_CTES}
SELECT invoice_id, customer_id, currency, due_date,
       coalesce(sum(p.amount) FILTER (payment_date <= due_date), 0) AS paid_by_due,
       i.amount - paid_by_due AS shortfall
FROM invoices i LEFT JOIN payments p USING (invoice_id, currency)
WHERE i.amount > 0 AND due_date < greatest((SELECT max(invoice_date) FROM invoices),
                                           (SELECT max(payment_date) FROM payments))
GROUP BY invoice_id, customer_id, currency, due_date, i.amount HAVING shortfall > 0
"""

STREAM_STATUS_SUMMARY = f"""
WITH {MERGED_CTES}
SELECT reconciliation_status, {TOTALS}
FROM ({results_sql("merged_invoices", "merged_payments")}) GROUP BY reconciliation_status
"""

STREAM_FEED_CONTROL_TOTALS = f"""
WITH changes AS (
    SELECT dataset, change_id, kind, changed_at, received_at, amount, count(*) AS copies
    FROM (SELECT 'invoices' AS dataset, if({is_usable_sql(INVOICES)}, op, '') AS kind, *
          FROM invoice_changes
          UNION ALL BY NAME
          SELECT 'payments' AS dataset, if({is_usable_sql(PAYMENTS)}, op, '') AS kind, *
          FROM payment_changes)
    GROUP BY ALL)
SELECT dataset, make_timestamp(epoch_us(changed_at))::DATE AS change_date,
       sum(copies)::BIGINT AS delivered_rows, count(*) FILTER (kind = 'upsert') AS upserts,
       count(*) FILTER (kind = 'delete') AS deletes, count(*) FILTER (kind = '') AS unusable,
       sum(if(kind = 'upsert', amount, 0)) AS upsert_amount,
       count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 86400e6) AS late_changes
FROM changes GROUP BY ALL
"""

STREAM_UPLOAD_INTAKE = f"""
WITH {UPLOADS_CTES},
arrived AS (
    SELECT upload_id, count(DISTINCT dataset) = 2 AS is_complete, max(uploaded_at) AS latest
    FROM upload_files WHERE dataset IN ('invoices', 'payments') GROUP BY upload_id)
SELECT upload_id,
       CASE WHEN NOT is_complete THEN 'waiting' WHEN accepted THEN 'reconciled'
            ELSE 'rejected' END AS upload_state,
       if(is_complete, latest, NULL) AS completed_at,
       if(accepted, count(reconciliation_status), NULL) AS result_rows,
       if(accepted, count(*) FILTER (reconciliation_status != 'matched'), NULL) AS exception_rows
FROM arrived JOIN uploads USING (upload_id) LEFT JOIN results USING (upload_id)
GROUP BY upload_id, is_complete, latest, accepted
"""
