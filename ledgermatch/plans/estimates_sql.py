"""DuckDB reference SQL that computes exact results for the approximate queries."""

from ledgermatch.plans.reports_sql import LEDGER_CTES
from ledgermatch.plans.validation_sql import FIELDS_CTE

EXACT_EXTRACT_PROFILE = f"""
WITH {FIELDS_CTE}
SELECT extract_date, dataset, field_name, count(*) AS record_count,
       count(*) - count(field_value) AS null_count,
       count(*) FILTER (field_value = '') AS empty_count,
       max(length(field_value))::INT AS max_length,
       count(DISTINCT field_value) AS distinct_values
FROM fields GROUP BY ALL
"""

EXACT_KEY_OVERLAP = f"""
WITH {FIELDS_CTE}
SELECT extract_date,
       count(DISTINCT field_value) FILTER (dataset = 'invoices') AS invoice_ids,
       count(DISTINCT field_value) FILTER (dataset = 'payments') AS referenced_ids,
       invoice_ids + referenced_ids - count(DISTINCT field_value) AS shared_ids
FROM fields WHERE field_name = 'invoice_id' GROUP BY extract_date
"""

EXACT_AFFECTED_CUSTOMERS = f"""
WITH {LEDGER_CTES},
affected AS (
    SELECT reconciliation_status, date_trunc('month', invoice_date)::DATE AS month_start,
           customer_id
    FROM results WHERE reconciliation_status NOT IN ('matched', 'missing_invoice'))
SELECT reconciliation_status, month_start, count(*) AS row_count,
       count(DISTINCT customer_id) AS customers,
       (SELECT count(DISTINCT e.customer_id) FROM affected e
        WHERE e.reconciliation_status = a.reconciliation_status AND e.month_start <= a.month_start)
           AS customers_to_date
FROM affected a GROUP BY reconciliation_status, month_start
"""

FREQUENT_REFERENCES = """
SELECT invoice_id, count(*) AS payments_estimate,
       invoice_id IN (SELECT invoice_id FROM raw_invoices) AS has_invoice
FROM raw_payments GROUP BY invoice_id HAVING count(*) * 500 >= (SELECT count(*) FROM raw_payments)
"""
