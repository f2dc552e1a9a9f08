"""DuckDB SQL reference queries for the standard reports."""


def results_sql(invoices: str, payments: str, scope_col: str | None = None) -> str:
    """Build SQL that reconciles two relations, with ``scope_col`` as an optional extra join key."""
    return f"""
    SELECT {f"coalesce(i.{scope_col}, p.{scope_col}) AS {scope_col}," if scope_col else ""}
           CASE WHEN i.invoice_id IS NULL THEN 'missing_invoice'
                WHEN payment_id IS NULL THEN 'missing_payment'
                WHEN rtrim(i.currency, ' ') != rtrim(p.currency, ' ') THEN 'currency_mismatch'
                WHEN i.amount != p.amount THEN 'amount_mismatch'
                ELSE 'matched' END AS reconciliation_status,
           invoice_id, payment_id, customer_id, invoice_date, due_date, payment_date,
           i.amount AS invoice_amount, p.amount AS payment_amount,
           i.currency AS invoice_currency, p.currency AS payment_currency, payment_method,
           coalesce(p.amount, 0) - coalesce(i.amount, 0) AS amount_difference
    FROM {invoices} i FULL JOIN {payments} p USING ({f"{scope_col}, " if scope_col else ""}invoice_id)"""


def record_listing_sql(invoices: str, payments: str) -> str:
    """Build SQL that unions the invoice and payment relations into a common schema."""
    return f"""
    SELECT 'invoices' AS dataset, invoice_id AS record_key, invoice_id, customer_id,
           invoice_date AS record_date, due_date, amount, currency, NULL AS payment_method
    FROM {invoices}
    UNION ALL
    SELECT 'payments', payment_id, invoice_id, NULL, payment_date, NULL, amount, currency,
           payment_method
    FROM {payments}"""


# Shared CTEs: the detail rows, and both tables with trailing spaces trimmed from currency codes.
LEDGER_CTES = f"""
results AS ({results_sql("raw_invoices", "raw_payments")}),
invoices AS (SELECT * REPLACE (rtrim(currency, ' ') AS currency) FROM raw_invoices),
payments AS (SELECT * REPLACE (rtrim(currency, ' ') AS currency) FROM raw_payments)"""

STATUS_RANK = """list_position(
    ['matched', 'missing_payment', 'missing_invoice', 'amount_mismatch', 'currency_mismatch'],
    reconciliation_status)"""

TOTALS = """count(*) AS row_count,
    coalesce(sum(invoice_amount), 0) AS invoice_total,
    coalesce(sum(payment_amount), 0) AS payment_total,
    payment_total - invoice_total AS difference"""

RECONCILIATION_REPORT = f"""
WITH {LEDGER_CTES}
SELECT reconciliation_status, {STATUS_RANK} AS status_rank, {TOTALS}
FROM results GROUP BY reconciliation_status
"""

RECONCILIATION_RESULTS = f"""
WITH {LEDGER_CTES}
SELECT * EXCLUDE (reconciliation_status, amount_difference), reconciliation_status FROM results
"""

RECONCILIATION_DETAIL = f"""
WITH {LEDGER_CTES}
SELECT row_number() OVER (ORDER BY {STATUS_RANK}, invoice_id, payment_id) AS report_row, *
FROM results
"""

EXCEPTIONS_EXPORT = f"""
WITH {LEDGER_CTES}
SELECT * FROM results WHERE reconciliation_status != 'matched'
"""

RESULTS_CSV_LINES = f"""
WITH {LEDGER_CTES}
SELECT invoice_id, payment_id, array_to_string([
    CASE WHEN regexp_matches(field, '[,"\\r\\n]') THEN '"' || replace(field, '"', '""') || '"'
         ELSE coalesce(field, '') END
    FOR field IN [
        reconciliation_status, invoice_id, payment_id, customer_id, invoice_date::TEXT,
        due_date::TEXT, payment_date::TEXT, invoice_amount::TEXT, payment_amount::TEXT,
        invoice_currency, payment_currency, payment_method, amount_difference::TEXT]
], ',') AS csv_line
FROM results
"""

STATUS_COUNTS = f"""
WITH {LEDGER_CTES}
SELECT reconciliation_status, display_rank, status_label, count(invoice_id) AS row_count
FROM (VALUES ('matched', 1, 'Matched'),
             ('amount_mismatch', 2, 'Amount mismatches'),
             ('currency_mismatch', 3, 'Currency mismatches'),
             ('missing_payment', 4, 'Missing payments'),
             ('missing_invoice', 5, 'Missing invoices / orphan payments')
     ) statuses (reconciliation_status, display_rank, status_label)
LEFT JOIN results USING (reconciliation_status)
GROUP BY ALL
"""

HEADLINE_COUNTS = f"""
WITH {LEDGER_CTES}
SELECT (SELECT count(*) FROM raw_invoices) AS invoice_count,
       (SELECT count(*) FROM raw_payments) AS payment_count,
       (SELECT count(*) FROM results WHERE reconciliation_status != 'matched') AS exception_count
"""

ORPHAN_PAYMENTS = "SELECT * FROM raw_payments ANTI JOIN raw_invoices USING (invoice_id)"

UNPAID_INVOICES = "SELECT * FROM raw_invoices ANTI JOIN raw_payments USING (invoice_id)"

AMOUNT_MISMATCHES = """
SELECT p.* FROM raw_payments p JOIN raw_invoices i USING (invoice_id) WHERE p.amount != i.amount
"""

CURRENCY_MISMATCHES = """
SELECT p.* FROM raw_payments p JOIN raw_invoices i USING (invoice_id)
WHERE rtrim(p.currency, ' ') != rtrim(i.currency, ' ')
"""

SUMMARY_BREAKDOWN = f"""
WITH {LEDGER_CTES}
SELECT date_trunc('month', coalesce(invoice_date, payment_date))::DATE AS month_start,
       rtrim(coalesce(invoice_currency, payment_currency), ' ') AS currency,
       reconciliation_status, {TOTALS}
FROM results GROUP BY CUBE (month_start, currency, reconciliation_status)
"""

MONTH_END_RECONCILIATION = f"""
WITH cutoffs AS (SELECT last_day(make_date(2025, range, 1)) AS cutoff_date FROM range(1, 13)),
billed AS (SELECT * FROM raw_invoices JOIN cutoffs ON invoice_date <= cutoff_date),
paid AS (SELECT * FROM raw_payments JOIN cutoffs ON payment_date <= cutoff_date)
SELECT cutoff_date, reconciliation_status, {TOTALS}
FROM ({results_sql("billed", "paid", "cutoff_date")})
GROUP BY cutoff_date, reconciliation_status
"""
