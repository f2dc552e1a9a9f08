"""DuckDB reference SQL for the audit queries."""

from ledgermatch.plans.reports_sql import LEDGER_CTES

TOP_EXCEPTIONS = f"""
WITH {LEDGER_CTES}
SELECT reconciliation_status, rtrim(coalesce(invoice_currency, payment_currency), ' ') AS currency,
       (row_number() OVER (PARTITION BY reconciliation_status, currency
                           ORDER BY abs(amount_difference) DESC, invoice_id, payment_id))::INT
           AS review_rank,
       invoice_id, payment_id, amount_difference
FROM results WHERE reconciliation_status != 'matched' QUALIFY review_rank <= 100
"""

MISMATCH_REASONS = f"""
WITH {LEDGER_CTES}
SELECT payment_id, invoice_id, p.amount - i.amount AS amount_difference,
       CASE WHEN p.amount = -i.amount THEN 'reversal'
            WHEN sum(p.amount) OVER (PARTITION BY invoice_id) = i.amount THEN 'instalment'
            WHEN amount_difference BETWEEN -0.05 AND 0.05 THEN 'rounding'
            WHEN p.amount * 2 - i.amount BETWEEN -0.01 AND 0.01 THEN 'half_paid'
            WHEN p.amount = i.amount * 10 OR p.amount = i.amount * 100
              OR i.amount = p.amount * 10 OR i.amount = p.amount * 100 THEN 'decimal_shift'
            WHEN amount_difference < 0 THEN 'underpaid'
            ELSE 'overpaid' END AS reason
FROM payments p JOIN invoices i USING (invoice_id, currency)
QUALIFY amount_difference != 0
"""

DUPLICATE_PAYMENTS = f"""
WITH {LEDGER_CTES},
paid AS (SELECT invoice_id, currency, sum(amount) AS paid_in_all FROM payments GROUP BY ALL)
SELECT payment_id, invoice_id, amount, first(payment_id) OVER in_order AS first_payment_id,
       (payment_date - first(payment_date) OVER in_order)::INT AS days_after_first,
       paid_in_all > amount AS still_overpaid
FROM payments JOIN invoices USING (invoice_id, currency, amount)
JOIN paid USING (invoice_id, currency)
WHERE amount > 0
WINDOW in_order AS (PARTITION BY invoice_id ORDER BY payment_date, payment_id)
QUALIFY row_number() OVER in_order > 1
"""

DUPLICATE_INVOICES = f"""
WITH {LEDGER_CTES}
SELECT invoice_id, min(invoice_id) OVER alike AS first_invoice_id,
       count(*) OVER alike AS group_size,
       invoice_id IN (SELECT invoice_id FROM payments) AS has_payment
FROM invoices WHERE customer_id != '' AND amount != 0
WINDOW alike AS (PARTITION BY customer_id, invoice_date, amount, currency)
QUALIFY group_size > 1
"""

PAYMENT_REVERSALS = f"""
WITH {LEDGER_CTES},
turns AS (
    SELECT *, row_number() OVER (PARTITION BY invoice_id, currency, amount
                                 ORDER BY payment_date, payment_id) AS turn
    FROM payments)
SELECT r.payment_id, r.invoice_id, r.amount, o.payment_id AS reversed_payment_id,
       (r.payment_date - o.payment_date)::INT AS days_between
FROM turns r LEFT JOIN turns o
  ON (o.invoice_id, o.currency, o.turn, -o.amount) = (r.invoice_id, r.currency, r.turn, r.amount)
WHERE r.amount < 0
"""

CREDIT_NOTE_OFFSETS = f"""
WITH {LEDGER_CTES},
turns AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id, currency, amount
                                 ORDER BY invoice_date, invoice_id) AS turn
    FROM invoices ANTI JOIN payments USING (invoice_id) WHERE customer_id != '')
SELECT c.invoice_id, c.customer_id, c.amount, i.invoice_id AS offset_invoice_id,
       (c.invoice_date - i.invoice_date)::INT AS days_between
FROM turns c LEFT JOIN turns i
  ON (i.customer_id, i.currency, i.turn, -i.amount) = (c.customer_id, c.currency, c.turn, c.amount)
WHERE c.amount < 0
"""


def _to_usd_sql(alias: str) -> str:
    return f"""round({alias}.amount::DECIMAL(24, 2) * if({alias}.currency = 'USD', 1, (
        SELECT arg_max(usd_per_unit, (rate_date, rate_id)) FROM fx_rates r
        WHERE rtrim(r.currency, ' ') = {alias}.currency AND rate_date <= payment_date
          AND usd_per_unit > 0)), 2)::DECIMAL(38, 2)"""


CURRENCY_MISMATCH_CONVERSION = f"""
WITH {LEDGER_CTES}
SELECT *, payment_usd - invoice_usd AS difference_usd
FROM (SELECT payment_id, invoice_id, {_to_usd_sql("i")} AS invoice_usd, {_to_usd_sql("p")} AS payment_usd
      FROM payments p JOIN invoices i USING (invoice_id) WHERE p.currency != i.currency)
"""


def _invoice_numbers_sql(table: str) -> str:
    return f"""SELECT invoice_id[5:]::BIGINT AS number FROM {table}
               WHERE regexp_full_match(invoice_id, 'INV-[0-9]{{1,18}}')"""


INVOICE_NUMBER_GAPS = f"""
WITH gaps AS (
    SELECT number + 1 AS first_missing, lead(number) OVER (ORDER BY number) - 1 AS last_missing
    FROM ({_invoice_numbers_sql("raw_invoices")}) QUALIFY last_missing >= first_missing)
SELECT first_missing, last_missing, last_missing - first_missing + 1 AS missing_count,
       count(number) AS payments_in_gap
FROM gaps LEFT JOIN ({_invoice_numbers_sql("raw_payments")}) ON number BETWEEN first_missing AND last_missing
GROUP BY ALL
"""

EXCEPTION_RATE_SPIKES = f"""
WITH {LEDGER_CTES},
daily AS (
    SELECT payment_method, payment_date, count(*) AS payment_count,
           count(*) FILTER (reconciliation_status != 'matched') AS exception_count
    FROM results WHERE payment_id IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT *, (SELECT sum(b.exception_count) / sum(b.payment_count) FROM daily b
               WHERE b.payment_method = d.payment_method
                 AND d.payment_date - b.payment_date BETWEEN 1 AND 28) AS baseline_rate
    FROM daily d)
SELECT *,
       CASE WHEN baseline_rate > 0 AND baseline_rate < 1 THEN
           round((exception_count - payment_count * baseline_rate)
                 / sqrt(payment_count * baseline_rate * (1 - baseline_rate)), 6) END AS z_score,
       coalesce(z_score > 3, false) AS is_spike
FROM compared
"""

AUDIT_SAMPLE = f"""
WITH {LEDGER_CTES},
matched AS (
    SELECT payment_id, invoice_id, currency, amount,
           sum(abs(amount)) OVER (PARTITION BY currency ORDER BY payment_id) AS running_amount
    FROM payments JOIN invoices USING (invoice_id, currency, amount))
SELECT *, (((running_amount + 25000) * 100)::HUGEINT // 5000000
           - ((running_amount - abs(amount) + 25000) * 100)::HUGEINT // 5000000)::BIGINT AS hits
FROM matched WHERE hits > 0
"""
