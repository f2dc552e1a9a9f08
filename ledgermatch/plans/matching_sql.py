"""DuckDB SQL reference queries for matching, using brute-force pairwise comparison."""

from ledgermatch.plans.reports_sql import LEDGER_CTES

_NORMALIZED_REFERENCE = """regexp_replace(
    replace(upper(regexp_replace(invoice_id, '[^A-Za-z0-9]', '', 'g')), 'O', '0'), '^INV', '')"""

_OPEN_ITEMS_CTES = f"""{LEDGER_CTES},
orphans AS (SELECT * FROM payments ANTI JOIN invoices USING (invoice_id)),
unpaid AS (SELECT * FROM invoices ANTI JOIN payments USING (invoice_id)),
repairs AS (
    SELECT payment_id, p.invoice_id AS payment_reference, count(*) AS candidate_count,
           if(count(*) = 1, min(i.invoice_id), NULL) AS matched_invoice_id,
           CASE WHEN count(*) > 1 THEN NULL
                WHEN bool_or(p.currency != i.currency) THEN 'currency_mismatch'
                WHEN bool_or(p.amount != i.amount) THEN 'amount_mismatch'
                ELSE 'matched' END AS new_status
    FROM (SELECT *, {_NORMALIZED_REFERENCE} AS form FROM orphans) p
    JOIN (SELECT *, {_NORMALIZED_REFERENCE} AS form FROM invoices) i USING (form)
    WHERE form != '' GROUP BY payment_id, p.invoice_id),
remittances AS (
    SELECT payment_id, i.invoice_id AS named_invoice_id, i.amount AS invoice_amount,
           count(*) OVER one AS named_count, sum(i.amount) OVER one AS named_total,
           bool_and(i.currency = p.currency) OVER one AND named_total = p.amount AS covers_all
    FROM (SELECT DISTINCT *, upper(unnest(regexp_extract_all(invoice_id, '[A-Za-z0-9-]+'))) AS word
          FROM orphans) p
    JOIN invoices i ON i.invoice_id = word
    WINDOW one AS (PARTITION BY payment_id))"""

_IS_CANDIDATE = """p.amount = i.amount AND p.currency = i.currency
    AND p.payment_date - i.invoice_date BETWEEN 0 AND 45"""

ORPHAN_REFERENCE_REPAIR = f"WITH {_OPEN_ITEMS_CTES} SELECT * FROM repairs"

REMITTANCE_MATCHING = f"WITH {_OPEN_ITEMS_CTES} SELECT * FROM remittances"

TIERED_MATCHING = f"""
WITH {_OPEN_ITEMS_CTES},
by_reference AS (
    SELECT payment_id, invoice_id, 'exact' AS tier FROM payments JOIN invoices USING (invoice_id)
    UNION ALL
    SELECT payment_id, matched_invoice_id, 'repaired' FROM repairs WHERE candidate_count = 1
    UNION ALL
    SELECT payment_id, named_invoice_id, 'remittance' FROM remittances
    WHERE covers_all AND payment_id NOT IN (SELECT payment_id FROM repairs
                                            WHERE candidate_count = 1)),
by_amount AS (
    SELECT payment_id, i.invoice_id, 'amount'
    FROM (FROM payments ANTI JOIN by_reference USING (payment_id)) p
    JOIN (FROM invoices ANTI JOIN by_reference USING (invoice_id)) i ON {_IS_CANDIDATE}
    QUALIFY count(*) OVER (PARTITION BY payment_id) = 1
        AND count(*) OVER (PARTITION BY i.invoice_id) = 1)
SELECT payment_id, coalesce(min(links.tier), 'unmatched') AS tier,
       count(links.invoice_id) AS invoice_count, min(links.invoice_id) AS matched_invoice_id
FROM payments LEFT JOIN (FROM by_reference UNION ALL FROM by_amount) links USING (payment_id)
GROUP BY payment_id
"""

# DuckDB measures edit distance in bytes, so re-encode each pair with one byte per character first.
ORPHAN_TYPO_CANDIDATES = f"""
WITH {_OPEN_ITEMS_CTES},
pairs AS (
    SELECT payment_id, i.invoice_id AS candidate_invoice_id,
           regexp_extract_all(p.invoice_id, '(?s).') AS written,
           regexp_extract_all(i.invoice_id, '(?s).') AS meant,
           list_sort(list_distinct(written || meant)) AS letters
    FROM orphans p JOIN unpaid i USING (amount, currency))
SELECT payment_id, candidate_invoice_id,
       levenshtein(
           coalesce(array_to_string([chr(list_position(letters, c)) FOR c IN written], ''), ''),
           coalesce(array_to_string([chr(list_position(letters, c)) FOR c IN meant], ''), '')
       )::INT AS edit_distance
FROM pairs WHERE edit_distance IN (1, 2)
"""

ORPHAN_AMOUNT_CANDIDATES = f"""
WITH {_OPEN_ITEMS_CTES}
SELECT payment_id, count(i.invoice_id) AS candidate_count,
       first(i.invoice_id ORDER BY invoice_date DESC, i.invoice_id) AS best_invoice_id,
       min(payment_date - invoice_date)::INT AS lag_days
FROM orphans p LEFT JOIN unpaid i ON {_IS_CANDIDATE}
GROUP BY payment_id
"""

MISAPPLIED_PAYMENTS = f"""
WITH {_OPEN_ITEMS_CTES}
SELECT payment_id, p.invoice_id AS quoted_invoice_id, count(*) AS candidate_count,
       first(u.invoice_id ORDER BY u.invoice_date DESC, u.invoice_id) AS suggested_invoice_id
FROM payments p JOIN invoices q ON q.invoice_id = p.invoice_id
JOIN unpaid u ON u.customer_id = q.customer_id AND u.amount = p.amount AND u.currency = p.currency
WHERE (p.amount != q.amount OR p.currency != q.currency) AND q.customer_id != ''
  AND u.invoice_date <= payment_date
GROUP BY ALL
"""

LUMP_SUM_MATCHING = f"""
WITH {_OPEN_ITEMS_CTES}
SELECT payment_id, p.invoice_id AS quoted_invoice_id, p.amount - q.amount AS excess,
       row_number() OVER in_order AS extra_invoices,
       first(u.invoice_id) OVER in_order AS first_invoice_id, u.invoice_id AS last_invoice_id
FROM payments p JOIN invoices q ON q.invoice_id = p.invoice_id AND q.currency = p.currency
JOIN unpaid u ON u.customer_id = q.customer_id AND u.currency = q.currency
WHERE p.amount > q.amount AND q.customer_id != '' AND u.amount > 0
  AND (u.invoice_date, u.invoice_id) > (q.invoice_date, q.invoice_id)
  AND u.invoice_date <= payment_date
WINDOW in_order AS (PARTITION BY payment_id ORDER BY u.invoice_date, u.invoice_id)
QUALIFY sum(u.amount) OVER in_order = excess
"""

SETTLEMENT_GROUPS = f"""
WITH RECURSIVE {_OPEN_ITEMS_CTES},
links AS (
    SELECT payment_id, invoice_id FROM payments JOIN invoices USING (invoice_id)
    UNION ALL
    SELECT payment_id, named_invoice_id FROM remittances),
neighbours AS (
    SELECT DISTINCT a.invoice_id, b.invoice_id AS other
    FROM links a JOIN links b USING (payment_id) WHERE a.invoice_id != b.invoice_id),
reached (invoice_id, other) AS (
    SELECT invoice_id, invoice_id FROM neighbours GROUP BY invoice_id HAVING invoice_id < min(other)
    UNION
    SELECT n.other, r.other FROM reached r JOIN neighbours n USING (invoice_id)),
labels AS (SELECT invoice_id, min(other) AS group_id FROM reached GROUP BY invoice_id),
members AS (
    SELECT group_id, NULL::TEXT AS payment_id, amount, currency
    FROM labels JOIN invoices USING (invoice_id)
    UNION ALL
    SELECT DISTINCT group_id, payment_id, amount, currency
    FROM labels JOIN links USING (invoice_id) JOIN payments USING (payment_id))
SELECT group_id, count(*) - count(payment_id) AS invoice_count, count(payment_id) AS payment_count,
       sum(amount) FILTER (payment_id IS NULL) AS invoice_total,
       sum(amount) FILTER (payment_id IS NOT NULL) AS payment_total,
       count(DISTINCT currency) = 1 AND invoice_total = payment_total AS is_balanced
FROM members GROUP BY group_id
"""

ORPHAN_PAYER_IDENTIFICATION = f"""
WITH {_OPEN_ITEMS_CTES},
accounts AS (
    SELECT DISTINCT ON (payment_id) payment_id, nullif(payer_account, '') AS payer_account
    FROM payment_payers ORDER BY notice_id DESC),
evidence AS (
    SELECT payer_account, customer_id, count(*) AS paid
    FROM payments JOIN invoices USING (invoice_id, currency, amount)
    JOIN accounts USING (payment_id) WHERE customer_id != '' GROUP BY ALL)
SELECT payment_id, payer_account,
       if(2 * max(paid) > sum(paid), arg_max(customer_id, paid), NULL) AS customer_id,
       coalesce(sum(paid), 0)::BIGINT AS evidence_count, coalesce(max(paid), 0) AS top_count
FROM orphans LEFT JOIN accounts USING (payment_id) LEFT JOIN evidence USING (payer_account)
GROUP BY payment_id, payer_account
"""
