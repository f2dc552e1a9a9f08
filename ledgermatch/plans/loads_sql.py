"""DuckDB SQL reference queries for the load jobs' stored tables and reports."""

from ledgermatch.plans.reports_sql import record_listing_sql, results_sql
from ledgermatch.plans.validation_sql import EXTRACTS_CTES, FIELDS_CTE

_LATEST_EXTRACT_CTES = """
newest_invoices AS (
    SELECT * FROM typed_invoices WHERE extract_date = (SELECT max(extract_date) FROM accepted)),
newest_payments AS (
    SELECT * FROM typed_payments WHERE extract_date = (SELECT max(extract_date) FROM accepted))"""

LOAD_EXTRACTS = f"""
WITH {EXTRACTS_CTES},
totals AS (
    SELECT extract_date, dataset, extract_date IN (FROM accepted) AS is_accepted,
           count(record_id) AS records, coalesce(sum(exact_amount), 0) AS exact,
           coalesce(sum(amount), 0) AS rounded
    FROM (SELECT DISTINCT extract_date, unnest(['invoices', 'payments']) AS dataset FROM written)
    LEFT JOIN typed USING (extract_date, dataset)
    GROUP BY extract_date, dataset)
SELECT extract_date, dataset, is_accepted AS accepted, records AS source_rows,
       if(is_accepted, records, NULL) AS database_rows,
       if(is_accepted, true, NULL) AS row_count_valid,
       if(is_accepted, exact, NULL) AS source_amount,
       if(is_accepted, rounded, NULL) AS database_amount,
       if(is_accepted, exact = rounded::DECIMAL(38, 18), NULL) AS amount_valid,
       bool_and(amount_valid) OVER (PARTITION BY extract_date) AS totals_agree
FROM totals
"""

EXTRACT_TO_EXCEPTIONS = f"""
WITH {EXTRACTS_CTES}, {_LATEST_EXTRACT_CTES}
SELECT * FROM ({results_sql("newest_invoices", "newest_payments")})
WHERE reconciliation_status != 'matched'
"""

FAILED_LOAD_KEEPS_SNAPSHOT = f"""
WITH {EXTRACTS_CTES},
results AS ({results_sql("typed_invoices", "typed_payments", "extract_date")}),
attempts AS (
    SELECT extract_date,
           unnest(['matched', 'missing_payment', 'missing_invoice', 'amount_mismatch',
                   'currency_mismatch']) AS reconciliation_status,
           (SELECT max(a.extract_date) FROM accepted a WHERE a.extract_date <= w.extract_date)
               AS live_extract_date
    FROM (SELECT DISTINCT extract_date FROM written) w)
SELECT a.*, count(amount_difference) AS row_count, coalesce(sum(amount_difference), 0) AS difference
FROM attempts a LEFT JOIN results r
  ON r.extract_date = a.live_extract_date AND r.reconciliation_status = a.reconciliation_status
GROUP BY ALL
"""

LOAD_RESTART = f"WITH {EXTRACTS_CTES}, {_LATEST_EXTRACT_CTES} {record_listing_sql('newest_invoices', 'newest_payments')}"

LOAD_WITH_QUARANTINE = f"""
WITH {EXTRACTS_CTES}, {FIELDS_CTE},
outcomes AS (
    SELECT extract_date, dataset, amount,
           CASE WHEN EXISTS (FROM fields f WHERE f.dataset = t.dataset
                             AND f.record_id = t.record_id AND field_value IS NULL) THEN 'missing'
                WHEN is_faulty THEN 'invalid'
                WHEN row_number() OVER (PARTITION BY extract_date, dataset, record_key, is_faulty
                                        ORDER BY record_id) > 1 THEN 'duplicate'
                ELSE 'loaded' END AS outcome
    FROM typed t)
SELECT extract_date, dataset, count(*) AS source_rows,
       count(*) FILTER (outcome = 'missing') AS missing_rows,
       count(*) FILTER (outcome = 'invalid') AS invalid_rows,
       count(*) FILTER (outcome = 'duplicate') AS duplicate_rows,
       count(*) FILTER (outcome = 'loaded') AS loaded_rows,
       coalesce(sum(amount) FILTER (outcome = 'loaded'), 0) AS loaded_amount
FROM outcomes GROUP BY ALL
"""

LEDGER_CSV_EXPORT = record_listing_sql("raw_invoices", "raw_payments")
