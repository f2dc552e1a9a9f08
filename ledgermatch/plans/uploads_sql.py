"""The upload queries in plain DuckDB SQL, for files whose quoting is well-formed."""

from ledgermatch.plans.reports_sql import results_sql
from ledgermatch.plans.validation_sql import VIOLATED_RULE, typed_tables_sql
from ledgermatch.schemas import INVOICES, PAYMENTS, Dataset


def _records(dataset: Dataset) -> str:
    columns = ", ".join(
        f"fields[{pos}] AS {name}" for pos, name in enumerate(dataset.fields, 1)
    )
    return f"""(
        SELECT upload_id, file_id, record_number, len(fields)::INT AS field_count, {columns}
        FROM records SEMI JOIN headed USING (file_id)
        WHERE dataset = '{dataset.name}' AND record_number > 0)"""


# CTEs for each file's typed records, its validation status, and the results of accepted uploads.
UPLOADS_CTES = rf"""
lines AS (
    SELECT upload_id, file_id, dataset, regexp_matches(csv_text, '^\r?\n') AS starts_blank,
           [regexp_replace(line, '\r$', '')
            FOR line IN regexp_extract_all(csv_text, '(?:[^"\n]|"[^"]*")+') IF line != chr(13)]
               AS texts
    FROM upload_files),
records AS (
    SELECT * EXCLUDE (line),
           [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(',' || line, ',((?:[^",]|"[^"]*")*)', 1)] AS fields
    FROM (SELECT * EXCLUDE (texts), unnest(texts) AS line,
                 generate_subscripts(texts, 1) - 1 AS record_number
          FROM lines)),
headed AS (
    SELECT file_id FROM records
    WHERE record_number = 0 AND NOT starts_blank
      AND fields = CASE dataset WHEN 'invoices' THEN {list(INVOICES.fields)}
                                WHEN 'payments' THEN {list(PAYMENTS.fields)} END),
{typed_tables_sql(_records(INVOICES), _records(PAYMENTS))},
contents AS (
    SELECT file_id, count(*) AS record_total, min(field_count) < 6 AS is_short,
           bool_or(is_faulty) AS is_invalid, count(DISTINCT record_key) < count(*) AS has_repeats
    FROM typed GROUP BY file_id),
checks AS (
    SELECT upload_id, dataset, file_name,
           CASE WHEN csv_text IS NULL THEN 'missing_file'
                WHEN file_id NOT IN (FROM headed) THEN 'unexpected_columns'
                WHEN is_short THEN 'short_record'
                WHEN is_invalid THEN 'invalid_value'
                WHEN has_repeats THEN 'duplicate_key'
                ELSE 'ok' END AS verdict,
           if(file_id IN (FROM headed), coalesce(record_total, 0), NULL) AS record_count
    FROM (SELECT DISTINCT upload_id, unnest(['invoices', 'payments']) AS dataset FROM upload_files)
    LEFT JOIN upload_files USING (upload_id, dataset)
    LEFT JOIN contents USING (file_id)),
uploads AS (SELECT upload_id, bool_and(verdict = 'ok') AS accepted FROM checks GROUP BY upload_id),
results AS (
    SELECT * FROM ({results_sql("typed_invoices", "typed_payments", "upload_id")})
    WHERE upload_id IN (SELECT upload_id FROM uploads WHERE accepted))"""

READ_INVOICE_FILES = f"""
WITH {UPLOADS_CTES}
SELECT file_id, record_number, field_count, {", ".join(INVOICES.fields)} FROM typed_invoices
"""

READ_PAYMENT_FILES = f"""
WITH {UPLOADS_CTES}
SELECT file_id, record_number, field_count, {", ".join(PAYMENTS.fields)} FROM typed_payments
"""

UPLOAD_FILE_CHECKS = f"WITH {UPLOADS_CTES} SELECT * FROM checks"

UPLOAD_FAULT_REPORT = rf"""
WITH {UPLOADS_CTES},
cells AS (
    SELECT upload_id, dataset, record_number, fields[1] AS record_key, fields[nth] AS field_value,
           if(dataset = 'invoices', {list(INVOICES.fields)}, {list(PAYMENTS.fields)})[nth]
               AS field_name,
           nth = 1 AND record_number > min(record_number) OVER (PARTITION BY file_id, fields[1])
               AS is_repeat
    FROM (FROM records SEMI JOIN headed USING (file_id) WHERE record_number > 0),
         range(1, 7) n(nth))
SELECT upload_id, dataset, record_number, field_name, file_name,
       CASE WHEN field_value IS NULL THEN 'short_record' WHEN is_repeat THEN 'duplicate_key'
            ELSE {VIOLATED_RULE} END AS fault,
       record_key, field_value AS found_text
FROM (SELECT *, field_value AS amount, field_value AS currency FROM cells)
JOIN checks USING (upload_id, dataset) WHERE fault IS NOT NULL
UNION ALL
SELECT upload_id, dataset, NULL, NULL, checks.file_name, verdict, NULL,
       regexp_extract(csv_text, '^[^\r\n]*')
FROM checks LEFT JOIN upload_files USING (upload_id, dataset)
WHERE verdict IN ('missing_file', 'unexpected_columns')
"""

UPLOAD_RECONCILIATION = f"WITH {UPLOADS_CTES} SELECT * FROM results"

UPLOAD_REVIEW = f"""
WITH {UPLOADS_CTES},
drifting AS (
    SELECT upload_id FROM typed GROUP BY upload_id, dataset HAVING sum(exact_amount - amount) != 0),
figures AS (
    SELECT upload_id,
           count(DISTINCT invoice_id) FILTER (invoice_amount IS NOT NULL) AS invoice_count,
           count(payment_id) AS payment_count,
           count(*) FILTER (reconciliation_status = 'matched') AS matched_rows,
           count(*) FILTER (reconciliation_status = 'amount_mismatch') AS amount_mismatch_rows,
           count(*) FILTER (reconciliation_status = 'currency_mismatch') AS currency_mismatch_rows,
           count(*) FILTER (reconciliation_status = 'missing_payment') AS missing_payment_rows,
           count(*) FILTER (reconciliation_status = 'missing_invoice') AS missing_invoice_rows,
           count(*) FILTER (reconciliation_status != 'matched') AS exception_count,
           upload_id NOT IN (FROM drifting) AS totals_agree
    FROM uploads LEFT JOIN results USING (upload_id) WHERE accepted GROUP BY upload_id)
SELECT * FROM uploads LEFT JOIN figures USING (upload_id)
"""
