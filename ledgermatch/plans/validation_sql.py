"""Validation rules for the stored tables in plain DuckDB SQL."""


def _date(column: str) -> str:
    return f"""CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     AND {column} >= '0001' THEN try_cast({column} AS DATE) END"""


_IS_NUMBER = r"regexp_full_match(amount, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
_EXACT_AMOUNT = f"CASE WHEN {_IS_NUMBER} THEN try_cast(amount AS DECIMAL(38, 18)) END"
_ROUNDED_AMOUNT = f"try_cast(round({_EXACT_AMOUNT}, 2) AS DECIMAL(12, 2))"
_CURRENCY = (
    "CASE WHEN length(rtrim(currency, ' ')) <= 3 THEN rpad(currency, 3, ' ') END"
)


def typed_tables_sql(invoices: str, payments: str) -> str:
    """Build CTEs that cast the raw invoice and payment relations to their stored types."""
    return f"""
typed_invoices AS (
    SELECT *, invoice_id AS record_key,
           invoice_id IS NULL OR customer_id IS NULL OR invoice_date IS NULL OR due_date IS NULL
           OR amount IS NULL OR currency IS NULL AS is_faulty
    FROM (SELECT * REPLACE ({_date("invoice_date")} AS invoice_date,
                            {_date("due_date")} AS due_date,
                            {_ROUNDED_AMOUNT} AS amount, {_CURRENCY} AS currency)
          FROM (SELECT *, {_EXACT_AMOUNT} AS exact_amount FROM {invoices}))),
typed_payments AS (
    SELECT *, payment_id AS record_key,
           payment_id IS NULL OR invoice_id IS NULL OR payment_date IS NULL OR amount IS NULL
           OR currency IS NULL OR payment_method IS NULL AS is_faulty
    FROM (SELECT * REPLACE ({_date("payment_date")} AS payment_date,
                            {_ROUNDED_AMOUNT} AS amount, {_CURRENCY} AS currency)
          FROM (SELECT *, {_EXACT_AMOUNT} AS exact_amount FROM {payments}))),
typed AS (
    SELECT 'invoices' AS dataset, * FROM typed_invoices
    UNION ALL BY NAME
    SELECT 'payments' AS dataset, * FROM typed_payments)"""


# CTEs for the raw and typed extract records, and the accepted extract dates.
EXTRACTS_CTES = f"""
written AS (
    SELECT 'invoices' AS dataset, invoice_id AS record_key, * FROM invoice_extracts
    UNION ALL BY NAME
    SELECT 'payments' AS dataset, payment_id AS record_key, * FROM payment_extracts),
{typed_tables_sql("invoice_extracts", "payment_extracts")},
accepted AS (
    SELECT extract_date FROM typed GROUP BY extract_date
    HAVING NOT bool_or(is_faulty) AND count(*) = count(DISTINCT (dataset, record_key)))"""

# CTE that unpivots each extract record into one row per field.
FIELDS_CTE = """
fields AS (
    SELECT 'invoices' AS dataset, record_id, extract_date, invoice_id AS record_key,
           unnest(['invoice_id', 'customer_id', 'invoice_date', 'due_date', 'amount', 'currency'])
               AS field_name,
           unnest([invoice_id, customer_id, invoice_date, due_date, amount, currency])
               AS field_value
    FROM invoice_extracts
    UNION ALL
    SELECT 'payments', record_id, extract_date, payment_id,
           unnest(['payment_id', 'invoice_id', 'payment_date', 'amount', 'currency',
                   'payment_method']),
           unnest([payment_id, invoice_id, payment_date, amount, currency, payment_method])
    FROM payment_extracts)"""

EXTRACT_VERDICTS = f"""
WITH {EXTRACTS_CTES}
SELECT extract_date, count(*) FILTER (is_faulty) AS faulty_records,
       count(DISTINCT (dataset, record_key)) FILTER (copies > 1) AS repeated_keys,
       extract_date IN (FROM accepted) AS accepted
FROM (SELECT *, count(record_key) OVER (PARTITION BY extract_date, dataset, record_key) AS copies
      FROM typed)
GROUP BY extract_date
"""

MISSING_VALUES = f"""
WITH {FIELDS_CTE}
SELECT dataset, record_id, field_name, extract_date, record_key
FROM fields WHERE field_value IS NULL
"""

# The validation rule that ``field_value`` violates, given its ``field_name``. The query must also
# alias ``field_value`` as ``amount`` and ``currency``.
VIOLATED_RULE = f"""
    CASE WHEN field_name LIKE '%date' AND {_date("field_value")} IS NULL THEN 'bad_date'
         WHEN field_name = 'amount' AND NOT {_IS_NUMBER} THEN 'bad_amount'
         WHEN field_name = 'amount' AND {_ROUNDED_AMOUNT} IS NULL THEN 'amount_overflow'
         WHEN field_name = 'currency' AND {_CURRENCY} IS NULL THEN 'long_currency' END"""

INVALID_VALUES = f"""
WITH {FIELDS_CTE}
SELECT dataset, record_id, field_name, extract_date, field_value, {VIOLATED_RULE} AS rule
FROM (SELECT *, field_value AS amount, field_value AS currency FROM fields)
WHERE field_value IS NOT NULL AND rule IS NOT NULL
"""

DUPLICATE_KEYS = f"""
WITH {EXTRACTS_CTES}
SELECT extract_date, dataset, record_key, count(*) AS copies,
       count(DISTINCT [invoice_id, customer_id, invoice_date, due_date, payment_date, amount,
                       currency, payment_method]) AS versions,
       min(record_id) AS first_record_id
FROM written WHERE record_key IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

KEY_COUNTS = f"""
WITH {EXTRACTS_CTES}
SELECT extract_date, dataset, count(*) AS record_count, count(*) - count(record_key) AS null_keys,
       count(DISTINCT record_key) AS distinct_keys, distinct_keys = record_count AS keys_unique
FROM written GROUP BY extract_date, dataset
"""

ROUNDING_DIFFERENCES = f"""
WITH {EXTRACTS_CTES}
SELECT dataset, record_id, extract_date, exact_amount AS source_amount, amount AS stored_amount,
       amount - exact_amount AS rounding_difference
FROM typed WHERE amount != exact_amount
"""
