"""DuckDB reference SQL for the history queries."""

from ledgermatch.plans.reports_sql import STATUS_RANK, record_listing_sql, results_sql
from ledgermatch.plans.validation_sql import EXTRACTS_CTES
from ledgermatch.schemas import INVOICES, PAYMENTS, Dataset


def is_usable_sql(dataset: Dataset) -> str:
    """Return a SQL predicate for valid changes: deletes, and upserts with no null fields."""
    all_not_null = " AND ".join(f"{field} IS NOT NULL" for field in dataset.fields)
    return f"coalesce(op = 'delete' OR op = 'upsert' AND {all_not_null}, false)"


def _merge_sql(dataset: Dataset, feed: str) -> str:
    return f"""
    WITH winners AS (
        SELECT DISTINCT ON ({dataset.key}) * FROM {feed} WHERE {is_usable_sql(dataset)}
        ORDER BY changed_at DESC, change_id DESC)
    SELECT * FROM {dataset.table} ANTI JOIN winners USING ({dataset.key})
    UNION ALL
    SELECT {", ".join(dataset.fields)} FROM winners WHERE op = 'upsert'"""


# CTEs for both tables with their change feeds applied.
MERGED_CTES = f"""
merged_invoices AS ({_merge_sql(INVOICES, "invoice_changes")}),
merged_payments AS ({_merge_sql(PAYMENTS, "payment_changes")})"""

_RUNS_CTES = f"""{EXTRACTS_CTES},
runs AS (
    SELECT extract_date, row_number() OVER by_date AS run,
           lead(extract_date) OVER by_date AS next_date
    FROM accepted WINDOW by_date AS (ORDER BY extract_date)),
results AS ({results_sql("typed_invoices", "typed_payments", "extract_date")})"""


def _join_previous_run_sql(table: str, join_keys: str) -> str:
    """Full outer join each run after the first (``n``) to the previous run (``o``)."""
    return f"""
    (SELECT * REPLACE (next_date AS extract_date) FROM {table} JOIN runs USING (extract_date)
     WHERE next_date IS NOT NULL) o
    FULL JOIN (SELECT * FROM {table} JOIN runs USING (extract_date) WHERE run > 1) n
    USING (extract_date, {join_keys})"""


_COMPARED_FIELDS = (
    "invoice_id",
    "customer_id",
    "invoice_date",
    "due_date",
    "payment_date",
    "amount",
    "currency",
    "payment_method",
)
_CHANGED_FIELD_EXPRS = ", ".join(
    f"if(o.{name} != n.{name}, '{name}', NULL)" for name in _COMPARED_FIELDS
)

SNAPSHOT_CHANGES = f"""
WITH {_RUNS_CTES}
SELECT extract_date, dataset, record_key,
       CASE WHEN o.run IS NULL THEN 'added' WHEN n.run IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       nullif(concat_ws(',', {_CHANGED_FIELD_EXPRS}), '') AS changed_fields
FROM {_join_previous_run_sql("typed", "dataset, record_key")}
WHERE change_type != 'changed' OR changed_fields IS NOT NULL
"""

STATUS_TRANSITIONS = f"""
WITH {_RUNS_CTES},
statuses AS (
    SELECT extract_date, invoice_id, arg_min(reconciliation_status, list_position(
        ['missing_invoice', 'missing_payment', 'currency_mismatch', 'amount_mismatch', 'matched'],
        reconciliation_status)) AS status
    FROM results GROUP BY ALL)
SELECT extract_date, coalesce(o.status, 'absent') AS old_status,
       coalesce(n.status, 'absent') AS new_status, count(*) AS id_count
FROM {_join_previous_run_sql("statuses", "invoice_id")}
GROUP BY ALL
"""

EXCEPTION_REGISTER = f"""
WITH {_RUNS_CTES},
sightings AS (
    SELECT *, run - row_number() OVER (PARTITION BY invoice_id, payment_id, reconciliation_status
                                       ORDER BY run) AS series
    FROM results JOIN runs USING (extract_date) WHERE reconciliation_status != 'matched')
SELECT invoice_id, payment_id, min(extract_date) AS opened_on, reconciliation_status,
       count(*)::INT AS runs_open, last(next_date ORDER BY run) AS resolved_on
FROM sightings GROUP BY invoice_id, payment_id, reconciliation_status, series
"""

WEEKLY_RECONCILIATION_CYCLE = f"""
WITH {_RUNS_CTES},
detail AS (
    SELECT row_number() OVER (ORDER BY {STATUS_RANK}, invoice_id, payment_id) AS report_row,
           * EXCLUDE (extract_date)
    FROM results WHERE extract_date = (SELECT max(extract_date) FROM runs))
SELECT d.*, opened_on, runs_open
FROM detail d LEFT JOIN (FROM ({EXCEPTION_REGISTER}) WHERE resolved_on IS NULL) r
ON d.invoice_id = r.invoice_id AND d.payment_id IS NOT DISTINCT FROM r.payment_id
   AND d.reconciliation_status = r.reconciliation_status
"""

MERGE_LEDGER_CHANGES = (
    f"WITH {MERGED_CTES} {record_listing_sql('merged_invoices', 'merged_payments')}"
)

INCREMENTAL_RECONCILIATION = f"""
WITH {MERGED_CTES}
SELECT coalesce(o.invoice_id, n.invoice_id) AS invoice_id,
       coalesce(o.payment_id, n.payment_id) AS payment_id,
       o.reconciliation_status AS old_status, n.reconciliation_status AS new_status,
       o.amount_difference AS old_difference, n.amount_difference AS new_difference
FROM ({results_sql("raw_invoices", "raw_payments")}) o
FULL JOIN ({results_sql("merged_invoices", "merged_payments")}) n
  ON o.invoice_id = n.invoice_id AND o.payment_id IS NOT DISTINCT FROM n.payment_id
WHERE old_status IS DISTINCT FROM new_status OR old_difference IS DISTINCT FROM new_difference
"""

INVOICE_HISTORY = f"""
WITH events AS (
    SELECT *, if(op = 'upsert', [customer_id, invoice_date::TEXT, due_date::TEXT, amount::TEXT,
                                 rtrim(currency, ' ')], []) AS state
    FROM (SELECT DISTINCT * FROM invoice_changes WHERE {is_usable_sql(INVOICES)}
          UNION ALL BY NAME
          SELECT 'upsert' AS op, * FROM raw_invoices)),
effective AS (
    SELECT * FROM events
    QUALIFY state != coalesce(lag(state) OVER (
        PARTITION BY invoice_id ORDER BY changed_at NULLS FIRST, change_id), []))
SELECT invoice_id, (sum((op = 'upsert')::INT) OVER in_order)::INT AS version_number,
       changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to,
       {", ".join(INVOICES.value_fields)}
FROM effective
WINDOW in_order AS (PARTITION BY invoice_id ORDER BY changed_at NULLS FIRST, change_id)
QUALIFY op = 'upsert'
"""

CLOSED_PERIOD_ADJUSTMENTS = f"""
WITH {MERGED_CTES},
both_states AS (
    SELECT false AS is_after, * FROM ({record_listing_sql("raw_invoices", "raw_payments")})
    UNION ALL
    SELECT true, * FROM ({record_listing_sql("merged_invoices", "merged_payments")}))
SELECT dataset, date_trunc('month', record_date)::DATE AS month_start,
       rtrim(currency, ' ') AS currency,
       count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after,
       coalesce(sum(amount) FILTER (NOT is_after), 0) AS amount_before,
       coalesce(sum(amount) FILTER (is_after), 0) AS amount_after,
       amount_after - amount_before AS adjustment
FROM both_states WHERE record_date < DATE '2026-02-01'
GROUP BY 1, 2, 3 HAVING rows_before != rows_after OR adjustment != 0
"""
