"""Reconciliation reports: sorted detail rows, and counts and amounts by status."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    struct,
    trunc,
    when,
    zeroifnull,
)

from ledgermatch.functions import csv_text
from ledgermatch.functions.money import TOTAL_TYPE, result_currency, total
from ledgermatch.functions.status import (
    DISPLAY_LABELS,
    MATCHED,
    MISSING_INVOICE,
    MISSING_PAYMENT,
    STATUS,
    has_status,
    is_exception,
    status_rank,
)
from ledgermatch.operators.ordered import with_row_number
from ledgermatch.operators.reconcile import (
    filter_as_of,
    classify_payments,
    reconcile,
    with_difference,
)
from ledgermatch.schemas import DETAIL_FIELDS, Ledger

CSV_HEADER = csv_text.build_header_line(DETAIL_FIELDS)


def sort_for_report(detail: DataFrame) -> DataFrame:
    """Sort by status rank, then invoice id, then payment id."""
    return detail.orderBy(status_rank(), "invoice_id", asc_nulls_last("payment_id"))


def detail_report(results: DataFrame) -> DataFrame:
    """Return all result rows with their amount difference, sorted and numbered in report order."""
    return with_row_number(sort_for_report(with_difference(results)), "report_row")


def exceptions(results: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the detail rows with any status other than matched."""
    return with_difference(results.filter(is_exception()), scope)


def to_csv_lines(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the ``keep`` columns and each row serialized as ``csv_line`` in ``CSV_HEADER`` order.

    Columns not in the header are dropped, and missing columns are written as empty fields.
    """
    return df.select(
        *keep, csv_text.csv_line(df.schema, DETAIL_FIELDS).alias("csv_line")
    )


def totals_by(results: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count result rows and sum invoice and payment amounts per group.

    Currencies are not converted, and an invoice with two payments is counted twice.
    """
    return results.groupBy(*group_cols).agg(
        count("*").alias("row_count"),
        total("invoice_amount").alias("invoice_total"),
        total("payment_amount").alias("payment_total"),
    )


def combined_total_aggregates() -> list[Column]:
    """Return aggregate expressions that roll up ``totals_by`` rows and compute the difference."""
    invoice_total = total("invoice_total")
    payment_total = total("payment_total")
    return [
        zeroifnull(F.sum("row_count")).alias("row_count"),
        invoice_total.alias("invoice_total"),
        payment_total.alias("payment_total"),
        (payment_total - invoice_total).cast(TOTAL_TYPE).alias("difference"),
    ]


def status_summary(results: DataFrame) -> DataFrame:
    """Return row counts and amount totals for each status present, in report order."""
    return _with_rank_and_difference(totals_by(results, STATUS))


def summary_from_exceptions(
    exception_rows: DataFrame, payments: DataFrame
) -> DataFrame:
    """Build the status summary from precomputed exceptions, avoiding a second join.

    Any payment that is not an exception is matched, so its invoice amount equals its own amount.
    """
    reversals = exception_rows.filter("payment_id IS NOT NULL").selectExpr(
        "-1", "-payment_amount"
    )
    matched = (
        payments.selectExpr("1 AS rows", "amount")
        .union(reversals)
        .agg(
            lit(MATCHED), F.sum("rows").alias("rows"), total("amount"), total("amount")
        )
    )
    return _with_rank_and_difference(
        totals_by(exception_rows, STATUS).union(matched.filter("rows > 0"))
    )


def _with_rank_and_difference(totals: DataFrame) -> DataFrame:
    return totals.select(
        STATUS,
        status_rank().alias("status_rank"),
        "row_count",
        "invoice_total",
        "payment_total",
        (col("payment_total") - col("invoice_total"))
        .cast(TOTAL_TYPE)
        .alias("difference"),
    ).orderBy("status_rank")


def count_per_status(statuses: Sequence[str] = tuple(DISPLAY_LABELS)) -> list[Column]:
    """Return a ``<status>_rows`` count expression for each status."""
    return [count_if(has_status(status)).alias(f"{status}_rows") for status in statuses]


def status_counts(results: DataFrame) -> DataFrame:
    """Return the label and row count (0 if absent) of all five statuses, in display order."""
    status_structs = [
        struct(
            lit(status).alias(STATUS),
            lit(rank).alias("display_rank"),
            lit(label).alias("status_label"),
            zeroifnull(F.max(when(has_status(status), col("count")))).alias(
                "row_count"
            ),
        )
        for rank, (status, label) in enumerate(DISPLAY_LABELS.items(), start=1)
    ]
    counts = results.groupBy(STATUS).count()
    return counts.agg(array(*status_structs).alias("statuses")).select(
        inline("statuses")
    )


def headline_counts(ledger: Ledger) -> DataFrame:
    """Return a single row with the ledger's invoice, payment and exception counts."""
    result_flags = reconcile(ledger).select(
        "payment_id", is_exception().alias("is_exception")
    )
    invoice_flags = ledger.invoices.select(lit(True).alias("is_invoice"))
    return result_flags.unionByName(invoice_flags, allowMissingColumns=True).agg(
        count("is_invoice").alias("invoice_count"),
        count("payment_id").alias("payment_count"),
        count_if("is_exception").alias("exception_count"),
    )


def summary_breakdown(results: DataFrame) -> DataFrame:
    """Cube the summary by month, currency and status; null marks a rolled-up dimension.

    The cube runs over pre-aggregated totals, so result rows are aggregated once, not eight times.
    """
    month = trunc(coalesce("invoice_date", "payment_date"), "month").alias(
        "month_start"
    )
    dimensions = ["month_start", "currency", STATUS]
    base_totals = totals_by(results, month, result_currency().alias("currency"), STATUS)
    cube = base_totals.cube(*dimensions).agg(*combined_total_aggregates())
    # A cube over empty input has no grand total, so add a placeholder row with null dimensions.
    grand_total = results.sparkSession.sql("SELECT 0L AS row_count")
    with_grand_total = cube.unionByName(grand_total, allowMissingColumns=True)
    return with_grand_total.groupBy(*dimensions).agg(*combined_total_aggregates())


def summary_as_of(ledger: Ledger, cutoffs: Sequence[dt.date]) -> DataFrame:
    """Return the point-in-time status summary for each cutoff date, without a join per cutoff.

    Each result row has a validity interval: a payment is an orphan until its invoice is issued and
    paired from then on, and an invoice is unpaid until its first payment. Rows are aggregated by
    interval, and only those totals are exploded across the cutoffs they cover.
    """
    invoices, payments = filter_as_of(ledger, max(cutoffs))
    payment_intervals = classify_payments(Ledger(invoices, payments)).selectExpr(
        f"""stack(2,
            '{MISSING_INVOICE}', payment_date, invoice_date, NULL,
            {STATUS}, if(payment_date > invoice_date, payment_date, invoice_date), NULL,
                invoice_amount
        ) AS ({STATUS}, since, until, invoice_amount)""",
        "payment_amount",
    )
    first_payments = payments.groupBy("invoice_id").agg(
        F.min("payment_date").alias("until")
    )
    unpaid_intervals = invoices.join(first_payments, "invoice_id", "left").selectExpr(
        f"'{MISSING_PAYMENT}' AS {STATUS}",
        "invoice_date AS since",
        "until",
        "amount AS invoice_amount",
    )
    intervals = payment_intervals.unionByName(
        unpaid_intervals, allowMissingColumns=True
    ).filter("since IS NOT NULL AND (until IS NULL OR since < until)")

    def is_in_interval(cutoff: Column) -> Column:
        return (cutoff >= col("since")) & (isnull("until") | (cutoff < col("until")))

    cutoff_date = explode(F.filter(lit(sorted(set(cutoffs))), is_in_interval))
    totals = totals_by(intervals, STATUS, "since", "until").withColumn(
        "cutoff_date", cutoff_date
    )
    return totals.groupBy("cutoff_date", STATUS).agg(*combined_total_aggregates())


def list_records(ledger: Ledger) -> DataFrame:
    """Union invoices and payments into one schema, filling missing columns with null."""
    keyed = ledger.map(
        lambda dataset, df: df.selectExpr(
            "*", f"{dataset.key} AS record_key", f"{dataset.date_field} AS record_date"
        )
    )
    return keyed.stacked().select(
        "dataset",
        "record_key",
        "invoice_id",
        "customer_id",
        "record_date",
        "due_date",
        "amount",
        "currency",
        "payment_method",
    )
