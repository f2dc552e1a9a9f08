"""Match payments to invoices by amount and date.

Payments and invoices are first aggregated to daily counts. However skewed an amount is, it then has
at most one row per calendar day, and window functions over those rows cover all its payments at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, last, struct, when

from ledgermatch.functions.status import (
    MATCHED,
    MISSING_INVOICE,
    MISSING_PAYMENT,
    STATUS,
    has_status,
)
from ledgermatch.operators.joins import lookup, anti_join
from ledgermatch.operators.reconcile import (
    as_invoices,
    as_payments,
    reconcile,
    trim_currencies,
)
from ledgermatch.schemas import PAYMENT_WINDOW_DAYS, Ledger
from ledgermatch.sources.scratch import materialize

AMOUNT_JOIN_KEYS = ("amount", "currency")


def get_matching_results(ledger: Ledger) -> DataFrame:
    """Materialize reconciliation results so ``get_open_items`` and ``identify_payers`` share one join.

    Open items keep all their columns. Matched rows keep only the payment id, customer id and status.
    """
    results = reconcile(trim_currencies(ledger))
    is_open = has_status(MISSING_PAYMENT) | has_status(MISSING_INVOICE)
    detail_cols = results.drop("payment_id", "customer_id", STATUS).columns
    masked_cols = {name: when(is_open, col(name)) for name in detail_cols}
    return materialize(
        results.filter(is_open | has_status(MATCHED)).withColumns(masked_cols)
    )


def get_open_items(ledger: Ledger, results: DataFrame | None = None) -> Ledger:
    """Return the unpaid invoices and orphan payments, materialized from a single join.

    Args:
        results: precomputed output of ``get_matching_results`` for this ledger, if available.
    """
    results = reconcile(trim_currencies(ledger)) if results is None else results
    is_unpaid = has_status(MISSING_PAYMENT)
    is_orphan = has_status(MISSING_INVOICE)
    open_rows = materialize(results.filter(is_unpaid | is_orphan))
    return Ledger(
        as_invoices(open_rows.filter(is_unpaid)),
        as_payments(open_rows.filter(is_orphan)),
    )


def exclude_linked_items(items: Ledger, links: DataFrame) -> Ledger:
    """Drop the items whose ``payment_id`` or ``invoice_id`` appears in ``links``."""
    return items.map(lambda dataset, df: anti_join(df, links, dataset.key))


def union_dated_entries(
    items: Ledger, join_keys: Sequence[str] = AMOUNT_JOIN_KEYS
) -> DataFrame:
    """Union invoices and payments into rows of ``dataset``, ``id``, epoch ``day`` and ``join_keys``."""
    return items.map(
        lambda dataset, df: df.selectExpr(
            *join_keys,
            f"unix_date({dataset.date_field}) AS day",
            f"{dataset.key} AS id",
        )
    ).stacked()


def count_entries_by_day(
    entries: DataFrame, join_keys: Sequence[str] = AMOUNT_JOIN_KEYS
) -> DataFrame:
    """Count invoices and payments per join key and day, and return the lowest id of each."""
    return entries.groupBy(*join_keys, "day").agg(
        expr("count_if(dataset = 'invoices') AS invoices"),
        expr("count_if(dataset = 'payments') AS payments"),
        expr("min(id) FILTER (WHERE dataset = 'invoices') AS first_invoice"),
        expr("min(id) FILTER (WHERE dataset = 'payments') AS first_payment"),
    )


def find_nearest_invoices(
    items: Ledger,
    join_keys: Sequence[str] = AMOUNT_JOIN_KEYS,
    max_lag: int | None = PAYMENT_WINDOW_DAYS,
) -> DataFrame:
    """For each payment, find invoices with the same ``join_keys`` issued up to ``max_lag`` days earlier.

    Adds ``candidate_count``, and the ``best_invoice_id`` and ``lag_days`` of the latest candidate
    (lowest id on a tie). The same invoice can be selected for several payments.
    """
    lookback_window = _day_ordered_window(join_keys).rangeBetween(
        Window.unboundedPreceding if max_lag is None else -max_lag, Window.currentRow
    )
    daily_counts = count_entries_by_day(
        union_dated_entries(items, join_keys), join_keys
    ).withColumns(
        {
            "candidate_count": F.sum("invoices").over(lookback_window),
            "best": _latest_invoice_day("first_invoice", "day").over(lookback_window),
        }
    )
    daily_matches = daily_counts.filter("payments > 0").selectExpr(
        *join_keys,
        "date_from_unix_date(day) AS payment_date",
        "candidate_count",
        "best.first_invoice AS best_invoice_id",
        "day - best.day AS lag_days",
    )
    return lookup(items.payments, daily_matches, [*join_keys, "payment_date"], "inner")


def find_unambiguous_pairs(
    items: Ledger, max_lag: int = PAYMENT_WINDOW_DAYS
) -> DataFrame:
    """Return the pairs in which the payment and the invoice are each other's only candidate."""
    lookback_window = _day_ordered_window(AMOUNT_JOIN_KEYS).rangeBetween(
        -max_lag, Window.currentRow
    )
    lookahead_window = _day_ordered_window(AMOUNT_JOIN_KEYS).rangeBetween(
        Window.currentRow, max_lag
    )
    return (
        count_entries_by_day(union_dated_entries(items))
        .withColumn("suitors", F.sum("payments").over(lookahead_window))
        .withColumn("candidates", F.sum("invoices").over(lookback_window))
        .withColumn(
            "best",
            _latest_invoice_day("first_invoice", "suitors").over(lookback_window),
        )
        .filter("payments = 1 AND candidates = 1 AND best.suitors = 1")
        .selectExpr("first_payment AS payment_id", "best.first_invoice AS invoice_id")
    )


def _day_ordered_window(partition_cols: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy("day")


def _latest_invoice_day(*columns: str) -> Column:
    return last(when(col("invoices") > 0, struct(*columns)), ignorenulls=True)
