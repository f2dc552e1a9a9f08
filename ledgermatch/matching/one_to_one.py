"""Assign payments to invoices of the same amount, using each at most once.

The result is equivalent to greedy matching over all pairs ordered by lag, payment id and invoice id,
but candidate pairs are never enumerated. At a given lag, one day's payments can only match one day's
invoices, and both sides use their lowest unmatched ids first. Daily counts therefore determine how
many pairs form at each lag, and ranks within the day determine which records are paired.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from ledgermatch.matching.by_amount import (
    AMOUNT_JOIN_KEYS,
    count_entries_by_day,
    union_dated_entries,
)
from ledgermatch.operators.joins import lookup
from ledgermatch.operators.ordered import OrderedGroups
from ledgermatch.schemas import PAYMENT_WINDOW_DAYS, Ledger


def assign_one_to_one(
    items: Ledger, max_lag: int | None = PAYMENT_WINDOW_DAYS
) -> DataFrame:
    """Match payments to invoices one-to-one until no unmatched pair within ``max_lag`` days remains."""
    entries = union_dated_entries(items)
    group_keys = [*AMOUNT_JOIN_KEYS, "dataset", "day"]

    # Emit each quota for both its payment day and its invoice day. A day has at most one per lag.
    quotas = (
        _compute_pair_quotas(entries, max_lag)
        .selectExpr(
            "*",
            """stack(2, 'payments', payment_day, payments_taken,
                        'invoices', payment_day - lag, invoices_taken) AS (dataset, day, taken)""",
        )
        .groupBy(*group_keys)
        .agg(expr("collect_list(struct(payment_day, lag, taken, pairs)) AS quotas"))
    )
    ranked = (
        OrderedGroups.of(entries, by=group_keys, order=["id"])
        .accumulate(sums={"rank": lit(1)})
        .rows()
    )
    assigned = lookup(ranked, quotas, group_keys, "inner").selectExpr(
        *ranked.columns,
        "inline(filter(quotas, q -> rank - q.taken BETWEEN 1 AND q.pairs))",
    )
    pairs = assigned.groupBy(
        *AMOUNT_JOIN_KEYS, "payment_day", "lag", expr("rank - taken")
    ).agg(
        expr("max(id) FILTER (WHERE dataset = 'payments') AS payment_id"),
        expr("max(id) FILTER (WHERE dataset = 'invoices') AS matched_invoice_id"),
    )
    return pairs.selectExpr(
        "payment_id", "matched_invoice_id", "amount", "lag AS lag_days"
    )


def _compute_pair_quotas(entries: DataFrame, max_lag: int | None) -> DataFrame:
    """Count the ``pairs`` per payment day and lag, and the records already matched on each side."""
    lag_limit = 1 << 31 if max_lag is None else max_lag

    def allocate_quotas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_idx = batch["calendar"].value_parent_indices().to_numpy()
            day, invoice_counts, payment_counts = (
                field.to_numpy() for field in batch["calendar"].flatten().flatten()
            )
            # Pack group and day into one sort key, spacing groups so that matches never cross them.
            sort_key = (group_idx << 33) + day
            invoices_matched = np.zeros_like(invoice_counts)
            payments_matched = np.zeros_like(payment_counts)
            while True:
                # For each day with unmatched payments, find the nearest day on or before it
                # with unmatched invoices.
                payment_idx = np.flatnonzero(payment_counts > payments_matched)
                open_invoice_idx = np.flatnonzero(invoice_counts > invoices_matched)
                nearest = np.searchsorted(open_invoice_idx, payment_idx, "right") - 1
                payment_idx = payment_idx[nearest >= 0]
                invoice_idx = open_invoice_idx[nearest[nearest >= 0]]
                lags = sort_key[payment_idx] - sort_key[invoice_idx]
                if (min_lag := lags.min(initial=lag_limit + 1)) > lag_limit:
                    break
                payment_idx = payment_idx[lags == min_lag]
                invoice_idx = invoice_idx[lags == min_lag]
                pair_counts = np.minimum(
                    payment_counts[payment_idx] - payments_matched[payment_idx],
                    invoice_counts[invoice_idx] - invoices_matched[invoice_idx],
                )
                yield pa.record_batch(
                    {
                        "amount": batch["amount"].take(group_idx[payment_idx]),
                        "currency": batch["currency"].take(group_idx[payment_idx]),
                        "payment_day": day[payment_idx],
                        "lag": np.full(len(payment_idx), min_lag, np.int32),
                        "payments_taken": payments_matched[payment_idx],
                        "invoices_taken": invoices_matched[invoice_idx],
                        "pairs": pair_counts,
                    }
                )
                payments_matched[payment_idx] += pair_counts
                invoices_matched[invoice_idx] += pair_counts

    daily_counts_by_amount = (
        count_entries_by_day(entries)
        .groupBy(*AMOUNT_JOIN_KEYS)
        .agg(
            expr(
                "sort_array(collect_list(struct(day, invoices, payments))) AS calendar"
            )
        )
        .filter("array_max(calendar.invoices) > 0 AND array_max(calendar.payments) > 0")
    )
    return daily_counts_by_amount.mapInArrow(
        allocate_quotas,
        "amount decimal(12,2), currency string, payment_day int, lag int, "
        "payments_taken bigint, invoices_taken bigint, pairs bigint",
    )
