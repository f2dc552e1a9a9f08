"""Incrementally reconcile only the rows affected by a set of changes.

The affected result rows are those for changed payments, those for payments of changed invoices,
and any ``missing_payment`` rows that either can add or remove. A new payment to an invoice with
many payments therefore recomputes one row rather than all of that invoice's rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

from ledgermatch.functions.money import amount_difference
from ledgermatch.functions.status import STATUS
from ledgermatch.operators import reports
from ledgermatch.operators.changes import (
    is_usable,
    get_upserted_records,
    winning_changes,
)
from ledgermatch.operators.joins import KeyBloomFilter, lookup, salted_join, anti_join
from ledgermatch.operators.reconcile import as_results, to_invoice_side, to_payment_side
from ledgermatch.schemas import INVOICES, PAYMENTS, Dataset, Ledger
from ledgermatch.sources.scratch import materialize, materialize_all

RESULT_KEY = ("invoice_id", "payment_id")


class ResultDelta(NamedTuple):
    """Result rows to retract (``before``) and the rows that replace them (``after``)."""

    before: DataFrame
    after: DataFrame

    def apply_to_summary(self, summary: DataFrame) -> DataFrame:
        """Return the totals by status after applying this delta to ``summary``."""
        retractions = reports.totals_by(self.before, STATUS).selectExpr(
            STATUS, "-row_count", "-invoice_total", "-payment_total"
        )
        adjustments = reports.totals_by(self.after, STATUS).union(retractions)
        totals = adjustments.unionByName(summary.select(*adjustments.columns))
        return (
            totals.groupBy(STATUS)
            .agg(*reports.combined_total_aggregates())
            .filter("row_count > 0")
        )

    def differences(self) -> DataFrame:
        """Return rows that were added or removed, or whose status or amount difference changed."""
        old, new = (
            df.select(
                _result_key_struct(),
                col(STATUS).alias(f"{prefix}_status"),
                amount_difference().alias(f"{prefix}_difference"),
            )
            for prefix, df in zip(("old", "new"), self)
        )
        return (
            old.join(new, "identity", "full")
            .filter(
                "NOT (old_status <=> new_status AND old_difference <=> new_difference)"
            )
            .select(
                "identity.*",
                "old_status",
                "new_status",
                "old_difference",
                "new_difference",
            )
        )


def compute_result_delta(
    ledger: Ledger, changes: Ledger, earlier: Ledger | None = None
) -> ResultDelta:
    """Compute how ``changes``, the latest usable change per key, affect a ledger's results.

    The ledger is only scanned and filtered by the changed keys, so the reconciliation work is
    proportional to the changes.

    Args:
        earlier: a log of changes that have taken effect but were not written into ``ledger``.
    """
    logs = earlier and earlier.map(lambda dataset, log: log.filter(is_usable(dataset)))

    def get_current_candidates(
        dataset: Dataset, key_filter: KeyBloomFilter
    ) -> DataFrame:
        """Return current records whose primary key passes the filter, including false positives."""
        records = key_filter.candidates(ledger.side(dataset))
        if logs is None:
            return records
        history = key_filter.candidates(logs.side(dataset))
        unchanged = anti_join(records, history, dataset.key)
        return unchanged.unionByName(
            get_upserted_records(dataset, winning_changes(dataset, history))
        )

    def get_unchanged_payments(invoice_ids: DataFrame) -> DataFrame:
        """Return unchanged payments for ``invoice_ids``, plus any Bloom filter false positives."""
        invoice_filter = KeyBloomFilter(invoice_ids, "invoice_id")
        stored = superseded_filter.lookup(
            invoice_filter.candidates(ledger.payments), "left_anti"
        )
        if logs is None:
            return stored
        # Use each payment's full history, since a later change may reassign it to another invoice.
        history = KeyBloomFilter(
            invoice_filter.candidates(logs.payments), "payment_id"
        ).candidates(logs.payments)
        logged = get_upserted_records(PAYMENTS, winning_changes(PAYMENTS, history))
        return stored.unionByName(
            lookup(logged, changed_payment_ids, "payment_id", "left_anti")
        )

    changed_invoice_ids, changed_payment_ids = changes.map(
        lambda dataset, df: df.select(dataset.key)
    )
    superseded_ids = changed_payment_ids
    if logs is not None:
        superseded_ids = changed_payment_ids.union(logs.payments.select("payment_id"))
    superseded_filter = KeyBloomFilter(superseded_ids, "payment_id")

    candidate_payments = get_current_candidates(
        PAYMENTS, KeyBloomFilter(changed_payment_ids, "payment_id")
    )
    old_payments, unchanged_payments = materialize_all(
        lookup(candidate_payments, changed_payment_ids, "payment_id", "left_semi"),
        lookup(
            get_unchanged_payments(changed_invoice_ids),
            changed_invoice_ids,
            "invoice_id",
            "left_semi",
        ),
    )
    new_payments = get_upserted_records(PAYMENTS, changes.payments)
    referenced_ids = old_payments.select("invoice_id").union(
        new_payments.select("invoice_id")
    )
    candidate_invoices = get_current_candidates(
        INVOICES,
        KeyBloomFilter(changed_invoice_ids.union(referenced_ids), "invoice_id"),
    )
    affected_ids = _get_affected_invoice_ids(
        changed_invoice_ids, referenced_ids, get_unchanged_payments(referenced_ids)
    )
    old_invoices = materialize(candidate_invoices.join(affected_ids, "invoice_id"))
    new_invoices = old_invoices.filter("NOT is_changed").unionByName(
        get_upserted_records(INVOICES, changes.invoices), allowMissingColumns=True
    )
    return ResultDelta(
        before=_reconcile_affected_rows(
            old_invoices, unchanged_payments.union(old_payments)
        ),
        after=_reconcile_affected_rows(
            new_invoices, unchanged_payments.union(new_payments)
        ),
    )


def _get_affected_invoice_ids(
    changed_ids: DataFrame, referenced_ids: DataFrame, unchanged_payments: DataFrame
) -> DataFrame:
    """Return the ids of invoices that changed or are referenced by a changed payment.

    ``stays_paid`` flags unchanged invoices that still have at least one unchanged payment.
    """
    tagged_ids = (
        changed_ids.selectExpr("invoice_id", "true AS changed", "false AS steady")
        .union(referenced_ids.selectExpr("invoice_id", "false", "false"))
        .union(unchanged_payments.selectExpr("invoice_id", "false", "true"))
    )
    flags = tagged_ids.groupBy("invoice_id").agg(
        expr("bool_or(changed) AS is_changed"),
        expr("bool_or(steady) AND NOT bool_or(changed) AS stays_paid"),
        expr("bool_or(NOT steady) AS is_touched"),
    )
    return flags.filter("is_touched").drop("is_touched")


def _reconcile_affected_rows(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    sides = to_payment_side(payments), to_invoice_side(invoices)
    joined = salted_join(*sides, "invoice_id", "full", fact_id="payment_id")
    return as_results(joined.filter("payment_id IS NOT NULL OR stays_paid IS NOT TRUE"))


def _result_key_struct() -> Column:
    return struct(*RESULT_KEY).alias("identity")
