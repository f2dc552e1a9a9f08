"""Match payments by the highest-priority applicable rule, leaving unmatched ones for review.

Tiers, in priority order:

* ``exact``: the payment reference equals an invoice ID.
* ``repaired``: the normalized reference matches exactly one normalized invoice ID.
* ``remittance``: the reference lists invoices that the payment covers exactly.
* ``amount``: among the remaining items, the payment and an invoice are each other's only candidate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count

from ledgermatch.matching.by_amount import (
    get_open_items,
    find_unambiguous_pairs,
    exclude_linked_items,
)
from ledgermatch.matching.by_reference import match_remittances, repair_references
from ledgermatch.operators.reconcile import join_payments_to_invoices
from ledgermatch.schemas import Ledger
from ledgermatch.sources.scratch import materialize, scratch_scope
from ledgermatch.sources.store import Snapshot, TableStore

LINKS_TABLE = "payment_links"
UNMATCHED_TABLE = "unmatched_payments"


def match_in_tiers(store: TableStore, ledger: Ledger) -> Snapshot:
    """Write all payment-invoice links with their tiers, and the unmatched payments, to the store."""
    with store.begin() as txn, scratch_scope(store.spark):
        open_items = get_open_items(ledger)
        reference_links = materialize(
            _build_reference_links(open_items.payments, ledger.invoices)
        )
        remaining_items = exclude_linked_items(open_items, reference_links)
        exact_links = _select_links(
            join_payments_to_invoices(ledger), "invoice_id", "exact"
        )
        amount_links = _select_links(
            find_unambiguous_pairs(remaining_items), "invoice_id", "amount"
        )
        links = txn.replace(
            LINKS_TABLE, exact_links.union(reference_links).union(amount_links)
        )
        txn.replace(
            UNMATCHED_TABLE,
            exclude_linked_items(open_items, links.filter("tier != 'exact'")).payments,
        )
        return txn.commit()


def _build_reference_links(
    unmatched_payments: DataFrame, invoices: DataFrame
) -> DataFrame:
    repaired_matches = repair_references(unmatched_payments, invoices).filter(
        "candidate_count = 1"
    )
    remittance_matches = match_remittances(unmatched_payments, invoices).filter(
        "covers_all"
    )
    links = _select_links(repaired_matches, "matched_invoice_id", "repaired").union(
        _select_links(remittance_matches, "named_invoice_id", "remittance")
    )
    is_repaired = col("tier") == "repaired"
    is_outranked = ~is_repaired & bool_or(is_repaired).over(
        Window.partitionBy("payment_id")
    )
    return (
        links.withColumn("outranked", is_outranked)
        .filter("NOT outranked")
        .drop("outranked")
    )


def _select_links(matches: DataFrame, invoice_id_col: str, tier: str) -> DataFrame:
    return matches.selectExpr(
        "payment_id", f"{invoice_id_col} AS invoice_id", f"'{tier}' AS tier"
    )


def summarize_payment_tiers(snapshot: Snapshot) -> DataFrame:
    """Return one row per payment with its tier, matched invoice count and lowest invoice ID."""
    links = snapshot.read(LINKS_TABLE)
    remittance_matches = (
        links.filter("tier = 'remittance'")
        .groupBy("payment_id", "tier")
        .agg(
            count("*").alias("invoice_count"),
            F.min("invoice_id").alias("matched_invoice_id"),
        )
    )
    single_matches = links.filter("tier != 'remittance'").selectExpr(
        "payment_id", "tier", "1", "invoice_id"
    )
    unmatched = snapshot.read(UNMATCHED_TABLE).selectExpr(
        "payment_id", "'unmatched'", "0", "NULL"
    )
    return remittance_matches.union(single_matches).union(unmatched)
