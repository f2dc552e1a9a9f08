"""Queries that find invoices for orphan and mismatched payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.jobs.tiered_matching import match_in_tiers, summarize_payment_tiers
from ledgermatch.matching import settlements, within_customer
from ledgermatch.matching.accuracy import get_latest_verdicts, evaluate_matchers
from ledgermatch.matching.by_amount import (
    get_matching_results,
    find_nearest_invoices,
    get_open_items,
)
from ledgermatch.matching.by_reference import match_remittances, repair_references
from ledgermatch.matching.one_to_one import assign_one_to_one
from ledgermatch.matching.payers import identify_payers
from ledgermatch.matching.subsets import match_subsets
from ledgermatch.matching.typos import find_typo_candidates
from ledgermatch.operators.reconcile import orphan_payments
from ledgermatch.sources import filesystem
from ledgermatch.sources.scratch import materialize
from ledgermatch.sources.store import TableStore
from ledgermatch.sources.tables import read_ledger, read_table, table_path


def tiered_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's highest-tier match, from exact reference down to amount and date."""
    return summarize_payment_tiers(
        match_in_tiers(TableStore.in_scratch(spark), read_ledger(spark, data_dir))
    )


def orphan_reference_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match orphan payments by reference, normalizing case, punctuation, prefix and O versus 0."""
    ledger = read_ledger(spark, data_dir)
    return repair_references(materialize(orphan_payments(ledger)), ledger.invoices)


def remittance_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the invoices in free-text references and check whether the payment covers them."""
    ledger = read_ledger(spark, data_dir)
    return match_remittances(materialize(orphan_payments(ledger)), ledger.invoices)


def orphan_typo_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match orphan payments to same-amount unpaid invoices at ID edit distance 1 or 2."""
    return find_typo_candidates(get_open_items(read_ledger(spark, data_dir)))


def orphan_amount_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each orphan payment's same-amount unpaid invoices and pick the nearest by date."""
    candidates = find_nearest_invoices(get_open_items(read_ledger(spark, data_dir)))
    return candidates.select(
        "payment_id", "candidate_count", "best_invoice_id", "lag_days"
    )


def orphan_one_to_one_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign orphan payments to unpaid invoices one-to-one by amount and date."""
    return assign_one_to_one(get_open_items(read_ledger(spark, data_dir)))


def orphan_subset_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match payments without a usable reference to subsets of a single customer's invoices.

    Uses the bank's payer notices (``payment_payers``) if that table exists in ``data_dir``.
    """
    return match_subsets(
        read_ledger(spark, data_dir), _read_payer_notices(spark, data_dir)
    )


def _read_payer_notices(spark: SparkSession, data_dir: str) -> DataFrame | None:
    has_notices = filesystem.exists(spark, table_path(data_dir, "payment_payers"))
    return read_table(spark, data_dir, "payment_payers") if has_notices else None


def orphan_payer_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each orphan payment's customer from the payer account's matched payments."""
    notices = read_table(spark, data_dir, "payment_payers")
    return identify_payers(read_ledger(spark, data_dir), notices)


def matching_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each orphan matcher's precision and recall against manual review verdicts."""
    ledger = read_ledger(spark, data_dir)
    results = get_matching_results(ledger)
    open_items = get_open_items(ledger, results)
    subset_matches = match_subsets(
        ledger, _read_payer_notices(spark, data_dir), results
    )
    match_inputs = open_items.payments, ledger.invoices
    matchers = {
        "orphan_reference_repair": (
            repair_references(*match_inputs),
            "matched_invoice_id",
        ),
        "remittance_matching": (match_remittances(*match_inputs), "named_invoice_id"),
        "orphan_amount_candidates": (
            find_nearest_invoices(open_items),
            "best_invoice_id",
        ),
        "orphan_one_to_one_matching": (
            assign_one_to_one(open_items),
            "matched_invoice_id",
        ),
        "orphan_subset_matching": (subset_matches, "matched_invoice_id"),
    }
    proposals = {
        name: df.select("payment_id", invoice_col)
        for name, (df, invoice_col) in matchers.items()
    }
    verdicts = get_latest_verdicts(
        read_table(spark, data_dir, "match_reviews"), *match_inputs
    )
    return evaluate_matchers(proposals, verdicts)


def misapplied_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatched payments that exactly match an unpaid invoice of the same customer."""
    return within_customer.misapplied_payments(read_ledger(spark, data_dir))


def lump_sum_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overpayments whose excess settles the customer's next unpaid invoices."""
    return within_customer.find_lump_sum_payments(read_ledger(spark, data_dir))


def settlement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group invoices and payments connected by references and check whether each group balances."""
    return settlements.settlement_groups(read_ledger(spark, data_dir))
