"""Infer the customer of an orphan payment from the matched payments of the same bank account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, nullif

from ledgermatch.functions.status import MATCHED, MISSING_INVOICE, has_status
from ledgermatch.operators.joins import lookup
from ledgermatch.operators.reconcile import classify_payments
from ledgermatch.schemas import Ledger
from ledgermatch.sources.scratch import materialize


def identify_payers(
    ledger: Ledger, notices: DataFrame, results: DataFrame | None = None
) -> DataFrame:
    """Return each orphan payment with its ``payer_account`` and that account's inferred customer.

    A payment's account comes from its latest notice. An account's evidence is its payments matched
    to invoices that have a customer, and it is attributed to the customer with more than half of
    them. An account shared by many customers, such as a card processor's, gets a null customer.

    Args:
        results: precomputed output of ``get_matching_results`` for this ledger, if available.
    """
    classified = (
        classify_payments(ledger)
        if results is None
        else results.dropna(subset="payment_id")
    )
    latest_account = max_by("payer_account", "notice_id")
    accounts = notices.groupBy("payment_id").agg(
        nullif(latest_account, lit("")).alias("payer_account")
    )
    is_evidence = has_status(MATCHED) & (col("customer_id") != "")
    payments = materialize(
        classified.filter(is_evidence | has_status(MISSING_INVOICE))
        .select("payment_id", "customer_id")
        .join(accounts, "payment_id", "left")
    )
    account_stats = (
        payments.dropna()
        .groupBy("payer_account", "customer_id")
        .count()
        .groupBy("payer_account")
        .agg(
            max_by("customer_id", "count").alias("top_customer"),
            F.sum("count").alias("evidence"),
            F.max("count").alias("top"),
        )
    )
    return lookup(
        payments.filter("customer_id IS NULL"), account_stats, "payer_account"
    ).selectExpr(
        "payment_id",
        "payer_account",
        "if(2 * top > evidence, top_customer, NULL) AS customer_id",
        "zeroifnull(evidence) AS evidence_count",
        "zeroifnull(top) AS top_count",
    )
