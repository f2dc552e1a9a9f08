"""Predict the match probability of candidate payment-invoice pairs from manual review labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    datediff,
    isnotnull,
    levenshtein,
    lit,
)

from ledgermatch.functions.references import plain_form, reference_words
from ledgermatch.models import logistic
from ledgermatch.operators.joins import lookup
from ledgermatch.operators.reconcile import (
    to_invoice_side,
    to_payment_side,
    trim_currencies,
)
from ledgermatch.schemas import PAYMENT_WINDOW_DAYS, Ledger


def enrich_pairs(pairs: DataFrame, ledger: Ledger) -> DataFrame:
    """Inner-join pairs to their ledger records on ``payment_id`` and ``invoice_id``."""
    invoices, payments = trim_currencies(ledger)
    referenced_ids = (
        payments.select("invoice_id").distinct().withColumn("is_quoted", lit(True))
    )
    invoices = to_invoice_side(invoices).join(referenced_ids, "invoice_id", "left")
    payments = to_payment_side(payments).withColumnRenamed("invoice_id", "reference")
    return lookup(
        lookup(pairs, payments, "payment_id", "inner"), invoices, "invoice_id", "inner"
    )


def _build_features() -> dict[str, Column]:
    lag = datediff("payment_date", "invoice_date")
    normalised_ref = plain_form("reference")
    normalised_id = plain_form("invoice_id")
    same_amount = col("payment_amount") == col("invoice_amount")
    no_reference = ~col("reference").rlike("[1-9]")
    return {
        "same_amount": same_amount,
        "same_amount_with_cents": same_amount & (col("invoice_amount") % 1 != 0),
        "same_amount_and_no_reference": same_amount & no_reference,
        "payment_is_larger": col("payment_amount") > col("invoice_amount"),
        "same_currency": col("payment_currency") == col("invoice_currency"),
        "paid_before_issue": lag < 0,
        "paid_after_usual_span": lag > PAYMENT_WINDOW_DAYS,
        "no_reference": no_reference,
        "same_plain_form": normalised_ref == normalised_id,
        "reference_is_a_typo_away": levenshtein(normalised_ref, normalised_id, 2) > 0,
        "reference_names_invoice": array_contains(
            reference_words("reference"), col("invoice_id")
        ),
        "invoice_has_own_payment": isnotnull("is_quoted"),
    }


def train_match_model(labelled_pairs: DataFrame, path: str) -> None:
    """Train on enriched pairs with an ``is_match`` label, and save the model to a new path."""
    logistic.train(
        labelled_pairs.filter("is_match IS NOT NULL"),
        _build_features(),
        col("is_match"),
        path,
    )


def score_pairs(enriched_pairs: DataFrame, path: str) -> DataFrame:
    """Add the ``match_probability`` predicted by a saved model to enriched pairs."""
    return enriched_pairs.withColumn(
        "match_probability", logistic.predict_probability(_build_features(), path)
    )
