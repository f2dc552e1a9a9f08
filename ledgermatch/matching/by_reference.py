"""Match payments to invoices by normalizing or tokenizing the payment reference."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, explode, struct, when

from ledgermatch.functions.money import TOTAL_TYPE, currency_code
from ledgermatch.functions.references import plain_form, reference_words
from ledgermatch.functions.status import classify_status
from ledgermatch.operators.joins import KeyBloomFilter, lookup, semi_join
from ledgermatch.operators.reconcile import to_invoice_side, to_payment_side


def repair_references(orphans: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return the orphan payments whose reference equals an invoice id once both are normalized.

    If exactly one invoice matches, the result includes its id and the status the pair would get.
    ``orphans`` is read several times, so it should be materialized.
    """
    invoice_struct = struct(
        col("invoice_id").alias("matched_invoice_id"),
        col("amount").alias("invoice_amount"),
        col("currency").alias("invoice_currency"),
    )
    normalized_id = plain_form("invoice_id")
    payments = (
        to_payment_side(orphans).withColumn("form", normalized_id).filter("form != ''")
    )
    prefiltered = KeyBloomFilter(payments, "form").candidates(
        invoices.withColumn("form", normalized_id)
    )
    candidates = semi_join(prefiltered, payments, "form")
    candidate_summary = candidates.groupBy("form").agg(
        count("*").alias("candidate_count"),
        when(count("*") == 1, F.min(invoice_struct)).alias("only"),
    )
    matches = lookup(payments, candidate_summary, "form", "inner").select("*", "only.*")
    return matches.select(
        "payment_id",
        col("invoice_id").alias("payment_reference"),
        "candidate_count",
        "matched_invoice_id",
        when(col("candidate_count") == 1, classify_status()).alias("new_status"),
    )


def find_referenced_invoices(orphans: DataFrame, invoices: DataFrame) -> DataFrame:
    """Join each orphan payment to every invoice whose id appears as a token in its reference.

    ``orphans`` is read several times, so it should be materialized.
    """
    tokens = to_payment_side(orphans).withColumn(
        "invoice_id", explode(reference_words("invoice_id"))
    )
    candidate_invoices = KeyBloomFilter(tokens, "invoice_id").candidates(invoices)
    return lookup(tokens, to_invoice_side(candidate_invoices), "invoice_id", "inner")


def match_remittances(orphans: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return the invoices listed in free-text references, and whether the payment equals their total."""
    # All rows for a payment come from a single reference, which bounds the window partition size.
    payment_window = Window.partitionBy("payment_id")
    same_currency = currency_code("invoice_currency") == currency_code(
        "payment_currency"
    )
    invoice_total = F.sum("invoice_amount").over(payment_window)
    total_matches = invoice_total == col("payment_amount")
    return find_referenced_invoices(orphans, invoices).select(
        "payment_id",
        col("invoice_id").alias("named_invoice_id"),
        "invoice_amount",
        count("*").over(payment_window).alias("named_count"),
        invoice_total.cast(TOTAL_TYPE).alias("named_total"),
        (bool_and(same_currency).over(payment_window) & total_matches).alias(
            "covers_all"
        ),
    )
