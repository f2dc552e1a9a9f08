"""Queries that train and save models on historical ledger data, then score later records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgermatch.models import orphan_match, payment_behaviour
from ledgermatch.models.forecast import forecast_receipts
from ledgermatch.models.segments import segment_customers
from ledgermatch.models.unusual import rank_unusual_payments
from ledgermatch.sources.scratch import materialize, scratch_path
from ledgermatch.sources.tables import read_ledger, read_table

INVOICE_CUTOFF = dt.date(2025, 10, 1)
REVIEW_CUTOFF = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)


def late_payment_model(
    spark: SparkSession, data_dir: str, cutoff: dt.date = INVOICE_CUTOFF
) -> DataFrame:
    """Predict the probability of no payment by the due date for invoices from ``cutoff`` onward."""
    ledger = read_ledger(spark, data_dir)
    model_path = scratch_path(spark, "lateness-model")
    payment_behaviour.train_lateness(ledger, cutoff, model_path)
    new_invoices = ledger.invoices.filter(col("invoice_date") >= cutoff)
    return payment_behaviour.score_lateness(new_invoices, model_path)


def days_to_pay_model(
    spark: SparkSession, data_dir: str, cutoff: dt.date = INVOICE_CUTOFF
) -> DataFrame:
    """Predict the days to first payment for invoices from ``cutoff`` onward."""
    ledger = read_ledger(spark, data_dir)
    model_path = scratch_path(spark, "days-to-pay-model")
    payment_behaviour.train_days_to_pay(ledger, cutoff, model_path)
    new_invoices = ledger.invoices.filter(col("invoice_date") >= cutoff)
    return payment_behaviour.score_days_to_pay(new_invoices, model_path)


def orphan_match_model(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = REVIEW_CUTOFF
) -> DataFrame:
    """Train on reviews before ``cutoff`` and predict match probability for the remaining pairs."""
    reviews = read_table(spark, data_dir, "match_reviews")
    model_path = scratch_path(spark, "match-model")
    enriched_pairs = materialize(
        orphan_match.enrich_pairs(reviews, read_ledger(spark, data_dir))
    )
    is_training = col("reviewed_at") < cutoff
    orphan_match.train_match_model(enriched_pairs.filter(is_training), model_path)
    scored_pairs = orphan_match.score_pairs(
        enriched_pairs.filter(~is_training), model_path
    )
    return scored_pairs.select(
        "review_id", "payment_id", "invoice_id", "match_probability"
    )


def cash_receipts_forecast(
    spark: SparkSession, data_dir: str, as_of_date: dt.date = dt.date(2025, 12, 31)
) -> DataFrame:
    """Forecast daily receipts per currency for the four weeks after ``as_of_date``."""
    return forecast_receipts(read_table(spark, data_dir, "raw_payments"), as_of_date)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into four segments by their rates of unpaid, mismatched and late invoices."""
    return segment_customers(read_ledger(spark, data_dir))


def unusual_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all payments by deviation from the customer's typical payment behaviour."""
    return rank_unusual_payments(read_ledger(spark, data_dir))
