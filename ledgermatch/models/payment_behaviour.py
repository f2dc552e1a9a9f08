"""Predict late payment and days to pay from each customer's payment history.

Few customers have enough invoices for a reliable estimate, so both models shrink per-customer
estimates towards the global one. Shrinkage decreases as a customer's invoice count grows, and new
customers get the global estimate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    lit,
    log,
    percentile,
    when,
    zeroifnull,
)

from ledgermatch.models import logistic
from ledgermatch.operators.joins import lookup
from ledgermatch.operators.reconcile import filter_as_of
from ledgermatch.schemas import DEFAULT_TERM_DAYS, Ledger
from ledgermatch.sources.scratch import materialize

# Prior strength: the global estimate counts as this many of a customer's own invoices.
LATENESS_PRIOR = 4
LAG_PRIOR = 1

# Invoices issued shortly before the cutoff are right-censored: only those paid quickly have a lag.
# Older invoices don't have that bias, so they get a higher weight.
MATURITY_DAYS = 60
MATURE_WEIGHT = 4


def _build_payment_history(ledger: Ledger, cutoff: dt.date) -> DataFrame:
    """Return invoices issued before the cutoff, with their first payment date before it, if any."""
    invoices, payments = filter_as_of(ledger, cutoff - dt.timedelta(days=1))
    first_payments = payments.groupBy("invoice_id").agg(
        F.min("payment_date").alias("first_paid")
    )
    return invoices.join(first_payments, "invoice_id", "left").drop(
        "invoice_id", "currency"
    )


def _payment_term_days() -> Column:
    """Return the days from issue to due date, clipping implausible values at both ends."""
    return expr("greatest(-1, least(datediff(due_date, invoice_date), 120))")


def _lateness_features(late_count: Column, invoice_count: Column) -> dict[str, Column]:
    global_rate = col("common_late_share")
    smoothed_rate = (late_count + LATENESS_PRIOR * global_rate) / (
        invoice_count + LATENESS_PRIOR
    )
    return {
        "customer_log_odds": log(smoothed_rate / (1 - smoothed_rate)),
        "term_in_months": _payment_term_days() / 30,
        "due_before_issue": _payment_term_days() < 0,
    }


def train_lateness(ledger: Ledger, cutoff: dt.date, path: str) -> None:
    """Train a classifier for invoices with no payment by their due date; save it to a new path."""
    examples = materialize(
        _build_payment_history(ledger, cutoff)
        .filter(col("due_date") < cutoff)
        .withColumn("is_late", expr("if(first_paid <= due_date, 0, 1)"))
    )
    customer_stats = examples.groupBy("customer_id").agg(
        F.sum("is_late").alias("late"), count("*").alias("seen")
    )
    customer_stats.write.parquet(f"{path}/customers")

    # Leave-one-out counts avoid target leakage: an invoice's own label is unknown when scoring.
    features = _lateness_features(col("late") - col("is_late"), col("seen") - 1)
    logistic.train(
        _with_customer_history(examples, path),
        features,
        col("is_late"),
        f"{path}/regression",
    )


def score_lateness(invoices: DataFrame, path: str) -> DataFrame:
    """Predict each invoice's probability of no payment by its due date, using a saved model."""
    features = _lateness_features(zeroifnull("late"), zeroifnull("seen"))
    probability = logistic.predict_probability(features, f"{path}/regression")
    return _with_customer_history(invoices, path).select(
        "invoice_id", "customer_id", probability.alias("late_probability")
    )


def _with_customer_history(invoices: DataFrame, path: str) -> DataFrame:
    customer_stats = invoices.sparkSession.read.parquet(f"{path}/customers")
    global_rate = customer_stats.selectExpr(
        "(nvl(sum(late), 0) + 1) / (nvl(sum(seen), 0) + 2)"
    ).first()[0]
    return lookup(invoices, customer_stats, "customer_id").withColumn(
        "common_late_share", lit(global_rate)
    )


def train_days_to_pay(ledger: Ledger, cutoff: dt.date, path: str) -> None:
    """Train a model of the days from issue to first payment, and save it to a new path.

    The model is the median lag per payment term plus each customer's median residual. Medians
    minimise absolute error, and since lags are whole days, a histogram gives them exactly.
    """
    is_mature = datediff(lit(cutoff), "invoice_date") > MATURITY_DAYS
    weight = when(is_mature, MATURE_WEIGHT).otherwise(1)
    lags = materialize(
        _build_payment_history(ledger, cutoff)
        .filter("first_paid IS NOT NULL")
        .groupBy(
            "customer_id",
            _payment_term_days().alias("term"),
            datediff("first_paid", "invoice_date").alias("lag"),
        )
        .agg(F.sum(weight).alias("weight"), count("*").alias("invoices"))
    )
    by_term = lags.rollup("term").agg(
        percentile("lag", 0.5, col("weight")).alias("usual_lag")
    )
    by_term.write.parquet(f"{path}/terms")

    terms = lags.sparkSession.read.parquet(f"{path}/terms")
    median_residual = percentile(col("lag") - col("usual_lag"), 0.5, col("weight"))
    shrinkage_factor = F.sum("invoices") / (F.sum("invoices") + LAG_PRIOR)
    customers = lookup(lags, terms, "term", "inner").groupBy("customer_id")
    customers.agg(
        (median_residual * shrinkage_factor).alias("departure")
    ).write.parquet(f"{path}/customers")


def score_days_to_pay(invoices: DataFrame, path: str) -> DataFrame:
    """Predict each invoice's days to first payment, using a saved model."""
    terms = invoices.sparkSession.read.parquet(f"{path}/terms")
    customers = invoices.sparkSession.read.parquet(f"{path}/customers")
    global_median = terms.filter("term IS NULL").agg(F.max("usual_lag")).scalar()
    baseline = coalesce("usual_lag", global_median, lit(float(DEFAULT_TERM_DAYS)))
    with_term = lookup(invoices.withColumn("term", _payment_term_days()), terms, "term")
    return lookup(with_term, customers, "customer_id").select(
        "invoice_id",
        "customer_id",
        (baseline + zeroifnull("departure")).alias("predicted_days"),
    )
