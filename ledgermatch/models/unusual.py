"""Rank payments by how anomalous they are relative to their customer's payment history.

Each of four features gets an anomaly score (surprisal, in nats), and the total score is their sum.
Amount and timing use leave-one-out statistics, so an outlier cannot mask itself by inflating its
own baseline. Estimates for customers with few payments are shrunk towards the global statistics.
Payments that reference no invoice have no customer, and are scored as one group.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    lit,
    log,
    log1p,
    zeroifnull,
)

from ledgermatch.functions.status import STATUS
from ledgermatch.operators.joins import lookup
from ledgermatch.operators.ordered import with_row_number
from ledgermatch.operators.reconcile import classify_payments, trim_currencies
from ledgermatch.schemas import Ledger
from ledgermatch.sources.scratch import materialize

# Prior strength: the global statistics count as this many of a customer's own payments.
PRIOR_PAYMENTS = 3

# Degrees of freedom of the Student's t-distribution assumed for numeric features.
TAIL_WEIGHT = 4

# Numeric features are integers, so that their sums don't depend on row order.
_NUMERIC_FEATURES = {
    "amount": "bigint(round(100 * log1p(abs(payment_amount))))",
    "timing": "bigint(datediff(payment_date, invoice_date))",
}
_CATEGORICAL_FEATURES = {"currency": "payment_currency", "method": "payment_method"}
_CATEGORY_KEY = ("payer", *_CATEGORICAL_FEATURES.values())


def rank_unusual_payments(ledger: Ledger) -> DataFrame:
    """Return payments with their four anomaly scores, ranked from 1 by descending total score."""
    payments = materialize(
        classify_payments(trim_currencies(ledger)).selectExpr(
            "payment_id",
            "invoice_id",
            "struct(customer_id) AS payer",
            STATUS,
            "payment_amount",
            *_CATEGORICAL_FEATURES.values(),
            *(f"{expr} AS {feature}" for feature, expr in _NUMERIC_FEATURES.items()),
        )
    )
    category_stats = materialize(
        payments.groupBy(*_CATEGORY_KEY).agg(*_moment_aggregates())
    )
    sums = [
        F.sum(name).cast("double").alias(name)
        for name in category_stats.columns[len(_CATEGORY_KEY) :]
    ]
    global_stats = category_stats.agg(*sums).fillna(0).first()

    # Combine the statistics per payer and category first, so the payments are joined only once.
    payer_stats = lookup(
        category_stats.select(*_CATEGORY_KEY),
        category_stats.groupBy("payer").agg(*sums),
        "payer",
    )
    for feature, column in _CATEGORICAL_FEATURES.items():
        value_counts = category_stats.groupBy("payer", column).agg(
            F.sum("payments").alias(f"{feature}_uses")
        )
        payer_stats = lookup(payer_stats, value_counts, ["payer", column])

    scores = {
        feature: _numeric_anomaly_score(feature, global_stats)
        for feature in _NUMERIC_FEATURES
    }
    scores |= {
        feature: _categorical_anomaly_score(feature)
        for feature in _CATEGORICAL_FEATURES
    }
    scored = lookup(payments, materialize(payer_stats), _CATEGORY_KEY).select(
        "payment_id",
        "invoice_id",
        "payer.customer_id",
        STATUS,
        "payment_amount",
        *(score.alias(f"{feature}_score") for feature, score in scores.items()),
    )
    reasons = (
        F.expr(f"struct({feature}_score AS score, '{feature}' AS trait)")
        for feature in scores
    )
    with_reason = scored.withColumns(
        {
            "unusual_score": sum(col(f"{feature}_score") for feature in scores),
            "main_reason": greatest(*reasons)["trait"],
        }
    )
    return with_row_number(
        with_reason.orderBy(desc("unusual_score"), "payment_id"), "unusual_rank"
    )


def _moment_aggregates() -> Iterator[Column]:
    """Yield the payment count, and the count, sum and sum of squares of each numeric feature."""
    yield count("*").alias("payments")
    for feature in _NUMERIC_FEATURES:
        value = col(feature).cast("decimal(8,0)")
        yield count(feature).alias(f"{feature}_n")
        yield zeroifnull(F.sum(value)).alias(f"{feature}_sum")
        yield zeroifnull(F.sum(value * value)).alias(f"{feature}_squares")


def _numeric_anomaly_score(feature: str, global_stats: Row) -> Column:
    """Score a numeric value against the payer's smoothed leave-one-out mean and variance."""
    global_count = max(global_stats[f"{feature}_n"], 1)
    value = col(feature).cast("double")
    weight = col(f"{feature}_n") - 1 + PRIOR_PAYMENTS

    def smooth_moment(moment: str, held_out: Column) -> Column:
        prior = PRIOR_PAYMENTS * global_stats[f"{feature}_{moment}"] / global_count
        return (col(f"{feature}_{moment}") - held_out + prior) / weight

    mean = smooth_moment("sum", value)
    variance = greatest(smooth_moment("squares", value * value) - mean * mean, lit(1.0))
    score = (TAIL_WEIGHT + 1) / 2 * log1p((value - mean) ** 2 / variance / TAIL_WEIGHT)
    return zeroifnull(score)


def _categorical_anomaly_score(feature: str) -> Column:
    """Score a currency or method as the negative log of its relative frequency for the payer."""
    return log(col("payments") / col(f"{feature}_uses"))
