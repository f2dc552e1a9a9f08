"""Estimates from mergeable sketches: each task shuffles a few kilobytes instead of its rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from ledgermatch.functions.money import (
    DIFFERENCE_TYPE,
    amount_difference,
    result_currency,
)
from ledgermatch.functions.status import (
    MISSING_INVOICE,
    STATUS,
    has_status,
    is_exception,
)
from ledgermatch.schemas import Dataset, Ledger
from ledgermatch.session import shuffle_partitions

# Sketches have 2^14 buckets or entries, for a standard error of about 0.8%.
SKETCH_BITS = 14

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def _hash_for_sketch(col_name: str) -> Column:
    """Hash non-null values so that empty strings, which sketches skip, are counted."""
    return when(isnotnull(col_name), xxhash64(col_name))


def _distinct_sketch(col_name: str) -> Column:
    return hll_sketch_agg(_hash_for_sketch(col_name), SKETCH_BITS)


def profile_extracts(extracts: Ledger) -> DataFrame:
    """Return each field's null count, empty count, max length and approximate distinct count."""

    def profile_dataset(dataset: Dataset, records: DataFrame) -> DataFrame:
        field_stats = (
            struct(
                lit(dataset.name).alias("dataset"),
                lit(field).alias("field_name"),
                expr("count(*) AS record_count"),
                expr(f"count_if({field} IS NULL) AS null_count"),
                expr(f"count_if({field} = '') AS empty_count"),
                expr(f"max(length({field})) AS max_length"),
                hll_sketch_estimate(_distinct_sketch(field)).alias("distinct_estimate"),
            )
            for field in dataset.fields
        )
        profiles = records.groupBy("extract_date").agg(
            array(*field_stats).alias("fields")
        )
        return profiles.select("extract_date", inline("fields"))

    invoices, payments = extracts.map(profile_dataset)
    return invoices.union(payments)


def estimate_key_overlap(extracts: Ledger) -> DataFrame:
    """Estimate distinct invoice ids in each extract's invoices, payments and their intersection."""

    def build_sketch(dataset: str) -> Column:
        hashed_id = when(col("dataset") == dataset, _hash_for_sketch("invoice_id"))
        return theta_sketch_agg(hashed_id, SKETCH_BITS).alias(dataset)

    ids = extracts.map(lambda _, df: df.select("extract_date", "invoice_id")).stacked()
    sketches = ids.groupBy("extract_date").agg(
        build_sketch("invoices"), build_sketch("payments")
    )
    invoiced = theta_sketch_estimate("invoices")
    referenced = theta_sketch_estimate("payments")
    overlap = theta_sketch_estimate(theta_intersection("invoices", "payments"))
    return sketches.select(
        "extract_date",
        invoiced.alias("invoice_ids"),
        referenced.alias("referenced_ids"),
        least(overlap, invoiced, referenced).alias("shared_ids"),
    )


def estimate_affected_customers(results: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct customer counts for each exception status."""
    monthly = (
        results.filter(is_exception() & ~has_status(MISSING_INVOICE))
        .groupBy(STATUS, trunc("invoice_date", "month").alias("month_start"))
        .agg(
            count("*").alias("row_count"),
            _distinct_sketch("customer_id").alias("sketch"),
        )
    )
    cumulative = hll_union_agg("sketch").over(
        Window.partitionBy(STATUS).orderBy("month_start")
    )
    return monthly.select(
        STATUS,
        "month_start",
        "row_count",
        hll_sketch_estimate("sketch").alias("customers"),
        hll_sketch_estimate(cumulative).alias("customers_to_date"),
    )


def estimate_difference_percentiles(results: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of exceptions' absolute differences, by status and currency."""
    cents = (F.abs(amount_difference()) * 100).cast("bigint")
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    grouped = results.filter(is_exception()).groupBy(
        STATUS, result_currency().alias("currency")
    )
    return grouped.agg(
        count("*").alias("row_count"),
        percentile_approx(cents, list(quantiles.values()), QUANTILE_ACCURACY).alias(
            "cents"
        ),
    ).selectExpr(
        STATUS,
        "currency",
        "row_count",
        *(
            f"CAST(cents[{i}] * 0.01 AS {DIFFERENCE_TYPE}) AS {q}"
            for i, q in enumerate(quantiles)
        ),
    )


def frequent_references(ledger: Ledger, min_share: float = 0.002) -> DataFrame:
    """Return the invoice ids referenced by at least ``min_share`` of all payments.

    A single-pass frequent-items sketch with ``2 / min_share`` counters has no false negatives. Only
    its candidates are then counted exactly, so the many rare references are never shuffled. The
    counter limit also bounds the number of candidates, making them safe to broadcast.
    """
    # A single task merges the sketches, so build one per shuffle partition instead of one per file.
    references = ledger.payments.select("invoice_id").coalesce(
        shuffle_partitions(ledger.payments)
    )
    frequent_items = references.freqItems(["invoice_id"], min_share / 2)
    candidates = frequent_items.selectExpr(
        "explode(invoice_id_freqItems) AS invoice_id"
    )
    invoice_ids = ledger.map(lambda _, df: df.select("invoice_id")).stacked()
    candidate_counts = (
        invoice_ids.join(broadcast(candidates), "invoice_id")
        .groupBy("invoice_id")
        .agg(
            expr("count_if(dataset = 'payments') AS payments_estimate"),
            expr("bool_or(dataset = 'invoices') AS has_invoice"),
        )
    )
    payment_count = ledger.payments.agg(count("*")).scalar()
    return candidate_counts.filter(
        try_divide("payments_estimate", payment_count) >= min_share
    )
