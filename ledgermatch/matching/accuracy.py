"""Evaluate each matcher's proposed pairs against manual review verdicts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    count_if,
    inline,
    lit,
    max_by,
    struct,
)

from ledgermatch.operators.joins import KeyBloomFilter, lookup


def get_latest_verdicts(
    reviews: DataFrame, orphans: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return the latest non-null verdict for each pair of an orphan payment and an existing invoice."""
    latest_verdict = max_by("is_match", struct("reviewed_at", "review_id")).alias(
        "is_match"
    )
    pairs = (
        reviews.filter("is_match IS NOT NULL")
        .groupBy("payment_id", "invoice_id")
        .agg(latest_verdict)
    )
    orphan_pairs = lookup(pairs, orphans, "payment_id", "left_semi")
    candidate_invoices = KeyBloomFilter(reviews, "invoice_id").candidates(invoices)
    return lookup(orphan_pairs, candidate_invoices, "invoice_id", "left_semi")


def evaluate_matchers(
    proposals: Mapping[str, DataFrame], verdicts: DataFrame
) -> DataFrame:
    """Compute pair counts, precision and recall per matcher with a single shuffle of all pairs.

    Args:
        proposals: maps each matcher name to rows of a payment id and a nullable invoice id.
    """
    proposal_dfs = (
        pairs.toDF("payment_id", "invoice_id").dropna().withColumn("matcher", lit(name))
        for name, pairs in proposals.items()
    )
    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), proposal_dfs, verdicts
    )
    pairs = combined.groupBy("payment_id", "invoice_id").agg(
        F.max("is_match").alias("is_match"), collect_set("matcher").alias("matchers")
    )

    def count_pairs(name: str):
        is_proposed = array_contains("matchers", name)
        is_match = col("is_match")
        return struct(
            lit(name).alias("matcher"),
            count_if(is_proposed).alias("proposed_pairs"),
            count_if(is_proposed & is_match).alias("confirmed_pairs"),
            count_if(is_proposed & ~is_match).alias("refuted_pairs"),
            count_if(~is_proposed & is_match).alias("missed_pairs"),
        )

    totals = pairs.agg(array(*map(count_pairs, proposals)).alias("all")).select(
        inline("all")
    )
    return totals.selectExpr(
        "*",
        "try_divide(confirmed_pairs, confirmed_pairs + refuted_pairs) AS match_precision",
        "try_divide(confirmed_pairs, confirmed_pairs + missed_pairs) AS match_recall",
    )
