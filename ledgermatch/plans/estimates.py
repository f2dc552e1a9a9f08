"""Approximate queries that trade exact results for speed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.operators import sketches
from ledgermatch.operators.reconcile import reconcile
from ledgermatch.sources.tables import read_extracts, read_ledger


def approx_extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field of each extract to detect data quality issues before loading."""
    return sketches.profile_extracts(read_extracts(spark, data_dir))


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate invoice ID overlap between each extract's datasets to detect mismatched files."""
    return sketches.estimate_key_overlap(read_extracts(spark, data_dir))


def approx_affected_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct customer counts for each exception status."""
    return sketches.estimate_affected_customers(reconcile(read_ledger(spark, data_dir)))


def approx_difference_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of exception amounts, for setting review and write-off thresholds."""
    return sketches.estimate_difference_percentiles(
        reconcile(read_ledger(spark, data_dir))
    )


def frequent_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find references on at least 0.2% of payments, e.g. placeholders and consolidated invoices."""
    return sketches.frequent_references(read_ledger(spark, data_dir))
