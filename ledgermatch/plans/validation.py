"""Validation queries that explain rejected extracts and control total mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.operators import validation
from ledgermatch.sources.tables import read_extracts


def extract_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each extract would be accepted, in a single pass and without loading it."""
    return validation.extract_verdicts(read_extracts(spark, data_dir))


def invalid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract dates, amounts and currencies that are invalid for the stored tables."""
    return validation.find_invalid_values(read_extracts(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each required field missing from an extract record."""
    return validation.missing_values(read_extracts(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys per extract, distinguishing exact duplicates from conflicts."""
    return validation.duplicate_keys(read_extracts(spark, data_dir))


def key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct key count and the record count of each extract."""
    return validation.key_counts(read_extracts(spark, data_dir))


def rounding_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose amounts change when rounded to cents for storage."""
    return validation.rounding_differences(read_extracts(spark, data_dir))
