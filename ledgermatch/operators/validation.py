"""Data quality checks that validate untyped records against the table constraints.

Parquet enforces no constraints, so required values, value domains and key uniqueness are checked
here. ``extracts`` is a ledger of text records that also carry ``record_id`` and ``extract_date``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from ledgermatch.errors import InputError
from ledgermatch.functions import parsing
from ledgermatch.functions.money import UNROUNDED_TOTAL_TYPE
from ledgermatch.operators.joins import lookup
from ledgermatch.schemas import DATASETS, Dataset, Ledger
from ledgermatch.session import map_concurrently
from ledgermatch.sources.scratch import materialize

# Possible outcomes for a record in a load with quarantine, in order of precedence.
OUTCOMES = ("missing", "invalid", "duplicate", "loaded")

_MAX_ERROR_EXAMPLES = 5


def typed(dataset: Dataset, records: DataFrame, *keep: Column | str) -> DataFrame:
    """Select ``keep``, then the fields cast to their stored types. Invalid values become null."""
    values = (
        parsing.to_stored_value(dataset, field).alias(field) for field in dataset.fields
    )
    return records.select(*keep, *values)


def has_null(dataset: Dataset) -> Column:
    """Check whether any field is null. On ``typed`` records this also catches invalid values."""
    return expr(" OR ".join(f"{field} IS NULL" for field in dataset.fields))


def missing_values(extracts: Ledger) -> DataFrame:
    """Return one row for each required field that is null in a record."""

    def find_missing_fields(dataset: Dataset, records: DataFrame) -> DataFrame:
        null_fields = array(*(when(isnull(field), field) for field in dataset.fields))
        return records.filter(has_null(dataset)).select(
            "record_id",
            explode(array_compact(null_fields)).alias("field_name"),
            "extract_date",
            col(dataset.key).alias("record_key"),
        )

    return extracts.map(find_missing_fields).stacked()


def find_invalid_values(extracts: Ledger) -> DataFrame:
    """Return one row per invalid date, amount or currency, with the rule it violates."""

    def find_invalid_fields(dataset: Dataset, records: DataFrame) -> DataFrame:
        checks = [
            struct(
                lit(field).alias("field_name"),
                "extract_date",
                col(field).alias("field_value"),
                parsing.get_violated_rule(dataset, field).alias("rule"),
            )
            for field in parsing.parsed_fields(dataset)
        ]
        return records.select("record_id", inline(array(*checks))).filter(
            "rule IS NOT NULL"
        )

    return extracts.map(find_invalid_fields).stacked()


def duplicate_keys(extracts: Ledger) -> DataFrame:
    """Return each extract's duplicate keys. ``versions`` is 1 if the records are identical."""

    def summarize(dataset: Dataset) -> DataFrame:
        versions = (
            _find_duplicate_key_records(dataset, extracts.side(dataset))
            .groupBy("extract_date", *dataset.fields)
            .agg(
                F.count("*").alias("copies"),
                F.min("record_id").alias("first_record_id"),
            )
        )
        return versions.groupBy(
            "extract_date", col(dataset.key).alias("record_key")
        ).agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            F.min("first_record_id").alias("first_record_id"),
        )

    keys = Ledger(
        *map_concurrently(extracts.invoices.sparkSession, summarize, DATASETS)
    ).stacked()
    return keys.selectExpr("extract_date", "* EXCEPT (extract_date)")


def _find_duplicate_key_records(dataset: Dataset, records: DataFrame) -> DataFrame:
    """Return records that share a key within an extract. Detection reads only the key columns."""
    key_cols = ["extract_date", dataset.key]
    duplicates = materialize(records.groupBy(*key_cols).count().filter("count > 1"))
    return lookup(records, duplicates, key_cols, "left_semi")


def key_counts(extracts: Ledger) -> DataFrame:
    """Compare each extract's record count with its exact distinct key count."""
    counts = (
        _keys(extracts, "extract_date")
        .groupBy("extract_date", "dataset")
        .agg(
            F.count("*").alias("record_count"),
            count_if(isnull("record_key")).alias("null_keys"),
            count_distinct("record_key").alias("distinct_keys"),
        )
    )
    return counts.withColumn("keys_unique", expr("distinct_keys = record_count"))


def rounding_differences(extracts: Ledger) -> DataFrame:
    """Find amounts that change when rounded to cents, which can cause control total mismatches."""
    amounts = extracts.map(
        lambda _, records: records.select("record_id", "extract_date", "amount")
    )
    # Fractional cents require a third decimal place or an exponent, so skip parsing other values.
    candidates = amounts.stacked().filter(col("amount").rlike(r"\.[0-9]{3}|[eE]"))
    source = parsing.parse_unrounded_amount(col("amount"))
    stored = parsing.parse_amount(col("amount"))
    return candidates.filter(source != stored).select(
        "dataset",
        "record_id",
        "extract_date",
        source.cast(UNROUNDED_TOTAL_TYPE).alias("source_amount"),
        stored.alias("stored_amount"),
        (stored - source).cast(UNROUNDED_TOTAL_TYPE).alias("rounding_difference"),
    )


def with_outcome(dataset: Dataset, records: DataFrame) -> DataFrame:
    """Add an ``outcome`` column holding the first of ``OUTCOMES`` that applies to each record.

    Among valid records that share a key, the one with the lowest ``record_id`` is loaded.
    """
    values = [
        parsing.to_stored_value(dataset, field)
        for field in parsing.parsed_fields(dataset)
    ]
    is_invalid = greatest(*(value.isNull() for value in values))
    error = when(has_null(dataset), "missing").when(is_invalid, "invalid")

    key_cols = ["extract_date", dataset.key]
    first_valid_id = F.min(when(error.isNull(), col("record_id"))).alias(
        "first_record_id"
    )
    first_ids = materialize(
        _find_duplicate_key_records(dataset, records)
        .groupBy(*key_cols)
        .agg(first_valid_id)
    )
    outcome = coalesce(
        error, expr("if(record_id > first_record_id, 'duplicate', 'loaded')")
    )
    return lookup(records, first_ids, key_cols).select(
        *records.columns, outcome.alias("outcome")
    )


def extract_verdicts(extracts: Ledger) -> DataFrame:
    """Count each extract's invalid records and duplicate keys. It is accepted if both are zero."""

    def count_by_key(dataset: Dataset, records: DataFrame) -> DataFrame:
        grouped = typed(dataset, records, "extract_date").groupBy(
            "extract_date", dataset.key
        )
        return grouped.agg(
            F.count(dataset.key).alias("copies"),
            count_if(has_null(dataset)).alias("faulty"),
        )

    key_stats = extracts.map(count_by_key).stacked()
    error_counts = key_stats.groupBy("extract_date").agg(
        expr("sum(faulty) AS faulty_records"),
        expr("count_if(copies > 1) AS repeated_keys"),
    )
    return error_counts.withColumn(
        "accepted", expr("faulty_records = 0 AND repeated_keys = 0")
    )


def accepted_dates(extracts: Ledger) -> list[dt.date]:
    """Return the dates of the extracts that pass validation, oldest first."""
    return sorted(
        row.extract_date for row in extract_verdicts(extracts).collect() if row.accepted
    )


def describe_duplicate_keys(
    ledger: Ledger, paths: Mapping[str, str] | None = None
) -> list[str]:
    """Return error messages for the first few duplicate keys, with the dataset's path if given."""
    duplicates = (
        _keys(ledger).groupBy("dataset", "record_key").count().filter("count > 1")
    )
    examples = duplicates.orderBy("dataset", "record_key").take(_MAX_ERROR_EXAMPLES)
    return [
        f"{dataset}: key {key!r} occurs {count} times"
        + (f" in {paths[dataset]}" if paths else "")
        for dataset, key, count in examples
    ]


def require_valid(ledger: Ledger) -> None:
    """Raise ``InputError`` if the typed DataFrames contain null values or duplicate keys."""
    errors = [
        f"{dataset.name}: a record has a null value"
        for dataset, records in ledger.sides()
        if not records.filter(has_null(dataset)).isEmpty()
    ]
    if errors := errors or describe_duplicate_keys(ledger):
        raise InputError("; ".join(errors))


def _keys(ledger: Ledger, *keep: str) -> DataFrame:
    return ledger.map(
        lambda dataset, records: records.selectExpr(
            *keep, f"{dataset.key} AS record_key"
        )
    ).stacked()
