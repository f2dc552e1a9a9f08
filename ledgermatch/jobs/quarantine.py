"""Permissive load: store each extract's valid records and quarantine the invalid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from ledgermatch.functions.money import total
from ledgermatch.jobs.extracts import ExtractArchive
from ledgermatch.operators import validation
from ledgermatch.schemas import DATASETS, Dataset, Ledger
from ledgermatch.session import map_concurrently
from ledgermatch.sources.scratch import materialize, scratch_scope
from ledgermatch.sources.store import Snapshot, TableStore


def loaded_table(dataset: Dataset) -> str:
    """Return the table name for a dataset's typed records, partitioned by ``extract_date``."""
    return f"loaded_{dataset.name}"


def quarantine_table(dataset: Dataset) -> str:
    """Return the table name for a dataset's rejected records, stored raw with their ``reason``."""
    return f"quarantined_{dataset.name}"


def load_with_quarantine(store: TableStore, extracts: Ledger) -> Snapshot:
    """Load any number of extracts. Reloading an extract overwrites only its own rows."""
    extract_dates = ExtractArchive(extracts).dates()
    txn = store.begin()

    def load_dataset(dataset: Dataset) -> None:
        classified_df = materialize(
            validation.with_outcome(dataset, extracts.side(dataset))
        )
        valid_df = classified_df.filter("outcome = 'loaded'")
        invalid_df = classified_df.filter("outcome != 'loaded'")
        tables = {
            loaded_table(dataset): validation.typed(dataset, valid_df, "extract_date"),
            quarantine_table(dataset): invalid_df.withColumnRenamed(
                "outcome", "reason"
            ),
        }
        map_concurrently(
            store.spark,
            lambda name: txn.replace_dates(
                name, tables[name], "extract_date", extract_dates
            ),
            tables,
        )

    with txn, scratch_scope(store.spark):
        map_concurrently(store.spark, load_dataset, DATASETS)
        return txn.commit()


def count_load_outcomes(snapshot: Snapshot) -> DataFrame:
    """Count the stored records by load outcome for each extract and dataset."""

    def read_outcomes(dataset: Dataset) -> DataFrame:
        loaded_df = snapshot.read(loaded_table(dataset))
        quarantined_df = snapshot.read(quarantine_table(dataset))
        return loaded_df.selectExpr(
            "extract_date", "'loaded' AS outcome", "amount"
        ).union(quarantined_df.selectExpr("extract_date", "reason", "NULL"))

    outcome_counts = (
        count_if(col("outcome") == outcome).alias(f"{outcome}_rows")
        for outcome in validation.OUTCOMES
    )
    return (
        Ledger.build(read_outcomes)
        .stacked()
        .groupBy("extract_date", "dataset")
        .agg(
            count("*").alias("source_rows"),
            *outcome_counts,
            total("amount").alias("loaded_amount"),
        )
    )
