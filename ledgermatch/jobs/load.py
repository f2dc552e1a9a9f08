"""Full refresh: atomically replace both stored tables from two CSV inputs.

Each input is parsed once. Its typed records are written to a staging directory, while the same
pass counts validation errors and computes source totals. Key uniqueness is then checked on that
compact staged copy, and the tables are published only if both are valid.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from ledgermatch.errors import LoadRejected
from ledgermatch.functions.money import UNROUNDED_TOTAL_TYPE
from ledgermatch.jobs.merge import DERIVED_TABLES
from ledgermatch.operators import controls, validation
from ledgermatch.operators.reconcile import create_results_view
from ledgermatch.schemas import DATASETS, INVOICES, PAYMENTS, Dataset, Ledger
from ledgermatch.session import run_concurrently, map_concurrently
from ledgermatch.sources.csv_files import read_csv
from ledgermatch.sources.store import TableStore
from ledgermatch.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)

_SOURCE_TOTALS_SCHEMA = (
    f"dataset string, source_rows bigint, source_amount {UNROUNDED_TOTAL_TYPE}"
)


def read_inputs(spark: SparkSession, invoices_path: str, payments_path: str) -> Ledger:
    """Validate the headers of both CSV inputs and return their raw string records."""
    paths = {INVOICES: invoices_path, PAYMENTS: payments_path}
    return Ledger(
        *map_concurrently(
            spark,
            lambda dataset: read_csv(spark, paths[dataset], dataset.fields),
            DATASETS,
        )
    )


def create_tables(store: TableStore) -> None:
    """Create empty invoice and payment tables if they don't already exist."""
    with store.begin() as txn:
        for dataset, df in txn.before.ledger().sides():
            if dataset.table not in txn.before.tables:
                txn.replace(dataset.table, df)
        txn.commit()


class Load:
    """A single full refresh attempt. ``load_files`` runs its steps in order."""

    def __init__(
        self, store: TableStore, invoices_path: str, payments_path: str
    ) -> None:
        self._records = read_inputs(store.spark, invoices_path, payments_path)
        self._paths = {INVOICES.name: invoices_path, PAYMENTS.name: payments_path}
        self._update = store.begin(independent=True)
        self._update.drop(*DERIVED_TABLES)
        self._observed: dict[Dataset, Mapping[str, Any]] = {}
        self._control_totals: list[Row] | None = None

    def stage_table(self, dataset: Dataset) -> None:
        """Stage one dataset's typed records without making them visible to readers."""
        observation = Observation()
        invalid_counts = (
            expr(f"count_if({field} IS NULL) AS {field}") for field in dataset.fields
        )
        extra_cols = controls.unrounded_amount(), struct(*dataset.fields).alias(
            "written"
        )
        sample_error = F.min("written").alias("example")
        observed_df = (
            validation.typed(dataset, self._records.side(dataset), *extra_cols)
            .withColumn("written", _first_validation_error(dataset))
            .observe(
                observation,
                *controls.source_total_aggregates(),
                *invalid_counts,
                sample_error,
            )
        )
        self._update.replace(dataset.table, observed_df.selectExpr(*dataset.fields))
        self._observed[dataset] = observation.get

    def stage(self) -> Load:
        """Stage and validate both tables. If invalid, roll back and raise ``LoadRejected``."""
        spark = self._update.spark
        try:
            map_concurrently(spark, self.stage_table, DATASETS)
            self._reject_on(self._value_faults())
            staged_ledger = Ledger.build(
                lambda dataset: self._update.read(dataset.table)
            )
            duplicate_key_errors, totals = run_concurrently(
                spark,
                lambda: validation.describe_duplicate_keys(staged_ledger, self._paths),
                lambda: self._read_back_totals(staged_ledger),
            )
            self._reject_on(duplicate_key_errors)
        except BaseException:
            self._update.abort()
            raise
        self._control_totals = totals
        return self

    def publish(self, label: str = "") -> DataFrame:
        """Commit the staged tables and return their control totals.

        Refreshes the ``reconciliation_results`` view and saves ``label`` as the store's ``load``
        property. ``DERIVED_TABLES`` are dropped; all other tables are preserved.
        """
        if self._control_totals is None:
            raise RuntimeError(
                "Only a load that was staged without faults can be published"
            )
        self._update.properties["load"] = label
        create_results_view(self._update.commit().ledger(), sample=False)
        for totals in self._control_totals:
            level = logging.INFO if totals.totals_agree else logging.WARNING
            log.log(
                level, "Control totals of load %r: %s", label, _format_totals(totals)
            )
        return create_local_dataframe(
            self._update.spark, self._control_totals, controls.CONTROL_TOTALS_SCHEMA
        )

    def _read_back_totals(self, staged_ledger: Ledger) -> list[Row]:
        rows = [
            (dataset.name, metrics["source_rows"], metrics["source_amount"])
            for dataset, metrics in self._observed.items()
        ]
        source_totals_df = create_local_dataframe(
            self._update.spark, rows, _SOURCE_TOTALS_SCHEMA
        )
        return controls.compare_totals(source_totals_df, staged_ledger).collect()

    def _reject_on(self, errors: list[str]) -> None:
        if errors:
            row_counts = {
                dataset.name: self._observed[dataset]["source_rows"]
                for dataset in DATASETS
            }
            raise LoadRejected(errors, row_counts)

    def _value_faults(self) -> list[str]:
        errors = []
        for dataset in DATASETS:
            metrics = self._observed[dataset]
            errors += [
                f"{dataset.name}: {field} is missing or invalid in {metrics[field]} record(s)"
                for field in dataset.fields
                if metrics[field]
            ]
            if metrics["example"]:
                sample_error = json.loads(metrics["example"])
                key, field, text = (
                    sample_error["key"],
                    sample_error["field"],
                    sample_error.get("text"),
                )
                description = f"no {field}" if text is None else f"the {field} {text!r}"
                errors.append(
                    f"record {key!r} of {self._paths[dataset.name]} has {description}"
                )
        return errors


def _first_validation_error(dataset: Dataset) -> Column:
    """Return the raw values of a record's key and first invalid field as JSON; null if valid."""

    def build_when_clause(field: str) -> str:
        struct_fields = (
            f"written.{dataset.key} AS key, '{field}' AS field, written.{field} AS text"
        )
        return f"WHEN {field} IS NULL THEN to_json(struct({struct_fields}))"

    return expr(f"CASE {' '.join(map(build_when_clause, dataset.fields))} END")


def _format_totals(totals: Row) -> str:
    return ", ".join(f"{name} {value}" for name, value in totals.asDict().items())


def load_files(
    store: TableStore, invoices_path: str, payments_path: str, label: str = ""
) -> DataFrame:
    """Replace both stored tables with two CSV inputs, and return the control totals.

    The load is idempotent. Control total mismatches are reported but do not cause the load to
    be rejected.

    Raises:
        FileNotFoundError: an input is missing.
        InputError: an input has the wrong header.
        LoadRejected: a value is missing or invalid, or a key is duplicated.
    """
    return Load(store, invoices_path, payments_path).stage().publish(label)
