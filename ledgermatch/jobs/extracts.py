"""Load dated extracts: backfill them in date order, or load only the latest valid one."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat_ws, transform
from pyspark.sql.types import StructType

from ledgermatch.errors import InputError, LoadRejected
from ledgermatch.functions.csv_text import csv_field
from ledgermatch.jobs.ledger_files import LedgerFiles
from ledgermatch.jobs.load import Load
from ledgermatch.operators.controls import CONTROL_TOTALS_SCHEMA
from ledgermatch.schemas import DATASETS, Dataset, Ledger
from ledgermatch.session import MAX_CONCURRENT_ACTIONS, map_concurrently
from ledgermatch.sources.csv_files import write_records
from ledgermatch.sources.scratch import scratch_path
from ledgermatch.sources.store import TableStore
from ledgermatch.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)

LedgerFilesProvider = Callable[[dt.date], LedgerFiles]


@dataclass(frozen=True)
class ExtractArchive:
    """Historical extracts, stored as tables of raw records so that any load can be replayed."""

    extracts: Ledger

    def dates(self) -> list[dt.date]:
        """Return the distinct extract dates, oldest first."""
        dates_df = self.extracts.map(lambda _, df: df.select("extract_date")).stacked()
        return sorted(
            extract_date
            for (extract_date,) in dates_df.select("extract_date").distinct().collect()
        )

    def files(self, extract_date: dt.date) -> LedgerFiles:
        """Restore an extract's CSVs to scratch space. Nulls are omitted, shortening the record."""
        spark = self.extracts.invoices.sparkSession
        scratch_dir = scratch_path(spark, "extract")
        files = LedgerFiles(
            *(
                f"{scratch_dir}/{dataset.name} [{extract_date}].csv"
                for dataset in DATASETS
            )
        )

        def restore_dataset(dataset: Dataset) -> None:
            extract_df = self.extracts.side(dataset).filter(
                col("extract_date") == extract_date
            )
            csv_record = concat_ws(",", transform(array(*dataset.fields), csv_field))
            write_records(
                extract_df.select(csv_record), files.path(dataset), dataset.fields
            )

        map_concurrently(spark, restore_dataset, DATASETS)
        return files


@dataclass(frozen=True)
class LoadAttempt:
    """Result of loading one extract: control totals on success, or the error on failure."""

    extract_date: dt.date
    control_totals: DataFrame | None = None
    fault: InputError | FileNotFoundError | None = None

    @property
    def accepted(self) -> bool:
        return self.fault is None


def load_in_order(
    store: TableStore, extract_dates: Sequence[dt.date], get_files: LedgerFilesProvider
) -> Iterator[LoadAttempt]:
    """Load the extracts for ``extract_dates``, oldest first, yielding each attempt's result.

    Full refreshes are independent, so several are staged concurrently. They are published
    sequentially: while the caller handles an attempt, the store reflects the state right after it.
    """

    def stage_extract(extract_date: dt.date) -> Load | LoadAttempt:
        try:
            return Load(store, *get_files(extract_date)).stage()
        except (InputError, FileNotFoundError) as error:
            log.warning("Extract of %s not loaded. %s", extract_date, error)
            return LoadAttempt(extract_date, fault=error)

    sorted_dates = sorted(extract_dates)
    for start in range(0, len(sorted_dates), MAX_CONCURRENT_ACTIONS):
        batch = sorted_dates[start : start + MAX_CONCURRENT_ACTIONS]
        for extract_date, staged in zip(
            batch, map_concurrently(store.spark, stage_extract, batch)
        ):
            if isinstance(staged, Load):
                yield LoadAttempt(
                    extract_date, staged.publish(label=extract_date.isoformat())
                )
            else:
                yield staged


def load_latest_extract(
    store: TableStore, extract_dates: Sequence[dt.date], get_files: LedgerFilesProvider
) -> LoadAttempt | None:
    """Load the latest valid extract, skipping older ones because it would overwrite them."""
    for extract_date in sorted(extract_dates, reverse=True):
        (attempt,) = load_in_order(store, [extract_date], get_files)
        if attempt.accepted:
            return attempt
    return None


def build_attempt_log(
    spark: SparkSession, attempts: Iterable[LoadAttempt]
) -> DataFrame:
    """Return control totals per attempt and dataset. Rejected loads report only row counts."""
    rows = []
    for attempt in attempts:
        if attempt.accepted:
            dataset_totals = [row.asDict() for row in attempt.control_totals.collect()]
        else:
            counts = (
                attempt.fault.source_rows
                if isinstance(attempt.fault, LoadRejected)
                else {}
            )
            dataset_totals = [
                {"dataset": d.name, "source_rows": counts.get(d.name)} for d in DATASETS
            ]
        outcome = {"extract_date": attempt.extract_date, "accepted": attempt.accepted}
        rows += [outcome | totals for totals in dataset_totals]

    schema = StructType.fromDDL(
        f"extract_date date, accepted boolean, {CONTROL_TOTALS_SCHEMA}"
    )
    log_df = create_local_dataframe(
        spark, ([row.get(name) for name in schema.names] for row in rows), schema
    )
    return log_df.selectExpr(
        "extract_date", "dataset", "* EXCEPT (extract_date, dataset)"
    )


def get_stored_extract_date(store: TableStore) -> dt.date | None:
    """Return the date of the currently loaded extract, if any."""
    label = store.snapshot().properties.get("load")
    return dt.date.fromisoformat(label) if label else None
