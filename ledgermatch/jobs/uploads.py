"""Validate, load, reconcile and export uploaded pairs of CSV files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from ledgermatch.functions.csv_text import LINE_END
from ledgermatch.functions.status import STATUS, status_rank
from ledgermatch.operators import controls, reports, uploads
from ledgermatch.operators.joins import lookup
from ledgermatch.operators.reconcile import reconcile, with_difference
from ledgermatch.schemas import DATASETS, DETAIL_FIELDS, Dataset, Ledger
from ledgermatch.session import run_concurrently, map_concurrently
from ledgermatch.sources import filesystem
from ledgermatch.sources.csv_files import prepend_header
from ledgermatch.sources.scratch import materialize, materialize_all, scratch_scope
from ledgermatch.sources.store import TableStore, Update

CHECKS = "upload_checks"
CONTROL_TOTALS = "upload_control_totals"
EXCEPTION_FILES = "upload_exceptions.csv"
EXCEPTION_INDEX = "upload_exception_index"

# Each CSV file holds the exceptions for roughly this many uploaded records.
RECORDS_PER_FILE = 1_000_000

PER_UPLOAD = ("upload_id",)

_HEADER = reports.CSV_HEADER + LINE_END


@dataclass(frozen=True)
class LoadedUploads:
    """The stored results for a batch of uploads.

    Attributes:
        checks: Validation result for each file, including the reason for any rejection.
        ledger: Typed records of the accepted uploads.
        control_totals: Source and stored totals of the accepted uploads.
        index: Exception counts and file locations by upload and status, or None if not exported.
    """

    checks: DataFrame
    ledger: Ledger
    control_totals: DataFrame
    index: DataFrame | None

    def detail(self) -> DataFrame:
        """Return the detail rows. IDs are matched only within the same upload."""
        return with_difference(reconcile(self.ledger, PER_UPLOAD), PER_UPLOAD)

    def review(self) -> DataFrame:
        """Return the counts and control check result for each upload."""
        counts = self.index
        if counts is None:
            by_status = _get_upload_exceptions(self.ledger).groupBy(*PER_UPLOAD, STATUS)
            counts = by_status.agg(count("*").alias("row_count"))
        return uploads.summarize_uploads(self.checks, self.control_totals, counts)


def run_uploads(
    store: TableStore, files: DataFrame, export: bool = True
) -> LoadedUploads:
    """Load uploads into a store, replacing previous ones. Rejected uploads do not block the rest.

    If ``export`` is true, also write the exceptions as CSV for ``download_exceptions``.
    """
    with store.begin(independent=True) as txn:
        txn.drop(EXCEPTION_FILES, EXCEPTION_INDEX)
        loaded = stage_uploads(txn, files, export)
        txn.commit()
    return loaded


def stage_uploads(txn: Update, files: DataFrame, export: bool = True) -> LoadedUploads:
    """Validate uploads and stage their records in ``txn``: both files of an upload, or neither."""
    with scratch_scope(txn.spark):
        parsed = Ledger(
            *materialize_all(*(uploads.parse_files(d, files) for d in DATASETS))
        )
        checks = txn.append(CHECKS, uploads.check_files(files, parsed))
        accepted = checks.filter("accepted")

        def store_records(dataset: Dataset) -> DataFrame:
            records = parsed.side(dataset).filter("record_number > 0")
            accepted_records = lookup(records, accepted, "file_id", "left_semi")
            typed_records = accepted_records.select(*PER_UPLOAD, *dataset.fields)
            return txn.append(f"upload_{dataset.name}", typed_records)

        stored_ledger = Ledger(*map_concurrently(txn.spark, store_records, DATASETS))

    totals_comparison = controls.compare_totals(accepted, stored_ledger, PER_UPLOAD)
    totals, index = run_concurrently(
        txn.spark,
        lambda: txn.append(CONTROL_TOTALS, totals_comparison),
        lambda: (
            _export_upload_exceptions(txn, stored_ledger, accepted) if export else None
        ),
    )
    return LoadedUploads(checks, stored_ledger, totals, index)


def _get_upload_exceptions(ledger: Ledger) -> DataFrame:
    return reports.exceptions(reconcile(ledger, PER_UPLOAD), PER_UPLOAD)


def _export_upload_exceptions(
    txn: Update, ledger: Ledger, accepted: DataFrame
) -> DataFrame:
    """Write the exceptions as 13-column CSV with a header and return their byte-range index.

    One file per upload would create millions of small files, so uploads are hashed into buckets
    (the ``shelf`` partition column). Each bucket is a directory with a single file, in which each
    upload's records are contiguous and in report order.
    """
    ((record_count,),) = accepted.select(zeroifnull(F.sum("source_rows"))).collect()
    bucket = pmod(xxhash64(*PER_UPLOAD), lit(record_count // RECORDS_PER_FILE + 1))
    sort_keys = [*PER_UPLOAD, status_rank(), "invoice_id", "payment_id"]
    line_bytes = octet_length("csv_line") + len(LINE_END)
    end_offset = len(_HEADER) + F.sum(line_bytes).over(
        Window.partitionBy("shelf").orderBy(*sort_keys)
    )
    key_cols = [*PER_UPLOAD, STATUS, "invoice_id", "payment_id"]
    lines = reports.to_csv_lines(_get_upload_exceptions(ledger), keep=key_cols)
    output_dir = txn.add_folder(EXCEPTION_FILES)

    with scratch_scope(txn.spark):
        with_offsets = lines.withColumn("shelf", bucket).withColumn(
            "first_byte", end_offset - line_bytes
        )
        with_offsets = materialize(with_offsets.drop("invoice_id", "payment_id"))
        text = prepend_header(
            col("csv_line"), col("first_byte") == len(_HEADER), DETAIL_FIELDS
        )
        partitioned = with_offsets.repartition("shelf").sortWithinPartitions(
            "shelf", "first_byte"
        )
        writer = partitioned.select("shelf", text).write.option("maxRecordsPerFile", 0)
        relative_prefix = lit("/".join([*output_dir.split("/")[-2:], "shelf="]))
        index = with_offsets.groupBy(*PER_UPLOAD, STATUS).agg(
            count("*").alias("row_count"),
            concat(relative_prefix, F.min("shelf")).alias("folder"),
            F.min("first_byte").alias("first_byte"),
            F.sum(line_bytes).alias("n_bytes"),
        )
        stored_index, _ = run_concurrently(
            txn.spark,
            lambda: txn.append(EXCEPTION_INDEX, index.orderBy(*PER_UPLOAD)),
            lambda: writer.partitionBy("shelf").text(output_dir, lineSep=LINE_END),
        )
    return stored_index


def download_exceptions(store: TableStore, upload_id: int, path: str) -> None:
    """Copy one upload's exceptions to a new CSV file with a header.

    Raises:
        FileNotFoundError: If the store has no exports or no accepted upload with this ID.
    """
    snapshot = store.snapshot()
    spark = store.spark
    upload_filter = col("upload_id") == upload_id
    is_exported = EXCEPTION_INDEX in snapshot.tables
    if (
        not is_exported
        or snapshot.read(CHECKS).filter(upload_filter & col("accepted")).isEmpty()
    ):
        raise FileNotFoundError(
            f"{store.root} has no export of an accepted upload {upload_id}"
        )
    entries = snapshot.read(EXCEPTION_INDEX).filter(upload_filter).collect()
    if not entries:
        filesystem.write_text(spark, str(path), _HEADER, replace=False)
        return
    bucket_dir = f"{store.root}/{entries[0].folder}"
    (filename,) = filesystem.file_sizes_matching(spark, bucket_dir, "part-*")
    byte_range = min(row.first_byte for row in entries), sum(
        row.n_bytes for row in entries
    )
    filesystem.copy_ranges(
        spark, f"{bucket_dir}/{filename}", str(path), (0, len(_HEADER)), byte_range
    )
