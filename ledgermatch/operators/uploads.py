"""Parse and validate uploads: independent pairs of CSV files, stored as one table row per file.

All uploads are parsed, validated and reconciled in one batch keyed by ``upload_id``, without
looping over them. ``files`` has the schema of the ``upload_files`` table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    regexp_extract,
    row_number,
    size,
    struct,
    when,
)

from ledgermatch.functions import csv_text, parsing
from ledgermatch.functions.status import DISPLAY_LABELS, MISSING_PAYMENT, STATUS
from ledgermatch.operators import controls, validation
from ledgermatch.operators.joins import lookup
from ledgermatch.schemas import DATASETS, Dataset, Ledger
from ledgermatch.session import estimated_bytes

FILE_COLUMNS = ("upload_id", "file_id", "file_name", "uploaded_at")

_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def parse_files(dataset: Dataset, files: DataFrame) -> DataFrame:
    """Parse one dataset's files into typed records, numbered from 1 within each file.

    Each file also produces a metadata row with ``record_number`` 0. It holds the file name, and a
    ``file_fault`` if the file is missing or has an unexpected header.
    """
    records = _parse_text_records(dataset, files).drop("found_header")
    metadata_cols = [name for name in records.columns if name not in dataset.fields]
    return validation.typed(
        dataset, records, *metadata_cols, controls.unrounded_amount()
    )


def _parse_text_records(dataset: Dataset, files: DataFrame) -> DataFrame:
    """Split files into untyped records, keeping any unexpected header in ``found_header``."""
    text = col("csv_text")
    has_header = csv_text.starts_with_header(text, dataset.fields)
    file_error = when(text.isNull(), "missing_file").when(
        ~has_header, "unexpected_columns"
    )
    first_line = array(regexp_extract(text, r"\A[^\r\n]*", 0))
    lines = when(isnull("file_fault"), csv_text.split_records(text)).otherwise(
        first_line
    )
    return (
        _repartition_for_parsing(files.filter(col("dataset") == dataset.name))
        .withColumn("file_fault", file_error)
        .select(
            *FILE_COLUMNS,
            "file_fault",
            posexplode(lines).alias("record_number", "record"),
        )
        .withColumn("fields", csv_text.split_fields(col("record")))
        .select(
            *FILE_COLUMNS,
            "file_fault",
            when(isnotnull("file_fault"), col("record")).alias("found_header"),
            col("record_number").cast("bigint"),
            size("fields").alias("field_count"),
            *csv_text.extract_field_values("fields", dataset.fields),
        )
    )


def _repartition_for_parsing(files: DataFrame) -> DataFrame:
    """Repartition small inputs across all cores.

    CSV text compresses well, so a scan can produce too few tasks to parallelize parsing.
    """
    cores = files.sparkSession.sparkContext.defaultParallelism
    is_small = estimated_bytes(files) < cores * _MIN_SPLIT_BYTES
    return files.repartition(cores, "file_id") if is_small else files


def read_records(dataset: Dataset, files: DataFrame) -> DataFrame:
    """Return the data records of every file with a valid header. Invalid values become null."""
    records = parse_files(dataset, files).filter("record_number > 0")
    return records.select("file_id", "record_number", "field_count", *dataset.fields)


def check_files(files: DataFrame, parsed: Ledger) -> DataFrame:
    """Validate both files of every upload and return each file's verdict and source totals.

    An upload is ``accepted`` if both verdicts are ``ok``. If an upload has several files for the
    same dataset, the earliest is used.

    Args:
        parsed: the output of ``parse_files`` for both datasets.
    """
    expected = files.select("upload_id").withColumn(
        "dataset", explode(lit([dataset.name for dataset in DATASETS]))
    )
    candidates = (
        parsed.map(_validate_dataset_files)
        .stacked()
        .unionByName(expected, allowMissingColumns=True)
    )
    result_cols = [
        "file_id",
        "file_name",
        "uploaded_at",
        "verdict",
        "source_rows",
        "source_amount",
    ]
    upload_order = when(isnotnull("file_id"), struct("uploaded_at", "file_id"))
    first_files = (
        candidates.groupBy("upload_id", "dataset")
        .agg(min_by(struct(*result_cols), upload_order).alias("file"))
        .select("upload_id", "dataset", "file.*")
        .fillna({"verdict": "missing_file"})
    )
    both_ok = bool_and(col("verdict") == "ok").over(Window.partitionBy("upload_id"))
    return first_files.withColumn("accepted", both_ok)


def _validate_dataset_files(dataset: Dataset, parsed: DataFrame) -> DataFrame:
    """Return a verdict and source totals per file, grouping by key first to detect duplicates."""
    is_record = col("record_number") > 0

    def any_record(condition: Column) -> Column:
        return bool_or(is_record & condition)

    group_cols = [*FILE_COLUMNS, "file_fault"]
    key_stats = parsed.groupBy(*group_cols, dataset.key).agg(
        count_if(is_record).alias("copies"),
        any_record(col("field_count") < len(dataset.fields)).alias("is_short"),
        any_record(validation.has_null(dataset)).alias("is_invalid"),
        F.sum("unrounded_amount").alias("amount"),
    )
    return key_stats.groupBy(*group_cols).agg(
        F.expr("""CASE WHEN file_fault IS NOT NULL THEN file_fault
                    WHEN bool_or(is_short) THEN 'short_record'
                    WHEN bool_or(is_invalid) THEN 'invalid_value'
                    WHEN max(copies) > 1 THEN 'duplicate_key'
                    ELSE 'ok' END AS verdict"""),
        F.expr("if(file_fault IS NULL, sum(copies), NULL) AS source_rows"),
        F.expr("coalesce(sum(amount), 0) AS source_amount"),
    )


def build_error_report(files: DataFrame) -> DataFrame:
    """List the errors in each rejected file: a file-level error, or every field-level error."""
    upload_order = struct("uploaded_at", "file_id")

    def get_first_file(dataset: Dataset) -> Column:
        file_id = F.min(when(col("dataset") == dataset.name, upload_order))["file_id"]
        return struct(lit(dataset.name).alias("dataset"), file_id.alias("file_id"))

    uploads = files.groupBy("upload_id").agg(
        array(*map(get_first_file, DATASETS)).alias("slots")
    )
    first_files = uploads.select("upload_id", inline("slots"))
    errors = Ledger.build(
        lambda dataset: _find_validation_errors(dataset, files)
    ).stacked()
    first_file_errors = lookup(
        errors, first_files.select("file_id"), "file_id", "left_semi"
    )
    missing_files = first_files.filter("file_id IS NULL").withColumn(
        "fault", lit("missing_file")
    )
    return first_file_errors.unionByName(
        missing_files, allowMissingColumns=True
    ).select(
        "upload_id",
        "dataset",
        "record_number",
        "field_name",
        "file_name",
        "fault",
        "record_key",
        "found_text",
    )


def _find_validation_errors(dataset: Dataset, files: DataFrame) -> DataFrame:
    """Return one row per validation error.

    Duplicate keys are detected within each file, which bounds the window partition size.
    """
    is_record = col("record_number") > 0

    def build_error(field: str | None, error: Column, text_col: str) -> Column:
        name = lit(field).cast("string").alias("field_name")
        return struct(name, error.alias("fault"), col(text_col).alias("found_text"))

    def validate_field(field: str) -> Column:
        error = when(isnull(field), "short_record")
        if field == dataset.key:
            error = error.when(col("copy") > 1, "duplicate_key")
        elif field in parsing.parsed_fields(dataset):
            error = error.otherwise(parsing.get_violated_rule(dataset, field))
        return build_error(field, when(is_record, error), field)

    key_window = Window.partitionBy("file_id", is_record, dataset.key).orderBy(
        "record_number"
    )
    file_error = build_error(None, col("file_fault"), "found_header")
    return (
        _parse_text_records(dataset, files)
        .withColumn("copy", row_number().over(key_window))
        .select(
            *FILE_COLUMNS,
            when(is_record, col("record_number")).alias("record_number"),
            when(is_record, col(dataset.key)).alias("record_key"),
            inline(array(file_error, *map(validate_field, dataset.fields))),
        )
        .filter("fault IS NOT NULL")
    )


def summarize_uploads(
    checks: DataFrame, totals: DataFrame, exceptions: DataFrame
) -> DataFrame:
    """Return each upload's counts and control total check, all null if it was rejected.

    ``exceptions`` has a ``row_count`` per upload and status. All other payments count as matched.
    """

    def row_count_sql(condition: str) -> str:
        return f"zeroifnull(sum(row_count) FILTER (WHERE {condition}))"

    combined = (
        checks.select("upload_id", "accepted")
        .unionByName(totals, allowMissingColumns=True)
        .unionByName(exceptions, allowMissingColumns=True)
    )
    payment_count = "sum(database_rows) FILTER (WHERE dataset = 'payments')"
    metrics = {
        "invoice_count": "sum(database_rows) FILTER (WHERE dataset = 'invoices')",
        "payment_count": payment_count,
        **{
            f"{status}_rows": row_count_sql(f"{STATUS} = '{status}'")
            for status in DISPLAY_LABELS
        },
        "matched_rows": f"{payment_count} - "
        + row_count_sql(f"{STATUS} != '{MISSING_PAYMENT}'"),
        "exception_count": row_count_sql("true"),
        "totals_agree": "bool_and(totals_agree)",
    }
    accepted = bool_and("accepted")
    return combined.groupBy("upload_id").agg(
        accepted.alias("accepted"),
        *(when(accepted, F.expr(expr)).alias(name) for name, expr in metrics.items()),
    )
