"""Strict reading and lossless writing of UTF-8 CSV files with headers.

An input is one file or a directory of part files, each with a header. Files are read as lines, so a
large file is split across many tasks even when its values contain line breaks.

An output is a directory of versions. Tasks write part files to a new version, which is published
atomically by replacing the ``_CURRENT`` pointer file.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    left,
    lit,
    make_valid_utf8,
    when,
)

from ledgermatch.errors import InputError
from ledgermatch.functions import csv_text
from ledgermatch.functions.positions import index_in_partition
from ledgermatch.sources import csv_splits, filesystem

CURRENT = "_CURRENT"

_VERSION = re.compile("version-[0-9a-f]{32}")
_MIN_SPLITS = "spark.sql.files.minPartitionNum"
_MAX_PREVIEW_CHARS = 500


def read_csv(spark: SparkSession, path: str, fields: Sequence[str]) -> DataFrame:
    """Read the data records of a CSV input into one string column per field.

    ``path`` is a literal path, not a glob. Empty fields are ``''`` and missing fields are null.
    Extra fields and empty lines are ignored, and a quote only opens at the start of a field.

    Raises:
        FileNotFoundError: ``path`` does not exist.
        InputError: a file isn't UTF-8, doesn't start with exactly the header ``fields`` or has an
            unclosed quote, or ``path`` is an incomplete output.
    """
    path = str(path)
    lines = _read_lines(spark, current_version(spark, path))
    summary = csv_splits.inspect_splits(lines, fields)
    _validate_csv(lines, summary, path, fields)
    if summary.one_record_per_line:
        records = lines.filter(~csv_text.starts_with_header(col("line"), fields))
    else:
        records = csv_splits.join_lines(lines, summary)
    non_empty = records.filter(r"line NOT IN ('', '\r')")
    parsed = non_empty.select(csv_text.split_fields(col("line")).alias("fields"))
    return parsed.select(*csv_text.extract_field_values("fields", fields))


def current_version(spark: SparkSession, path: str) -> str:
    """Return the published version directory of an output, or ``path`` for any other input."""
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"No such input: {path}")
    if filesystem.is_file(spark, path):
        return path
    if filesystem.exists(spark, f"{path}/{CURRENT}"):
        return f"{path}/{filesystem.read_text(spark, f'{path}/{CURRENT}')}"
    uncommitted = filesystem.file_sizes_matching(spark, path, "{version-*,_temporary}")
    if any(name == "_temporary" or _VERSION.fullmatch(name) for name in uncommitted):
        raise InputError(f"Unfinished output: {path}")
    return path


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its file ``name``, path hash (``file``) and ``split`` offset."""
    # Every pass must use the same splits, even if executors are added or removed between passes.
    if spark.conf.get(_MIN_SPLITS, None) is None:
        spark.conf.set(_MIN_SPLITS, spark.sparkContext.defaultParallelism)
    read_path, options = filesystem.prepare_read_path(spark, path)
    return (
        spark.read.options(**options)
        .text(read_path, lineSep="\n")
        .selectExpr(
            "value AS line",
            "_metadata.file_name AS name",
            "xxhash64(_metadata.file_path) AS file",
            "_metadata.file_block_start AS split",
            "_metadata.file_block_length AS split_size",
            r"""if(_metadata.file_name LIKE ANY ('%.gz', '%.bz2', '%.zst', '%.lz4', '%.deflate'),
               0L, _metadata.file_size) AS plain_size""",
        )
    )


def _validate_csv(
    lines: DataFrame, summary: Row, path: str, fields: Sequence[str]
) -> None:
    def get_first_line(file: int) -> Row:
        preview = left(make_valid_utf8("line"), lit(_MAX_PREVIEW_CHARS))
        return (
            lines.filter(col("file") == file)
            .filter("split = 0")
            .select("name", preview)
            .first()
        )

    hint = f"the header should be {csv_text.build_header_line(fields)!r}"
    if summary.misheaded_file is not None:
        name, header = get_first_line(summary.misheaded_file)
        header = header.removesuffix("\r")
        actual = (
            "a byte-order mark"
            if header == csv_text.build_header_line(fields)
            else repr(header)
        )
        raise InputError(
            f"Unexpected columns in {path}: {name} starts with {actual}; {hint}"
        )
    if summary.files < max(len(lines.inputFiles()), 1):
        raise InputError(f"Unexpected columns in {path}: a file is empty; {hint}")
    if summary.garbled_file is not None:
        name = get_first_line(summary.garbled_file).name
        raise InputError(f"Unexpected encoding in {path}: {name} is not UTF-8")
    if summary.unclosed_file is not None:
        name = get_first_line(summary.unclosed_file).name
        raise InputError(f"Unbalanced quotes in {path}: {name} leaves a quote open")


def write_csv(df: DataFrame, path: str, fields: Sequence[str]) -> int:
    """Write ``df`` in row order as CSV part files with header ``fields``; return the row count."""
    return write_records(df.select(csv_text.csv_line(df.schema, fields)), path, fields)


def write_records(records: DataFrame, path: str, fields: Sequence[str]) -> int:
    """Write a column of serialized CSV records with a header per part file; return the row count.

    Missing directories are created. Empty input produces one header-only file. The new version
    replaces the current one atomically; earlier versions are retained for active readers.

    Raises:
        FileExistsError: ``path`` contains something other than previous output.
    """
    spark, path = records.sparkSession, str(path)
    for name in filesystem.file_sizes(spark, path):
        if name[0] not in "._" and not _VERSION.fullmatch(name):
            raise FileExistsError(
                f"Refusing to write to {path}: {name} is not part of an output"
            )

    # Empty lines are skipped on read, so quote a record that consists of a single empty field.
    record = expr("""if(record = '', '""', record)""")
    # The observation also stops the optimizer from indexing local rows before they are partitioned.
    observation = Observation()
    observed = records.toDF("record").observe(
        observation, count(lit(1)).alias("records")
    )
    with_header = observed.select(
        prepend_header(record, index_in_partition() == 0, fields)
    )
    with filesystem.FolderManager(spark) as staging:
        version_dir = staging.new(path, "version")
        with_header.write.option("maxRecordsPerFile", 0).text(
            version_dir, lineSep=csv_text.LINE_END
        )
        # The first task writes a file even if it has no records.
        for name, size in filesystem.file_sizes_matching(
            spark, version_dir, "part-00000-*"
        ).items():
            if not size:
                header = csv_text.build_header_line(fields) + csv_text.LINE_END
                filesystem.write_text(spark, f"{version_dir}/{name}", header)
        filesystem.write_text(
            spark, f"{version_dir}/{CURRENT}.new", version_dir.rpartition("/")[2]
        )
        staging.keep_all()
    filesystem.replace_file(spark, f"{version_dir}/{CURRENT}.new", f"{path}/{CURRENT}")
    return observation.get["records"]


def prepend_header(record: Column, is_first: Column, fields: Sequence[str]) -> Column:
    """Prepend the header line to ``record`` if it is the first record in its file."""
    header = csv_text.build_header_line(fields) + csv_text.LINE_END
    return concat(when(is_first, header).otherwise(""), record)
