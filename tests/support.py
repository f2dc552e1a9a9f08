"""Test helpers for building small ledgers and files and for comparing results."""

import csv
import datetime as dt
import io
from collections import Counter
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ledgermatch.operators import joins, ordered
from ledgermatch.schemas import INVOICES, PAYMENTS, Ledger
from ledgermatch.sources.csv_files import CURRENT
from ledgermatch.sources.tables import SCHEMAS, create_local_dataframe, table_path


def day(offset):
    """Return the date ``offset`` days after 2025-01-01."""
    return dt.date(2025, 1, 1) + dt.timedelta(days=offset)


def timestamp_at_hour(offset):
    """Return the timestamp ``offset`` hours after 2026-02-01 00:00 UTC."""
    return dt.datetime(2026, 2, 1, tzinfo=dt.UTC) + dt.timedelta(hours=offset)


def invoice(
    invoice_id, amount="100.00", currency="USD", *, customer="C", issued=0, term=30
):
    return (
        invoice_id,
        customer,
        day(issued),
        day(issued + term),
        Decimal(amount),
        currency,
    )


def payment(
    payment_id, reference, amount="100.00", currency="USD", *, paid=14, method="card"
):
    return (payment_id, reference, day(paid), Decimal(amount), currency, method)


def upsert(change_id, record, *, at):
    return (change_id, "upsert", timestamp_at_hour(at), timestamp_at_hour(at), *record)


def delete(change_id, key, *, at):
    return (
        change_id,
        "delete",
        timestamp_at_hour(at),
        timestamp_at_hour(at),
        key,
        *[None] * 5,
    )


def create_ledger(spark, invoices=(), payments=()):
    return Ledger(
        create_local_dataframe(spark, invoices, INVOICES.schema),
        create_local_dataframe(spark, payments, PAYMENTS.schema),
    )


def create_change_feeds(spark, invoices=(), payments=()):
    return Ledger(
        create_local_dataframe(spark, invoices, SCHEMAS["invoice_changes"]),
        create_local_dataframe(spark, payments, SCHEMAS["payment_changes"]),
    )


@contextmanager
def as_if_large():
    """Lower size thresholds so small inputs trigger salting, join pre-filtering and slicing."""
    with (
        patch.multiple(
            joins, SMALL_BYTES=0, LARGE_BYTES=0, SAMPLE_FRACTION=0.5, HOT_KEY_ROWS=6
        ),
        patch.multiple(ordered, ROWS_PER_SLICE=7),
    ):
        yield


def format_csv(header, records, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows([header, *records])
    return buffer.getvalue()


def make_upload_row(file_id, upload_id, dataset, records):
    text = format_csv(dataset.fields, records)
    return (
        file_id,
        upload_id,
        dataset.name,
        "file.csv",
        timestamp_at_hour(file_id),
        text,
    )


def write_input_csvs(directory, invoices=(), payments=()):
    """Write the invoice and payment CSV files to ``directory`` and return their paths."""
    directory.mkdir(exist_ok=True)
    for dataset, records in ((INVOICES, invoices), (PAYMENTS, payments)):
        (directory / f"{dataset.name}.csv").write_bytes(
            format_csv(dataset.fields, records).encode()
        )
    return str(directory / "invoices.csv"), str(directory / "payments.csv")


def read_part_files(directory):
    """Return the text of each part file in a CSV output's current version, sorted by name."""
    version_dir = Path(directory) / (Path(directory) / CURRENT).read_text()
    return [part.read_bytes().decode() for part in sorted(version_dir.glob("part-*"))]


def count_parquet_rows(directory):
    """Return the total row count of all Parquet files under ``directory``."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(directory).rglob("*.parquet")
    )


def write_table(path, name, rows):
    schema = to_arrow_schema(SCHEMAS[name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(directory, **tables):
    """Write all tables to ``directory`` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(table_path(directory, name), name, tables.get(name, ()))
    return str(directory)


def run_sql(sql, data_dir):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
        return connection.sql(sql).to_arrow_table()


def to_multiset(data):
    """Convert a DataFrame or Arrow table to a multiset of rows, with doubles rounded."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in zip(*(column.to_pylist() for column in table.columns))
    )


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [
        tuple(row[column] for column in columns or df.columns) for row in df.collect()
    ]
