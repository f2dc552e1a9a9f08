"""Schemas and readers for the Parquet tables in a data folder."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    LongType,
    StructType,
    TimestampType,
)

from ledgermatch.schemas import (
    DATE,
    INVOICES,
    PAYMENTS,
    TEXT,
    Dataset,
    Ledger,
    schema_of,
)
from ledgermatch.sources.store import TableStore

_ID = LongType()
_TIME = TimestampType()


def extract_schema(dataset: Dataset) -> StructType:
    """Return the schema of archived CSV records. Fields are raw strings, or null if missing."""
    return schema_of(
        record_id=_ID, extract_date=DATE, **dict.fromkeys(dataset.fields, TEXT)
    )


def change_schema(dataset: Dataset) -> StructType:
    """Return the change feed schema. Upserts contain the full record, deletes only the key."""
    return schema_of(
        change_id=_ID, op=TEXT, changed_at=_TIME, received_at=_TIME, **dataset.types
    )


SCHEMAS = {
    "raw_invoices": INVOICES.schema,
    "raw_payments": PAYMENTS.schema,
    "invoice_extracts": extract_schema(INVOICES),
    "payment_extracts": extract_schema(PAYMENTS),
    "invoice_changes": change_schema(INVOICES),
    "payment_changes": change_schema(PAYMENTS),
    "upload_files": schema_of(
        file_id=_ID,
        upload_id=_ID,
        dataset=TEXT,
        file_name=TEXT,
        uploaded_at=_TIME,
        csv_text=TEXT,
    ),
    "match_reviews": schema_of(
        review_id=_ID,
        payment_id=TEXT,
        invoice_id=TEXT,
        reviewed_at=_TIME,
        is_match=BooleanType(),
    ),
    "payment_payers": schema_of(notice_id=_ID, payment_id=TEXT, payer_account=TEXT),
    "fx_rates": schema_of(
        rate_id=_ID, currency=TEXT, rate_date=DATE, usd_per_unit=DecimalType(12, 6)
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, which can be a plain data folder or a store root."""
    snapshot = TableStore(spark, data_dir).snapshot()
    if name in snapshot.tables:
        return snapshot.read(name)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    """Read the invoices and payments. For a store, both come from the same snapshot."""
    snapshot = TableStore(spark, data_dir).snapshot()
    if INVOICES.table in snapshot.tables:
        return snapshot.ledger()
    return Ledger.build(lambda dataset: read_table(spark, data_dir, dataset.table))


def read_extracts(spark: SparkSession, data_dir: str) -> Ledger:
    """Read the archived full extracts. Each ``extract_date`` is one extract across both datasets."""
    return Ledger(
        read_table(spark, data_dir, "invoice_extracts"),
        read_table(spark, data_dir, "payment_extracts"),
    )


def read_changes(spark: SparkSession, data_dir: str) -> Ledger:
    """Read the invoice and payment change feeds."""
    return Ledger(
        read_table(spark, data_dir, "invoice_changes"),
        read_table(spark, data_dir, "payment_changes"),
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Convert a few Python rows to a local relation, which the optimizer can size and prune."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
