"""Schema definitions for the invoice and payment datasets of a ledger.

Readers, checks, control totals and merges all derive their columns from these definitions.
Schemas are never inferred from the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
DATE = DateType()
AMOUNT = DecimalType(12, 2)

# Standard payment terms: due after 30 days, paid within 45.
DEFAULT_TERM_DAYS = 30
PAYMENT_WINDOW_DAYS = 45


def schema_of(**columns: DataType) -> StructType:
    """Build a schema from the given columns, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class Dataset:
    """The definition of one ledger dataset. Every field is required and ``key`` is unique."""

    name: str
    table: str
    key: str
    date_field: str
    types: dict[str, DataType]

    @property
    def fields(self) -> tuple[str, ...]:
        return tuple(self.types)

    @property
    def value_fields(self) -> tuple[str, ...]:
        return tuple(field for field in self.types if field != self.key)

    @property
    def schema(self) -> StructType:
        return schema_of(**self.types)


INVOICES = Dataset(
    name="invoices",
    table="raw_invoices",
    key="invoice_id",
    date_field="invoice_date",
    types={
        "invoice_id": TEXT,
        "customer_id": TEXT,
        "invoice_date": DATE,
        "due_date": DATE,
        "amount": AMOUNT,
        "currency": TEXT,
    },
)

PAYMENTS = Dataset(
    name="payments",
    table="raw_payments",
    key="payment_id",
    date_field="payment_date",
    types={
        "payment_id": TEXT,
        "invoice_id": TEXT,
        "payment_date": DATE,
        "amount": AMOUNT,
        "currency": TEXT,
        "payment_method": TEXT,
    },
)

DATASETS = (INVOICES, PAYMENTS)

# The columns of the detail report and of every exceptions export, in order.
DETAIL_SCHEMA = schema_of(
    reconciliation_status=TEXT,
    invoice_id=TEXT,
    payment_id=TEXT,
    customer_id=TEXT,
    invoice_date=DATE,
    due_date=DATE,
    payment_date=DATE,
    invoice_amount=AMOUNT,
    payment_amount=AMOUNT,
    invoice_currency=TEXT,
    payment_currency=TEXT,
    payment_method=TEXT,
    amount_difference=DecimalType(13, 2),
)
DETAIL_FIELDS = tuple(DETAIL_SCHEMA.names)


class Ledger(NamedTuple):
    """A pair of invoice and payment DataFrames holding stored records, extracts or changes."""

    invoices: DataFrame
    payments: DataFrame

    @classmethod
    def build(cls, factory: Callable[[Dataset], DataFrame]) -> Ledger:
        """Build a ledger by calling ``factory`` with each dataset definition."""
        return cls(factory(INVOICES), factory(PAYMENTS))

    def side(self, dataset: Dataset) -> DataFrame:
        """Return the DataFrame for ``dataset``."""
        return getattr(self, dataset.name)

    def sides(self) -> Iterator[tuple[Dataset, DataFrame]]:
        """Iterate over (dataset, DataFrame) pairs."""
        return zip(DATASETS, self)

    def map(self, transform: Callable[[Dataset, DataFrame], DataFrame]) -> Ledger:
        """Apply the same transformation to both DataFrames."""
        return Ledger(*(transform(dataset, df) for dataset, df in self.sides()))

    def stacked(self) -> DataFrame:
        """Union both DataFrames, with a leading ``dataset`` column identifying the source."""
        invoices, payments = (
            df.select(lit(dataset.name).alias("dataset"), "*")
            for dataset, df in self.sides()
        )
        return invoices.unionByName(payments, allowMissingColumns=True)
