"""Generate synthetic ledgers of any size with known reconciliation results."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    greatest,
    length,
    lit,
    lpad,
    shiftright,
    when,
)

from ledgermatch.functions.draws import random_int_between, random_choice
from ledgermatch.functions.money import from_cents
from ledgermatch.schemas import PAYMENT_WINDOW_DAYS, DEFAULT_TERM_DAYS, Ledger

# Settings for generated records: id formats as (prefix, minimum digits), ranges for random
# values, and fixed values.
INVOICE_ID = ("INV-", 6)
PAYMENT_ID = ("PAY-", 6)
ORPHAN_REFERENCE = ("INV-ORPHAN-", 6)
CUSTOMER_ID = ("CUST-", 4)
CUSTOMERS = (1, 100)
FIRST_DAY = dt.date(2025, 1, 1)
ISSUE_DAYS = (0, 364)
CENTS = (1_000, 500_000)
PAYMENT_METHODS = ("bank_transfer", "card", "check")
CURRENCY = "USD"
WRONG_CURRENCY = "EUR"

# Each task writes one part file, so these bounds keep file sizes reasonable.
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 4_000_000


@dataclass(frozen=True)
class LedgerSpec:
    """Specification for ``count`` invoices with one payment each and three types of anomaly.

    The first ``anomalies_per_type`` payments reference a nonexistent invoice, leaving their own
    invoices unpaid. The next two groups of that size pay half the amount and pay in the wrong
    currency, respectively.
    """

    count: int = 1000
    seed: int = 42
    anomalies_per_type: int = 10

    def __post_init__(self) -> None:
        if self.count < 1:
            raise ValueError(f"A ledger needs at least one invoice, not {self.count}")
        if not 0 <= self.anomalies_per_type <= self.count // 3:
            raise ValueError(
                f"{self.count} invoices allow 0 to {self.count // 3} anomalies per type, "
                f"not {self.anomalies_per_type}"
            )


def generate_ledger(spark: SparkSession, spec: LedgerSpec) -> Ledger:
    """Generate a ledger from ``spec``, deriving each record from its row id to avoid a shuffle."""
    row_id = col("id")

    def draw_random_int(purpose: str, bounds: tuple[int, int]) -> Column:
        return random_int_between(*bounds, seed=spec.seed, purpose=purpose, row=row_id)

    def inject_anomaly(
        group: int, anomalous: Column | str, normal: Column | str
    ) -> Column:
        size = spec.anomalies_per_type
        return when(
            row_id.between(group * size + 1, (group + 1) * size), anomalous
        ).otherwise(normal)

    invoice_id = _format_id(INVOICE_ID, row_id)
    invoice_date = date_add(lit(FIRST_DAY), draw_random_int("issue day", ISSUE_DAYS))
    cents = draw_random_int("amount", CENTS)
    method = random_choice(
        PAYMENT_METHODS, seed=spec.seed, purpose="method", row=row_id
    )

    parallelism = min(
        spark.sparkContext.defaultParallelism, spec.count // MIN_ROWS_PER_TASK
    )
    num_partitions = max(1, parallelism, spec.count // MAX_ROWS_PER_TASK)
    row_ids = spark.range(1, spec.count + 1, numPartitions=num_partitions)
    invoices = row_ids.select(
        invoice_id.alias("invoice_id"),
        _format_id(CUSTOMER_ID, draw_random_int("customer", CUSTOMERS)).alias(
            "customer_id"
        ),
        invoice_date.alias("invoice_date"),
        date_add(invoice_date, DEFAULT_TERM_DAYS).alias("due_date"),
        from_cents(cents).alias("amount"),
        lit(CURRENCY).alias("currency"),
    )
    payments = row_ids.select(
        _format_id(PAYMENT_ID, row_id).alias("payment_id"),
        inject_anomaly(0, _format_id(ORPHAN_REFERENCE, row_id), invoice_id).alias(
            "invoice_id"
        ),
        date_add(invoice_date, draw_random_int("lag", (0, PAYMENT_WINDOW_DAYS))).alias(
            "payment_date"
        ),
        from_cents(inject_anomaly(1, shiftright(cents, 1), cents)).alias("amount"),
        inject_anomaly(2, WRONG_CURRENCY, CURRENCY).alias("currency"),
        method.alias("payment_method"),
    )
    return Ledger(invoices, payments)


def _format_id(id_format: tuple[str, int], number: Column) -> Column:
    """Format an id zero-padded to a minimum width; plain ``lpad`` would truncate longer numbers."""
    prefix, width = id_format
    digits = number.cast("string")
    return concat(lit(prefix), lpad(digits, greatest(length(digits), lit(width)), "0"))
