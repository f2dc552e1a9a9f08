"""Control totals that verify the stored data against its source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    struct,
    zeroifnull,
)

from ledgermatch.functions.money import TOTAL_TYPE, UNROUNDED_TOTAL_TYPE, total
from ledgermatch.functions.parsing import parse_unrounded_amount
from ledgermatch.schemas import Ledger

CONTROL_TOTALS_SCHEMA = (
    "dataset string, source_rows bigint, database_rows bigint, row_count_valid boolean, "
    f"source_amount {UNROUNDED_TOTAL_TYPE}, database_amount {TOTAL_TYPE}, amount_valid boolean, "
    "totals_agree boolean"
)


def unrounded_amount() -> Column:
    """Parse a raw record's amount without rounding, for ``source_total_aggregates`` to sum."""
    return parse_unrounded_amount(col("amount")).alias("unrounded_amount")


def source_total_aggregates() -> list[Column]:
    """Return aggregate expressions for the source row count and the sum of unrounded amounts."""
    return [
        count(lit(1)).alias("source_rows"),
        zeroifnull(F.sum("unrounded_amount"))
        .cast(UNROUNDED_TOTAL_TYPE)
        .alias("source_amount"),
    ]


def compare_totals(
    source: DataFrame, stored: Ledger, load_keys: Sequence[str] = ()
) -> DataFrame:
    """Compare each dataset's source totals with the totals of its stored table.

    Counts and amounts must match exactly, so fractions of a cent in the source show up as a
    mismatch. ``totals_agree`` is true only if both datasets pass both checks.

    Args:
        source: one row of ``source_total_aggregates`` per ``dataset`` and load.
        load_keys: columns that identify a load, if there are several.
    """
    keys = [*load_keys, "dataset"]
    records = stored.map(lambda _, df: df.select(*load_keys, "amount")).stacked()
    stored_totals = records.groupBy(*keys).agg(
        count("*").alias("database_rows"), total("amount").alias("database_amount")
    )
    joined = source.join(stored_totals, keys, "left").fillna(
        0, ["database_rows", "database_amount"]
    )
    compared = joined.selectExpr(
        *keys,
        "source_rows",
        "database_rows",
        "source_rows = database_rows AS row_count_valid",
        "source_amount",
        "database_amount",
        f"source_amount = CAST(database_amount AS {UNROUNDED_TOTAL_TYPE}) AS amount_valid",
    )
    loads = compared.groupBy(*load_keys).agg(
        collect_list(struct(*compared.columns)).alias("both_datasets"),
        expr("bool_and(row_count_valid AND amount_valid) AS totals_agree"),
    )
    return loads.selectExpr("inline(sort_array(both_datasets))", "totals_agree")
