"""Change detection between consecutive accepted extracts.

Keys are unique within an accepted extract, so a window partitioned by key has at most one row per
run. Any number of runs can be compared in that single shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    element_at,
    expr,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from ledgermatch.functions.status import PRECEDENCE, STATUS, status_rank
from ledgermatch.operators.reconcile import reconcile
from ledgermatch.operators.validation import typed
from ledgermatch.schemas import Dataset, Ledger

REGISTER_SCHEMA = (
    f"invoice_id string, payment_id string, opened_on date, {STATUS} string, "
    "runs_open int, resolved_on date"
)


def get_typed_extract(extracts: Ledger, run_date: dt.date) -> Ledger:
    """Return the extract for ``run_date``, cast to the stored table schemas."""
    return get_typed_extracts(extracts, [run_date]).map(
        lambda _, df: df.drop("extract_date")
    )


def get_typed_extracts(extracts: Ledger, dates: Sequence[dt.date]) -> Ledger:
    """Cast the extracts for ``dates`` to the stored table schemas, keeping ``extract_date``."""
    is_selected = col("extract_date").isin(list(dates))
    return extracts.map(
        lambda dataset, df: typed(dataset, df.filter(is_selected), "extract_date")
    )


def diff_extracts(extracts: Ledger, dates: Sequence[dt.date]) -> DataFrame:
    """Return the records added, removed or changed between consecutive accepted ``dates``."""

    def diff_dataset(dataset: Dataset, records: DataFrame) -> DataFrame:
        versions = records.select(
            "extract_date",
            col(dataset.key).alias("record_key"),
            struct(*dataset.value_fields).alias("value"),
        )
        changed_fields_sql = ", ".join(
            f"if(old.{name} != new.{name}, '{name}', NULL)"
            for name in dataset.value_fields
        )
        return (
            _with_previous_run(versions, "record_key", dates)
            .filter("NOT old <=> new")
            .selectExpr(
                "extract_date",
                f"'{dataset.name}' AS dataset",
                "record_key",
                """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                        ELSE 'changed' END AS change_type""",
                f"nullif(concat_ws(',', {changed_fields_sql}), '') AS changed_fields",
            )
        )

    invoices, payments = get_typed_extracts(extracts, dates).map(diff_dataset)
    return invoices.union(payments)


def status_transitions(extracts: Ledger, dates: Sequence[dt.date]) -> DataFrame:
    """Count invoice ids by status transition between consecutive accepted ``dates``.

    An id with several result rows takes the status with the highest precedence.
    """
    results = reconcile(get_typed_extracts(extracts, dates), ["extract_date"])
    top_status = element_at(lit(list(PRECEDENCE)), F.min(status_rank(PRECEDENCE)))
    statuses = results.groupBy("extract_date", "invoice_id").agg(
        top_status.alias("value")
    )
    return (
        _with_previous_run(statuses, "invoice_id", dates)
        .groupBy(
            "extract_date",
            expr("coalesce(old, 'absent') AS old_status"),
            expr("coalesce(new, 'absent') AS new_status"),
        )
        .agg(count("*").alias("id_count"))
    )


def _with_previous_run(df: DataFrame, key: str, dates: Sequence[dt.date]) -> DataFrame:
    """Pair each key's ``value`` in a run (``new``) with its value in the previous run (``old``).

    Either is null if the key is absent from that run. The first run produces no rows.
    """
    run_dates = lit(sorted(dates)).cast("array<date>")
    run_number = array_position(run_dates, col("extract_date")).cast("int")
    key_window = Window.partitionBy(key).orderBy("run")
    with_adjacent_runs = df.withColumn("run", run_number).withColumns(
        {
            "run_before": lag("run").over(key_window),
            "value_before": lag("value").over(key_window),
            "run_after": lead("run").over(key_window),
        }
    )
    # Emit a row for the current run, plus a removal row if the key is missing from the next run.
    pairs = with_adjacent_runs.selectExpr(
        key,
        """stack(2,
            run, if(run_before = run - 1, value_before, NULL), value,
            if(run_after <=> run + 1, NULL, run + 1), value, NULL
        ) AS (run, old, new)""",
    )
    later_runs = pairs.filter(col("run").between(2, len(dates)))
    return later_runs.withColumn("extract_date", element_at(run_dates, col("run")))


def update_exception_register(
    register: DataFrame, exceptions: DataFrame, run_date: dt.date
) -> DataFrame:
    """Merge the ``exceptions`` found on ``run_date`` into the exception register.

    Open entries that are still present have ``runs_open`` incremented, and the rest are resolved.
    Any other exception opens a new entry, even if it was resolved before.
    """
    join_key = struct("invoice_id", "payment_id", STATUS).alias("exception")
    open_entries = register.filter("resolved_on IS NULL").select(
        join_key, "opened_on", "runs_open"
    )
    current_exceptions = exceptions.select(join_key, lit(1).alias("found"))
    updated_entries = open_entries.join(current_exceptions, "exception", "full").select(
        "exception.invoice_id",
        "exception.payment_id",
        coalesce("opened_on", lit(run_date)).alias("opened_on"),
        f"exception.{STATUS}",
        (zeroifnull("runs_open") + zeroifnull("found")).alias("runs_open"),
        when(isnull("found"), lit(run_date)).alias("resolved_on"),
    )
    return updated_entries.unionByName(register.filter("resolved_on IS NOT NULL"))
