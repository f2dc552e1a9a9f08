"""Validate change feeds, apply them to tables, and build version history.

For each key, the usable change with the latest ``changed_at`` is applied, with ties broken by the
highest ``change_id``. Duplicate and out-of-order deliveries therefore never affect the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, max_by, struct, trunc, when

from ledgermatch.functions.money import TOTAL_TYPE, currency_code, total
from ledgermatch.operators.joins import exclude_keys
from ledgermatch.operators.ordered import OrderedGroups
from ledgermatch.operators.validation import has_null
from ledgermatch.schemas import INVOICES, Dataset, Ledger
from ledgermatch.sources.scratch import materialize


def is_usable(dataset: Dataset) -> Column:
    """Return whether a change is a delete or a complete upsert. The result is never null."""
    return expr("op <=> 'delete'") | (expr("op <=> 'upsert'") & ~has_null(dataset))


def find_unusable_changes(dataset: Dataset, feed: DataFrame) -> DataFrame:
    """Return the distinct changes that cannot be applied, each with a rejection reason."""
    reason = "if(op <=> 'upsert', 'incomplete_upsert', 'unknown_op') AS reason"
    return feed.filter(~is_usable(dataset)).distinct().selectExpr("*", reason)


def winning_changes(
    dataset: Dataset, feed: DataFrame, on_tie: Column | None = None
) -> DataFrame:
    """Return the latest usable change per key. Among duplicates, prefer one matching ``on_tie``."""
    recency = struct("changed_at", "change_id", lit(True) if on_tie is None else on_tie)
    latest = max_by(struct(*feed.columns), recency).alias("winner")
    return (
        feed.filter(is_usable(dataset))
        .groupBy(dataset.key)
        .agg(latest)
        .select("winner.*")
    )


def get_upserted_records(dataset: Dataset, changes: DataFrame) -> DataFrame:
    """Extract the upserted records from the output of ``winning_changes``."""
    return changes.filter("op = 'upsert'").selectExpr(*dataset.fields)


def get_unchanged_records(
    dataset: Dataset, records: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the records whose key does not appear in ``changes``."""
    return exclude_keys(records, changes.select(dataset.key), dataset.key)


def apply_changes(
    dataset: Dataset, records: DataFrame, changes: DataFrame
) -> DataFrame:
    """Apply the upserts and deletes selected by ``winning_changes`` to ``records``."""
    return get_unchanged_records(dataset, records, changes).unionByName(
        get_upserted_records(dataset, changes)
    )


def period_adjustments(
    ledger: Ledger, feeds: Ledger, first_open_month: dt.date
) -> DataFrame:
    """Report changes to each closed month's row count and total amount, by dataset and currency."""

    def flag_before_and_after(dataset: Dataset, records: DataFrame) -> DataFrame:
        changes = winning_changes(dataset, feeds.side(dataset))
        changed_keys = changes.selectExpr(dataset.key, "true AS is_changed")
        stored = records.join(changed_keys, dataset.key, "left").selectExpr(
            *dataset.fields, "true AS in_before", "is_changed IS NULL AS in_after"
        )
        upserted = get_upserted_records(dataset, changes).selectExpr(
            "*", "false", "true"
        )
        return stored.union(upserted).select(
            trunc(dataset.date_field, "month").alias("month_start"),
            currency_code().alias("currency"),
            "amount",
            "in_before",
            "in_after",
        )

    closed = (
        ledger.map(flag_before_and_after)
        .stacked()
        .filter(col("month_start") < first_open_month)
    )
    return (
        closed.groupBy("dataset", "month_start", "currency")
        .agg(
            count_if("in_before").alias("rows_before"),
            count_if("in_after").alias("rows_after"),
            total("amount", col("in_before")).alias("amount_before"),
            total("amount", col("in_after")).alias("amount_after"),
        )
        .filter("rows_before != rows_after OR amount_before != amount_after")
        .withColumn("adjustment", expr("amount_after - amount_before").cast(TOTAL_TYPE))
    )


def invoice_history(invoices: DataFrame, feed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 invoice history, with ``valid_from`` and ``valid_to`` for each version.

    A stored invoice is version 1, valid from before the feed starts. No-op upserts and deletes of
    nonexistent invoices are ignored.
    """
    value_cols = INVOICES.value_fields
    changes = feed.filter(is_usable(INVOICES)).drop("received_at").distinct()
    changed_ids = changes.select("invoice_id").distinct()
    originals = invoices.join(changed_ids, "invoice_id", "left_semi").withColumn(
        "op", lit("upsert")
    )
    # The stored record has a null changed_at, so it sorts before every change.
    events = materialize(changes.unionByName(originals, allowMissingColumns=True))

    is_upsert = col("op") == "upsert"
    tracked_cols = (
        currency_code().alias(name) if name == "currency" else name
        for name in value_cols
    )
    state = struct(when(is_upsert, struct(*tracked_cols)).alias("record"))
    state_changed = ~state["record"].eqNullSafe(col("state_before.record"))
    effective_changes = (
        OrderedGroups.of(events, by=["invoice_id"], order=["changed_at", "change_id"])
        .accumulate(previous={"state_before": state})
        .accumulate(sums={"versions_begun": (state_changed & is_upsert).cast("int")})
        .rows()
        .filter(state_changed)
    )

    # A change can open one version and close another. Emit both boundaries, then group by version.
    boundaries = effective_changes.selectExpr(
        "invoice_id",
        f"""stack(2,
            if(op = 'upsert', versions_begun, NULL),
                struct(changed_at AS valid_from, {", ".join(value_cols)}), NULL,
            if(state_before.record IS NULL, NULL, versions_begun - if(op = 'upsert', 1, 0)),
                NULL, changed_at
        ) AS (version_number, begun, valid_to)""",
    )
    versions = (
        boundaries.filter("version_number IS NOT NULL")
        .groupBy("invoice_id", "version_number")
        .agg(F.max("begun").alias("begun"), F.max("valid_to").alias("valid_to"))
        .selectExpr(
            "invoice_id",
            "CAST(version_number AS int)",
            "begun.valid_from",
            "valid_to",
            *(f"begun.{name}" for name in value_cols),
        )
    )
    unchanged = get_unchanged_records(INVOICES, invoices, changed_ids).withColumn(
        "version_number", lit(1)
    )
    return versions.unionByName(unchanged, allowMissingColumns=True)
