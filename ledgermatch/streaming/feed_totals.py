"""Daily control totals for the change feeds, with redelivered changes deduplicated.

A streaming ``dropDuplicates`` would shuffle every duplicate of a change to one task, and a stuck
producer can redeliver a change indefinitely. To avoid that skew, duplicates are first counted within
each batch, and the distinct changes are then looked up in a log of previous deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    expr,
    isnull,
    lit,
    pmod,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ledgermatch.functions.money import TOTAL_TYPE, total
from ledgermatch.operators.changes import is_usable
from ledgermatch.operators.joins import prefilter_by_keys
from ledgermatch.schemas import Dataset, Ledger
from ledgermatch.sources.store import Snapshot, TableStore, Update
from ledgermatch.streaming.batches import AVAILABLE_NOW_TRIGGER, Trigger, start_updates

_DELIVERIES_TABLE = "deliveries"
_TOTALS_TABLE = "feed_totals"

_CHANGE_KEY = ["dataset", "change_id"]
_DAY_KEY = ["dataset", "change_date"]
_MICROS_PER_DAY = 24 * 3600 * 1_000_000


def start_feed_totals(
    feeds: Ledger, store: TableStore, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Maintain control totals per dataset and UTC change date.

    A change is late if it was received more than 24 hours after it was made.
    """
    return start_updates(
        feeds.map(_classify_changes).stacked(), store, _apply_batch, trigger
    )


def _classify_changes(dataset: Dataset, feed: DataFrame) -> DataFrame:
    changed_micros = unix_micros("changed_at")
    received_micros = unix_micros("received_at")
    utc_midnight = changed_micros - pmod(changed_micros, lit(_MICROS_PER_DAY))
    return feed.select(
        "change_id",
        date_from_unix_date((utc_midnight / _MICROS_PER_DAY).cast("int")).alias(
            "change_date"
        ),
        when(is_usable(dataset), col("op")).otherwise("unusable").alias("kind"),
        "amount",
        (received_micros - changed_micros > _MICROS_PER_DAY).alias("is_late"),
    )


def _apply_batch(update: Update, batch: DataFrame) -> None:
    changes = batch.groupBy(*batch.columns).agg(count("*").alias("copies"))
    delivery_log = update.before.read(
        _DELIVERIES_TABLE, "dataset string, change_id bigint, is_first boolean"
    )
    seen_changes = prefilter_by_keys(
        delivery_log.filter("is_first"), batch, _CHANGE_KEY
    ).select(*_CHANGE_KEY, "is_first")
    flagged_changes = changes.join(seen_changes, _CHANGE_KEY, "left").withColumn(
        "is_first", isnull("is_first")
    )
    new_deliveries = update.append(_DELIVERIES_TABLE, flagged_changes)

    batch_totals = new_deliveries.groupBy(*_DAY_KEY).agg(
        expr("sum(copies) AS delivered_rows"),
        expr("count_if(is_first AND kind = 'upsert') AS upserts"),
        expr("count_if(is_first AND kind = 'delete') AS deletes"),
        expr("count_if(is_first AND kind = 'unusable') AS unusable"),
        total("amount", expr("is_first AND kind = 'upsert'")).alias("upsert_amount"),
        expr("count_if(is_first AND is_late) AS late_changes"),
    )
    sums = (
        F.sum(name).alias(name) for name in batch_totals.columns if name not in _DAY_KEY
    )
    update.replace(
        _TOTALS_TABLE,
        batch_totals.union(read_feed_totals(update.before))
        .groupBy(*_DAY_KEY)
        .agg(*sums),
    )


def read_feed_totals(snapshot: Snapshot) -> DataFrame:
    """Return the control totals as of the last committed batch."""
    return snapshot.read(
        _TOTALS_TABLE,
        "dataset string, change_date date, delivered_rows bigint, upserts bigint, deletes bigint, "
        f"unusable bigint, upsert_amount {TOTAL_TYPE}, late_changes bigint",
    )
