"""What the streaming jobs share: watched folders, and micro-batches applied exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, lit, unix_date
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgermatch.schemas import Ledger
from ledgermatch.sources.scratch import scratch_scope
from ledgermatch.sources.store import TableStore, Update

# Arguments for ``DataStreamWriter.trigger``. The default processes all available data, then stops.
Trigger = Mapping[str, Any]
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

MAX_BYTES_PER_BATCH = 256 * 1024**3

# The business clock is stored as days since the Unix epoch. Its initial value is before year 1.
_MIN_EPOCH_DAY = -720_000


def watch_folder(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Stream the Parquet files that arrive in a folder or its subfolders."""
    # With the default maxFileAge, Spark would skip files over a week older than the newest one.
    reader = spark.readStream.options(
        maxBytesPerTrigger=MAX_BYTES_PER_BATCH, maxFileAge="36500d"
    )
    return reader.schema(schema).parquet(str(folder), recursiveFileLookup=True)


def start_updates(
    stream: DataFrame,
    store: TableStore,
    apply_batch: Callable[[Update, DataFrame], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Apply each micro-batch of a stream to a store as one atomic update.

    The batch ID is committed with the tables. A batch that Spark replays after a restart is
    therefore either skipped or applied to the same state as on its first attempt.
    """

    def apply_once(batch: DataFrame, batch_id: int) -> None:
        with store.begin() as update, scratch_scope(store.spark):
            if batch_id > update.properties.get("batch_id", -1):
                update.properties["batch_id"] = batch_id
                apply_batch(update, batch)
                update.commit()

    writer = stream.writeStream.foreachBatch(apply_once).trigger(**trigger)
    return writer.start(checkpointLocation=f"{store.root}/checkpoint")


def start_ledger_updates(
    streams: Ledger,
    store: TableStore,
    apply_batch: Callable[[Update, Ledger], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Like ``start_updates``, but process invoice and payment streams in the same micro-batches."""

    def apply_ledger_batch(update: Update, batch: DataFrame) -> None:
        ledger_batch = streams.map(
            lambda dataset, df: batch.filter(col("dataset") == dataset.name).select(
                df.columns
            )
        )
        apply_batch(update, ledger_batch)

    return start_updates(streams.stacked(), store, apply_ledger_batch, trigger)


def advance_clock(update: Update, batch: Ledger) -> tuple[Column, Column]:
    """Advance the business clock to the latest record date seen; return its old and new values."""
    record_dates = batch.map(
        lambda dataset, df: df.selectExpr(f"{dataset.date_field} AS day")
    )
    max_epoch_day = record_dates.stacked().agg(unix_date(F.max("day"))).first()[0]
    if max_epoch_day is not None:
        update.properties["clock"] = max(
            max_epoch_day, update.properties.get("clock", max_epoch_day)
        )
    return read_clock(update.before.properties), read_clock(update.properties)


def read_clock(properties: Mapping[str, Any]) -> Column:
    """Return the business clock from a store's properties as a constant date column."""
    return date_from_unix_date(lit(properties.get("clock", _MIN_EPOCH_DAY)))
