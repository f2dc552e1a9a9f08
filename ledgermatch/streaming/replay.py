"""Backfill: feed stored history to a streaming job, in the order in which it first arrived."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from ledgermatch.operators.ordered import RangeBoundaries
from ledgermatch.session import map_concurrently
from ledgermatch.sources import filesystem
from ledgermatch.sources.scratch import scratch_path
from ledgermatch.sources.tables import SCHEMAS, read_table
from ledgermatch.streaming.batches import watch_folder

# The column that defines each table's arrival order. IDs are assigned in posting order.
ARRIVAL_ORDER = {
    "raw_invoices": "invoice_id",
    "raw_payments": "payment_id",
    "invoice_changes": "received_at",
    "payment_changes": "received_at",
    "upload_files": "uploaded_at",
}


def replay(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    start_job: Callable[..., StreamingQuery],
    num_deliveries: int = 3,
) -> None:
    """Replay whole tables through a streaming job in deliveries of roughly equal size.

    ``start_job`` receives one stream per table. Like a scheduled job, it starts after each delivery
    and runs until it has caught up, so every run after the first resumes from a checkpoint.
    """
    root = scratch_path(spark, "replay")

    def stage_table(table: str) -> None:
        df = _with_delivery_number(
            read_table(spark, data_dir, table), ARRIVAL_ORDER[table], num_deliveries
        )
        df.write.partitionBy("delivery").parquet(f"{root}/packed/{table}")
        filesystem.make_folder(spark, f"{root}/inbox/{table}")

    map_concurrently(spark, stage_table, tables)
    streams = [
        watch_folder(spark, f"{root}/inbox/{table}", SCHEMAS[table]) for table in tables
    ]
    for delivery in range(num_deliveries):
        for table in tables:
            staged_path = f"{root}/packed/{table}/delivery={delivery}"
            if filesystem.exists(spark, staged_path):
                filesystem.rename(
                    spark, staged_path, f"{root}/inbox/{table}/delivery-{delivery}"
                )
        start_job(*streams).awaitTermination()


def _with_delivery_number(
    df: DataFrame, order_column: str, num_deliveries: int
) -> DataFrame:
    boundaries = RangeBoundaries.of(
        df, struct(order_column), df.count(), num_deliveries
    )
    return boundaries.number(df, struct(order_column), "delivery")
