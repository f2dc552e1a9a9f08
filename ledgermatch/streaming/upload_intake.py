"""Validate and reconcile each upload once, as soon as both of its files have arrived.

Pending files are written only once. Each batch processes only the uploads it contains a file for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ledgermatch.jobs.uploads import LoadedUploads, stage_uploads
from ledgermatch.operators.joins import lookup, prefilter_by_keys
from ledgermatch.schemas import DATASETS
from ledgermatch.session import run_concurrently
from ledgermatch.sources.scratch import materialize
from ledgermatch.sources.store import Snapshot, TableStore, Update
from ledgermatch.sources.tables import SCHEMAS
from ledgermatch.streaming.batches import AVAILABLE_NOW_TRIGGER, Trigger, start_updates

_PENDING_FILES_TABLE = "waiting_files"
_OUTCOMES_TABLE = "upload_outcomes"

_OUTCOME_SCHEMA = (
    "upload_id bigint, upload_state string, completed_at timestamp, "
    "result_rows bigint, exception_rows bigint"
)


def start_intake(
    files: DataFrame, store: TableStore, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Ingest a stream of uploaded files into the same tables that ``jobs.uploads`` writes."""
    supported_files = files.filter(
        col("dataset").isin([dataset.name for dataset in DATASETS])
    )
    return start_updates(supported_files, store, _process_batch, trigger)


def _process_batch(update: Update, arrivals: DataFrame) -> None:
    pending_files = prefilter_by_keys(
        update.before.read(_PENDING_FILES_TABLE, arrivals.schema), arrivals, "upload_id"
    )
    processed_uploads = prefilter_by_keys(
        update.before.read(_OUTCOMES_TABLE, _OUTCOME_SCHEMA), arrivals, "upload_id"
    )
    files = pending_files.unionByName(arrivals)
    uploads = materialize(
        files.groupBy("upload_id")
        .agg((F.min("dataset") != F.max("dataset")).alias("is_complete"))
        .join(processed_uploads, "upload_id", "left_anti")
    )
    ready_files = lookup(files, uploads.filter("is_complete"), "upload_id", "left_semi")
    new_pending_files = lookup(
        arrivals, uploads.filter("NOT is_complete"), "upload_id", "left_semi"
    )
    run_concurrently(
        update.spark,
        lambda: update.append(_PENDING_FILES_TABLE, new_pending_files),
        lambda: update.append(
            _OUTCOMES_TABLE, _build_upload_outcomes(stage_uploads(update, ready_files))
        ),
    )


def _build_upload_outcomes(uploads: LoadedUploads) -> DataFrame:
    completion_times = uploads.checks.groupBy("upload_id").agg(
        F.max("uploaded_at").alias("completed_at")
    )
    return completion_times.join(uploads.review(), "upload_id").selectExpr(
        "upload_id",
        "if(accepted, 'reconciled', 'rejected') AS upload_state",
        "completed_at",
        "matched_rows + exception_count AS result_rows",
        "exception_count AS exception_rows",
    )


def read_upload_states(snapshot: Snapshot) -> DataFrame:
    """Return the state of every upload with at least one file: waiting, reconciled or rejected."""
    pending_files = snapshot.read(_PENDING_FILES_TABLE, SCHEMAS["upload_files"])
    outcomes = snapshot.read(_OUTCOMES_TABLE, _OUTCOME_SCHEMA)
    pending_candidates = pending_files.selectExpr(
        "upload_id", "'waiting' AS upload_state"
    ).distinct()
    pending_uploads = pending_candidates.join(outcomes, "upload_id", "left_anti")
    return outcomes.unionByName(pending_uploads, allowMissingColumns=True)
