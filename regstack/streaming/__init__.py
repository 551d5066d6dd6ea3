"""Structured Streaming versions of the incremental jobs.

Each job is a streaming aggregation (Spark keeps the per-key state in its
state store, checkpointed for restarts) whose updated rows are upserted
into a versioned Parquet snapshot by ``foreachBatch``.  Every batch writes a
new version folder and commits it by batch id, so a batch replayed after a
failure is read once, never counted twice, and nothing is overwritten.
"""

from regstack.streaming.jobs import (
    RUN_LOG_SYNC_SQL,
    STREAM_PREDICTION_METRICS_SQL,
    STREAM_TASK_STATE_SQL,
    run_log_sync,
    stream_prediction_metrics,
    stream_task_state,
)
from regstack.streaming.snapshot import SnapshotSink

__all__ = [
    "RUN_LOG_SYNC_SQL",
    "STREAM_PREDICTION_METRICS_SQL",
    "STREAM_TASK_STATE_SQL",
    "SnapshotSink",
    "run_log_sync",
    "stream_prediction_metrics",
    "stream_task_state",
]
