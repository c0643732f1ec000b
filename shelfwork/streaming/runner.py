"""Write a file stream to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfwork.operators.ordering import split_by_range
from shelfwork.schema import get_schema_ddl
from shelfwork.sources.scratch import materialize, scratch_scope
from shelfwork.sources.store import Fold, Snapshot, open_store


@dataclass(frozen=True)
class Inbox:
    """Landing directory for Parquet files, which are processed oldest first, up to `max_files` per micro-batch."""

    folder: str
    max_files: int = 10_000


def read_inbox(spark: SparkSession, inbox: str | Inbox, table: str) -> DataFrame:
    """Read `inbox` as a stream with the declared schema of `table`. A plain path uses the default file limit."""
    inbox = inbox if isinstance(inbox, Inbox) else Inbox(inbox)
    return (
        spark.readStream.schema(get_schema_ddl(table))
        .option("maxFilesPerTrigger", inbox.max_files)
        .parquet(inbox.folder)
    )


def start_stream(
    stream_df: DataFrame,
    store_path: str,
    job_name: str,
    process_batch: Callable[[Snapshot, DataFrame], Snapshot],
    trigger_interval: str | None = None,
    compaction_fns: Mapping[str, Fold] | None = None,
) -> StreamingQuery:
    """Start a query that commits `process_batch(store, batch_df)` to the store at `store_path` for each micro-batch.

    `process_batch` only stages its changes. This function publishes them and records the epoch id in the
    same commit, so a micro-batch that Spark replays after a failure is detected and skipped.
    The query runs every `trigger_interval` (e.g. "1 minute"); if unset, it processes the available data and stops.
    Appended parts are compacted as they accumulate; for `compaction_fns`, see `Snapshot.compacted`.
    """
    spark = stream_df.sparkSession
    progress_key = f"stream:{job_name}"

    def commit_batch(batch_df: DataFrame, epoch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        store = open_store(spark, store_path)
        last_commit = store.state.get(progress_key, {"query": query_id, "epoch": -1})
        if last_commit["query"] != query_id:
            raise RuntimeError(
                f"{store_path} was filled from a checkpoint of {job_name} that no longer exists"
            )
        if epoch_id <= last_commit["epoch"]:
            return
        with scratch_scope(spark):
            # Materialize: jobs read the micro-batch several times and need the caller's session for adaptive execution.
            staged = process_batch(
                store, materialize(batch_df, "delivery", spark)
            ).compacted(compaction_fns)
            staged.stage(
                state={progress_key: {"query": query_id, "epoch": epoch_id}}
            ).publish()

    trigger_options = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(commit_batch).trigger(**trigger_options)
    return writer.option(
        "checkpointLocation", f"{store_path}/_streams/{job_name}"
    ).start()


def backfill(
    df: DataFrame,
    order_by: str,
    inbox: str,
    start_query: Callable[[], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay an existing table through a streaming job, split into batches by ascending `order_by`.

    The job starts after each batch is written and stops once it has caught up, as it would under a scheduler.
    """
    for batch_df in split_by_range(df, order_by, num_batches) or [df]:
        batch_df.write.mode("append").parquet(inbox)
        start_query().awaitTermination()
