"""Streaming jobs that read Parquet files from `inbox` and incrementally update the store in `folder`.

Every job can be stopped and restarted without losing or duplicating rows. None uses a watermark, because
late rows must not be dropped. `every` is the trigger interval; see `start_stream`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwork.jobs.load import BatchLoad, get_pending_batches
from shelfwork.operators.joins import prefilter_by_keys
from shelfwork.plans import downloads, records
from shelfwork.plans.graph import build_graph_tables
from shelfwork.plans.linking import BookTitles, select_lowercase_title
from shelfwork.plans.records import ARCHIVE, ARRIVAL_ORDER
from shelfwork.sources.scratch import materialize
from shelfwork.sources.store import Snapshot
from shelfwork.sources.tables import only
from shelfwork.streaming.runner import Inbox, read_inbox, start_stream


def load_batches(
    spark: SparkSession, inbox: str | Inbox, folder: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally load and link the seven tables. Matches a single run if batches arrive in `batch_id` order."""

    def process_batch(store: Snapshot, harvest_df: DataFrame) -> Snapshot:
        return BatchLoad(get_pending_batches(harvest_df, store), store).stage()

    return start_stream(
        read_inbox(spark, inbox, "harvest_batch"),
        folder,
        "load_batches",
        process_batch,
        every,
    )


def load_documents(
    spark: SparkSession, inbox: str | Inbox, folder: str, every: str | None = None
) -> StreamingQuery:
    """Load the earliest valid archive record for each identifier, even if batches arrive out of order.

    Each micro-batch is deduplicated and appended to `document`, which avoids rewriting the table. Read the
    table through `current_documents` to deduplicate across micro-batches.
    """

    def process_batch(store: Snapshot, harvest_df: DataFrame) -> Snapshot:
        checked_df = materialize(
            records.validate_records(harvest_df, ARCHIVE), "archive"
        )
        valid_df = checked_df.filter("verdict = 'valid'").selectExpr(
            *ARRIVAL_ORDER, *ARCHIVE.fields, "1L AS times_seen"
        )
        return store.stage(
            append={
                "document": current_documents(valid_df),
                "quarantine": records.refused(checked_df),
            }
        )

    stream_df = read_inbox(spark, inbox, "harvest_batch")
    return start_stream(
        stream_df,
        folder,
        "load_documents",
        process_batch,
        every,
        {"document": current_documents},
    )


def current_documents(sightings: DataFrame) -> DataFrame:
    """Return the earliest record for each identifier, with the identifier's total record count in `times_seen`."""
    record_columns = [
        *ARRIVAL_ORDER,
        *(field for field in ARCHIVE.fields if field != "identifier"),
    ]
    return (
        sightings.groupBy("identifier")
        .agg(
            F.expr(f"min(struct({', '.join(record_columns)})) AS earliest"),
            F.expr("sum(times_seen) AS times_seen"),
        )
        .selectExpr("identifier", "earliest.*", "times_seen")
    )


def total_daily_downloads(
    spark: SparkSession,
    inbox: str | Inbox,
    folder: str,
    documents: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain totals by day and document language in `daily_downloads`, deduplicating reports on `stat_id`."""

    def process_batch(store: Snapshot, reports_df: DataFrame) -> Snapshot:
        reports_df = _get_new_records(reports_df, store, "seen_report", "stat_id")
        totals_df = downloads.daily_totals(reports_df, documents)
        if "daily_downloads" in store:
            totals_df = downloads.merge_daily_totals(
                totals_df.unionByName(store["daily_downloads"])
            )
        return store.stage(
            replace={"daily_downloads": totals_df},
            append={"seen_report": reports_df.select("stat_id")},
        )

    return start_stream(
        read_inbox(spark, inbox, "archive_stats"),
        folder,
        "total_daily_downloads",
        process_batch,
        every,
    )


def add_reports_to_graph(
    spark: SparkSession, inbox: str | Inbox, folder: str, every: str | None = None
) -> StreamingQuery:
    """Add each report to the graph in `folder` as a node, with an edge from its document if that document exists."""

    def process_batch(graph: Snapshot, reports_df: DataFrame) -> Snapshot:
        # Reports with the same id are exact duplicates, so upserting an existing one would be a no-op.
        reports_df = _get_new_records(reports_df, graph, "ArchiveStats", "stat_id")
        graph_tables = build_graph_tables(
            {"archive_stats": reports_df, "archive_document": graph["ArchiveDocument"]}
        )
        return graph.stage(append=only(graph_tables, "ArchiveStats", "HAS_STATS"))

    return start_stream(
        read_inbox(spark, inbox, "archive_stats"),
        folder,
        "add_reports_to_graph",
        process_batch,
        every,
    )


def link_documents(
    spark: SparkSession,
    inbox: str | Inbox,
    folder: str,
    books: BookTitles,
    every: str | None = None,
) -> StreamingQuery:
    """Append a `link` row for each book title in a new document's title, tracking processed ids in `seen_document`."""

    def process_batch(store: Snapshot, documents: DataFrame) -> Snapshot:
        documents = _get_new_records(
            select_lowercase_title(documents, "doc_id"),
            store,
            "seen_document",
            "doc_id",
        )
        links_df = books.match(documents).select("book_id", "doc_id")
        return store.stage(
            append={"link": links_df, "seen_document": documents.select("doc_id")}
        )

    return start_stream(
        read_inbox(spark, inbox, "archive_document"),
        folder,
        "link_documents",
        process_batch,
        every,
    )


def _get_new_records(
    batch_df: DataFrame, store: Snapshot, table: str, id_column: str
) -> DataFrame:
    """Deduplicate the micro-batch and drop ids already in `table`, reading only stored ids within the batch's range.

    Stateful streaming deduplication would also work, but without a watermark its executor state grows unbounded.
    It also sends all duplicates of an id to one task, whereas a batch query drops them before the shuffle.
    """
    deduplicated_df = batch_df.dropDuplicates([id_column])
    if table not in store:
        return deduplicated_df
    min_id, max_id = batch_df.selectExpr(
        f"min({id_column})", f"max({id_column})"
    ).first()
    existing_ids_df = (
        store[table].select(id_column).filter(F.col(id_column).between(min_id, max_id))
    )
    return deduplicated_df.join(
        prefilter_by_keys(existing_ids_df, batch_df, id_column), id_column, "anti"
    )
