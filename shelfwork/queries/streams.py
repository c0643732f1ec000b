"""Queries that backfill each streaming job from a full table in several batches, restarting it between batches."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwork.jobs.load import LOG_COLUMNS
from shelfwork.jobs.migrate import build_graph
from shelfwork.operators.counting import union_by_name
from shelfwork.plans.linking import BookTitles
from shelfwork.sources.scratch import new_scratch_path
from shelfwork.sources.store import Snapshot, open_store
from shelfwork.sources.tables import open_tables
from shelfwork.streaming import jobs
from shelfwork.streaming.runner import backfill


def stream_load_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the database from a stream of batches, and sum the inserted row counts by subject."""
    database = _run_backfill(
        open_tables(spark, data_dir)["harvest_batch"], "batch_id", jobs.load_batches
    )
    totals = (F.expr(f"sum({column}) AS {column}") for column in LOG_COLUMNS.values())
    return (
        database["load_log"]
        .groupBy("subject")
        .agg(F.expr("count(*) AS num_batches"), *totals)
    )


def stream_load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load documents from batches in fetch order, which does not determine deduplication precedence."""
    store = _run_backfill(
        open_tables(spark, data_dir)["harvest_batch"],
        "unix_micros(fetched_at)",
        jobs.load_documents,
    )
    return jobs.current_documents(store["document"]).drop("pos")


def stream_daily_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream of reports into download totals by day and document language."""
    tables = open_tables(spark, data_dir)
    job = partial(jobs.total_daily_downloads, documents=tables["archive_document"])
    return _run_backfill(tables["archive_stats"], "stat_id", job)["daily_downloads"]


def stream_stats_into_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the reports into a document graph, and return each report node with its document id."""
    tables = open_tables(spark, data_dir)
    graph = build_graph(
        spark, tables, new_scratch_path(spark, "graph"), ["ArchiveDocument"]
    )
    graph = _run_backfill(
        tables["archive_stats"], "stat_id", jobs.add_reports_to_graph, graph.folder
    )
    edges = graph["HAS_STATS"].selectExpr("dst AS stat_id", "src AS doc_id")
    return graph["ArchiveStats"].join(edges, "stat_id", "left")


def stream_link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link incoming documents to matching books, and summarize the links per document."""
    tables = open_tables(spark, data_dir)
    job = partial(
        jobs.link_documents, books=BookTitles(tables["book"].select("book_id", "title"))
    )
    store = _run_backfill(tables["archive_document"], "doc_id", job)
    return (
        union_by_name([store["seen_document"], store["link"]])
        .groupBy("doc_id")
        .agg(
            F.expr("count(book_id) AS linked_books"),
            F.expr("min(book_id) AS min_book_id"),
            F.expr("max(book_id) AS max_book_id"),
        )
    )


def _run_backfill(
    df: DataFrame,
    order_by: str,
    job: Callable[..., StreamingQuery],
    store_path: str | None = None,
) -> Snapshot:
    spark = df.sparkSession
    input_path = new_scratch_path(spark, "inbox")
    store_path = store_path or new_scratch_path(spark, "store")
    backfill(df, order_by, input_path, partial(job, spark, input_path, store_path))
    return open_store(spark, store_path)
