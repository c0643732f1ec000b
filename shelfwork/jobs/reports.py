"""Publish sets of reports. Each report is a table in the output store, and every run overwrites all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwork.concurrency import run_in_parallel
from shelfwork.jobs import index
from shelfwork.jobs.layout import look_up
from shelfwork.jobs.load import load_database
from shelfwork.jobs.migrate import build_graph
from shelfwork.plans import catalog, graph_reports, search
from shelfwork.plans.graph import Graph
from shelfwork.schema import Tables
from shelfwork.sources.store import Snapshot, open_store, replace_store

# The node labels and edge types that the graph reports read.
REPORTED_ELEMENTS = (
    "Book",
    "BookEdition",
    "ArchiveDocument",
    "HAS_EDITION",
    "LINKED_TO",
)


def publish_relational_reports(
    spark: SparkSession, db: Tables, folder: str
) -> Snapshot:
    """Write every relational report from a single snapshot, and register the tables and views for Spark SQL."""
    catalog.register_sql_views(db)
    reports = {report.__name__: report(db) for report in catalog.REPORTS}
    return replace_store(spark, folder, reports)


def publish_graph_reports(
    spark: SparkSession, graph_folder: str, folder: str
) -> Snapshot:
    """Write every graph report. Indexes are stored alongside the reports and rebuilt when their nodes change."""
    graph_store = open_store(spark, graph_folder)
    graph = Graph(graph_store)
    books = graph.nodes("Book")
    documents = graph.nodes("ArchiveDocument")

    def run_year_lookup() -> DataFrame:
        return look_up(
            books, "first_publish_year", 1999, f"{folder}/_year_layout"
        ).select("title")

    def run_ranked_search() -> DataFrame:
        source_fingerprint = " ".join(graph_store.tables["ArchiveDocument"]["parts"])
        return index.build_text_index(
            documents, f"{folder}/_text_index", source=source_fingerprint
        ).search("history")

    year_lookup, ranked_results = run_in_parallel(
        spark, run_year_lookup, run_ranked_search
    )
    reports = {
        "books_in_year": graph_reports.books_in_year(graph),
        "count_fulltext_books": graph_reports.count_fulltext_books(graph),
        "top_books_by_downloads": graph_reports.top_books_by_downloads(graph),
        "books_per_language": graph_reports.books_per_language(graph),
        "graph_download_summary": graph_reports.graph_download_summary(graph),
        "clustered_year_lookup": year_lookup,
        "search_substring": search.search_substring(documents),
        "search_ranked": ranked_results,
    }
    return replace_store(spark, folder, reports)


def top_books_from_responses(batches: DataFrame, folder: str) -> DataFrame:
    """Load `folder`/database, migrate it to `folder`/graph, and rank that graph's most downloaded books."""
    database = load_database(batches, f"{folder}/database")
    graph = build_graph(batches.sparkSession, database, f"{folder}/graph")
    return graph_reports.ranked_books(Graph(graph)).drop("book_id")
