"""Reports and network metrics on the property graph derived from the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwork.jobs.layout import look_up
from shelfwork.jobs.migrate import build_graph
from shelfwork.jobs.reports import REPORTED_ELEMENTS, publish_graph_reports
from shelfwork.operators.counting import count_table_rows
from shelfwork.plans import graph_reports, networks
from shelfwork.plans.graph import TableGraph
from shelfwork.sources.scratch import new_scratch_path
from shelfwork.sources.tables import open_tables


def books_in_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return books first published in 1999."""
    return graph_reports.books_in_year(_open_table_graph(spark, data_dir))


def count_fulltext_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count books whose full text is available."""
    return graph_reports.count_fulltext_books(_open_table_graph(spark, data_dir))


def books_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct books by edition language, sorted by descending count."""
    return graph_reports.books_per_language(_open_table_graph(spark, data_dir))


def graph_download_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document counts and total downloads by year, with null totals coalesced to zero."""
    return graph_reports.graph_download_summary(_open_table_graph(spark, data_dir))


def archive_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book with its linked archive documents."""
    return graph_reports.archive_copies(_open_table_graph(spark, data_dir))


def top_books_by_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five books published after 1950, ranked by downloads of their linked documents."""
    return graph_reports.top_books_by_downloads(_open_table_graph(spark, data_dir))


def top_books_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most downloaded books per edition language."""
    return graph_reports.top_books_per_language(_open_table_graph(spark, data_dir))


def author_download_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the documents and downloads linked to each author's books."""
    return graph_reports.author_download_reach(_open_table_graph(spark, data_dir))


def link_coverage_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report catalog coverage by decade: books with full text, an archive link, or neither."""
    return graph_reports.link_coverage_by_decade(_open_table_graph(spark, data_dir))


def monthly_book_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's reported downloads by month."""
    return graph_reports.monthly_book_downloads(_open_table_graph(spark, data_dir))


def linked_work_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of linked books and documents."""
    return networks.linked_work_clusters(_open_table_graph(spark, data_dir))


def recommend_related_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most closely related books for each book, based on shared authors and archive documents."""
    return networks.related_books(_open_table_graph(spark, data_dir))


def coauthor_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's centrality in the co-authorship network."""
    return networks.coauthor_rank(open_tables(spark, data_dir))


def coauthor_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's distance in co-authorship hops from the most prolific author."""
    return networks.coauthor_distance(open_tables(spark, data_dir))


def clustered_year_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the books clustered by year and look up the 1999 titles in it."""
    books = open_tables(spark, data_dir)["book"]
    return look_up(
        books, "first_publish_year", 1999, new_scratch_path(spark, "by-year")
    ).select("title")


def run_graph_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the graph, publish all graph reports from it, and return their row counts."""
    graph = build_graph(
        spark,
        open_tables(spark, data_dir),
        new_scratch_path(spark, "graph"),
        REPORTED_ELEMENTS,
    )
    reports = publish_graph_reports(
        spark, graph.folder, new_scratch_path(spark, "reports")
    )
    return count_table_rows("report", row_count=reports)


def _open_table_graph(spark: SparkSession, data_dir: str) -> TableGraph:
    return TableGraph(open_tables(spark, data_dir))
