"""Relational reports and views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwork.jobs.reports import publish_relational_reports
from shelfwork.operators.counting import count_table_rows
from shelfwork.plans import catalog
from shelfwork.sources.scratch import new_scratch_path
from shelfwork.sources.tables import only, open_tables


def books_missing_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return books with a null publication year."""
    return catalog.books_missing_year(open_tables(spark, data_dir))


def documents_missing_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents with a null download count."""
    return catalog.documents_missing_downloads(open_tables(spark, data_dir))


def editions_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join books to their editions."""
    return catalog.editions_inner(open_tables(spark, data_dir))


def editions_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join books to their editions."""
    return catalog.editions_left(open_tables(spark, data_dir))


def editions_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join books and editions."""
    return catalog.editions_full(open_tables(spark, data_dir))


def editions_in_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title of each edition published in 2015."""
    return catalog.editions_in_year(open_tables(spark, data_dir))


def authors_of_recent_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles and authors of books with an edition published after 2010."""
    return catalog.authors_of_recent_editions(open_tables(spark, data_dir))


def titles_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct titles found in either the catalog or the archive."""
    return catalog.titles_union(open_tables(spark, data_dir))


def titles_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct titles found in both the catalog and the archive."""
    return catalog.titles_intersect(open_tables(spark, data_dir))


def titles_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct book titles that are not in the archive."""
    return catalog.titles_except(open_tables(spark, data_dir))


def titles_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per book whose exact title is in the archive."""
    return catalog.titles_exists(open_tables(spark, data_dir))


def titles_not_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per book whose exact title is not in the archive."""
    return catalog.titles_not_exists(open_tables(spark, data_dir))


def authors_of_every_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each author wrote every book, and how many books they did not write."""
    return catalog.authors_of_every_book(open_tables(spark, data_dir))


def authors_covering_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return authors with a book in every publication year in the catalog."""
    return catalog.authors_covering_years(open_tables(spark, data_dir))


def authors_covering_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each title shared by multiple books, return the authors who wrote all of them."""
    return catalog.authors_covering_titles(open_tables(spark, data_dir))


def books_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count books by publication year."""
    return catalog.books_per_year(open_tables(spark, data_dir))


def books_per_year_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count books by publication year, for years after 2000."""
    return catalog.books_per_year_after(open_tables(spark, data_dir))


def books_per_year_having(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return publication years with more than one book."""
    return catalog.books_per_year_having(open_tables(spark, data_dir))


def books_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count books by author."""
    return catalog.books_per_author(open_tables(spark, data_dir))


def books_at_peer_mean_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return books whose publication year equals the mean year of their authors' books."""
    return catalog.books_at_peer_mean_year(open_tables(spark, data_dir))


def recent_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view of books published since 2010."""
    rows = catalog.recent_books(open_tables(spark, data_dir))
    return catalog.register_view("recent_books", rows)


def restricted_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view for users with restricted access."""
    rows = catalog.restricted_books(open_tables(spark, data_dir))
    return catalog.register_view("restricted_books", rows)


def archive_download_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view of document counts and total downloads by ascending year."""
    rows = catalog.archive_download_summary(open_tables(spark, data_dir))
    return catalog.register_view("archive_download_summary", rows)


def run_relational_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all relational reports and return their row counts."""
    db = only(open_tables(spark, data_dir), *catalog.REPORTED_TABLES)
    reports = publish_relational_reports(spark, db, new_scratch_path(spark, "reports"))
    return count_table_rows("report", row_count=reports)
