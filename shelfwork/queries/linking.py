"""Queries that link books to archive documents by title."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwork.jobs import maintain
from shelfwork.operators.ordering import highest
from shelfwork.plans import linking
from shelfwork.sources.tables import only, open_tables, create_scratch_store


def last_document_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link candidates: the latest document for each lowercased title."""
    return linking.latest_documents(open_tables(spark, data_dir))


def link_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each book to the latest document for every title that contains the book's title."""
    return linking.title_links(open_tables(spark, data_dir))


def link_by_title_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each book to every document whose title contains the book's title, including superseded documents."""
    return linking.title_links_to_all_documents(open_tables(spark, data_dir))


def link_by_similar_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose links by fuzzy-matching titles that differ by a typo or another small edit."""
    return linking.similar_title_links(open_tables(spark, data_dir))


def link_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the missing title links to the link table, and return them."""
    tables = open_tables(spark, data_dir)
    max_link_id = highest(tables["book_archive_link"], "link_id")
    database = maintain.add_missing_links(
        create_scratch_store(spark, only(tables, "book_archive_link")).beside(tables)
    )
    return database["book_archive_link"].filter(f"link_id > {max_link_id}L")


def audit_stored_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stored link still satisfies the title matching rule."""
    return linking.audit_links(open_tables(spark, data_dir))


def remove_bad_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove dangling, duplicate and title-mismatched links, and report which books can now be deleted."""
    tables = open_tables(spark, data_dir)
    database = (
        create_scratch_store(spark, only(tables, "book_archive_link"))
        .publish()
        .beside(tables)
    )
    return maintain.remove_bad_links(database)["removed_link"]
