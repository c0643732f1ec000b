"""Integrity checks, plus inserts, merges and deletes that enforce schema constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwork.jobs import maintain
from shelfwork.operators.counting import count_table_rows
from shelfwork.plans import audit, deletion, duplicates, staging
from shelfwork.schema import TABLES
from shelfwork.sources.tables import only, open_tables, create_scratch_store


def audit_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violating rows per table and constraint type."""
    return audit.audit_tables(open_tables(spark, data_dir))


def list_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored rows that violate a constraint, identified by primary key so they can be repaired."""
    return audit.list_violations(open_tables(spark, data_dir))


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows with a null key or other required column."""
    return staging.find_missing_required_values(
        open_tables(spark, data_dir)["staged_row"]
    )


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows with an out-of-range year, edition number or download count."""
    return staging.find_out_of_range_values(open_tables(spark, data_dir)["staged_row"])


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows whose unique keys conflict with stored rows or other staged rows."""
    tables = open_tables(spark, data_dir)
    return staging.find_unique_key_conflicts(tables["staged_row"], tables)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows referencing a book, author or document that is neither stored nor staged."""
    tables = open_tables(spark, data_dir)
    return staging.find_missing_parents(tables["staged_row"], tables)


def insert_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert staged rows, enforcing all constraints, and return the outcome for each row."""
    tables = open_tables(spark, data_dir)
    database = create_scratch_store(spark, only(tables, *TABLES))
    return maintain.insert_staged_rows(database, tables["staged_row"])["staged_outcome"]


def insert_with_generated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert staged rows with generated IDs and column defaults, and return the outcome for each row."""
    tables = open_tables(spark, data_dir)
    database = create_scratch_store(spark, only(tables, *TABLES))
    return maintain.insert_with_generated_ids(database, tables["staged_row"])[
        "staged_outcome"
    ]


def delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade-delete the requested authors and documents, and count the deleted rows per table."""
    tables = open_tables(spark, data_dir)
    stored_tables = only(
        tables,
        "author",
        "book_author",
        "archive_document",
        "archive_stats",
        "book_archive_link",
    )
    database = maintain.delete_authors_and_documents(
        create_scratch_store(spark, stored_tables).publish(), tables["delete_request"]
    )
    return count_table_rows(
        "table_name", rows_before=stored_tables, rows_after=database
    ).selectExpr(
        "table_name",
        "rows_before",
        "rows_before - rows_after AS rows_deleted",
        "rows_after",
    )


def delete_books_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply book deletion requests, rejecting any that include a linked book, and return each outcome."""
    tables = open_tables(spark, data_dir)
    database = (
        create_scratch_store(spark, only(tables, "book", "book_edition", "book_author"))
        .publish()
        .beside(tables)
    )
    return maintain.delete_requested_books(database, tables["delete_request"])[
        "deletion_outcome"
    ]


def blocked_book_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linked books that would block each deletion request, without deleting anything."""
    tables = open_tables(spark, data_dir)
    return deletion.find_blocking_books(
        deletion.named_books(tables["delete_request"], tables)
    )


def merge_duplicate_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge books that share a title and an author, and map each to the surviving book."""
    tables = open_tables(spark, data_dir)
    database = (
        create_scratch_store(
            spark, only(tables, "book", *duplicates.DEPENDENT_TABLES.values())
        )
        .publish()
        .beside(tables)
    )
    return maintain.merge_duplicate_books(database)["merged_book"]
