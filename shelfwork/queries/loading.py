"""Queries that load saved search responses into a single table or the whole database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwork.jobs import load
from shelfwork.jobs.load import LOG_COLUMNS, BatchLoad
from shelfwork.jobs.reports import top_books_from_responses
from shelfwork.operators.counting import count_table_rows, summarize_tables
from shelfwork.operators.joins import lookup_join
from shelfwork.operators.ordering import split_by_range
from shelfwork.schema import TABLES
from shelfwork.sources.scratch import new_scratch_path, scratch_scope
from shelfwork.sources.store import open_store
from shelfwork.sources.tables import only, open_tables, create_scratch_store


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the document table, keeping the first valid record per identifier."""
    return (
        _load_table(spark, data_dir, "archive_document")
        .added("archive_document")
        .drop("batch_id", "pos")
    )


def insert_new_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return the harvested documents whose identifiers are not yet in the stored table."""
    batch_load = _load_table(spark, data_dir, "archive_document", onto_stored=True)
    return batch_load.added("archive_document").drop("batch_id", "pos")


def load_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the book table, keeping the first valid record per cover edition key."""
    return _load_table(spark, data_dir, "book").added("book").drop("batch_id", "pos")


def load_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the author table from each batch's distinct names, plus author keys that match no existing name."""
    return (
        _load_table(spark, data_dir, "author")
        .added("author")
        .select("author_id", "author_name")
    )


def load_authorship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the book-author pairs and return each with its natural keys and the first batch it appeared in."""
    authorship_df = _load_table(spark, data_dir, "book_author").added("book_author")
    return authorship_df.select(
        "cover_edition_key", "author_key", "batch_id", "book_id", "author_id"
    )


def load_authorship_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the book-author pairs, resolving author keys to names. Authors who share a name are not merged."""
    batch_load = BatchLoad(
        open_tables(spark, data_dir)["harvest_batch"],
        create_scratch_store(spark),
        credit_by_name=True,
    )
    batch_load.stage_tables("author", "book_author").publish()
    authorship_df = batch_load.added("book_author")
    return authorship_df.select(
        "cover_edition_key",
        "author_key",
        "author_name",
        "batch_id",
        "book_id",
        "author_id",
    )


def load_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the edition table and return each edition with its cover edition key."""
    return (
        _load_table(spark, data_dir, "book_edition")
        .added("book_edition")
        .drop("batch_id", "pos")
    )


def load_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the links and return each one's cover edition key, document identifier and originating batch."""
    batch_load = _load_table(spark, data_dir, "book_archive_link")
    books_df = batch_load.added("book").select("book_id", "cover_edition_key")
    documents_df = batch_load.added("archive_document").select("doc_id", "identifier")
    links_df = lookup_join(
        lookup_join(batch_load.added("book_archive_link"), books_df, "book_id"),
        documents_df,
        "doc_id",
    )
    return links_df.select("cover_edition_key", "identifier", "batch_id")


def load_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full database load and return the number of rows each batch added to each table."""
    database = load.load_database(
        open_tables(spark, data_dir)["harvest_batch"],
        new_scratch_path(spark, "database"),
    )
    return database["load_log"].drop("subject")


def load_onto_stored_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches on top of the stored tables and return each table's row counts before and after."""
    tables = open_tables(spark, data_dir)
    stored_tables = only(tables, *LOG_COLUMNS)
    database = load.extend_database(
        tables["harvest_batch"], new_scratch_path(spark, "database"), stored_tables
    )
    counts_df = count_table_rows(
        "table_name", rows_before=stored_tables, rows_after=only(database, *LOG_COLUMNS)
    )
    return counts_df.selectExpr(
        "table_name",
        "rows_before",
        "rows_after - rows_before AS rows_added",
        "rows_after",
    )


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a load failing before its second commit, rerun it twice, and return table row counts and max IDs."""
    batches_df = open_tables(spark, data_dir)["harvest_batch"]
    database_dir = new_scratch_path(spark, "database")
    *committed_dfs, uncommitted_df = split_by_range(batches_df, "batch_id", 2) or [
        batches_df
    ]
    for chunk_df in committed_dfs:
        load.extend_database(chunk_df, database_dir)
    with scratch_scope(spark):
        BatchLoad(uncommitted_df, open_store(spark, database_dir)).stage()

    load.extend_database(batches_df, database_dir)
    database = load.extend_database(batches_df, database_dir)
    return summarize_tables(
        database, {name: table.id_column for name, table in TABLES.items()}
    )


def document_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of archive document metadata, with a validity interval for each version."""
    batches_df = open_tables(spark, data_dir)["harvest_batch"]
    return load.build_version_history(batches_df, new_scratch_path(spark, "history"))[
        "document_version"
    ]


def harvest_to_top_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tables and graph from saved responses, and return the five most downloaded books."""
    return top_books_from_responses(
        open_tables(spark, data_dir)["harvest_batch"], new_scratch_path(spark, "run")
    )


def _load_table(
    spark: SparkSession, data_dir: str, table_name: str, onto_stored: bool = False
) -> BatchLoad:
    """Run only the load steps required for one table, and commit it along with the quarantine table."""
    tables = open_tables(spark, data_dir)
    batch_load = BatchLoad(
        tables["harvest_batch"],
        create_scratch_store(spark, only(tables, table_name) if onto_stored else {}),
    )
    batch_load.stage_tables(table_name).publish()
    return batch_load
