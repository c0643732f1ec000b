"""Search queries over archive document titles and subjects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwork.jobs import index, title_index
from shelfwork.plans import search
from shelfwork.plans.graph import split_export
from shelfwork.plans.search import TextIndex
from shelfwork.sources.scratch import new_scratch_path
from shelfwork.sources.tables import only, open_tables, create_scratch_store


def search_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten history documents in title order, using a substring match without an index."""
    return search.search_substring(_documents(spark, data_dir))


def subject_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document count and total downloads for each subject tag."""
    return search.subject_facets(_documents(spark, data_dir))


def build_text_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a full-text index, and return its postings."""
    return _build_scratch_index(spark, data_dir).postings()


def refresh_text_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the exported graph's documents, upsert the document table, and return the changed postings."""
    return _build_refreshed_index(spark, data_dir).tables["last_changes"]


def search_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten documents most relevant to 'history', using a stored index."""
    return _build_scratch_index(spark, data_dir).search("history")


def search_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a stale index and return the ten documents most relevant to a multi-term query."""
    return _build_refreshed_index(spark, data_dir).search(
        "history of ancient civilizations"
    )


def search_titles_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents whose title contains a search subject as a substring, using a stored database's title index."""
    tables = open_tables(spark, data_dir)
    database = create_scratch_store(spark, only(tables, "archive_document")).publish()
    return title_index.search_titles(
        database, tables["harvest_batch"].selectExpr("subject AS phrase")
    )


def search_ranked_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most relevant documents for each search subject, using a single stored index."""
    subjects = open_tables(spark, data_dir)["harvest_batch"].selectExpr(
        "subject AS query"
    )
    return _build_scratch_index(spark, data_dir).search_many(subjects)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir)["archive_document"]


def _build_scratch_index(spark: SparkSession, data_dir: str) -> TextIndex:
    return index.build_text_index(
        _documents(spark, data_dir), new_scratch_path(spark, "text-index")
    )


def _build_refreshed_index(spark: SparkSession, data_dir: str) -> TextIndex:
    tables = open_tables(spark, data_dir)
    index_path = new_scratch_path(spark, "text-index")
    index.build_text_index(split_export(tables)["ArchiveDocument"], index_path)
    return index.refresh_text_index(tables["archive_document"], index_path)
