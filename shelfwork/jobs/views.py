"""Views that are persisted with a database and available across sessions.

View definitions are stored as SQL text in the store's commits. A view reads the tables as of when the session opens them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from shelfwork.plans.catalog import register_sql_views
from shelfwork.schema import Tables
from shelfwork.sources.store import Snapshot, open_store
from shelfwork.sources.tables import open_tables


def books_since_sql(year: int) -> str:
    """Return the SQL for a view of books first published in `year` or later, excluding cover keys and flags."""
    return f"SELECT book_id, title, first_publish_year FROM book WHERE first_publish_year >= {year:d}"


STANDARD_VIEWS = {
    "recent_books": books_since_sql(2010),
    "restricted_books": books_since_sql(2000),
    "archive_download_summary": (
        "SELECT year, count(*) AS num_docs, sum(downloads) AS total_downloads FROM archive_document"
        " GROUP BY year ORDER BY year NULLS LAST"
    ),
}


def store_views(database: Snapshot, views: Mapping[str, str]) -> Snapshot:
    """Create or replace stored views by name, leaving tables and other views unchanged.

    A view may reference the tables and any views created before it. If any view fails to resolve,
    Spark's error is raised and nothing is committed.
    """
    staged = database.stage(replace=database.seed)
    definitions = {
        **staged.state.get("views", {}),
        **{name.lower(): sql for name, sql in views.items()},
    }
    validation_snapshot = Snapshot(
        database.spark.newSession(), staged.folder, staged.version, staged.tables
    )
    _register_views(validation_snapshot.spark, validation_snapshot, definitions)
    return staged.stage(state={"views": definitions}).publish()


def open_for_sql(spark: SparkSession, folder: str) -> Tables:
    """Register the tables and views in `folder` for `spark.sql`. Standard views use their defaults unless overridden."""
    database = open_store(spark, folder)
    tables = database if database.version else open_tables(spark, folder)
    _register_views(spark, tables, database.state.get("views", {}))
    return tables


def _register_views(
    spark: SparkSession, tables: Tables, definitions: Mapping[str, str]
) -> None:
    register_sql_views(tables)
    for name, sql in definitions.items():
        # Only queries are valid inside parentheses, so opening a database never executes a SQL command.
        spark.sql(f"({sql}\n)").createOrReplaceTempView(name)
