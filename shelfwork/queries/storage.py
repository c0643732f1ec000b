"""Queries for table storage and derived artifacts: views, lookup-optimized copies and text dumps."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfwork.concurrency import run_in_parallel
from shelfwork.jobs import cluster, dump, layout, maintain, views
from shelfwork.operators.counting import profile_columns, union_by_name
from shelfwork.schema import TABLES
from shelfwork.sources.scratch import materialize, new_scratch_path
from shelfwork.sources.tables import only, open_tables, create_scratch_store

# Columns used for lookups, in addition to the book publication year.
LOOKUP_COLUMNS = (
    ("author", "author_name"),
    ("book", "title"),
    ("book_edition", "edition_number"),
    ("book_edition", "edition_year"),
    ("archive_document", "year"),
    ("archive_document", "language"),
    ("archive_document", "title"),
    ("archive_stats", "doc_id"),
)


def publish_stored_views(
    spark: SparkSession, data_dir: str, recent_since: int = 2015
) -> DataFrame:
    """Store three views, replace one, insert the staged books and documents, and read the views in a new session."""
    tables = open_tables(spark, data_dir)
    base_tables = only(tables, "book", "archive_document")
    database = views.store_views(
        create_scratch_store(spark, base_tables), views.STANDARD_VIEWS
    )
    database = views.store_views(
        database, {"recent_books": views.books_since_sql(recent_since)}
    )
    maintain.insert_staged_rows(database, tables["staged_row"], list(base_tables))

    new_session = spark.newSession()
    views.open_for_sql(new_session, database.folder)
    views_df = union_by_name(
        new_session.sql(
            f"SELECT '{name}' AS view_name, * FROM {name}"
        ).withColumnRenamed("first_publish_year", "year")
        for name in views.STANDARD_VIEWS
    )
    return materialize(views_df, "view-rows", spark)


def build_lookup_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an optimized copy for each lookup column, and look up its min, max, most frequent and null values."""
    tables = open_tables(spark, data_dir)

    def probe_layout(name: str, column: str) -> DataFrame:
        probes_df = layout.ensure_layout(
            tables[name], column, new_scratch_path(spark, f"{name}-by-{column}")
        ).probes()
        labels = (f"'{name}' AS table_name", f"'{column}' AS column_name")
        return probes_df.selectExpr(
            *labels, "probe", "value", f"{TABLES[name].id_column} AS found_id"
        )

    return union_by_name(
        run_in_parallel(
            spark,
            *(partial(probe_layout, name, column) for name, column in LOOKUP_COLUMNS),
        )
    )


def cluster_by_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster child rows by parent for efficient deletes, and return parent and row counts for each foreign key."""
    database = create_scratch_store(
        spark, only(open_tables(spark, data_dir), *cluster.CHILD_TABLES)
    )
    return cluster.get_clustering_stats(cluster.cluster_by_parent(database)).drop(
        "mean_files", "max_files"
    )


def dump_and_restore_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the seven tables as text, restore them, verify the round trip, and profile each restored column."""
    tables = open_tables(spark, data_dir)
    dump_path = new_scratch_path(spark, "dump")
    dump.dump_database(spark, tables, dump_path)
    restored = dump.restore_database(
        spark, dump_path, new_scratch_path(spark, "restored")
    )
    dump.require_same_rows(restored, tables)
    return profile_columns(restored)
