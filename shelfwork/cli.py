"""Command-line interface. Each command is a function whose parameters define its CLI arguments."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfwork.jobs import (
    cluster,
    dump,
    index,
    layout,
    load,
    maintain,
    migrate,
    reports,
    sync,
    title_index,
    views,
)
from shelfwork.operators.counting import count_table_rows
from shelfwork.plans.audit import audit_tables
from shelfwork.plans.duplicates import PLACEHOLDER_AUTHORS
from shelfwork.plans.graph import split_export
from shelfwork.plans.linking import BookTitles
from shelfwork.queries import all_queries
from shelfwork.schema import TABLES, Tables, get_schema_ddl
from shelfwork.session import build_session
from shelfwork.sources.changes import get_changes_since
from shelfwork.sources.cypher import CypherDatabase
from shelfwork.sources.jdbc import JdbcDatabase
from shelfwork.sources.responses import read_responses
from shelfwork.sources.store import open_store, replace_store
from shelfwork.sources.tables import only, open_tables
from shelfwork.streaming import jobs as streams
from shelfwork.streaming.runner import Inbox

MAX_DISPLAY_ROWS = 40
COMMANDS: dict[str, Callable[..., DataFrame]] = {}


def command(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Register a function as a CLI command. Its result is displayed to the user."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def load_database(
    spark,
    responses: str,
    database: str,
    file_format: str = "parquet",
    credit_by_name: bool = False,
):
    """Reset a database and load saved search responses into it."""
    return _sizes(
        load.load_database(
            read_responses(spark, responses, file_format), database, credit_by_name
        )
    )


@command
def extend_database(
    spark,
    responses: str,
    database: str,
    stored: str = "",
    batches_per_commit: int = 0,
    file_format: str = "parquet",
    credit_by_name: bool = False,
):
    """Incrementally load missing batches or resume an interrupted load. A new database is seeded from --stored."""
    batches = read_responses(spark, responses, file_format)
    seed = only(open_tables(spark, stored), *TABLES) if stored else None
    return _sizes(
        load.extend_database(
            batches, database, seed, batches_per_commit, credit_by_name
        )
    )


@command
def import_tables(spark, source: str, database: str, jdbc_options: str = ""):
    """Import the seven tables into a database from a folder, or from a jdbc: URL with a JSON options file."""
    tables = (
        _open_jdbc_database(source, jdbc_options).tables(spark)
        if source.startswith("jdbc:")
        else open_tables(spark, source)
    )
    return _sizes(replace_store(spark, database, only(tables, *TABLES)))


@command
def export_tables(spark, tables: str, url: str, jdbc_options: str = ""):
    """Append the seven tables to the relational database at a jdbc: URL."""
    db = only(open_tables(spark, tables), *TABLES)
    _open_jdbc_database(url, jdbc_options).append(db)
    return _sizes(db)


@command
def dump_database(spark, tables: str, output: str):
    """Dump the seven tables to a new folder as JSON Lines."""
    db = only(open_tables(spark, tables), *TABLES)
    dump.dump_database(spark, db, output)
    return _sizes(db)


@command
def restore_database(spark, dumped: str, database: str):
    """Overwrite a database with the tables from a dump. Fails if the dump is incomplete."""
    return _sizes(dump.restore_database(spark, dumped, database))


@command
def document_history(spark, responses: str, output: str, file_format: str = "parquet"):
    """Write the dated version history of each archive document's metadata."""
    return _sizes(
        load.build_version_history(
            read_responses(spark, responses, file_format), output
        )
    )


@command
def insert_rows(spark, database: str, staged_rows: str, generate_ids: bool = False):
    """Insert staged rows with supplied or generated ids, enforcing all schema constraints."""
    insert = (
        maintain.insert_with_generated_ids
        if generate_ids
        else maintain.insert_staged_rows
    )
    updated_db = insert(
        open_store(spark, database), _read_table(spark, staged_rows, "staged_row")
    )
    return updated_db["staged_outcome"].groupBy("outcome").count()


@command
def load_reports(spark, database: str, download_reports: str):
    """Validate download reports and append the valid ones."""
    reports_df = _read_table(spark, download_reports, "archive_stats")
    outcomes = maintain.load_download_reports(open_store(spark, database), reports_df)[
        "report_outcome"
    ]
    return outcomes.groupBy("outcome").sum("num_rows")


@command
def link_titles(spark, database: str):
    """Add missing title links to a database."""
    return _sizes(maintain.add_missing_links(open_store(spark, database)))


@command
def remove_links(spark, database: str, links: str = ""):
    """Remove the links whose link_id is in the Parquet table --links, or all invalid links if it is omitted."""
    db = open_store(spark, database)
    updated_db = (
        maintain.remove_links(db, spark.read.parquet(links))
        if links
        else maintain.remove_bad_links(db)
    )
    return updated_db["removed_link"].groupBy("frees_book").count()


@command
def delete_authors_and_documents(spark, database: str, requests: str):
    """Delete the requested authors and documents, cascading to dependent rows."""
    requests_df = _read_table(spark, requests, "delete_request")
    return _sizes(
        maintain.delete_authors_and_documents(open_store(spark, database), requests_df)
    )


@command
def delete_books(spark, database: str, requests: str):
    """Delete the requested books, rejecting any request that references a linked book."""
    updated_db = maintain.delete_requested_books(
        open_store(spark, database), _read_table(spark, requests, "delete_request")
    )
    return updated_db["deletion_outcome"].groupBy("status").count()


@command
def cluster_tables(
    spark, database: str, file_megabytes: int = cluster.TARGET_FILE_BYTES >> 20
):
    """Cluster the rows added since the last run by foreign key, so that deletes rewrite fewer files."""
    return _sizes(
        cluster.cluster_by_parent(open_store(spark, database), file_megabytes << 20)
    )


@command
def parent_spread(spark, database: str):
    """Show how many files a parent's child rows span, to help decide whether the tables need clustering."""
    return cluster.get_clustering_stats(open_store(spark, database))


@command
def merge_books(
    spark, database: str, placeholders: str = ";".join(PLACEHOLDER_AUTHORS)
):
    """Merge duplicate books that share a title and an author, ignoring the authors listed in --placeholders."""
    merged = maintain.merge_duplicate_books(
        open_store(spark, database), placeholders.split(";")
    )
    return merged["merged_book"].groupBy("group_size").count().orderBy("group_size")


@command
def changes(spark, database: str, table: str, since: int = 0, output: str = ""):
    """List the rows inserted into or deleted from a table after version --since."""
    change = get_changes_since(open_store(spark, database), since, [table]).get(table)
    if not change:
        return None
    inserted = change.inserted.selectExpr("'inserted' AS action", "*")
    return _write_and_reload(
        inserted.union(change.deleted.selectExpr("'deleted'", "*")), output
    )


@command
def audit(spark, tables: str):
    """Count the rows that violate each type of constraint."""
    return audit_tables(open_tables(spark, tables))


@command
def build_graph(spark, tables: str, graph: str):
    """Build a graph from the tables, overwriting the stored graph."""
    db = open_tables(spark, tables)
    return migrate.migration_steps(db, migrate.build_graph(spark, db, graph)).orderBy(
        "step"
    )


@command
def import_graph(spark, export: str, graph: str):
    """Import a graph that was exported as graph_node.parquet and graph_edge.parquet."""
    return _sizes(
        migrate.import_graph(spark, split_export(open_tables(spark, export)), graph)
    )


@command
def update_graph(spark, tables: str, graph: str):
    """Upsert the tables into a stored graph."""
    return migrate.update_graph(open_store(spark, graph), open_tables(spark, tables))[
        "merge_report"
    ]


@command
def sync_graph(spark, database: str, graph: str):
    """Apply a database's new commits to its stored graph, building the graph if it does not exist."""
    return _sizes(sync.sync_graph(open_store(spark, database), graph))


@command
def rebuild_tables(spark, graph: str, database: str):
    """Overwrite a database with the seven tables rebuilt from a stored or exported graph."""
    return _sizes(migrate.rebuild_tables(spark, open_tables(spark, graph), database))


@command
def prune_graph(spark, tables: str, graph: str):
    """Remove the elements of a stored graph that no longer exist in the tables."""
    pruned = migrate.prune_graph(open_store(spark, graph), open_tables(spark, tables))[
        "pruned"
    ]
    return pruned.groupBy("element").count()


@command
def migrate_live(spark, url: str, connect: str, jdbc_options: str = ""):
    """Merge the tables at a jdbc: URL into a graph database, using a module:function connection factory."""
    return migrate.migrate_live(
        spark,
        _open_jdbc_database(url, jdbc_options),
        CypherDatabase(resolve_name(connect)),
    )


@command
def relational_reports(spark, tables: str, output: str):
    """Publish all relational reports."""
    return _sizes(
        reports.publish_relational_reports(spark, open_tables(spark, tables), output)
    )


@command
def graph_reports(spark, graph: str, output: str):
    """Publish all graph reports."""
    return _sizes(reports.publish_graph_reports(spark, graph, output))


@command
def top_books(spark, responses: str, output: str, file_format: str = "parquet"):
    """Build the tables and graph from saved responses, then report the most downloaded books."""
    return reports.top_books_from_responses(
        read_responses(spark, responses, file_format), output
    )


@command
def look_up(spark, tables: str, table: str, column: str, value: str, layouts: str):
    """Look up rows by column value, using a copy of the table that is kept up to date under `layouts`."""
    return layout.look_up(
        open_tables(spark, tables)[table], column, value, f"{layouts}/{table}/{column}"
    )


@command
def index_documents(
    spark, tables: str, text_index: str, refresh: bool = False, buckets: int = 0
):
    """Build a full-text index of the documents, or upsert them into an existing index with --refresh."""
    documents = open_tables(spark, tables)["archive_document"]
    if refresh:
        return index.refresh_text_index(documents, text_index).tables[
            "field_statistics"
        ]
    return index.build_text_index(documents, text_index, buckets).tables[
        "field_statistics"
    ]


@command
def sync_index(spark, database: str, text_index: str):
    """Apply a database's document inserts and deletes to its full-text index, building it if it does not exist."""
    return index.sync_text_index(open_store(spark, database), text_index).tables[
        "field_statistics"
    ]


@command
def search(spark, text_index: str, words: str, limit: int = 10):
    """Find the most relevant documents in a full-text index."""
    return index.open_text_index(spark, text_index).search(words, limit)


@command
def search_titles(spark, database: str, phrase: str):
    """Find the documents whose title contains a phrase (case-insensitive), using the database's title index."""
    return title_index.search_titles(
        open_store(spark, database), spark.sql("SELECT ? AS phrase", [phrase])
    )


@command
def stream_database(
    spark, inbox: str, database: str, every: str = "", max_files: int = Inbox.max_files
):
    """Load batches as they arrive. Like all streams, it stops when caught up unless --every sets a trigger interval."""
    return _await_stream(
        spark,
        streams.load_batches(spark, Inbox(inbox, max_files), database, every),
        database,
    )


@command
def stream_documents(
    spark, inbox: str, output: str, every: str = "", max_files: int = Inbox.max_files
):
    """Keep the first valid record for each archive identifier, regardless of batch arrival order."""
    return _await_stream(
        spark,
        streams.load_documents(spark, Inbox(inbox, max_files), output, every),
        output,
    )


@command
def stream_daily_downloads(
    spark, inbox: str, tables: str, output: str, every: str = ""
):
    """Maintain download totals by day and document language as reports arrive."""
    documents = open_tables(spark, tables)["archive_document"]
    return _await_stream(
        spark,
        streams.total_daily_downloads(spark, inbox, output, documents, every),
        output,
    )


@command
def stream_into_graph(spark, inbox: str, graph: str, every: str = ""):
    """Add download reports to a stored graph as they arrive."""
    return _await_stream(
        spark, streams.add_reports_to_graph(spark, inbox, graph, every), graph
    )


@command
def stream_links(spark, inbox: str, tables: str, output: str, every: str = ""):
    """Link incoming documents to books by title."""
    matcher = BookTitles(open_tables(spark, tables)["book"].select("book_id", "title"))
    return _await_stream(
        spark, streams.link_documents(spark, inbox, output, matcher, every), output
    )


@command
def store_view(spark, database: str, name: str, statement: str):
    """Create or replace a stored view in a database."""
    views.store_views(open_store(spark, database), {name: statement})
    return sql(spark, database, f"TABLE {name}")


@command
def sql(spark, tables: str, statement: str, output: str = ""):
    """Run Spark SQL over the seven tables and their views."""
    views.open_for_sql(spark, tables)
    return _write_and_reload(spark.sql(statement), output)


@command
def query(spark, name: str, tables: str, output: str = ""):
    """Run one of the predefined queries."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(
            f"unknown query {name!r}; choose from: {', '.join(sorted(queries))}"
        )
    return _write_and_reload(queries[name](spark, tables), output)


def _await_stream(
    spark: SparkSession, stream: StreamingQuery, folder: str
) -> DataFrame | None:
    stream.awaitTermination()
    return _sizes(open_store(spark, folder))


def _read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(get_schema_ddl(table)).parquet(path)


def _open_jdbc_database(url: str, options_file: str) -> JdbcDatabase:
    """Open a JDBC database. Options are read from a file to keep passwords out of the process list."""
    return JdbcDatabase(
        url, json.loads(Path(options_file).read_text()) if options_file else {}
    )


def _sizes(tables: Tables) -> DataFrame | None:
    return (
        count_table_rows("table_name", num_rows=tables).orderBy("table_name")
        if tables
        else None
    )


def _write_and_reload(df: DataFrame, output: str) -> DataFrame:
    if not output:
        return df
    df.write.parquet(output)
    return df.sparkSession.read.parquet(output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfwork")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        if function is query:
            subparser.formatter_class = argparse.RawDescriptionHelpFormatter
            subparser.epilog = "\n".join(
                f"{name:30}{query_fn.__doc__}"
                for name, query_fn in all_queries().items()
            )
        _, *parameters = inspect.signature(function).parameters.values()
        for parameter in parameters:
            flag = "--" + parameter.name.replace("_", "-")
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif parameter.default is False:
                subparser.add_argument(flag, action="store_true")
            else:
                subparser.add_argument(
                    flag, type=type(parameter.default), default=parameter.default
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shelfwork").setLevel(logging.INFO)
    result = COMMANDS[args.pop("command")](build_session(), **args)
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=60)
