"""Test helpers for building small inputs and comparing results."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from shelfwork.schema import COLUMNS, FEEDS, TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(columns, rows):
    """Build an Arrow table from tuples in column order or dicts, which may omit columns."""
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    return pa.Table.from_pylist(
        [row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows],
        schema,
    )


def make_df(spark, schema, rows):
    """Build a DataFrame. `schema` is either the name of a declared table or a DDL string."""
    columns = COLUMNS.get(schema) or dict(
        column.split() for column in schema.split(", ")
    )
    return spark.createDataFrame(make_arrow_table(columns, rows))


def write_data_dir(data_dir, **tables):
    """Write all tables to a data directory as Parquet, leaving unspecified tables empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name in (*TABLES, *FEEDS):
        pq.write_table(
            make_arrow_table(COLUMNS[name], tables.get(name, [])),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def read(data_dir, table_name):
    """Read a table from a data directory as a list of dicts, without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def to_multiset(rows):
    """Convert a DataFrame or iterable of rows to a multiset of tuples."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def to_rounded_multiset(rows):
    """Convert rows to a multiset, rounding floats to tolerate floating-point error."""
    return to_multiset(
        [round(value, 10) if isinstance(value, float) else value for value in row]
        for row in rows
    )


def files(store, table_name):
    """Return the non-empty Parquet files of a stored table."""
    paths = map(Path, store.paths(table_name))
    parquet_files = (
        file
        for path in paths
        for file in (path.rglob("*.parquet") if path.is_dir() else [path])
    )
    return {file for file in parquet_files if pq.read_metadata(file).num_rows}


def read_store_rows(store, table_names=TABLES):
    """Read each of a store's tables into a multiset of rows, without Spark."""

    def read_rows(name):
        return [
            row for path in store.paths(name) for row in pq.read_table(path).to_pylist()
        ]

    return {
        name: to_multiset(
            [row[column] for column in COLUMNS.get(name, row)]
            for row in read_rows(name)
        )
        for name in table_names
    }


def run_sql(data_dir, statement):
    """Run a DuckDB statement against a data directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in (*TABLES, *FEEDS):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def walk_plan(plan):
    """Return all nodes of an executed physical plan in pre-order."""
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return walk_plan(plan.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return walk_plan(plan.plan())
    children = (plan.children().apply(i) for i in range(plan.children().size()))
    return [plan, *(node for child in children for node in walk_plan(child))]


def count_scanned_rows(df):
    """Count the rows output by Parquet scans, per stored table. `df` must already have been collected."""
    counts = Counter()
    for node in walk_plan(df._jdf.queryExecution().executedPlan()):
        if node.getClass().getSimpleName() == "FileSourceScanExec":
            table_name = (
                node.relation().location().rootPaths().head().getParent().getName()
            )
            counts[table_name] += node.metrics().apply("numOutputRows").value()
    return counts


@contextmanager
def shuffles(spark):
    """Yield shuffle metrics populated on exit: `rows` and `bytes` written, and max rows read by one task (`most`)."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    stats = SimpleNamespace(rows=0, bytes=0, most=0)
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stats
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        tasks = sc._jsc.sc().statusStore().taskList(stage, 0, 10_000)
        for metrics in (tasks.apply(i).taskMetrics() for i in range(tasks.size())):
            if metrics.isDefined():
                write_metrics = metrics.get().shuffleWriteMetrics()
                stats.rows += write_metrics.recordsWritten()
                stats.bytes += write_metrics.bytesWritten()
                stats.most = max(
                    stats.most, metrics.get().shuffleReadMetrics().recordsRead()
                )
