"""Helpers to union tables, count the rows of several tables in one Spark job, and expand counts back into rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.schema import Tables


def union_by_name(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda acc, part: acc.unionByName(part, allowMissingColumns=True), parts
    )


def aggregate_by_label(
    label_column: str, parts: Sequence[tuple[str, DataFrame]], *aggregates: str
) -> DataFrame:
    """Compute one row of SQL `aggregates` per distinct name in `parts`, with the name in `label_column`.

    A padding row of nulls keeps empty parts in the result, so count a column rather than `*`.
    """
    labelled = union_by_name(
        rows.selectExpr(f"'{name}' AS {label_column}", "*") for name, rows in parts
    )
    names_sql = ", ".join(f"'{name}'" for name, _ in parts)
    padding = labelled.sparkSession.sql(
        f"SELECT explode(array({names_sql})) AS {label_column}"
    )
    return (
        union_by_name([labelled, padding])
        .groupBy(label_column)
        .agg(*map(F.expr, aggregates))
    )


def count_table_rows(label_column: str, **table_sets: Tables) -> DataFrame:
    """Return one row per table, named in `label_column`, with a row count per table set. Missing tables count as 0."""
    parts = [
        (name, rows.selectExpr(f"'{set_name}' AS _set"))
        for set_name, tables in table_sets.items()
        for name, rows in tables.items()
    ]
    return aggregate_by_label(
        label_column,
        parts,
        *(f"count_if(_set = '{name}') AS {name}" for name in table_sets),
    )


def summarize_tables(tables: Tables, id_columns: Mapping[str, str | None]) -> DataFrame:
    """Return `table_name`, `row_count` and `max_id` for each table listed in `id_columns`."""
    parts = [
        (
            name,
            tables[name].selectExpr(
                "true AS is_row", f"bigint({column or 'NULL'}) AS id"
            ),
        )
        for name, column in id_columns.items()
    ]
    return aggregate_by_label(
        "table_name", parts, "count(is_row) AS row_count", "max(id) AS max_id"
    )


def profile_columns(tables: Tables) -> DataFrame:
    """Compute each column's row, null and distinct counts, plus UTF-8 bytes for strings, in one scan per table."""

    def unpivot_table(name: str, rows: DataFrame) -> DataFrame:
        stack_args = ", ".join(
            f"'{column}', {dtype == 'string'}, string({column})"
            for column, dtype in rows.dtypes
        )
        # A zero-weight padding row of nulls keeps the columns of an empty table in the result.
        padded = union_by_name(
            [
                rows.selectExpr("*", "1 AS _copies"),
                rows.sparkSession.sql("SELECT 0 AS _copies"),
            ]
        )
        unpivot_sql = (
            f"stack({len(rows.columns)}, {stack_args}) AS (column_name, is_text, value)"
        )
        return padded.selectExpr(f"'{name}' AS table_name", "_copies", unpivot_sql)

    group_columns = ("table_name", "column_name", "is_text")
    return (
        union_by_name(unpivot_table(name, rows) for name, rows in tables.items())
        .groupBy(*group_columns, "value")
        .agg(F.expr("sum(_copies) AS copies"))
        .groupBy(*group_columns)
        .agg(
            F.expr("sum(copies) AS num_rows"),
            F.expr("sum(IF(value IS NULL, copies, 0)) AS num_nulls"),
            F.expr("count(value) AS num_distinct"),
            F.expr(
                "sum(IF(is_text, copies * coalesce(octet_length(value), 0), NULL)) AS text_bytes"
            ),
        )
        .drop("is_text")
    )


def content_digest(rows: DataFrame) -> tuple[int, str]:
    """Return the row count and an order-independent checksum of the rows."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [
        column for name in rows.columns for column in (rows[name], rows[name].isNull())
    ]
    count, checksum = rows.agg(
        F.count("*"), F.sum(F.xxhash64(*hash_inputs).cast("decimal(20, 0)"))
    ).first()
    return count, str(checksum or 0)


def add_counts_by_key(keys: DataFrame, key_column: str, tables: Tables) -> DataFrame:
    """Add one column per table to `keys`, holding that table's row count for each key."""
    tagged = union_by_name(
        rows.selectExpr(key_column, f"'{name}' AS _table")
        for name, rows in tables.items()
    )
    counts = tagged.groupBy(key_column).agg(
        *(F.expr(f"count_if(_table = '{name}') AS {name}") for name in tables)
    )
    return keys.join(counts, key_column, "left").fillna(0, list(tables))


def repeat_rows(
    rows: DataFrame, count_column: str, per_task: int = 100_000
) -> DataFrame:
    """Repeat each row `count_column` times, reversing a grouped count. Large counts are split across tasks."""
    columns = [column for column in rows.columns if column != count_column]
    return (
        rows.selectExpr(
            "*", f"explode(sequence(0L, {count_column} - 1, {per_task}L)) AS _done"
        )
        .repartition(*columns, "_done")
        .selectExpr(
            *columns,
            f"explode(sequence(1L, least({count_column} - _done, {per_task}L)))",
        )
        .select(columns)
    )
