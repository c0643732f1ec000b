"""Data quality checks of the stored tables against the constraints declared in `shelfwork.schema`."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.counting import aggregate_by_label, union_by_name
from shelfwork.operators.joins import bounded_lookup_join
from shelfwork.operators.partitioning import (
    deduplicate_by_key,
    apply_partitioned_by_key,
)
from shelfwork.schema import TABLES, Table, Tables

RULE_KINDS = ("required", "range", "unique", "foreign_key")


def audit_tables(db: Tables) -> DataFrame:
    """Count the checked and failing rows for each table and rule kind."""
    labeled_dfs = [
        (
            name,
            union_by_name(
                [
                    db[name].selectExpr("true AS is_row"),
                    _find_table_violations(db, table),
                ]
            ),
        )
        for name, table in TABLES.items()
    ]
    failure_count_exprs = (
        f"coalesce(sum(copies) FILTER (WHERE rule = '{kind}'), 0) AS {kind}"
        for kind in RULE_KINDS
    )
    return (
        aggregate_by_label(
            "table_name",
            labeled_dfs,
            "count(is_row) AS rows_checked",
            *failure_count_exprs,
        )
        .unpivot(
            ["table_name", "rows_checked"], list(RULE_KINDS), "rule", "rows_failing"
        )
        .select("table_name", "rule", "rows_checked", "rows_failing")
    )


def list_violations(db: Tables) -> DataFrame:
    """List the rows that fail the audit, with their primary key, `rule` kind and failing columns."""
    violations_df = union_by_name(
        _find_table_violations(db, table).selectExpr(f"'{name}' AS table_name", "*")
        for name, table in TABLES.items()
    )
    return violations_df.groupBy("table_name", "row_key", "rule", "column_names").agg(
        F.expr("sum(copies) AS num_rows")
    )


def _find_table_violations(db: Tables, table: Table) -> DataFrame:
    df = db[table.name].selectExpr("*", "1L AS copies")
    null_conditions = {column: f"{column} IS NULL" for column in table.required}
    out_of_range_conditions = {
        column: f"{column} < {minimum}" for column, minimum in table.minimums.items()
    }
    checks = {
        "required": (df, null_conditions),
        "range": (df, out_of_range_conditions),
        "unique": _build_unique_key_checks(df, table),
        "foreign_key": _build_foreign_key_checks(df, table, db),
    }
    return union_by_name(
        _filter_failing_rows(check_df, table, kind, failure_conditions)
        for kind, (check_df, failure_conditions) in checks.items()
        if failure_conditions
    )


def _filter_failing_rows(
    df: DataFrame, table: Table, kind: str, failure_conditions: Mapping[str, str]
) -> DataFrame:
    """Return the rows matching any of `failure_conditions`, which maps column names to SQL predicates."""
    failing_columns_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in failure_conditions.items()
    )
    return df.filter(" OR ".join(failure_conditions.values())).selectExpr(
        f"concat_ws(',', {', '.join(table.primary_key)}) AS row_key",
        f"'{kind}' AS rule",
        f"concat_ws(',', {failing_columns_sql}) AS column_names",
        "copies",
    )


def _build_unique_key_checks(
    df: DataFrame, table: Table
) -> tuple[DataFrame, dict[str, str]]:
    """Return row counts by key and, for each unique key, a SQL predicate that detects duplicates."""
    key_counts_df = _copies(df, *table.primary_key, *table.unique)
    if not table.unique:
        return key_counts_df.dropna(), {",".join(table.primary_key): "copies > 1"}
    failure_conditions = {}
    for key in table.unique_keys:
        flag_column = f"{key[0]}_is_shared"
        failure_conditions[",".join(key)] = flag_column
        duplicate_keys_df = (
            _copies(df, *key)
            .filter("copies > 1")
            .selectExpr(*key, f"true AS {flag_column}")
        )
        key_counts_df = bounded_lookup_join(
            key_counts_df, duplicate_keys_df, *key, how="left", source=df
        )
    return key_counts_df, failure_conditions


def _copies(df: DataFrame, *keys: str) -> DataFrame:
    return apply_partitioned_by_key(
        df,
        keys,
        lambda partition_df: partition_df.groupBy(*keys).agg(
            F.expr("count(*) AS copies")
        ),
    )


def _build_foreign_key_checks(
    df: DataFrame, table: Table, db: Tables
) -> tuple[DataFrame, dict[str, str]]:
    """Return the flagged rows and, for each foreign key, a SQL predicate that detects a missing parent."""
    failure_conditions = {}
    for column, parent in table.foreign_keys.items():
        failure_conditions[column] = f"({column} IS NOT NULL AND has_{parent} IS NULL)"
        parent_keys_df = deduplicate_by_key(
            db[parent].select(column), column
        ).selectExpr(column, f"true AS has_{parent}")
        df = bounded_lookup_join(
            df, parent_keys_df, column, how="left", source=db[table.name]
        )
    return df, failure_conditions
