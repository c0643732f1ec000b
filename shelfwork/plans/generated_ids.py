"""Insertion of staged rows with database-generated ids (surrogate keys).

The id supplied with a row is only a *label* that other staged rows can reference. A foreign key resolves to the
stored parent with that id, or else to the first inserted parent with that label. The result is equivalent to
inserting the rows one at a time in `row_id` order, parents first.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.concurrency import run_in_parallel
from shelfwork.operators.counting import union_by_name
from shelfwork.operators.joins import lookup_join, prefilter_by_keys
from shelfwork.operators.ordering import first_per_key, highest, assign_sequential_ids
from shelfwork.plans.staging import IS_PARENT, broken_rules
from shelfwork.schema import TABLES, Table, Tables
from shelfwork.sources.scratch import materialize

# Default values for columns left null.
COLUMN_DEFAULTS = {"has_fulltext": False}
ID_COLUMNS = [table.id_column for table in TABLES.values() if table.id_column]


def prepare_rows_with_generated_ids(
    staged_df: DataFrame, db: Tables
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return each table's new rows with their `row_id`, and the rejected rows with `outcome` and `broken_rules`."""
    id_rule_cases_sql = " ".join(
        f"WHEN '{name}' THEN 'required:{table.id_column}'"
        for name, table in TABLES.items()
    )
    with_defaults_df = staged_df.selectExpr("*", "struct(*) AS offered").fillna(
        COLUMN_DEFAULTS
    )
    violations_sql = f"array_remove({broken_rules()}, CASE table_name {id_rule_cases_sql} ELSE '' END)"
    validated_df = with_defaults_df.selectExpr("*", f"{violations_sql} AS broken_rules")
    valid_df = validated_df.filter("size(broken_rules) = 0").drop("broken_rules")

    parent_inserts = _build_table_inserts(
        valid_df, [table for table in TABLES.values() if not table.foreign_keys], db
    )
    children_df = materialize(
        _resolve_parent_ids(valid_df.filter(f"NOT {IS_PARENT}"), parent_inserts, db),
        "children",
    )
    valid_children_df = children_df.filter("size(broken_rules) = 0")
    inserts = parent_inserts | _build_table_inserts(
        valid_children_df,
        [table for table in TABLES.values() if table.foreign_keys],
        db,
    )

    rejected_df = union_by_name(
        df.filter("size(broken_rules) > 0").selectExpr(
            "offered.*", f"'{outcome}' AS outcome", "broken_rules"
        )
        for outcome, df in (("invalid", validated_df), ("orphan", children_df))
    )
    return inserts, rejected_df


def outcomes(
    staged_df: DataFrame, inserts: Tables, rejected_df: DataFrame
) -> DataFrame:
    """Return each staged row's `outcome` and, for 'inserted' rows, the ids and default values written."""
    inserted_dfs = (
        df.withColumn("outcome", F.lit("inserted")) for df in inserts.values()
    )
    outcomes_df = union_by_name(
        [*inserted_dfs, rejected_df.select("row_id", "outcome")]
    )
    outcomes_df = outcomes_df.select("row_id", "outcome", *ID_COLUMNS, *COLUMN_DEFAULTS)
    return (
        staged_df.select("row_id", "table_name")
        .join(outcomes_df, "row_id", "left")
        .fillna({"outcome": "skipped"})
    )


def _build_table_inserts(
    rows: DataFrame, tables: list[Table], db: Tables
) -> dict[str, DataFrame]:
    insert_tasks = (
        partial(
            _insert, rows.filter(f"table_name = '{table.name}'"), table, db[table.name]
        )
        for table in tables
    )
    return dict(
        zip(
            (table.name for table in tables),
            run_in_parallel(rows.sparkSession, *insert_tasks),
        )
    )


def _insert(rows: DataFrame, table: Table, stored: DataFrame) -> DataFrame:
    """Drop unique key conflicts and assign new ids. Apart from its id column, a table has at most one unique key."""
    rows = rows.select("row_id", *table.columns)
    unique_key = list(table.unique if table.id_column else table.primary_key)
    if unique_key:
        keyed_df = rows.dropna(subset=unique_key)
        new_rows_df = first_per_key(keyed_df, unique_key, ["row_id"]).join(
            prefilter_by_keys(stored.select(unique_key), keyed_df, *unique_key),
            unique_key,
            "anti",
        )
        rows = materialize(
            new_rows_df.unionByName(rows.filter(F.isnull(unique_key[0]))), "fresh"
        )
    if not table.id_column:
        return rows
    labeled_df = rows.withColumnRenamed(table.id_column, "label")
    return assign_sequential_ids(
        labeled_df, ["row_id"], table.id_column, highest(stored, table.id_column)
    )


def _resolve_parent_ids(
    children_df: DataFrame, parent_inserts: Tables, db: Tables
) -> DataFrame:
    """Resolve the child rows' foreign keys to parent ids, listing unresolved keys in `broken_rules`."""
    resolved_df, violation_exprs = children_df, []
    for name, inserted_df in parent_inserts.items():
        column = TABLES[name].id_column
        child_tables_sql = ", ".join(
            f"'{table.name}'"
            for table in TABLES.values()
            if column in table.foreign_keys
        )
        stored_ids_df = prefilter_by_keys(
            db[name].select(column), children_df, column
        ).selectExpr(column, f"{column} AS label")
        # New ids exceed all stored ids and follow `row_id` order, so min() picks the stored parent, else the first inserted.
        id_lookup_df = (
            union_by_name([stored_ids_df, inserted_df])
            .groupBy("label")
            .agg(F.min(column).alias(column))
        )
        resolved_df = lookup_join(
            resolved_df.withColumnRenamed(column, "label"),
            id_lookup_df,
            "label",
            how="left",
        ).drop("label")
        is_orphan_sql = f"table_name IN ({child_tables_sql}) AND offered.{column} IS NOT NULL AND {column} IS NULL"
        violation_exprs.append(f"IF({is_orphan_sql}, 'foreign_key:{column}', NULL)")
    return resolved_df.selectExpr(
        "*", f"array_compact(array({', '.join(violation_exprs)})) AS broken_rules"
    )
