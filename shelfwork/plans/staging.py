"""Validate and insert staged rows under the constraints declared in `shelfwork.schema`.

Staged rows for all tables share one DataFrame. Each row gets an array of its target table's rules,
so a single scan validates them all. Key values are serialized as strings prefixed with the key name, so a single
join covers every key of every table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.claims import resolve_key_conflicts, explode_row_keys
from shelfwork.operators.counting import union_by_name
from shelfwork.operators.joins import bounded_lookup_join, lookup_join
from shelfwork.operators.partitioning import (
    deduplicate_by_key,
    apply_partitioned_by_key,
)
from shelfwork.schema import TABLES, Table, Tables
from shelfwork.sources.scratch import materialize

# Builds a table's rules of one kind, each as a SQL struct expression.
RuleBuilder = Callable[[Table], list[str]]

ALL_UNIQUE_KEYS = [
    (table, key) for table in TABLES.values() for key in table.unique_keys
]
# Primary keys referenced by foreign keys. Their tables have no foreign keys themselves.
PARENT_KEYS = [
    (table, table.primary_key) for table in TABLES.values() if not table.foreign_keys
]
IS_PARENT = f"table_name IN {tuple(table.name for table, _ in PARENT_KEYS)}"


def find_missing_required_values(staged: DataFrame) -> DataFrame:
    """Return one violation per staged row and required column that is null."""
    return (
        _explode_rules(staged, _required_column_rules).filter("broken").drop("broken")
    )


def find_out_of_range_values(staged: DataFrame) -> DataFrame:
    """Return one violation per staged row and column whose value is below the allowed minimum."""
    return _explode_rules(staged, _range_rules).filter("broken").drop("broken")


def find_unique_key_conflicts(staged: DataFrame, db: Tables) -> DataFrame:
    """Return one violation per staged row and unique key that conflicts with a stored row or another staged row."""
    staged_keys = _explode_rules(staged, _unique_key_rules).filter("key IS NOT NULL")
    stored_keys = _find_existing_keys(staged_keys, db, ALL_UNIQUE_KEYS).selectExpr(
        "key", "true AS in_stored"
    )

    def find_conflicts(incoming_keys: DataFrame, existing_keys: DataFrame) -> DataFrame:
        counts = incoming_keys.groupBy("key").agg(F.expr("count(*) AS staged_rows"))
        return counts.join(existing_keys, "key", "left").filter(
            "in_stored OR staged_rows > 1"
        )

    return bounded_lookup_join(
        staged_keys,
        apply_partitioned_by_key(staged_keys, ["key"], find_conflicts, stored_keys),
        "key",
    ).selectExpr(
        "row_id",
        "table_name",
        "key_name",
        "in_stored IS NOT NULL AS in_stored",
        "staged_rows",
    )


def find_missing_parents(staged: DataFrame, db: Tables) -> DataFrame:
    """Return one violation per staged row and foreign key whose parent is neither stored nor staged."""
    foreign_keys = _explode_rules(staged, _foreign_key_rules).filter("key IS NOT NULL")
    staged_parent_keys = (
        _explode_rules(staged.filter(IS_PARENT), _unique_key_rules)
        .select("key")
        .distinct()
    )
    parent_keys = staged_parent_keys.union(
        _find_existing_keys(foreign_keys, db, PARENT_KEYS)
    )
    return lookup_join(foreign_keys, parent_keys, "key", how="anti").select(
        "row_id", "table_name", "column_name", "missing_id"
    )


def broken_rules() -> str:
    """Build a SQL array of a staged row's row-level violations, such as 'required:title' or 'unknown_table'."""
    violations = f"concat({_violated_rule_names_sql(_required_column_rules, 'required')}, {_violated_rule_names_sql(_range_rules, 'range')})"
    return f"IF(table_name IN {tuple(TABLES)}, {violations}, array('unknown_table'))"


def compute_insert_outcomes(staged: DataFrame, db: Tables) -> DataFrame:
    """Return the staged rows with the `outcome` of inserting them sequentially, parents first, in `row_id` order.

    In order of precedence, a row is 'invalid' (unknown table, missing or out-of-range value), 'skipped' (a key
    conflicts with a stored or already inserted row), 'orphan' (a parent is missing) or 'inserted'.
    `broken_rules` lists the violations for invalid rows and orphans.
    """
    validated = staged.selectExpr("*", f"{broken_rules()} AS broken_rules")
    valid = validated.filter("size(broken_rules) = 0").selectExpr(
        "row_id",
        f"{IS_PARENT} AS is_parent",
        f"array_compact(({_row_rules_sql(_unique_key_rules)}).key) AS keys",
        f"filter({_row_rules_sql(_foreign_key_rules)}, parent -> parent.key IS NOT NULL) AS parents",
    )
    valid = materialize(valid, "valid-offers")
    lookup_keys = valid.selectExpr("explode(concat(keys, parents.key)) AS key")
    stored_keys = materialize(
        _find_existing_keys(lookup_keys, db, ALL_UNIQUE_KEYS), "stored-keys"
    )
    candidates = valid.join(
        lookup_join(explode_row_keys(valid), stored_keys, "key", how="semi"),
        "row_id",
        "anti",
    )

    parents = resolve_key_conflicts(
        candidates.filter("is_parent").select("row_id", "keys")
    )
    children = _compute_child_outcomes(
        candidates.filter("NOT is_parent"),
        stored_keys.union(explode_row_keys(parents).select("key")),
    )
    outcomes = union_by_name(
        [parents.selectExpr("row_id", "'inserted' AS outcome"), children]
    )
    return validated.join(outcomes, "row_id", "left").selectExpr(
        *staged.columns,
        "IF(size(broken_rules) > 0, 'invalid', coalesce(outcome, 'skipped')) AS outcome",
        "IF(outcome = 'orphan', missing, broken_rules) AS broken_rules",
    )


def _compute_child_outcomes(children: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Compute child row outcomes. Their only unique key is the primary key, so the first non-orphan per key is inserted."""
    orphans = (
        lookup_join(
            children.selectExpr("row_id", "inline(parents)"),
            existing_keys,
            "key",
            how="anti",
        )
        .groupBy("row_id")
        .agg(
            F.expr("sort_array(collect_list('foreign_key:' || column_name)) AS missing")
        )
    )
    children = materialize(
        children.selectExpr("row_id", "keys[0] AS key").join(orphans, "row_id", "left"),
        "children",
    )
    first_valid_rows = (
        children.filter("missing IS NULL")
        .groupBy("key")
        .agg(F.expr("min(row_id) AS winner"))
    )
    return lookup_join(children, first_valid_rows, "key", how="left").selectExpr(
        "row_id",
        "CASE WHEN row_id = winner THEN 'inserted' WHEN row_id > winner THEN 'skipped' ELSE 'orphan' END AS outcome",
        "missing",
    )


def _find_existing_keys(
    lookup_keys: DataFrame,
    db: Tables,
    table_keys: Iterable[tuple[Table, Sequence[str]]],
) -> DataFrame:
    """Return the distinct `key` values of `lookup_keys` that exist in the stored tables."""
    stored_keys = union_by_name(
        db[table.name].selectExpr(f"{_serialize_key_sql(table, key)} AS key")
        for table, key in table_keys
    )
    return bounded_lookup_join(
        stored_keys,
        deduplicate_by_key(lookup_keys.select("key"), "key"),
        "key",
        how="semi",
    ).distinct()


def _serialize_key_sql(table: Table, columns: Sequence[str]) -> str:
    """Build SQL that serializes a key, e.g. 'book_author.book_id=7,12'. It yields null if any key column is null."""
    values = ", ',', ".join(columns)
    return f"concat('{table.name}.{columns[0]}=', {values})"


def _required_column_rules(table: Table) -> list[str]:
    return [
        f"struct('{name}' AS column_name, {name} IS NULL AS broken)"
        for name in table.required
    ]


def _range_rules(table: Table) -> list[str]:
    return [
        f"struct('{name}' AS column_name, {name} AS bad_value, {name} < {minimum} AS broken)"
        for name, minimum in table.minimums.items()
    ]


def _unique_key_rules(table: Table) -> list[str]:
    return [
        f"struct('{','.join(key)}' AS key_name, {_serialize_key_sql(table, key)} AS key)"
        for key in table.unique_keys
    ]


def _foreign_key_rules(table: Table) -> list[str]:
    return [
        f"struct('{name}' AS column_name, {name} AS missing_id, {_serialize_key_sql(TABLES[parent], [name])} AS key)"
        for name, parent in table.foreign_keys.items()
    ]


def _row_rules_sql(build_rules: RuleBuilder) -> str:
    cases = (
        f"WHEN '{name}' THEN array({', '.join(build_rules(table))})"
        for name, table in TABLES.items()
        if build_rules(table)
    )
    return f"CASE table_name {' '.join(cases)} ELSE array() END"


def _explode_rules(staged: DataFrame, build_rules: RuleBuilder) -> DataFrame:
    return staged.selectExpr(
        "row_id", "table_name", f"inline({_row_rules_sql(build_rules)})"
    )


def _violated_rule_names_sql(build_rules: RuleBuilder, kind: str) -> str:
    return f"transform(filter({_row_rules_sql(build_rules)}, rule -> rule.broken), rule -> '{kind}:' || rule.column_name)"
