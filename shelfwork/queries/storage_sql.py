"""Expected results of the layout and dump queries, in plain SQL over the original tables."""

from shelfwork.queries.storage import LOOKUP_COLUMNS
from shelfwork.schema import TABLES

BUILD_LOOKUP_LAYOUTS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, '{column}' AS column_name, '{probe}' AS probe, {column}::VARCHAR AS value,
           {TABLES[name].id_column} AS found_id
    FROM {name} WHERE {column} {condition}"""
    for name, column in LOOKUP_COLUMNS
    for probe, condition in {
        "lowest": f"= (SELECT min({column}) FROM {name})",
        "highest": f"= (SELECT max({column}) FROM {name})",
        "commonest": f"= (SELECT {column} FROM {name} GROUP BY 1 ORDER BY count({column}) DESC, 1 LIMIT 1)",
        "missing": "IS NULL",
    }.items()
)

CLUSTER_BY_PARENT = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, '{column}' AS column_name, count(*) AS num_parents,
           coalesce(sum(n), 0)::BIGINT AS num_rows, max(n) AS max_rows
    FROM (SELECT count(*) AS n FROM {name} WHERE {column} IS NOT NULL GROUP BY {column})"""
    for name, table in TABLES.items()
    for column in table.foreign_keys
)

DUMP_AND_RESTORE_DATABASE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, '{column}' AS column_name, count(*) AS num_rows,
           count(*) - count({column}) AS num_nulls, count(DISTINCT {column}) AS num_distinct,
           {f"coalesce(sum(strlen({column})), 0)" if data_type == "string" else "NULL"}::BIGINT AS text_bytes
    FROM {name}"""
    for name, table in TABLES.items()
    for column, data_type in table.columns.items()
)
