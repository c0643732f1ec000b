"""Insert-if-absent and upsert operators for keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfwork.operators.joins import prefilter_by_keys, thinned
from shelfwork.operators.ordering import first_per_key, highest, assign_sequential_ids


def rows_to_insert(
    incoming: DataFrame,
    stored: DataFrame,
    key: str,
    order_by: Sequence[str],
    id_column: str,
) -> DataFrame:
    """Return the first incoming row for each key missing from `stored`, with ids continuing from its maximum id."""
    existing_keys = thinned(stored.select(key), incoming, key).distinct()
    new_rows = (
        first_per_key(incoming, [key], order_by)
        .join(existing_keys, key, "anti")
        .selectExpr(*incoming.columns)
    )
    return assign_sequential_ids(
        new_rows, order_by, id_column, after=highest(stored, id_column)
    )


def classify_upsert_actions(
    stored: DataFrame, incoming: DataFrame, *keys: str
) -> DataFrame:
    """Label each incoming row with its upsert `action`: 'created', 'updated' or 'unchanged'.

    Keys must be unique in both tables. Incoming values overwrite stored ones, even when null. A small batch only
    filters the scan of `stored`; a large one is joined bucket by bucket if both sides are co-partitioned.
    """
    values = f"struct({', '.join(['true', *(column for column in incoming.columns if column not in keys)])})"
    existing = prefilter_by_keys(stored, incoming, *keys).selectExpr(
        *keys, f"{values} AS _stored"
    )
    action = f"CASE WHEN _stored IS NULL THEN 'created' WHEN _stored <=> {values} THEN 'unchanged' ELSE 'updated' END"
    return incoming.join(existing, list(keys), "left").selectExpr(
        *incoming.columns, f"{action} AS action"
    )
