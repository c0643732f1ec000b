"""Count-based relational division, which avoids a cross join of candidates and required values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.joins import lookup_join


def count_missing(
    candidates: DataFrame,
    pairs: DataFrame,
    required: DataFrame,
    key_column: str,
    value_column: str,
) -> DataFrame:
    """Add `missing`, the number of distinct values in `required` that a candidate is not paired with.

    `pairs` must contain `key_column` and `value_column`. Values are compared with null-safe equality.
    """
    # Wrap the value in a struct to make the join null-safe: null struct fields compare equal.
    value_struct_sql = f"struct({value_column}) AS _value"
    required_values = required.selectExpr(value_struct_sql).distinct()
    matched = lookup_join(
        pairs.selectExpr(key_column, value_struct_sql).distinct(),
        required_values,
        "_value",
        how="semi",
    )
    match_counts = matched.groupBy(key_column).agg(F.expr("count(*) AS _held"))
    num_missing = required_values.selectExpr("count(*)").scalar() - F.expr(
        "coalesce(_held, 0)"
    )
    return (
        candidates.join(match_counts, key_column, "left")
        .withColumn("missing", num_missing)
        .drop("_held")
    )


def relational_divide(
    candidates: DataFrame,
    pairs: DataFrame,
    required: DataFrame,
    key_column: str,
    value_column: str,
) -> DataFrame:
    """Return the candidates paired with every required value, or all candidates if `required` is empty."""
    return (
        count_missing(candidates, pairs, required, key_column, value_column)
        .filter("missing = 0")
        .drop("missing")
    )
