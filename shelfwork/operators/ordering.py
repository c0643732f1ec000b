"""Order-dependent operators that never sort a whole table, or a whole group, in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwork.sources.scratch import materialize_with_metric

# `with_lead_value` sorts each group in blocks of at most this many consecutive ids.
ID_BLOCK_SIZE = 65_536


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row that sorts first by the `order_by` columns.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    other_columns = [
        column for column in df.columns if column not in (*keys, *order_by)
    ]
    first_rows = df.groupBy(*keys).agg(
        F.expr(f"min(struct({', '.join([*order_by, *other_columns])})) AS _first")
    )
    return first_rows.selectExpr(
        *(name if name in keys else f"_first.{name}" for name in df.columns)
    )


def top_rows(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the top `limit` rows with a leading 1-based `rank` column. Only those rows reach the ranking task."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(rank.alias("rank"), "*")


def top_per_group(
    df: DataFrame, group_key: str, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group with a 1-based `rank`.

    Spark applies a limit of up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000) in every task
    before the shuffle, so a skewed group shuffles only `limit` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(group_key).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {limit:d}")


def highest(df: DataFrame, column: str) -> int:
    """Return the maximum value of an id column, or 0 for an empty table."""
    max_row = df.select(column).orderBy(F.desc(column)).first()
    return (max_row and max_row[0]) or 0


def split_by_range(df: DataFrame, column: str, num_splits: int) -> list[DataFrame]:
    """Split `df` into up to `num_splits` non-empty, similarly sized, ascending ranges of an integer column."""
    quantiles = ", ".join(f"{(i + 1) / num_splits}D" for i in range(num_splits))
    accuracy = max(10_000, 10 * num_splits)
    [(bounds,)] = df.selectExpr(
        f"percentile_approx({column}, array({quantiles}), {accuracy})"
    ).collect()
    # The bounds are computed as doubles and may lose precision, so the first and last ranges stay open-ended.
    split_points = sorted(set(bounds or ()))[:-1]
    lower_filters = ["true", *(f"{column} > {point}L" for point in split_points)]
    upper_filters = [*(f"{column} <= {point}L" for point in split_points), "true"]
    return (
        [
            df.filter(f"{lower} AND {upper}")
            for lower, upper in zip(lower_filters, upper_filters)
        ]
        if bounds
        else []
    )


def assign_sequential_ids(
    df: DataFrame, order_by: Sequence[str], id_column: str, after: int = 0
) -> DataFrame:
    """Add consecutive ids starting at `after + 1`, sorted by `order_by`, which must uniquely identify a row.

    Each range partition is numbered independently, then offset by the row counts of the preceding partitions.
    The numbering is materialized first so that ids stay stable under recomputation.
    """
    numbered_df, max_partition_id = materialize_with_metric(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        ),
        id_column,
        "coalesce(max(_range), 0)",
    )
    offsets = [after + 1] * (max_partition_id + 1)
    if max_partition_id > 0:
        # Collects only one row per partition, regardless of table size.
        partition_stats = (
            numbered_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
        )
        next_id = after + 1
        for partition_id, first_serial, row_count in sorted(partition_stats):
            offsets[partition_id] = next_id - first_serial
            next_id += row_count
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    return numbered_df.selectExpr(
        f"_serial + {offset_expr} AS {id_column}", *df.columns
    )


def with_lead_value(
    df: DataFrame,
    group_key: str,
    id_column: str,
    column: str,
    output_column: str,
    block: int = ID_BLOCK_SIZE,
) -> DataFrame:
    """Add `output_column` with the value of `column` in the group's next row by id, or null for the last row.

    Equivalent to `lead`, but scales to groups of any size. Each group is partitioned into blocks of ids, and
    the first row of each block is copied into the preceding block so that `lead` works across block boundaries.
    """
    blocks = df.selectExpr(
        "*", f"{id_column} div {block} AS _block", "false AS _borrowed"
    )
    boundary_rows = (
        blocks.groupBy(group_key, "_block")
        .agg(
            F.expr(f"min({id_column}) AS {id_column}"),
            F.expr(f"min_by({column}, {id_column}) AS {column}"),
        )
        .withColumn(
            "_block",
            F.expr(f"lag(_block) OVER (PARTITION BY {group_key} ORDER BY _block)"),
        )
        .filter("_block IS NOT NULL")
        .selectExpr("*", "true AS _borrowed")
    )
    lead_expr = f"lead({column}) OVER (PARTITION BY {group_key}, _block ORDER BY {id_column}) AS {output_column}"
    return (
        blocks.unionByName(boundary_rows, allowMissingColumns=True)
        .selectExpr("*", lead_expr)
        .filter("NOT _borrowed")
        .drop("_block", "_borrowed")
    )
