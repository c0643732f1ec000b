"""Skew-tolerant joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.partitioning import (
    estimate_size_bytes,
    is_plain_scan,
    apply_partitioned_by_key,
)
from shelfwork.sources.scratch import materialize_with_metric

# Target number of rows per slice when `fan_out_join` salts a large group.
SLICE_SIZE = 256
# Prefiltering a table pays off if it is at least this many times larger than the other side of the join.
THINNING_RATIO = 8


def lookup_join(
    rows: DataFrame, table: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may have hot keys, to a lookup `table` with few rows per key.

    `how` is "inner", "left", "semi" or "anti". Spark broadcasts a table that it knows to be small, and
    otherwise splits skewed partitions across tasks. That skew optimization requires both join inputs to
    come directly from a shuffle, which is not the case if `table` was just grouped by the join keys.
    Wrapping its keys in `greatest(key, key)` preserves their values but forces Spark to plan that shuffle.
    A plain scan is joined unchanged to preserve predicate pushdown on the keys.
    """
    if not is_plain_scan(table):
        table = table.withColumns(
            {key: F.expr(f"greatest({key}, {key})") for key in keys}
        )
    return rows.join(table, list(keys), how)


def bounded_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    *keys: str,
    how: str = "inner",
    source: DataFrame | None = None,
) -> DataFrame:
    """Run `lookup_join` on very many narrow `rows`, bounding task size with `apply_partitioned_by_key`.

    `how` is "inner", "left" or "semi".
    """

    def join_subset(rows_subset: DataFrame, table_subset: DataFrame) -> DataFrame:
        if rows_subset is rows:
            return lookup_join(rows, table, *keys, how=how)
        if how == "semi":
            # Use an inner join, as Spark would push a semi-join below the repartition that sizes its tasks.
            return rows_subset.join(table_subset.select(*keys).distinct(), list(keys))
        return rows_subset.join(table_subset, list(keys), how)

    return apply_partitioned_by_key(rows, keys, join_subset, table, source=source)


def prefilter_by_keys(stored: DataFrame, rows: DataFrame, *keys: str) -> DataFrame:
    """Filter the large table `stored` to the keys present in `rows`.

    Anti and outer joins cannot broadcast their preserved side. Prefiltering the other side lets a
    small batch be checked against a large table by scanning that table instead of shuffling it.
    """
    return lookup_join(stored, rows.select(*keys).distinct(), *keys, how="semi")


def is_much_larger(stored: DataFrame, rows: DataFrame) -> bool:
    """Return whether `stored` has far more rows than `rows`. Both are counted, so they should be materialized."""
    return stored.count() > THINNING_RATIO * rows.count()


def thinned(stored: DataFrame, rows: DataFrame, *keys: str) -> DataFrame:
    """Prefilter `stored` for a later join on `keys` if it is estimated to be much larger than `rows`.

    Otherwise return it unchanged, since `prefilter_by_keys` would only add another shuffle of both sides.
    """
    should_prefilter = estimate_size_bytes(
        stored.select(*keys)
    ) > THINNING_RATIO * estimate_size_bytes(rows.select(*keys))
    return prefilter_by_keys(stored, rows, *keys) if should_prefilter else stored


def fan_out_join(
    rows: DataFrame,
    members: DataFrame,
    *keys: str,
    slice_size: int = SLICE_SIZE,
    both: bool = False,
) -> DataFrame:
    """Run a many-to-many inner join of `rows` and `members`, salting large key groups.

    The output can be far larger than the input, which adaptive query execution does not detect. Each large group
    of `members` is therefore salted into slices, and matching `rows` are replicated to every slice. With `both`,
    which reads `rows` twice, each group is sliced on its larger side. The sizes of the large groups are materialized
    first, so Spark broadcasts them only if there are few.
    """
    group_expr = f"xxhash64({', '.join(keys)}) AS _group"
    tagged_keys = members.selectExpr(group_expr, "true AS is_member")
    if both:
        tagged_keys = tagged_keys.union(rows.selectExpr(group_expr, "false"))
    group_sizes = tagged_keys.groupBy("_group").agg(
        F.expr(
            f"ceil(greatest(count_if(is_member), count_if(NOT is_member)) / {slice_size:d}) AS _slices"
        ),
        F.expr("2 * count_if(is_member) >= count(*) AS _of_members"),
    )
    large_groups, num_large = materialize_with_metric(
        group_sizes.filter("_slices > 1"), "large-groups"
    )
    if not num_large:
        return lookup_join(rows, members, *keys)

    def add_salt(df: DataFrame, is_sliced: str) -> DataFrame:
        hashed_slice = f"array(pmod(xxhash64({', '.join(df.columns)}), _slices))"
        salt_expr = f"explode(IF({is_sliced}, {hashed_slice}, sequence(0L, coalesce(_slices, 1) - 1))) AS _slice"
        return (
            df.selectExpr("*", group_expr)
            .join(large_groups, "_group", "left")
            .selectExpr(*df.columns, salt_expr)
        )

    return (
        add_salt(rows, "NOT _of_members")
        .join(add_salt(members, "_of_members"), [*keys, "_slice"])
        .drop("_slice")
    )
