"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from shelfwork.operators.joins import fan_out_join, lookup_join
from shelfwork.operators.ordering import top_per_group
from shelfwork.operators.partitioning import repartition_if_small
from shelfwork.queries import catalog, graph, linking, search
from shelfwork.session import configure_session
from tests.support import get_final_plan


@pytest.fixture(scope="module")
def skew_sensitive(spark):
    """Return a session with AQE skew thresholds scaled down for test-sized data."""
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def make_skewed_df(spark):
    return spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )


def max_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_splits_skewed_partition_when_joined_to_aggregate(
    skew_sensitive, how
):
    skewed_df = make_skewed_df(skew_sensitive)
    joined_df = lookup_join(
        skewed_df,
        skewed_df.filter("value % 2 = 0").groupBy("key").count(),
        "key",
        how=how,
    )
    aggregated_df = joined_df.groupBy("key").agg(
        F.max(F.hash(*joined_df.columns)).alias("top")
    )
    assert "skew=true" in get_final_plan(aggregated_df.agg(F.min("top")))


def test_fan_out_join_distributes_hot_key_across_partitions(cluster_like):
    left_df = cluster_like.range(300).selectExpr("id div 1000 AS key", "id AS a")
    right_df = cluster_like.range(20_000).selectExpr("id div 100000 AS key", "id AS b")
    assert max_partition_share(left_df.join(right_df, "key")) == 1
    assert max_partition_share(fan_out_join(left_df, right_df, "key")) < 0.25


def test_fan_out_join_distributes_key_skewed_only_on_left_side(cluster_like):
    left_df = cluster_like.range(20_000).selectExpr("id div 100000 AS key", "id AS a")
    right_df = cluster_like.range(100).selectExpr("id div 1000 AS key", "id AS b")
    assert max_partition_share(fan_out_join(left_df, right_df, "key", both=True)) < 0.25


def test_join_key_filter_is_pushed_down_to_both_scans(spark, small_dir):
    assert (
        get_final_plan(
            catalog.editions_inner(spark, small_dir).filter("book_id = 1")
        ).count("EqualTo(book_id,1)")
        == 2
    )


@pytest.mark.parametrize(
    ("rows", "is_shuffled"), [(10**3, False), (10**5, True), (10**12, False)]
)
def test_repartition_if_small_skips_tiny_and_large_inputs(spark, rows, is_shuffled):
    df = spark.range(rows)
    assert (repartition_if_small(df, "id") is not df) == is_shuffled


def test_top_per_group_limits_groups_before_shuffle(spark):
    df = make_skewed_df(spark).selectExpr("key % 2 AS key", "value")
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_final_plan(top_per_group(df, "key", ["value"], 5)),
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (graph.books_in_year, "EqualTo(first_publish_year,1999)"),
        (graph.top_books_by_downloads, "GreaterThan(first_publish_year,1950)"),
        (
            graph.top_books_by_downloads,
            "ReadSchema: struct<doc_id:bigint,downloads:int>",
        ),
        (catalog.editions_in_year, "EqualTo(edition_year,2015)"),
        (catalog.books_per_year_after, "GreaterThan(first_publish_year,2000)"),
        (search.search_substring, "TakeOrderedAndProject"),
    ],
)
def test_predicate_pushdown_and_column_pruning(spark, small_dir, query, expected):
    assert expected in get_final_plan(query(spark, small_dir))


@pytest.mark.parametrize(
    "query",
    [
        catalog.authors_of_every_book,
        catalog.authors_covering_years,
        catalog.books_at_peer_mean_year,
        catalog.editions_full,
        linking.link_by_title_all_documents,
    ],
)
def test_plan_uses_only_equi_joins_and_no_python_udfs(cluster_like, small_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop|FullOuter|Python",
        get_final_plan(query(cluster_like, small_dir)),
    )
