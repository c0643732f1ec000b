"""Tests for building, updating and pruning a stored graph, and for graph metrics."""

import re
from collections import Counter

import pytest
from shelfwork.queries import graph as queries
from tests import one_by_one
from tests.samples import SMALL_CATALOG
from tests.support import to_multiset, write_data_dir, read


@pytest.fixture(params=["awkward", "sf0.001"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


def authorship(data_dir):
    authors = {row["author_id"] for row in read(data_dir, "author")}
    rows = read(data_dir, "book_author")
    return authors, [
        (row["author_id"], row["book_id"])
        for row in rows
        if row["author_id"] in authors
    ]


def test_coauthor_rank_matches_brute_force(spark, data_dir):
    _, pairs = authorship(data_dir)
    ranked = queries.coauthor_rank(spark, data_dir).collect()
    adjacency = one_by_one.build_adjacency(pairs)
    assert {row.author_id: row.score for row in ranked} == pytest.approx(
        one_by_one.compute_pagerank(pairs, 20), rel=1e-12
    )
    assert all(row.num_coauthors == len(adjacency[row.author_id]) for row in ranked)


def test_coauthor_distance_matches_brute_force(spark, data_dir):
    authors, pairs = authorship(data_dir)
    book_counts = Counter(author for author, _ in pairs)
    hops = one_by_one.compute_hop_distances(
        pairs, max(sorted(book_counts), key=book_counts.get)
    )
    assert to_multiset(queries.coauthor_distance(spark, data_dir)) == to_multiset(
        (author, hops.get(author)) for author in authors
    )


def test_coauthor_distance_starts_at_lowest_id_when_no_author_has_books(
    spark, tmp_path
):
    data_dir = write_data_dir(
        tmp_path, author=[(8, "Ben"), (3, "Ada")], book_author=[(1, 99)]
    )
    assert sorted(queries.coauthor_distance(spark, data_dir).collect()) == [
        (3, 0),
        (8, None),
    ]
