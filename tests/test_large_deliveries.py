"""Tests for incremental loads as large as the stored tables, and title sets too large to broadcast.

All records are synthetic.
"""

import random
from string import ascii_lowercase

import pytest

from shelfwork.jobs.load import extend_database, load_database
from shelfwork.operators import joins
from shelfwork.operators.containment import SubstringMatcher
from shelfwork.plans.records import CATALOG, scan
from tests.one_by_one import ReferenceDatabase
from tests.samples import generate_edge_case_batches, make_batch
from tests.support import to_multiset, read_store_rows, make_df, shuffles


def load_reference_tables(batches):
    return {
        name: to_multiset(rows)
        for name, rows in ReferenceDatabase().load(batches).items()
    }


def test_large_incremental_load_shuffles_fewer_rows_than_total_title_length(
    spark, folder
):
    rng = random.Random(0)
    titles = ["".join(rng.choices(ascii_lowercase, k=100)) for _ in range(400)]
    documents = [
        {"identifier": f"D{i}", "title": title} for i, title in enumerate(titles)
    ]
    books = [
        {"cover_edition_key": f"K{i}", "title": title[10:40]}
        for i, title in enumerate(titles)
    ]
    batches = [
        make_batch(1, documents[:200], books[::2]),
        make_batch(2, documents[200:], books[1::2]),
    ]
    load_database(make_df(spark, "harvest_batch", batches[:1]), folder)
    with shuffles(spark) as shuffle_metrics:
        database = extend_database(make_df(spark, "harvest_batch", batches[1:]), folder)
    assert read_store_rows(database) == load_reference_tables(batches)
    assert shuffle_metrics.rows < sum(map(len, titles[200:]))


@pytest.mark.parametrize("ratio", [0, 10**9], ids=["thinned", "whole"])
def test_load_matches_reference_with_and_without_prefiltering_stored_tables(
    spark, folder, monkeypatch, ratio
):
    monkeypatch.setattr(joins, "THINNING_RATIO", ratio)
    batches = sorted(generate_edge_case_batches(seed=7))
    load_database(make_df(spark, "harvest_batch", batches[:4]), folder)
    database = extend_database(make_df(spark, "harvest_batch", batches[4:]), folder)
    assert read_store_rows(database) == load_reference_tables(batches)


def test_patterns_with_common_prefix_do_not_shuffle_one_row_per_length(cluster_like):
    patterns = [f"a history of {'x' * size}." for size in range(50)]
    texts = [
        (text_id, f"a history of {'x' * (text_id % 100)}.".ljust(120))
        for text_id in range(1_000)
    ]
    matcher = SubstringMatcher(
        make_df(cluster_like, "word string", zip(patterns)), "word", broadcast_bytes=0
    )
    with shuffles(cluster_like) as shuffle_metrics:
        matches = to_multiset(
            matcher.find_in(
                make_df(cluster_like, "id int, text string", texts), "id", "text"
            )
        )
    assert matches == to_multiset(
        (text_id, pattern)
        for text_id, text in texts
        for pattern in patterns
        if pattern in text
    )
    assert shuffle_metrics.rows < 10 * len(texts)


def test_string_arrays_are_parsed_with_and_without_escapes(spark):
    valid_values = [
        [],
        [""],
        ["s", "", "a,", "]"],
        ["null", "é🙂"],
        ['a","sb'],
        ["a\\", "b\n"],
        ["a"] * 20_000,
    ]
    invalid_values = [
        ["a", 1, "b"],
        ["a", None],
        [["a"]],
        [{"a": "b"}],
        '["sa"]',
        {"a": "b"},
    ]
    records = [{"author_name": value} for value in valid_values + invalid_values]
    scanned_df = scan(
        make_df(spark, "harvest_batch", [make_batch(1, catalog=records)]), CATALOG
    )
    actual = [
        (row.author_name, row.ill_typed) for row in scanned_df.orderBy("pos").collect()
    ]
    assert actual == [(value, False) for value in valid_values] + [(None, True)] * len(
        invalid_values
    )
