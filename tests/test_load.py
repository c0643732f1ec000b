"""Tests for batch loading: against hand-computed tables, against a sequential reference load, and under failures."""

import json

import pyarrow.parquet as pq
import pytest

from shelfwork import open_tables
from shelfwork.jobs.load import extend_database, load_database
from shelfwork.schema import TABLES
from shelfwork.sources.tables import only
from tests.one_by_one import ReferenceDatabase
from tests.samples import generate_edge_case_batches, make_batch
from tests.support import to_multiset, read_store_rows, make_df, read

# Synthetic records, some of them intentionally invalid.
SEA = {
    "cover_edition_key": "K1",
    "first_publish_year": 1999,
    "author_name": ["Ada"],
    "author_key": ["A1"],
}
TWO_BATCHES = [
    make_batch(
        0,
        [
            {
                "identifier": "a",
                "title": "Sea",
                "year": 1999,
                "downloads": 10,
                "subject": ["history", "maps"],
            },
            {"identifier": "a", "title": "Later copy"},
            {"identifier": "c", "title": "Bad year", "year": 0},
            {"identifier": "c", "title": "Earth", "creator": ["Ada", "Ben"]},
        ],
        [
            {**SEA, "title": "Sea", "edition_count": 2, "language": ["eng", "fre"]},
            {
                "cover_edition_key": "",
                "title": "No key",
                "author_name": ["Ben"],
                "author_key": ["A2"],
            },
            {"cover_edition_key": "K2", "title": "Null flag", "has_fulltext": None},
        ],
    ),
    make_batch(
        1,
        [{"identifier": "b", "title": "SEA", "subject": None}],
        [
            {**SEA, "title": "Renamed", "edition_count": 3, "language": "ger"},
            {
                "cover_edition_key": "K3",
                "title": "Art",
                "first_publish_year": 1990,
                "edition_count": 1,
                "language": [],
            },
        ],
    ),
]


def to_multisets(tables):
    return {name: to_multiset(rows) for name, rows in tables.items()}


def test_load_and_full_reload_match_expected_tables(spark, folder):
    batches_df = make_df(spark, "harvest_batch", TWO_BATCHES)
    expected = {
        "archive_document": [
            (1, "a", "Sea", None, 1999, None, 10, "history, maps"),
            (2, "c", "Earth", "Ada, Ben", None, None, None, ""),
            (3, "b", "SEA", None, None, None, None, None),
        ],
        "book": [(1, "Sea", 1999, "K1", False), (2, "Art", 1990, "K3", False)],
        "author": [(1, "Ada"), (2, "Ben"), (3, "A1"), (4, "Ada")],
        "book_author": [(1, 3)],
        "book_edition": [(1, 1, 2, 1999, "eng"), (2, 1, 3, 1999, "ger")],
        # Linking only once, after the last batch, would lose the first link.
        "book_archive_link": [(1, 1, 1), (2, 1, 3), (3, 2, 2)],
        "archive_stats": [],
    }
    database = load_database(batches_df, folder)
    assert read_store_rows(database) == to_multisets(expected)
    assert {
        json.loads(row.record)["title"]: row.problems
        for row in database["quarantine"].collect()
    } == {
        "Bad year": [("year", "out_of_range")],
        "Null flag": [("has_fulltext", "required")],
    }

    reloaded = load_database(batches_df, folder, credit_by_name=True)
    author_overrides = {"author": [(1, "Ada")], "book_author": [(1, 1)]}
    assert read_store_rows(reloaded) == to_multisets(expected | author_overrides)
    assert reloaded["quarantine"].count() == 2
    assert all(
        dict(reloaded[name].dtypes) == table.columns for name, table in TABLES.items()
    )


@pytest.mark.usefixtures("losing_shuffle_output")
def test_single_pass_incremental_load_matches_sequential_load(
    cluster_like, awkward_dir, folder
):
    batches = generate_edge_case_batches(seed=2)
    existing_tables = only(open_tables(cluster_like, awkward_dir), *TABLES)
    database = extend_database(
        make_df(cluster_like, "harvest_batch", batches), folder, existing_tables
    )
    expected = ReferenceDatabase(
        {name: read(awkward_dir, name) for name in TABLES}
    ).load(batches)
    assert read_store_rows(database) == to_multisets(expected)


def test_late_arriving_batch_is_loaded_exactly_once(spark, folder):
    older_batch, newer_batch = TWO_BATCHES
    extend_database(make_df(spark, "harvest_batch", [newer_batch]), folder)
    database = extend_database(make_df(spark, "harvest_batch", TWO_BATCHES), folder)
    assert read_store_rows(database) == to_multisets(
        ReferenceDatabase().load([newer_batch, (2, *older_batch[1:])])
    )


def test_authors_with_same_name_are_resolved_by_key_across_commits(spark, folder):
    def make_book(number, author_key):
        return {
            "cover_edition_key": f"K{number}",
            "title": "Sea",
            "author_key": [author_key],
            "author_name": ["Ben Lo"],
        }

    batches = [
        make_batch(1, [], [make_book(1, "A1"), make_book(2, "A2")]),
        make_batch(2, [], [make_book(3, "A2"), make_book(4, "A3")]),
    ]
    database = extend_database(
        make_df(spark, "harvest_batch", batches), folder, None, 1, credit_by_name=True
    )
    assert read_store_rows(database, ["author", "book_author"]) == to_multisets(
        {
            "author": [(1, "Ben Lo"), (2, "Ben Lo"), (3, "Ben Lo")],
            "book_author": [(1, 1), (2, 2), (3, 2), (4, 3)],
        }
    )


def test_load_links_rows_inserted_by_other_jobs_since_previous_load(spark, folder):
    database = load_database(make_df(spark, "harvest_batch", TWO_BATCHES[:1]), folder)
    # The second batch supersedes the stored document that the first of these books matches.
    inserted = {"book": [(7, "se", None, None, False), (8, "ear", None, None, False)]}
    inserted["archive_document"] = [(9, "z", "Research", *[None] * 5)]
    database.stage(
        append={name: make_df(spark, name, rows) for name, rows in inserted.items()}
    ).publish()
    reference_db = ReferenceDatabase()
    for name, rows in reference_db.load(TWO_BATCHES[:1]).items():
        rows += inserted.get(name, [])
    extended = extend_database(make_df(spark, "harvest_batch", TWO_BATCHES), folder)
    assert read_store_rows(extended) == to_multisets(reference_db.load(TWO_BATCHES[1:]))
