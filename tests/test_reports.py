"""Tests for report edge cases, using hand-computed results on a seven-book catalog."""

import pytest

from shelfwork import open_tables
from shelfwork.jobs.reports import publish_graph_reports, publish_relational_reports
from shelfwork.plans import catalog
from shelfwork.queries import all_queries
from shelfwork.schema import TABLES
from shelfwork.sources.tables import create_empty_tables, only
from tests.support import to_multiset

EXPECTED = {
    # Two recent editions do not produce duplicate rows, and the 2010 cutoff is exclusive.
    "authors_of_recent_editions": [("Sea", "Ada"), ("Sea", "Ben"), ("Sea", "Cy")],
    "editions_in_year": [("Sea", 2015)],
    "titles_exists": [("Sea",), ("Sea",)],
    "titles_intersect": [("Sea",)],
    # Cy covers every non-null year but has no book with a null year.
    "authors_covering_years": [("Ada",)],
    "authors_of_every_book": [
        (1, "Ada", 0, True),
        (2, "Ben", 5, False),
        (3, "Cy", 2, False),
        (4, "Ada", 7, False),
    ],
    "books_per_author": [("Ada", 7), ("Ben", 2), ("Cy", 5), ("Ada", 0)],
    # Deduplicating peers would add "Stars" to the result.
    "books_at_peer_mean_year": [("Moss", 2000)],
    "archive_download_summary": [(1999, 2, 15), (2005, 1, 7), (None, 1, None)],
    "graph_download_summary": [(1999, 2, 15), (2005, 1, 7), (None, 1, 0)],
    "books_per_language": [("eng", 1), ("fre", 1), (None, 1)],
    # Document 2 supersedes document 1, and "Earth Research" contains both "art" and "sea".
    "link_by_title": [(1, 2), (1, 3), (2, 2), (2, 3), (3, 4), (6, 3)],
    "top_books_by_downloads": [
        (1, 1, "Sea", 1999, 12),
        (2, 2, "Sea", 2001, 12),
        (3, 6, "Art", 1990, 7),
        (4, 3, "Stars", 2000, 0),
    ],
    "search_substring": [(1, 4, "Old Stars", "prehistory"), (2, 1, "Sea", "history")],
    "search_ranked": [
        (1, 1, "Sea", "history", 0.237977),
        (2, 2, "SEA", "History, maps", 0.17736),
    ],
}


@pytest.fixture
def db(spark, small_dir):
    return dict(only(open_tables(spark, small_dir), *TABLES))


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, small_dir, name):
    assert to_multiset(all_queries()[name](spark, small_dir)) == to_multiset(
        EXPECTED[name]
    )


def test_division_queries_match_all_authors_when_book_table_is_empty(spark, db):
    db |= create_empty_tables(spark, ["book"])
    assert catalog.authors_covering_years(db).count() == 4
    assert catalog.authors_of_every_book(db).filter("wrote_every_book").count() == 4


def test_register_sql_views_exposes_tables_and_replaceable_views(spark, db):
    catalog.register_sql_views(db)
    assert spark.table("restricted_books").columns == [
        "book_id",
        "title",
        "first_publish_year",
    ]
    assert spark.sql("SELECT book_id FROM Recent_Books").collect() == [(5,)]
    catalog.register_view("recent_books", catalog.recent_books(db, since=2001))
    assert to_multiset(spark.sql("SELECT book_id FROM recent_books")) == to_multiset(
        [(2,), (5,)]
    )

    implicit_join_sql = "SELECT e.book_id, title, edition_year FROM book_edition e, book WHERE book.book_id = e.book_id"
    assert to_multiset(spark.sql(implicit_join_sql)) == to_multiset(
        catalog.editions_inner(db)
    )
