"""Tests for stored views, lookup layouts and text dumps."""

import re

import pytest

from shelfwork import open_tables
from shelfwork.jobs import views
from shelfwork.jobs.layout import ensure_layout, look_up
from shelfwork.queries import storage
from tests.samples import SMALL_CATALOG, TITLES
from tests.support import to_multiset, write_data_dir, get_final_plan, read


def test_published_views_reflect_new_year_cutoff_and_inserted_rows(spark, tmp_path):
    book = {
        "table_name": "book",
        "title": "New",
        "has_fulltext": False,
        "first_publish_year": 2015,
    }
    staged_rows = [
        {**book, "book_id": 8},
        {**book, "book_id": 1},
        {
            "table_name": "archive_document",
            "doc_id": 5,
            "identifier": "e",
            "title": "",
            "year": 2005,
            "downloads": 1,
        },
        {"table_name": "book_edition", "edition_id": 9, "book_id": 8},
    ]
    data_dir = write_data_dir(
        tmp_path,
        **SMALL_CATALOG,
        staged_row=[{"row_id": n, **row} for n, row in enumerate(staged_rows)]
    )
    since_2000 = [
        (2, "Sea", 2001),
        (3, "Stars", 2000),
        (5, "Moss", 2010),
        (7, "Moss", 2000),
        (8, "New", 2015),
    ]
    assert to_multiset(storage.publish_stored_views(spark, data_dir)) == to_multiset(
        [
            ("recent_books", 8, "New", 2015, None, None),
            *(("restricted_books", *row, None, None) for row in since_2000),
            *(
                ("archive_download_summary", None, None, *row)
                for row in [(1999, 2, 15), (2005, 2, 8), (None, 1, None)]
            ),
        ]
    )


def test_layout_preserves_rows_and_serves_exact_lookups_from_one_partition(
    spark, awkward_dir, folder
):
    documents_df = open_tables(spark, awkward_dir)["archive_document"]
    rows = documents_df.collect()
    for column, values in {"title": TITLES[:12], "year": [-5, 1999, None, 7]}.items():
        layout = ensure_layout(documents_df, column, folder)
        assert to_multiset(layout.rows) == to_multiset(rows)
        for value in values:
            assert to_multiset(layout.rows_with(value)) == to_multiset(
                row for row in rows if row[column] == value
            )
    plan = get_final_plan(layout.rows_with(1999))
    assert (
        re.search(r"PartitionFilters: \[[^\]]*lookup_bucket#\d+ = \d", plan)
        and "(year,1999)" in plan
    )
