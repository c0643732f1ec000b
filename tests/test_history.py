"""Tests for the version history of archive documents. All records are synthetic."""

from shelfwork.jobs.load import build_version_history
from tests.samples import make_batch
from tests.support import make_df


def test_versions_are_ordered_by_fetch_time(cluster_like, folder):
    def make_record(title, downloads, identifier="a", **fields):
        return {
            "identifier": identifier,
            "title": title,
            "downloads": downloads,
            **fields,
        }

    batches = [
        make_batch(1, [make_record("Sea", 1), make_record("Other", 9, "b")], day=0),
        make_batch(
            2,
            [
                make_record("Sea", 4),
                make_record("Sea", None),
                make_record("Bad year", 0, year=0),
            ],
            day=8,
        ),
        # Late-arriving batch: it was fetched between batches 1 and 2.
        make_batch(
            3,
            [
                make_record("Sea", 2),
                make_record("Sea", 3, subject=None),
                make_record("SEA", 3),
            ],
            day=4,
        ),
        make_batch(4, "<html>"),
    ]
    store = build_version_history(
        make_df(cluster_like, "harvest_batch", batches), folder
    )
    select_exprs = (
        "identifier",
        "version",
        "title",
        "subject",
        "downloads",
        "day(valid_from)",
        "day(valid_to)",
    )
    assert sorted(
        store["document_version"].selectExpr(*select_exprs, "num_records").collect()
    ) == [
        ("a", 1, "Sea", "", 2, 1, 5, 2),
        ("a", 2, "Sea", None, 3, 5, 5, 1),
        ("a", 3, "SEA", "", 3, 5, 9, 1),
        ("a", 4, "Sea", "", None, 9, None, 2),
        ("b", 1, "Other", "", 9, 1, None, 1),
    ]
    assert store["quarantine"].count() == 2
