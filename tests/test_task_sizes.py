"""Tests that the number of rows grouped or sorted per task stays bounded as tables grow."""

from datetime import date

import pytest

from shelfwork.queries import all_queries
from tests.support import to_multiset, write_data_dir, shuffles

NUM_REPORTS = 20_000
# Document 1 is a hot key with a fifth of the reports. Document 0 does not exist, so its reports are orphaned.
DOC_ID_BY_REPORT = {n: 1 if n % 5 == 0 else n % 499 for n in range(NUM_REPORTS)}


@pytest.fixture(scope="module")
def reports_dir(tmp_path_factory):
    reports = [
        (n, doc_id, date(2024, 1, 1), 1) for n, doc_id in DOC_ID_BY_REPORT.items()
    ]
    staged_rows = [
        {"row_id": n, "table_name": "archive_stats", "stat_id": -n}
        for n in range(2, 4_000)
    ]
    staged_rows += [
        {"row_id": n, "table_name": "archive_stats", "stat_id": stat_id}
        for n, stat_id in enumerate((7, -2))
    ]
    return write_data_dir(
        tmp_path_factory.mktemp("reports"),
        archive_document=[(n, f"doc{n}", "Title") for n in range(1, 499)],
        archive_stats=reports + [reports[7]] * 5_000,
        staged_row=staged_rows,
        graph_node=[{"label": "ArchiveStats", "stat_id": n} for n in (-1, 5)],
        graph_edge=[{"edge_type": "HAS_STATS", "doc_id": 1, "stat_id": 5}],
    )


def run_with_small_tasks(session, query_name, data_dir):
    with shuffles(session) as shuffle_metrics:
        rows = all_queries()[query_name](session, data_dir).collect()
    # A join task reads about 1,000 rows from each side.
    assert 0 < shuffle_metrics.most < 2_400
    return rows


def test_list_rule_violations_keeps_task_size_bounded(small_tasks, reports_dir):
    fk_violations = [
        ("archive_stats", str(n), "foreign_key", "doc_id", 1)
        for n, doc_id in DOC_ID_BY_REPORT.items()
        if not doc_id
    ]
    violations = run_with_small_tasks(small_tasks, "list_rule_violations", reports_dir)
    assert to_multiset(violations) == to_multiset(
        [*fk_violations, ("archive_stats", "7", "unique", "stat_id", 5_001)]
    )


def test_check_unique_keys_keeps_task_size_bounded(small_tasks, reports_dir):
    conflicts = run_with_small_tasks(small_tasks, "check_unique_keys", reports_dir)
    assert sorted((row.row_id, *row[3:]) for row in conflicts) == [
        (0, True, 1),
        (1, False, 2),
        (2, False, 2),
    ]
