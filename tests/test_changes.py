"""Tests for file-level deletes, the per-commit change log and incremental graph sync."""

import pytest
from shelfwork.jobs.index import sync_text_index
from shelfwork.jobs.sync import sync_graph
from shelfwork.operators.keys import KeySet
from tests.support import to_multiset, make_df


def keys(spark, schema, rows):
    df = make_df(spark, schema, rows)
    return KeySet.of(df, *df.columns)


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.mark.parametrize("count", [0, 1, 2, 30, 500])
def test_key_set_filters_consistently_with_in_list_or_join(spark, count):
    rows = [(i // 2 - 5, i % 3) for i in range(3_000)] + [
        (None, 0),
        (-5, None),
        (-5, 0),
    ]
    key_rows = [(3 * i - 5, i % 3) for i in range(count)] * 2 + [(None, 0)]
    df = make_df(spark, "a bigint, b bigint", rows)
    composite_keys = keys(spark, "a bigint, b bigint", key_rows)
    single_column_keys = keys(
        spark, "other bigint", [row[:1] for row in key_rows]
    ).named("a")
    for key_set, num_columns in ((single_column_keys, 1), (composite_keys, 2)):
        expected_keys = {row[:num_columns] for row in key_rows[:-1]}
        assert to_multiset(key_set.found_in(df)) == to_multiset(
            row for row in rows if row[:num_columns] in expected_keys
        )
        assert to_multiset(key_set.removed_from(df)) == to_multiset(
            row for row in rows if row[:num_columns] not in expected_keys
        )
