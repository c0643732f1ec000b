"""Tests for key conflict resolution when most rows conflict with several earlier rows."""

import pytest

from shelfwork.operators import claims
from tests.support import make_df


def admit_sequentially(rows):
    claimed_keys, admitted_ids = set(), []
    for row_id, keys in sorted(rows):
        if claimed_keys.isdisjoint(keys):
            claimed_keys.update(keys)
            admitted_ids.append(row_id)
    return admitted_ids


@pytest.mark.parametrize("first_id", [-7, 2**63 - 40])
def test_oversized_conflict_component_is_resolved_in_chunks(
    spark, monkeypatch, first_id
):
    chunk_sizes, original_walk = [], claims._walk

    def walk_spy(components_df):
        chunk_sizes.extend(
            size for _, size in components_df.groupBy("component").count().collect()
        )
        return original_walk(components_df)

    monkeypatch.setattr(claims, "_walk", walk_spy)
    monkeypatch.setattr(claims, "MAX_WALKED_ROWS", 16)
    # Each row in the large connected component conflicts with the previous two, even across the chunk boundary.
    # The last three rows form a separate, small component.
    rows = [
        (first_id + number, [f"k{number + offset}" for offset in range(3)])
        for number in range(26)
    ]
    rows += [
        (first_id + 30, ["a", "b"]),
        (first_id + 31, ["b", "c"]),
        (first_id + 32, ["c"]),
    ]
    admitted_df = claims._walk_tangles(
        make_df(spark, "row_id bigint, keys array<string>", rows)
    )
    assert sorted(row.row_id for row in admitted_df.collect()) == admit_sequentially(
        rows
    )
    assert len(chunk_sizes) == 3 and max(chunk_sizes) <= 16
