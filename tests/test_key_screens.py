"""Tests for looking up and removing many scattered keys without shuffling the full table."""

import pytest

from shelfwork.operators import keys
from tests.support import to_multiset, shuffles


@pytest.mark.parametrize("broadcast_keys", [0, 1_000])
@pytest.mark.parametrize("columns", [("src",), ("src", "dst")])
def test_scattered_key_lookup_and_removal_avoid_full_shuffle(
    cluster_like, monkeypatch, broadcast_keys, columns
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", broadcast_keys, raising=False)
    df = cluster_like.range(20_000).selectExpr("id % 7 AS dst", "nullif(id, 1) AS src")
    keys_to_remove = keys.KeySet.of(df.filter("src % 50 = 0"), *columns)
    with shuffles(cluster_like) as shuffle_metrics:
        matched = to_multiset(keys_to_remove.found_in(df))
        remaining = to_multiset(keys_to_remove.removed_from(df))
    assert matched == to_multiset((n % 7, n) for n in range(0, 20_000, 50))
    assert matched + remaining == to_multiset(df)
    assert shuffle_metrics.rows < 4_000
