"""Tests for the similarity join's shuffle volume and its handling of oversized LSH buckets."""

import random
import string

from shelfwork.operators import similarity
from tests import one_by_one
from tests.support import make_df, shuffles


def collect_similar_pairs(spark, left, right):
    input_dfs = (
        make_df(spark, "id bigint, text string", side.items()) for side in (left, right)
    )
    return {
        (row.left_id, row.right_id): row.similarity
        for row in similarity.find_similar_texts(*input_dfs, 0.8).collect()
    }


def test_each_bucket_entry_is_shuffled_once(cluster_like):
    rng = random.Random(0)
    left, right = (
        {n: "".join(rng.choices(string.ascii_lowercase, k=30)) for n in range(300)}
        for _ in range(2)
    )
    right |= {n: left[n] + "s" for n in range(20)}
    with shuffles(cluster_like) as shuffle_metrics:
        assert collect_similar_pairs(
            cluster_like, left, right
        ) == one_by_one.find_similar_pairs(left, right, 0.8)
    assert shuffle_metrics.rows < 1.2 * 600 * similarity.choose_lsh_bands(0.8)[0]


def test_oversized_buckets_do_not_drop_pairs(spark, monkeypatch):
    monkeypatch.setattr(similarity, "ENTRIES_PER_TASK", 128)
    monkeypatch.setattr(similarity, "_tasks", lambda df, num_entries: 3)
    left = {
        n: f"annual report of the harbour and lighthouse society {n}" for n in range(70)
    }
    right = {n: f"{left[n]}." for n in range(30)}
    assert collect_similar_pairs(spark, left, right) == one_by_one.find_similar_pairs(
        left, right, 0.8
    )
