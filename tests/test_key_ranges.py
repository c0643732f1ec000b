"""Tests for predicates that cover a set of ids, and the data skipping they enable in lookups and merges."""

import random

import pytest
from shelfwork.operators import keys
from shelfwork.operators.keys import KeySet, build_covering_predicate
from tests.support import make_df, count_scanned_rows

LOWEST, HIGHEST = -(2**63), 2**63 - 1


def ids(spark, values):
    return make_df(spark, "id bigint", [(value,) for value in values])


def collect_covered_ids(spark, target_ids, other_ids):
    return {
        row.id
        for row in ids(spark, [*target_ids, *other_ids])
        .filter(build_covering_predicate(ids(spark, target_ids), "id"))
        .collect()
    }


@pytest.mark.parametrize(
    "wanted",
    [
        [],
        [None],
        [7, 7, None],
        [LOWEST, -1, HIGHEST],
        [-5_000, 40, *range(1_000_000, 1_000_500)],
        [*range(LOWEST, LOWEST + 300), *range(HIGHEST - 300, HIGHEST + 1)],
    ],
)
def test_predicate_covers_id_lists_and_ranges_exactly(spark, wanted):
    assert collect_covered_ids(
        spark, wanted, [None, -6, 0, 41, 999_999, 1_000_500]
    ) == set(wanted) - {None}


def test_predicate_covers_all_ids_and_excludes_widest_gap_when_max_gaps_exceeded(spark):
    rng = random.Random(0)
    target_ids = [-5, 40, *rng.sample(range(10**6), 5 * keys.MAX_GAPS), 2 * 10**6]
    assert collect_covered_ids(spark, target_ids, [1_500_000]) == set(target_ids)


def test_lookup_of_keys_at_both_ends_of_table_skips_middle_rows(spark, tmp_path):
    path = str(tmp_path / "numbers" / "part")
    spark.range(0, 100_000, 1, 20).write.parquet(path)
    target_ids = [*range(300), *range(99_700, 100_000)]
    matched_df = KeySet.of(ids(spark, target_ids), "id").found_in(
        spark.read.parquet(path)
    )
    assert sorted(row.id for row in matched_df.collect()) == target_ids
    assert count_scanned_rows(matched_df)["numbers"] <= 10_000
