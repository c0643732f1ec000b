"""Tests for the generic operators against brute force, with thresholds low enough to exercise large-data code paths."""

import random
from collections import defaultdict

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from shelfwork.operators import claims, closeness, networks
from shelfwork.operators import reach as reach_module
from shelfwork.operators.claims import resolve_key_conflicts
from shelfwork.operators.containment import SubstringMatcher
from shelfwork.operators.counting import repeat_rows
from shelfwork.operators.division import count_missing, relational_divide
from shelfwork.operators.joins import fan_out_join
from shelfwork.operators.ordering import (
    first_per_key,
    assign_sequential_ids,
    split_by_range,
    with_lead_value,
)
from shelfwork.operators.reach import compute_two_hop_reachability
from shelfwork.operators.similarity import (
    MISS_RATE,
    choose_lsh_bands,
    find_similar_texts,
)
from shelfwork.operators.upsert import classify_upsert_actions
from tests import one_by_one
from tests.samples import TITLES
from tests.support import to_multiset, make_df

few_examples = settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)


def assert_finds_all(spark, patterns, texts, **options):
    matcher = SubstringMatcher(
        make_df(spark, "word string", [(pattern,) for pattern in patterns]),
        "word",
        **options,
    )
    matches_df = matcher.find_in(
        make_df(spark, "id bigint, body string", enumerate(texts)), "id", "body"
    )
    expected = [
        (n, pattern)
        for n, text in enumerate(texts)
        for pattern in set(patterns)
        if pattern in text
    ]
    assert to_multiset(matches_df) == to_multiset(expected)


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 2_000, 1 << 20], ids=["shuffled", "mixed", "broadcast"]
)
def test_substring_matcher_finds_every_pattern(spark, broadcast_bytes):
    rng = random.Random(0)
    long_text = "".join(rng.choices("ab é", k=30_000))
    patterns = [
        *TITLES,
        *TITLES,
        long_text[-5_000:],
        long_text[:4_999] + "x",
        *("a" * n for n in range(30)),
    ]
    assert_finds_all(
        spark, patterns, [*TITLES, long_text, "a" * 13], broadcast_bytes=broadcast_bytes
    )


@few_examples
@given(
    st.lists(st.text("abé🙂", max_size=5), max_size=30),
    st.lists(st.text("abé🙂", max_size=30), max_size=30),
)
def test_substring_matcher_matches_nested_loop(spark, patterns, texts):
    assert_finds_all(spark, patterns, texts)


values = st.sampled_from([None, 1, 2])


@few_examples
@given(st.lists(st.tuples(st.integers(0, 4), values), min_size=5), st.lists(values))
def test_relational_division_matches_set_difference(spark, pairs, required):
    tables = (
        make_df(spark, "key int", [(key,) for key in range(4)]),
        make_df(spark, "key int, value int", pairs),
        make_df(spark, "value int", [(value,) for value in required]),
    )
    missing_counts = {
        key: len(
            set(required) - {value for pair_key, value in pairs if pair_key == key}
        )
        for key in range(4)
    }
    assert dict(count_missing(*tables, "key", "value").collect()) == missing_counts
    assert to_multiset(relational_divide(*tables, "key", "value")) == to_multiset(
        (key,) for key in missing_counts if not missing_counts[key]
    )


def test_sequential_ids_have_no_gaps_across_range_partitions(cluster_like):
    rows = [
        (major, minor)
        for major in (-5, 1, 2**40)
        for minor in range(300 if major == 1 else 20)
    ]
    unordered_df = make_df(
        cluster_like,
        "major bigint, minor int",
        random.Random(0).sample(rows, len(rows)),
    )
    numbered_df = assign_sequential_ids(
        unordered_df, ["major", "minor"], "id", after=2**35
    )
    assert len(numbered_df.inputFiles()) > 1
    assert sorted(numbered_df.collect()) == [
        (2**35 + n, *row) for n, row in enumerate(rows, 1)
    ]


def test_lead_value_crosses_block_boundaries_and_id_gaps(spark):
    ids = {"a": [-9, -1, 0, 1, 2, 3, 4, 50, 51, 400], "b": [5], "c": [6, 7, 90]}
    df = make_df(
        spark,
        "name string, id bigint, value bigint",
        [(k, n, -n) for k in ids for n in ids[k]],
    )
    expected = [
        (name, n, -n, None if next_id is None else -next_id)
        for name, group in ids.items()
        for n, next_id in zip(group, [*group[1:], None])
    ]
    assert to_multiset(
        with_lead_value(df, "name", "id", "value", "next", block=4)
    ) == to_multiset(expected)


def test_first_per_key_preserves_entire_row(spark):
    df = make_df(
        spark,
        "value string, key string, at int",
        [("late", "a", 2), (None, "a", 1), ("only", None, 3)],
    )
    assert to_multiset(first_per_key(df, ["key"], ["at"])) == to_multiset(
        [(None, "a", 1), ("only", None, 3)]
    )


@pytest.mark.parametrize(("size", "runs"), [(0, 0), (1, 1), (2, 2), (50, 3)])
def test_split_by_range_covers_all_rows_in_order(spark, size, runs):
    splits = [
        sorted(row.id for row in split_df.collect())
        for split_df in split_by_range(spark.range(size), "id", 3)
    ]
    assert len(splits) == runs and all(splits)
    assert sum(splits, []) == list(range(size))


@pytest.mark.parametrize("both", [False, True])
def test_fan_out_join_matches_inner_join(cluster_like, both):
    left = [
        (key, n)
        for n, key in enumerate(
            ["hot"] * 20 + ["lopsided"] * 30 + ["cold", "unmatched", None]
        )
    ]
    right = [
        (key, n % 40)
        for n, key in enumerate(["hot"] * 50 + ["lopsided"] * 3 + ["cold", None])
    ]
    left_df = make_df(cluster_like, "key string, a int", left)
    right_df = make_df(cluster_like, "key string, b int", right)
    joined_df = fan_out_join(left_df, right_df, "key", slice_size=4, both=both)
    assert to_multiset(joined_df) == to_multiset(
        (key, a, b)
        for key, a in left
        for right_key, b in right
        if key and key == right_key
    )


def test_repeat_rows_expands_counts_into_rows(spark):
    counts = {"a": 1, "b": 4, "c": 9, None: 2}
    repeated_df = repeat_rows(
        make_df(spark, "name string, copies bigint", counts.items()),
        "copies",
        per_task=4,
    )
    assert to_multiset(repeated_df) == {
        (name,): copies for name, copies in counts.items()
    }


def test_upsert_distinguishes_null_from_empty_string_and_omits_target_only_rows(spark):
    target_df = make_df(
        spark, "id int, value string", [(1, "x"), (2, None), (3, ""), (4, "old")]
    )
    source_df = make_df(
        spark, "id int, value string", [(1, None), (2, None), (3, None), (5, None)]
    )
    assert sorted(classify_upsert_actions(target_df, source_df, "id").collect()) == [
        (1, None, "updated"),
        (2, None, "unchanged"),
        (3, None, "updated"),
        (5, None, "created"),
    ]


def test_conflict_chain_accepts_alternating_rows(spark):
    chain_rows = [(n, [f"id{(n + 1) // 2}", f"name{n // 2}"]) for n in range(300)]
    hot_key_rows = [(1_000 + n, ["hot", f"own{n}"]) for n in range(50)] + [
        (2_000, ["own7"])
    ]
    accepted_df = resolve_key_conflicts(
        make_df(spark, "row_id bigint, keys array<string>", chain_rows + hot_key_rows)
    )
    assert sorted(row.row_id for row in accepted_df.collect()) == [
        *range(0, 300, 2),
        1_000,
        2_000,
    ]


def admit_sequentially(rows):
    used_keys, accepted_ids = set(), []
    for row_id, keys in sorted(rows):
        if used_keys.isdisjoint(keys):
            used_keys.update(keys)
            accepted_ids.append(row_id)
    return accepted_ids


def test_long_conflict_chains_are_resolved_using_only_joins(spark, monkeypatch):
    monkeypatch.delattr(claims, "_walk_tangles")
    # The first chain has each key pair twice; the second is ordered from both ends towards its middle.
    rows = [
        (2 * n + copy, [f"id{(n + 1) // 2}", f"name{n // 2}"])
        for n in range(1_000)
        for copy in (0, 1)
    ]
    rows += [
        (5_000 + min(2 * n, 1_203 - 2 * n), [f"a{(n + 1) // 2}", f"b{n // 2}"])
        for n in range(601)
    ]
    accepted_df = resolve_key_conflicts(
        make_df(spark, "row_id bigint, keys array<string>", rows)
    )
    assert sorted(row.row_id for row in accepted_df.collect()) == admit_sequentially(
        rows
    )


def test_independent_conflict_components_are_resolved_in_parallel(cluster_like):
    rng = random.Random(0)
    # Three rows share each id and each name, so all but the first conflict with several earlier rows.
    rows = [
        (50 * n + c, [f"id{c}.{n // 3}", f"name{c}.{n // 3 + 2 - n % 3}"])
        for c in range(50)
        for n in range(60)
    ]
    rows += [
        (3_000 + 50 * n + c, [f"a{c}.{n // 3}", f"b{c}.{n // 3 + n % 3}"])
        for c in range(50)
        for n in range(60)
    ]
    rows += [
        (9_000 + n, [f"a{rng.randrange(50)}.{rng.randrange(25)}", f"own{n // 2}"])
        for n in range(30)
    ]
    accepted_df = resolve_key_conflicts(
        make_df(cluster_like, "row_id bigint, keys array<string>", rows)
    )
    expected = admit_sequentially(rows)
    assert sorted(row.row_id for row in accepted_df.collect()) == expected
    rows_per_task = [
        cluster_like.read.parquet(file).count() for file in accepted_df.inputFiles()
    ]
    assert max(rows_per_task) < len(expected) / 2


def generate_overlapping_groups(seed, nodes=40):
    rng = random.Random(seed)
    sizes = [30, 25, 25, 20, 12, 9, 6, 3, 3, 2, 2, 2, 1]
    return [
        (node, via)
        for via, size in enumerate(sizes)
        for node in rng.sample(range(nodes), size)
    ]


@pytest.mark.parametrize("hub_degree", [100, 10, 4, 0])
def test_two_hop_reachability_counts_each_target_once(spark, hub_degree):
    first_hop, second_hop = generate_overlapping_groups(1), generate_overlapping_groups(
        2, nodes=60
    )
    # Add groups with the same targets but different sources.
    first_hop += [
        (src, via + 100) for src, via in generate_overlapping_groups(4, nodes=50)
    ]
    second_hop += [(dst, via + 100) for dst, via in second_hop]
    targets_by_src = defaultdict(set)
    for src, via in first_hop:
        targets_by_src[src] |= {dst for dst, dst_via in second_hop if dst_via == via}
    edge_dfs = make_df(spark, "src bigint, via bigint", first_hop), make_df(
        spark, "dst bigint, via bigint", second_hop
    )
    reachability = compute_two_hop_reachability(*edge_dfs, hub_degree)
    totals_df = reachability.totals(
        make_df(spark, "dst bigint, bit bigint", [(dst, 2**dst) for dst in range(60)])
    )
    assert dict(totals_df.collect()) == {
        src: sum(2**dst for dst in targets) for src, targets in targets_by_src.items()
    }


def test_overlapping_hubs_are_not_expanded_into_pairs(spark):
    num_nodes = 30_000
    edges_df = (
        spark.range(num_nodes)
        .selectExpr("id", "explode(array(2L, 3L, 5L, 7L)) AS via")
        .filter("id % via > 0")
    )
    reachability = compute_two_hop_reachability(
        edges_df.withColumnRenamed("id", "src"), edges_df.withColumnRenamed("id", "dst")
    )
    assert reachability.sources.count() + reachability.targets.count() < 10 * num_nodes


def test_hubs_with_identical_members_are_deduplicated(spark):
    edges_df = spark.range(300).selectExpr("id", "explode(sequence(1L, 65L)) AS via")
    reachability = compute_two_hop_reachability(
        edges_df.withColumnRenamed("id", "src"), edges_df.withColumnRenamed("id", "dst")
    )
    assert (reachability.targets.count(), reachability.sources.count()) == (300, 600)
    assert to_multiset(
        reachability.totals(spark.range(300).selectExpr("id AS dst", "1 AS n")).select(
            "n"
        )
    ) == {(300,): 300}


def test_reachability_scales_linearly_for_node_in_thousands_of_hubs(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = reach_module.materialize
    monkeypatch.setattr(
        reach_module,
        "materialize",
        lambda *args: materialized_dfs.append(original_materialize(*args))
        or materialized_dfs[-1],
    )
    edges_df = spark.range(5_000).selectExpr(
        "id AS via", "explode(array(-1, 3 * id, 3 * id + 1, 3 * id + 2)) AS id"
    )
    reachability = compute_two_hop_reachability(
        edges_df.withColumnRenamed("id", "src"),
        edges_df.withColumnRenamed("id", "dst"),
        hub_degree=3,
    )
    totals_df = reachability.totals(
        spark.range(-1, 15_000).selectExpr("id AS dst", "1 AS n")
    )
    assert to_multiset(totals_df.select("n")) == {(4,): 15_000, (15_001,): 1}
    assert [
        df.selectExpr("max(size(path))").first()[0]
        for df in materialized_dfs
        if "path" in df.columns
    ] == [1]


@pytest.mark.parametrize(("hub_degree", "iterations"), [(100, 7), (4, 3)])
def test_pagerank_matches_pairwise_definition(spark, hub_degree, iterations):
    rows = generate_overlapping_groups(3) + [(90, 50), (91, 51), (92, 51), (92, 51)]
    memberships_df = make_df(spark, "node bigint, via bigint", rows)
    scores = networks.pagerank(
        memberships_df, iterations, hub_degree=hub_degree
    ).collect()
    assert {row.node: row.score for row in scores} == pytest.approx(
        one_by_one.compute_pagerank(rows, iterations), rel=1e-12
    )
    assert all(
        row.degree == len(one_by_one.build_adjacency(rows)[row.node]) for row in scores
    )


@pytest.mark.parametrize("length", [0, 5, 14, 60])
def test_shortest_path_lengths_cover_all_reachable_nodes(spark, length):
    path = [(node, 100 + step) for step in range(length) for node in (step, step + 1)]
    shortcuts = [
        (node, -step) for step in range(6, length - 3, 7) for node in (step, step + 3)
    ]
    rows = [*path, *shortcuts, (0, 1), (5_000, 2), (5_001, 2)]
    start_df = make_df(spark, "node bigint", [(0,)])
    distances_df = networks.shortest_path_lengths(
        make_df(spark, "node bigint, via bigint", rows), start_df
    )
    assert to_multiset(distances_df) == to_multiset(
        one_by_one.compute_hop_distances(rows, 0).items()
    )


def test_connected_components_of_long_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(-50, 150), 200)
    star = [(1_000, leaf) for leaf in range(900, 1_000)]
    edges_df = make_df(
        spark,
        "src bigint, dst bigint",
        [*zip(path, path[1:]), *star, *star, (7_000, 7_000)],
    )
    expected = [(node, -50) for node in range(-49, 150)] + [
        (node, 900) for node in range(901, 1_001)
    ]
    assert to_multiset(networks.find_component_roots(edges_df)) == to_multiset(expected)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95])
def test_lsh_bands_bound_false_negative_rate(threshold):
    num_bands, hashes_per_band = choose_lsh_bands(threshold)
    assert (1 - threshold**hashes_per_band) ** num_bands <= MISS_RATE


def test_splitting_oversized_buckets_preserves_all_similar_pairs(spark):
    rng = random.Random(0)
    series_titles = [
        f"annual report of the {''.join(rng.choices('abcdefgh', k=9))} society"
        for _ in range(120)
    ]
    left = dict(enumerate([*series_titles, *TITLES]))
    right = dict(enumerate([*(text + "." for text in series_titles), *TITLES]))
    input_dfs = [
        make_df(spark, "id bigint, text string", texts.items())
        for texts in (left, right)
    ]
    unsplit_pairs, split_pairs = (
        {
            (row.left_id, row.right_id): row.similarity
            for row in find_similar_texts(*input_dfs, 0.8, max_bucket_size).collect()
        }
        for max_bucket_size in (1_000, 0)
    )
    assert (
        unsplit_pairs == split_pairs == one_by_one.find_similar_pairs(left, right, 0.8)
    )


@pytest.mark.parametrize(("hub_degree", "few_hubs"), [(100, 5), (8, 9), (3, 2), (1, 0)])
def test_nearest_neighbours_match_brute_force(spark, hub_degree, few_hubs):
    memberships = generate_overlapping_groups(5, nodes=70) * 2 + [
        (node, via) for node in range(60, 80) for via in (50, 51, 52)
    ]
    neighbours_df = closeness.find_nearest_neighbours(
        make_df(spark, "node bigint, via bigint", memberships), 3, hub_degree, few_hubs
    )
    assert {row[:3]: row.score for row in neighbours_df.collect()} == pytest.approx(
        one_by_one.closest(memberships, 3)
    )


def test_nearest_neighbours_do_not_expand_large_hubs_into_pairs(spark):
    via_expr = "explode(array_compact(array(IF(id % 3 = 0, -1, NULL), IF(id % 2 = 0, -2, NULL), id div 2))) AS via"
    neighbours_df = closeness.find_nearest_neighbours(
        spark.range(60_000).selectExpr("id AS node", via_expr), 3
    )
    assert [
        row.other
        for row in neighbours_df.filter("node = 600").orderBy("rank").collect()
    ] == [601, 0, 6]
