"""Test the Jaccard and embedding similarity joins against brute-force pairwise comparison."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwork.llm import bucket_join, embedding_dedup
from shelfwork.llm.embedding_dedup import (
    MAX_CODEWORDS,
    CapFilters,
    ProductCode,
    link_embeddings,
)
from shelfwork.llm.jaccard_join import drop_near_duplicates, jaccard_join, runs_needed
from tests.llm.by_hand import (
    compute_degrees_and_components,
    find_similar_text_pairs,
    find_similar_vector_pairs,
)
from tests.llm.samples import replace_random_words, make_texts_df, generate_prose

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"
CONFLICTING_COLUMNS = (
    "id",
    "content",
    "bucket",
    "sketch",
    "kept",
    "n_links",
    "row",
    "tile",
)


def add_conflicting_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def compute_text_components(docs, **options):
    rows = jaccard_join(docs, **options).collect()
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)
    return {row.doc_id: (row.n_links, row.class_id) for row in rows}


def expected_text_components(texts, first_id=0):
    texts = dict(enumerate(texts, first_id))
    return compute_degrees_and_components(texts, find_similar_text_pairs(texts))


def test_jaccard_join_handles_duplicates_near_duplicates_chains_and_edge_cases(
    spark, odd_texts
):
    originals = [generate_prose("ka", 150 + 10 * seed, seed) for seed in range(30)]
    chain = [originals[0]]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], 2, step))
    variants = [
        replace_random_words(text, n_edits, n_edits)
        for text in originals[1:]
        for n_edits in (0, 1, 3, 12)
    ]
    edge_case_variants = [
        None,
        "",
        " one\n",
        "la la la la la la",
        odd_texts[-2] + " more",
    ]
    texts = [*odd_texts, *edge_case_variants, *originals, *chain, *variants]
    assert compute_text_components(
        add_conflicting_columns(make_texts_df(spark, texts, -40))
    ) == expected_text_components(texts, -40)


def test_jaccard_join_links_pairs_at_threshold_but_not_below(spark):
    def make_pair(pair_id, n_shared_shingles):
        words = [f"w{pair_id}.{position}" for position in range(104)]
        return " ".join(words), " ".join(words[: n_shared_shingles + 4])

    texts = [
        text
        for pair_id in range(300)
        for text in make_pair(pair_id, 80 if pair_id < 200 else 79)
    ]
    degrees = [
        degree
        for _, (degree, _) in sorted(
            compute_text_components(make_texts_df(spark, texts)).items()
        )
    ]
    assert sum(degrees[:400]) >= 0.99 * 400 and not any(degrees[400:])


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record the row count of each tile across all `_map_tiles` calls."""
    sizes = []
    original_map_tiles = bucket_join._map_tiles

    def record_tile_sizes(df, *args):
        sizes.extend(size for _, size in df.groupBy("tile").count().collect())
        return original_map_tiles(df, *args)

    monkeypatch.setattr(bucket_join, "_map_tiles", record_tile_sizes)
    return sizes


def test_skewed_buckets_are_split_without_losing_links(cluster_like, tile_sizes):
    original = generate_prose("sv", 200, seed=0)
    passage = generate_prose("ру", 90, seed=1)
    near_duplicates = [
        replace_random_words(original, 1 + seed % 3, seed) for seed in range(150)
    ]
    overlapping_texts = [
        f"{generate_prose('ka', 40, seed)} {passage}" for seed in range(150)
    ]
    texts = [*near_duplicates, *[original] * 150, *overlapping_texts]
    cluster_like.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "23")
    try:
        assert compute_text_components(
            make_texts_df(cluster_like, texts), bucket_limit=20
        ) == expected_text_components(texts)
    finally:
        cluster_like.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert max(tile_sizes) < 4 * 20


def test_dense_near_duplicate_cluster_avoids_all_pairs_comparison(spark, tile_sizes):
    original = generate_prose("sv", 200, seed=0)
    n_docs = 3000
    texts = [replace_random_words(original, 1, seed) for seed in range(n_docs)]
    assert compute_text_components(
        make_texts_df(spark, texts), bucket_limit=20
    ) == dict.fromkeys(range(n_docs), (n_docs - 1, 0))
    assert sum(n_rows**2 for n_rows in tile_sizes) < n_docs**2 / 20


def test_required_runs_increase_with_path_depth_and_recall():
    assert (
        runs_needed(1.0, 0.99, 9)
        == 1
        < runs_needed(0.8, 0.99, 3)
        < runs_needed(0.8, 0.99, 9)
    )
    assert runs_needed(0.8, 0.99, 1) == 3 < runs_needed(0.8, 0.999, 1)


def test_deduplication_keeps_one_row_per_component_and_handles_null_and_duplicate_ids(
    spark,
):
    text = generate_prose("ka", 100, seed=1)
    other_text = generate_prose("ka", 100, seed=2)
    rows = [
        (None, text),
        (None, text),
        (4, text),
        (4, text),
        (7, replace_random_words(text, 1, 0)),
        (8, other_text),
        (9, None),
        (9, None),
    ]
    docs = add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    assert compute_text_components(docs) == {
        None: (0, None),
        4: (1, 4),
        7: (1, 4),
        8: (0, 8),
        9: (0, 9),
    }
    deduplicated_df = drop_near_duplicates(docs, jaccard_join(docs))
    assert deduplicated_df.columns == docs.columns
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        None,
        4,
        8,
        9,
    ]


def test_empty_input_returns_no_rows(spark, no_docs):
    assert (
        jaccard_join(no_docs).collect()
        == link_embeddings(spark.createDataFrame([], VECTOR_SCHEMA)).collect()
        == []
    )


def generate_vector_at_cosine(vector, cosine, rng):
    """Return a random unit vector with the given cosine similarity to `vector`."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= unit * (orthogonal @ unit)
    return cosine * unit + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def compute_vector_components(spark, rows, **options):
    result = link_embeddings(
        add_conflicting_columns(spark.createDataFrame(rows, VECTOR_SCHEMA)), **options
    ).collect()
    assert all(row.kept == (row.vec_id == row.component_id) for row in result)
    return {row.vec_id: (row.n_links, row.component_id) for row in result}


def expected_vector_components(rows):
    return compute_degrees_and_components(
        [row[0] for row in rows], find_similar_vector_pairs(rows)
    )


def test_list_decoding_returns_exactly_the_codewords_above_cap_height():
    rng = np.random.default_rng(0)
    code = ProductCode(32, 900, rng)
    vectors = rng.normal(size=(50, 32))
    first_scores, second_scores = code.block_scores(vectors)
    projections = first_scores[:, :, None] + second_scores[:, None, :]
    above_threshold = projections >= np.minimum(
        code.height, projections.max(axis=(1, 2), keepdims=True)
    )
    assert set(zip(*code.decode(vectors))) == {
        (row, a * MAX_CODEWORDS + b) for row, a, b in zip(*np.nonzero(above_threshold))
    }


def test_links_vectors_just_above_threshold_but_not_below(spark):
    rng, rows = np.random.default_rng(1), []
    for pair_id in range(1500):
        vector = rng.normal(size=64)
        neighbor = generate_vector_at_cosine(
            vector, 0.930001 if pair_id < 1000 else 0.929999, rng
        )
        rows += [
            (2 * pair_id, vector.tolist(), 0),
            (2 * pair_id + 1, neighbor.tolist(), 0),
        ]
    degrees = [
        degree
        for _, (degree, _) in sorted(compute_vector_components(spark, rows).items())
    ]
    assert sum(degrees[:2000]) >= 0.98 * 2000 and not any(degrees[2000:])


def test_handles_edge_case_vectors_labels_and_dimensions(spark):
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [2.0],
        [1.0, 1.0],
        [1.0, 1.0, 0.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors * 2)]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 2),
        (23, [3.0, 3.3], 1),
        (24, [-2.0], 1),
    ]
    assert compute_vector_components(
        spark, [*rows, rows[7]]
    ) == expected_vector_components(rows)


def test_dense_vector_cluster_is_split_without_losing_links(cluster_like, tile_sizes):
    rng = np.random.default_rng(2)
    centroid = rng.normal(size=48)
    chain = [rng.normal(size=48)]
    for _ in range(30):
        chain.append(generate_vector_at_cosine(chain[-1], 0.995, rng))
    vectors = [
        *(
            generate_vector_at_cosine(centroid, cosine, rng)
            for cosine in np.linspace(0.92, 0.999, 150)
        ),
        *[centroid] * 100,
    ]
    vectors += [*rng.normal(size=(150, 48)), *chain]
    rows = [
        (int(vec_id), vector.tolist(), 3)
        for vec_id, vector in zip(rng.permutation(len(vectors)), vectors)
    ]
    assert compute_vector_components(
        cluster_like, rows, block_items=20, recall=0.9999
    ) == expected_vector_components(rows)
    assert max(tile_sizes) < 4 * 20


def generate_anisotropic_vectors(count, dimension, rng):
    """Return unit vectors with a mean pairwise cosine similarity of 0.6."""
    vectors = np.sqrt(0.6) * np.eye(dimension)[0] + np.sqrt(
        0.4 / dimension
    ) * rng.normal(size=(count, dimension))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("dimension", [64, 1024])
def test_recall_at_threshold_for_anisotropic_vectors(spark, dimension):
    rng = np.random.default_rng(3)
    # The last 40 vectors cover a range of distances from the mean direction, including zero.
    anchors = [
        *generate_anisotropic_vectors(300, dimension, rng),
        *(
            generate_vector_at_cosine(np.eye(dimension)[0], 1 - step / 200, rng)
            for step in range(40)
        ),
    ]
    vectors = [
        *anchors,
        *(generate_vector_at_cosine(vector, 0.930001, rng) for vector in anchors),
    ]
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)]
    degrees = np.array(
        [
            degree
            for _, (degree, _) in sorted(compute_vector_components(spark, rows).items())
        ]
    )
    expected = (np.array(vectors) @ np.array(vectors).T >= 0.93).sum(axis=1) - 1
    assert (
        (degrees <= expected).all()
        and degrees.sum() >= 0.98 * expected.sum()
        and (degrees > 0).mean() >= 0.98
    )


def test_candidate_pairs_scale_near_linearly_for_anisotropic_vectors():
    def count_candidate_pairs(count, mean):
        caps = CapFilters(count // 32, 0.93, 0.99, 0, 256, 64)
        filters = caps.filters(
            generate_anisotropic_vectors(count, 64, np.random.default_rng(4)),
            np.tile(mean, (count, 1)),
        )
        return (
            np.unique(np.concatenate(filters), return_counts=True)[1] ** 2
        ).sum() / 2

    small, large = (
        count_candidate_pairs(count, np.eye(64)[0]) for count in (5_000, 20_000)
    )
    assert (
        large < 7 * small and large < count_candidate_pairs(20_000, np.zeros(64)) / 10
    )


def generate_clustered_vectors(count, dimension, n_clusters, rng):
    """Return unit vectors around random centroids, with a mean within-cluster cosine similarity of 0.6."""
    centroids = np.linalg.qr(rng.normal(size=(dimension, n_clusters)))[0].T
    vectors = np.sqrt(0.6) * rng.choice(centroids, count) + np.sqrt(
        0.4 / dimension
    ) * rng.normal(size=(count, dimension))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize(("dimension", "clusters"), [(64, 3), (64, 12), (768, 40)])
def test_subspace_has_one_direction_per_cluster_and_ignores_noise_and_near_duplicates(
    dimension, clusters
):
    rng = np.random.default_rng(5)
    clustered = generate_clustered_vectors(1000, dimension, clusters, rng)
    isotropic = rng.normal(size=(1000, dimension))
    isotropic[:400] = [
        generate_vector_at_cosine(isotropic[-1], 0.999, rng) for _ in range(400)
    ]
    assert embedding_dedup.fit_cluster_subspace(clustered, 0.93, 0).shape == (
        clusters,
        dimension,
    )
    assert len(embedding_dedup.fit_cluster_subspace(clustered, 0.93, 0.5)) == 0
    assert len(embedding_dedup.fit_cluster_subspace(isotropic, 0.93, 0)) == 0


def test_candidate_pairs_scale_near_linearly_for_clustered_vectors():
    def count_candidate_pairs(count, remove_subspace):
        vectors = generate_clustered_vectors(count, 64, 4, np.random.default_rng(6))
        means = embedding_dedup.nearest_directions(
            vectors, embedding_dedup.fit_cluster_subspace(vectors[:1000], 0.93, 0)
        )
        filters = CapFilters(count // 32, 0.93, 0.99, 0, 256, 64).filters(
            vectors, means * remove_subspace
        )
        return (
            np.unique(np.concatenate(filters), return_counts=True)[1] ** 2
        ).sum() / 2

    small, large = (count_candidate_pairs(count, True) for count in (10_000, 40_000))
    assert large < 7 * small and large < count_candidate_pairs(40_000, False) / 4


@pytest.mark.parametrize("room", [1, 2])
def test_recall_at_threshold_within_and_between_clusters(spark, monkeypatch, room):
    rng = np.random.default_rng(7)
    subspaces = {}
    original_fit = embedding_dedup._subspaces
    monkeypatch.setattr(
        embedding_dedup,
        "_subspaces",
        lambda *args: subspaces.update(original_fit(*args)) or subspaces,
    )
    monkeypatch.setattr(embedding_dedup, "MAX_SUBSPACE_BYTES", room * 8 * 3 * 64)
    rows = [
        (-1, None, 0),
        (-2, [0.0] * 64, 0),
        (-3, [np.nan] * 64, 0),
        (-4, [1.0] * 64, None),
        (-5, [1.0], 0),
    ]
    expected = [0] * len(rows)
    for label, count in enumerate((500, 400)):
        members = generate_clustered_vectors(count, 64, 3, rng)
        centroid = members[members @ members[0] > 0.35].mean(axis=0)
        anchors = [
            *members,
            *(members[:20] + members[20:40]),
            *(generate_vector_at_cosine(centroid, 1 - n / 110, rng) for n in range(20)),
        ]
        vectors = np.array(
            [
                generate_vector_at_cosine(vector, cosine, rng)
                for vector in anchors
                for cosine in (1, 0.930001)
            ]
        )
        rows += [
            (vec_id, vector.tolist(), label)
            for vec_id, vector in enumerate(vectors, len(rows))
        ]
        expected += list((vectors @ vectors.T >= 0.93).sum(axis=1) - 1)
    degrees = np.array(
        [
            degree
            for _, (degree, _) in sorted(
                compute_vector_components(spark, rows, block_items=25).items()
            )
        ]
    )
    assert {key: len(directions) for key, directions in subspaces.items()} == {
        (str(label_id), 64): 3 for label_id in range(room)
    }
    assert (
        (degrees <= expected).all()
        and degrees.sum() >= 0.98 * sum(expected)
        and (degrees[5:] > 0).mean() >= 0.98
    )


def test_vectors_with_null_ids_collapse_to_one_unlinked_row(spark):
    rows = [(vec_id, [1.0, 2.0], 0) for vec_id in (None, None, 1, 2)]
    assert compute_vector_components(spark, rows) == {
        None: (0, None),
        1: (1, 1),
        2: (1, 1),
    }
