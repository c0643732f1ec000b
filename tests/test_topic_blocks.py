"""Tests for blockwise topic model fitting."""

import random

from shelfwork.learning import topics
from tests.support import to_multiset, make_df, shuffles


def make_topic_documents_df(spark, num_documents):
    rng = random.Random(0)
    topic_terms = [
        [f"{topic}{n}" for n in range(30)] for topic in ("sea", "star", "moss")
    ]
    rows = [
        (
            n,
            f"a{n // 2} b{n // 3} c{n}" * (n < 60),
            " ".join(rng.sample(topic_terms[n % 3], 9)),
        )
        for n in range(num_documents)
    ]
    return make_df(
        spark,
        "doc_id bigint, title string, subject string",
        [*rows, rows[0], (None, "sea1 kelp", None)],
    )


def test_iteration_shuffles_less_than_eight_bytes_per_document(cluster_like):
    documents_df = make_topic_documents_df(cluster_like, 3_000).localCheckpoint()
    shuffle_bytes = []
    for iterations in (2, 3):
        with shuffles(cluster_like) as shuffle_metrics:
            topics.discover_topics(
                documents_df, topics=3, iterations=iterations
            ).collect()
        shuffle_bytes.append(shuffle_metrics.bytes)
    assert shuffle_bytes[1] - shuffle_bytes[0] < 8 * 3_000


def test_topics_are_independent_of_block_size(spark, monkeypatch):
    documents_df = make_topic_documents_df(spark, 150)
    expected = to_multiset(topics.discover_topics(documents_df, topics=3, iterations=3))
    monkeypatch.setattr(topics, "BLOCK_POSTINGS", 600)
    assert (
        to_multiset(topics.discover_topics(documents_df, topics=3, iterations=3))
        == expected
    )
