"""Tests for scoring subject labels by summing a document's term weights."""

import pytest

from shelfwork.learning import subjects
from tests.support import to_multiset, make_df, shuffles

DOCUMENT_SCHEMA = "doc_id bigint, identifier string, title string, subject string"


def test_frequent_terms_do_not_shuffle_every_document_label_pair(cluster_like):
    examples = [
        (f"x{n}", f"the book of word{n}", None, f"subject {n}") for n in range(40)
    ]
    labelled_df = make_df(
        cluster_like,
        "identifier string, title string, subject string, label string",
        examples,
    )
    documents_df = make_df(
        cluster_like,
        DOCUMENT_SCHEMA,
        [(n, f"d{n}", f"the book of word{n % 40}", "") for n in range(500)],
    )
    with shuffles(cluster_like) as shuffle_metrics:
        predicted = dict(subjects.classify(labelled_df, documents_df).collect())
    assert predicted == {n: f"subject {n % 40}" for n in range(500)}
    assert shuffle_metrics.rows < 500 * 10


@pytest.mark.parametrize("broadcast_bytes", [0, 250, 1 << 20])
def test_scores_are_independent_of_broadcast_threshold(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(subjects, "BROADCAST_BYTES", broadcast_bytes)
    rows = [
        ("the", "a", 1, 90),
        ("the", "b", 2, 90),
        ("moss", "a", 30, 2),
        ("kelp", None, 0, 1),
    ]
    weights_df = make_df(
        spark, "term string, label string, weight bigint, of_term bigint", rows
    )
    documents_df = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(1, "p", "The moss", "moss"), (2, "q", "Kelp", None), (3, "r", "New", None)],
    )
    assert to_multiset(subjects.score_labels(documents_df, weights_df)) == to_multiset(
        [(1, "a", 31), (1, "b", 2), (2, None, 0)]
    )
