"""Topic model computations on a single block of documents. Arrays have one row per topic."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Smoothing weight of the corpus-wide distribution in every topic, so that no term gives a topic zero probability.
BACKGROUND = 0.05

Block = SimpleNamespace


def build_block(block_id: int, documents: pa.Table, terms: pa.Table) -> Block:
    """Build a block with document `terms` encoded as local vocabulary indices, and the initial term `counts`."""
    documents = documents.sort_by("doc_id")
    terms = terms.sort_by("term")
    doc_ids, doc_indices = np.unique(
        documents["doc_id"].to_numpy(), return_inverse=True
    )
    term_indices = pc.index_in(
        pc.list_flatten(documents["terms"]), terms["term"].combine_chunks()
    ).to_numpy()
    return Block(
        number=block_id,
        doc_ids=doc_ids,
        doc_of=np.repeat(
            doc_indices.astype(np.int32),
            pc.list_value_length(documents["terms"]).to_numpy(),
        ),
        term_of=term_indices,
        terms=terms["term"].combine_chunks(),
        term_ids=terms["term_id"].to_numpy(),
        weights=terms["weight"].to_numpy(),
        # Fraction of each term's documents that are in this block.
        portions=np.bincount(term_indices) / terms["holders"].to_numpy(),
        counts=pc.list_flatten(terms["counts"])
        .to_numpy()
        .reshape(len(terms), -1)
        .T.copy(),
    )


def with_counts(block: Block, counts: np.ndarray) -> Block:
    return Block(**vars(block) | {"counts": counts})


def compute_lift(block: Block, totals: np.ndarray) -> np.ndarray:
    """Compute each term's lift per topic, P(term | topic) / P(term), from the weighted counts."""
    return block.counts / totals[:, None] / (block.counts.sum(axis=0) / totals.sum())


def memberships(block: Block, totals: np.ndarray) -> np.ndarray:
    """Compute each document's topic probabilities."""
    term_scores = block.weights * np.log(
        BACKGROUND + (1 - BACKGROUND) * compute_lift(block, totals)
    )
    doc_scores = np.array(
        [np.bincount(block.doc_of, row[block.term_of]) for row in term_scores]
    )
    # Weights are relative within a document. Normalize by the maximum so title-only documents keep a strong signal.
    max_weights = np.zeros(len(block.doc_ids))
    np.maximum.at(max_weights, block.doc_of, block.weights[block.term_of])
    odds = np.exp((doc_scores - doc_scores.max(axis=0)) / max_weights)
    return odds / odds.sum(axis=0)


def recounted(block: Block, totals: np.ndarray) -> Block:
    """Return the block with its expected counts recomputed from local documents only."""
    sums = [
        np.bincount(block.term_of, probabilities[block.doc_of])
        for probabilities in memberships(block, totals)
    ]
    return with_counts(block, block.weights * np.array(sums))


def shared_counts(block: Block, owners: int) -> Iterator[tuple[int, tuple]]:
    """Yield partial counts for terms shared with other blocks, keyed by the reducer that aggregates each term."""
    shared_indices = np.flatnonzero(block.portions < 1)
    reducer_ids = block.term_ids[shared_indices] % owners
    for reducer_id in np.unique(reducer_ids).tolist():
        indices = shared_indices[reducer_ids == reducer_id]
        yield reducer_id, (
            block.number,
            indices,
            block.term_ids[indices],
            block.counts[:, indices],
        )


def summed_counts(parts: Iterable[tuple]) -> Iterator[tuple[int, tuple]]:
    """Sum the output of `shared_counts` across blocks, and yield the totals for each contributing block's terms."""
    block_ids, indices, term_ids, counts = zip(*sorted(parts, key=lambda part: part[0]))
    unique_term_ids, inverse = np.unique(np.concatenate(term_ids), return_inverse=True)
    sums = np.array(
        [np.bincount(inverse, topic_counts) for topic_counts in np.hstack(counts)]
    )
    for block_id, local_indices, block_term_ids in zip(block_ids, indices, term_ids):
        yield block_id, (
            local_indices,
            sums[:, np.searchsorted(unique_term_ids, block_term_ids)],
        )


def apply_summed_counts(blocks: Iterable[Block], sums: Iterable[tuple]) -> Block:
    """Return the single block in `blocks` with its partial counts replaced by the totals from `summed_counts`."""
    [block] = blocks
    counts = block.counts.copy()
    for indices, global_counts in sums:
        counts[:, indices] = global_counts
    return with_counts(block, counts)


def lift_products(block: Block, totals: np.ndarray) -> np.ndarray:
    """Compute the block's contribution to the term-weighted inner products of the topics' lift vectors."""
    lift = compute_lift(block, totals)
    return (lift * block.portions * block.counts.sum(axis=0) / totals.sum()) @ lift.T


def telling_terms(
    block: Block, totals: np.ndarray, limit: int
) -> Iterator[tuple[int, str, float]]:
    """Yield the block's top `limit` terms per topic with their scores, breaking ties lexicographically."""
    lift = compute_lift(block, totals)
    scores = np.where(
        lift > 0,
        np.round(block.counts * np.log(np.where(lift > 0, lift, 1)), 9),
        -np.inf,
    )
    for topic, row in enumerate(scores):
        for index in np.argsort(-row, kind="stable")[:limit]:
            yield topic, block.terms[index].as_py(), float(row[index])


def assignments(
    block: Block, totals: np.ndarray
) -> tuple[list[int], list[int], list[float]]:
    """Return the document ids, each document's most likely topic, and that topic's probability."""
    probabilities = memberships(block, totals)
    return (
        block.doc_ids.tolist(),
        probabilities.argmax(axis=0).tolist(),
        probabilities.max(axis=0).tolist(),
    )
