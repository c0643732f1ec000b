"""Reference implementations of the corpus operators, written for clarity rather than speed."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, cycle

import numpy as np


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def base_measures(text):
    """Return `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words` and `base_failed`."""
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def compute_quality_verdict(text, class_distribution, common_words, word_counts):
    """Return the character-class and word Jensen-Shannon distances, and whether the text passes the quality filter.

    Assumes the text contains only letters, whitespace, commas and periods.
    """

    def js_distance(left, right):
        probabilities = [
            (a / sum(left), b / sum(right)) for a, b in zip(left, right, strict=True)
        ]
        return math.sqrt(
            sum(
                p * math.log2(2 * p / sum(pair)) / 2
                for pair in probabilities
                for p in pair
                if p
            )
        )

    class_predicates = [
        str.islower,
        str.isupper,
        str.isdigit,
        str.isspace,
        ".,".__contains__,
    ]
    class_counts = [sum(map(predicate, text)) for predicate in class_predicates] + [
        0,
        0,
        0,
    ]
    words = [word.strip(".,").lower() for word in words_of(text)]
    counts = [
        *map(words.count, common_words),
        sum(word not in common_words for word in words),
    ]
    class_distance = js_distance(class_counts, class_distribution)
    word_distance = js_distance(counts, word_counts)
    class_bias = 7 / len(text) / (8 * math.log(2))
    word_bias = (
        len(common_words) * (1 / len(words) + 1 / sum(word_counts)) / (8 * math.log(2))
    )
    within_thresholds = (
        class_distance**2 <= 0.33**2 + class_bias
        and word_distance**2 <= 0.27**2 + word_bias
    )
    return (
        class_distance,
        word_distance,
        bool(within_thresholds) and not base_measures(text)[-1],
    )


def extract_shingles(text, size=5):
    words = words_of(text)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def find_similar_text_pairs(texts, threshold=0.8):
    """Return all id pairs with Jaccard similarity >= `threshold`. Only texts that share a shingle are candidates."""
    shingle_sets = {doc_id: extract_shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter()
    for doc_ids, n_shared in Counter(map(tuple, inverted_index.values())).items():
        for pair in combinations(doc_ids, 2):
            overlaps[pair] += n_shared
    return [
        (a, b)
        for (a, b), n in overlaps.items()
        if n / (len(shingle_sets[a]) + len(shingle_sets[b]) - n) >= threshold
    ]


def find_similar_vector_pairs(rows, threshold=0.93):
    """Return all id pairs among `(id, vector, label)` rows with the same label and cosine similarity >= `threshold`."""
    groups = defaultdict(list)
    for vector_id, vector, label in rows:
        if (
            label is not None
            and vector
            and None not in vector
            and np.isfinite(vector).all()
            and any(vector)
        ):
            groups[label, len(vector)].append((vector_id, vector))
    pairs = []
    for members in groups.values():
        ids, vectors = zip(*members)
        unit_vectors = np.array(vectors) / np.linalg.norm(
            vectors, axis=1, keepdims=True
        )
        pairs += [
            (ids[a], ids[b])
            for a, b in zip(
                *np.nonzero(np.triu(unit_vectors @ unit_vectors.T >= threshold, 1))
            )
        ]
    return pairs


def compute_degrees_and_components(ids, edges):
    """Map each id to its degree and the minimum id in its connected component."""
    neighbors = {node: set() for node in ids}
    for src, dst in edges:
        neighbors[src].add(dst)
        neighbors[dst].add(src)
    component_ids = {}
    for root in sorted(neighbors):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return {node: (len(neighbors[node]), component_ids[node]) for node in neighbors}


def compute_water_filling_targets(sizes, weights=(5, 2, 1), max_epochs=3):
    """Allocate the total size across sources by weight, capping each at `max_epochs` times its own size."""
    active_weights = dict(
        zip(sorted(sizes, key=lambda source: (source is None, source)), cycle(weights))
    )
    targets, budget = {}, Fraction(sum(sizes.values()))
    while True:
        quotas = {
            source: budget * weight / sum(active_weights.values())
            for source, weight in active_weights.items()
        }
        capped_sources = [
            source
            for source, quota in quotas.items()
            if quota > max_epochs * sizes[source]
        ]
        if not capped_sources:
            return targets | quotas
        for source in capped_sources:
            targets[source] = max_epochs * sizes[source]
            budget -= targets[source]
            del active_weights[source]


def whiten_with_svd(vectors, n_components):
    """Return the PCA-whitened vectors and the explained variance ratios, computed with an SVD."""
    quantized = np.floor(64 * np.array(vectors, np.float64))
    distinct = np.unique(quantized, axis=0)
    _, singular_values, axes = np.linalg.svd(
        distinct - distinct.mean(axis=0), full_matrices=False
    )
    axes = np.array(
        [axis * np.sign(max(axis, key=abs)) for axis in axes[:n_components]]
    )
    whitened = (
        (quantized - distinct.mean(axis=0))
        @ axes.T
        / singular_values[:n_components]
        * np.sqrt(len(distinct))
    )
    return whitened, singular_values[:n_components] ** 2 / (singular_values**2).sum()


def ranking(docs, items, limit=10):
    """Return each item's top BM25 matches as `(item_id, rank, doc_id, score)`. Both inputs hold `(id, text)` pairs."""

    def tokenize(text):
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowercased)

    term_freqs = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if tokenize(text)
    ]
    n_tokens = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)

    def bm25_score(query_terms, tf):
        length_factor = 10 + 90 * tf.total() * len(term_freqs) // n_tokens
        return sum(
            math.floor(
                1000 * math.log((2 * len(term_freqs) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * tf[term] // (1000 * tf[term] + 8 * length_factor))
            for term in query_terms & tf.keys()
        )

    rows = []
    for item_id, text in items:
        query_terms = set(tokenize(text))
        top_k = sorted(
            (-bm25_score(query_terms, tf), doc_id) for doc_id, tf in term_freqs
        )[:limit]
        rows += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return rows
