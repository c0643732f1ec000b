"""Language identification with a small byte-level convolutional network.

Each text is lowercased and split into overlapping fixed-length windows. Filters of several widths are convolved over a
window's byte embeddings, and the max-pooled activations feed a softmax over languages
(Kim, "Convolutional Neural Networks for Sentence Classification", 2014). Probabilities are averaged over all windows
of a text, so the score of a mixed-language text approximates the share of its dominant language.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwork.llm.selection import random_excerpt, seeded_uniform
from shelfwork.llm.strings import Strings, expand, lengths_to_offsets
from shelfwork.llm.tasks import Columns, with_computed_text_columns
from shelfwork.sources.scratch import materialize_with_metric, scratch_scope

UNDETERMINED = "und"
WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 4)
EMBEDDING_SIZE = 8
# Pads windows that extend past the end of a text. This byte never occurs in valid UTF-8.
PADDING = 0xFF
# Windows per batch, sized so that the activations fit in a CPU core's cache.
BATCH_WINDOWS = 32


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and number of training steps. Training time is proportional to their product.

    The defaults suit up to about a dozen languages. For a hundred, both need to be several times larger.
    """

    filters_per_width: int = 16
    steps: int = 700


@dataclass
class LanguageModel:
    """The network's weights. Narrower filters are zero-padded to the maximum filter width."""

    languages: Sequence[str]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def predict(self, texts: Strings) -> Columns:
        """Return the most likely language of each full text and its probability."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        windows, counts = _windows(_lowercase(texts))
        weights = np.maximum((windows != PADDING).sum(axis=1, keepdims=True), 1)
        scores = np.add.reduceat(
            self.probabilities(windows) * weights, lengths_to_offsets(counts)[:-1]
        )
        has_letter = pc.match_substring_regex(texts.as_text(), r"\pL").to_numpy(
            zero_copy_only=False
        )
        best_idx = np.where(has_letter, scores.argmax(axis=1), len(self.languages))
        return pa.array([*self.languages, UNDETERMINED]).take(
            best_idx
        ), has_letter * scores.max(axis=1) / scores.sum(axis=1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the language probabilities for each byte window."""
        batches = np.split(windows, range(BATCH_WINDOWS, len(windows), BATCH_WINDOWS))
        return self._classify(
            np.concatenate([self._respond(batch)[1].max(axis=0) for batch in batches])
        )[1]

    @property
    def weights(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the same order as `weights`.

        Max pooling backpropagates only through each filter's argmax position.
        """
        patches, activations = self._respond(windows)
        max_positions = activations.argmax(axis=0)
        rows = np.arange(len(windows))
        features, grad_logits = self._classify(activations.max(axis=0))
        grad_logits[rows, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ self.output.T) * (features > 0)
        grad_filters = np.einsum(
            "bfk,bf->kf", patches[max_positions, rows[:, None]], grad_pooled
        )
        grad_embedding = np.zeros_like(self.embedding)
        byte_ids = sliding_window_view(windows, max(FILTER_WIDTHS), axis=1)[
            rows[:, None], max_positions
        ]
        np.add.at(
            grad_embedding,
            byte_ids.ravel(),
            (grad_pooled[:, :, None] * self.filters.T).reshape(-1, EMBEDDING_SIZE),
        )
        return [
            grad_embedding,
            grad_filters,
            grad_pooled.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _respond(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply the convolution and return the embedded patches and activations, indexed by position and window."""
        spans = sliding_window_view(windows.T, max(FILTER_WIDTHS), axis=0)
        patches = self.embedding.take(spans, axis=0).reshape(-1, len(self.filters))
        return patches.reshape(*spans.shape[:2], -1), (patches @ self.filters).reshape(
            *spans.shape[:2], -1
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_language_model(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    sample_size: int = 16_384,
    seed: int = 0,
    config: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train the network on a sample of at most `sample_size` excerpts, stratified equally across labels.

    Excerpts start at random offsets, and duplicate texts yield a single excerpt. Rows with a null label or no letter
    in their excerpt are dropped; if none remain, the model has no languages. Every remaining label is included, and
    a `ValueError` is raised if `sample_size` is too small for one excerpt per label. The result does not depend on
    input row order.
    """
    labelled = docs.select(
        F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")
    ).dropna(subset="lang")
    excerpt = F.make_valid_utf8(random_excerpt(F.col("text"), 4 * WINDOW_BYTES, seed))
    excerpts = labelled.select(
        "lang", excerpt.alias("text"), seeded_uniform(seed + 1, "text").alias("draw")
    )
    has_letter = F.col("text").rlike(r"\p{L}")
    with scratch_scope(docs.sparkSession):
        label_stats = (
            excerpts.filter(has_letter)
            .groupBy("lang")
            .agg(F.count("*").alias("n"), F.min("draw").alias("lowest"))
        )
        label_stats, n_labels = materialize_with_metric(label_stats, "labels")
        if n_labels > sample_size:
            raise ValueError(
                f"A sample_size of {sample_size} is too small for {n_labels} labels."
            )
        # Both the sampling filter and the final limit must keep at least one excerpt per label.
        sample_rate = F.greatest(sample_size / max(n_labels, 1) / F.col("n"), "lowest")
        sampled = (
            excerpts.join(label_stats, "lang")
            .filter(F.col("draw") <= sample_rate)
            .select("lang", "text")
            .distinct()
        )
        sampled = sampled.filter(has_letter).withColumn(
            "place", seeded_uniform(seed, "lang", "text")
        )
        sampled = sampled.withColumn(
            "spare",
            F.row_number().over(Window.partitionBy("lang").orderBy("place")) > 1,
        )
        train_rows = sorted(
            sampled.orderBy("spare", "place").limit(sample_size).collect(),
            key=lambda row: row.place,
        )
    return fit(
        [row.text for row in train_rows], [row.lang for row in train_rows], seed, config
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted language `lang_pred` and its probability `score`, using the full text as the only input.

    Texts that are null or contain no letters get `und` and 0, as do all texts if the model has no languages. Ties go
    to the language that sorts first. Duplicate rows are processed independently, empty input produces empty output,
    and existing `lang_pred` and `score` columns are overwritten.
    """
    return with_computed_text_columns(
        docs, text, "lang_pred string, score double", model.predict
    )


def fit(
    texts: Sequence[str],
    labels: Sequence[str],
    seed: int = 0,
    config: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train with Adam on mini-batches of random windows, sampling each language with equal probability."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    widths = np.repeat(FILTER_WIDTHS, config.filters_per_width)
    filter_mask = (
        np.arange(max(FILTER_WIDTHS) * EMBEDDING_SIZE)[:, None]
        < widths * EMBEDDING_SIZE
    )
    shapes = [
        (256, EMBEDDING_SIZE),
        filter_mask.shape,
        len(widths),
        (len(widths), len(languages)),
        len(languages),
    ]
    model = LanguageModel(
        languages, *(rng.normal(0, 0.2, shape).astype(np.float32) for shape in shapes)
    )
    model.filters *= filter_mask
    if not languages:
        return model

    excerpts = _lowercase(Strings.of(pa.array(texts, pa.string())))
    label_ids = pc.index_in(pa.array(labels), pa.array(languages)).to_numpy()
    sample_probs = 1 / (len(languages) * np.bincount(label_ids)[label_ids])
    steps = config.steps
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model.weights] for _ in range(2)
    )
    for step, rows in enumerate(
        rng.choice(len(label_ids), (steps, BATCH_WINDOWS), p=sample_probs), 1
    ):
        # Truncate about one in four windows to mimic the partial window at the end of a text.
        lengths = np.minimum(rng.integers(8, 4 * WINDOW_BYTES, len(rows)), WINDOW_BYTES)
        lengths = np.minimum(
            lengths, excerpts.offsets[rows + 1] - excerpts.offsets[rows]
        )
        starts = rng.integers(
            excerpts.offsets[rows], excerpts.offsets[rows + 1] - lengths, endpoint=True
        )
        gradients = model.gradients(
            _pad_windows(excerpts.data, starts, lengths), label_ids[rows]
        )
        learning_rate = (
            0.02 * (1 - step / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for weights, gradient, first_moment, second_moment in zip(
            model.weights, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
        model.filters *= filter_mask
    return model


def _lowercase(texts: Strings) -> Strings:
    return Strings.of(pc.utf8_lower(texts.as_text()))


def _windows(texts: Strings) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte windows and the window count per text. Windows overlap so every filter covers every position."""
    overlap = max(FILTER_WIDTHS) - 1
    stride = WINDOW_BYTES - overlap
    counts = np.maximum(-(-(texts.lengths - overlap) // stride), 1)
    doc_idx, window_idx = expand(counts)
    starts = texts.offsets[doc_idx] + stride * window_idx
    return (
        _pad_windows(
            np.append(texts.data, np.uint8(PADDING)),
            starts,
            texts.offsets[doc_idx + 1] - starts,
        ),
        counts,
    )


def _pad_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    positions = np.arange(WINDOW_BYTES)
    return np.where(
        positions < lengths[:, None],
        data.take(starts[:, None] + positions, mode="clip"),
        np.uint8(PADDING),
    )
