"""Document quality filtering based on distribution divergence.

Prose in a given language has a stable distribution of letters, capitals, digits, punctuation and symbols, and stable
frequencies for its most common words. All-caps text, symbol noise, tables and keyword lists do not. Each document's
character class and word histograms are compared with its language's reference by Jensen-Shannon distance, and the
document passes if both distances are within their thresholds.
Short texts diverge from any reference through sampling noise alone, so the distance checks are skipped below a minimum
length. Above it, thresholds are widened by the expected sampling error, including that of a small reference corpus.
"""

from __future__ import annotations

import json
import string
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.llm.strings import (
    CharacterClasses,
    Strings,
    expand,
    is_space,
    lengths_to_offsets,
    factorize_rows,
)
from shelfwork.llm.tasks import (
    Columns,
    map_batches,
    iter_text_chunks,
    with_computed_columns,
)
from shelfwork.operators.ordering import top_per_group
from shelfwork.sources.scratch import materialize

LETTER, CAPITAL, DIGIT, SPACE, STOP, PUNCTUATION, SYMBOL, OTHER = CLASSES = range(8)
# Group ids for documents with no matching reference: the language is null, or it is missing from the reference table.
UNLABELLED, FOREIGN = -1, -2
SYMBOLS = "#*$%&|<>"
# Stripped from both ends of a word before it is compared with the common words.
WORD_TRIM_CHARS = string.punctuation + "«»‘’‚“”„…¡¿"
# Size limit for the broadcast fallback references. Enough for over 100,000 languages.
MAX_SHARED_BYTES = 64 << 20
# Minimum relative frequency within a language for a word to count as common.
MIN_WORD_SHARE = 0.001
# Grouping keys for counts. Keys that do not apply to a given count are null.
COUNT_KEY_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "kind": pa.int64(),
        "share": pa.int64(),
        "word": pa.large_string(),
    }
)

REFERENCE_SCHEMA = "lang string, class_shares array<double>, words array<string>, word_counts array<long>"
QUALITY_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, reference_lang string, char_distance double, word_distance double,
    usual_characters boolean, words_judged boolean"""


@dataclass(frozen=True)
class LanguageReference:
    """A language's median character class shares and common word counts, with a final count for all other words."""

    lang: str | None
    class_shares: np.ndarray
    words: Sequence[str]
    word_counts: np.ndarray

    @classmethod
    def of(cls, row: dict) -> LanguageReference:
        """Create a reference from a row of `build_reference_table`."""
        return cls(
            row.get("lang"),
            np.array(row["class_shares"]),
            row["words"],
            np.array(row["word_counts"]),
        )

    def comparable(self, counts: np.ndarray) -> np.ndarray:
        """Collapse the common words into one bin if this reference is unlabelled, since it may mix languages."""
        if self.lang is not None:
            return counts
        return np.stack([counts[..., :-1].sum(axis=-1), counts[..., -1]], axis=-1)

    def can_vouch(self, max_word_distance: float) -> bool:
        """Return whether the word check is informative: a text with no common words must exceed the threshold."""
        no_common_words = np.eye(len(self.word_counts))[-1:]
        return jensen_shannon(no_common_words, self.word_counts)[0] > max_word_distance


@dataclass(frozen=True)
class QualityThresholds:
    """Quality thresholds, before sample size adjustment. Distances range from 0 (identical) to 1 (disjoint).

    A text reaches `max_char_distance` if a fifth of its characters are in a class absent from prose, and
    `max_word_distance` if it has only about a fifth of the expected common words. A reference always applies to its own
    language, however small its corpus, but is only used as a fallback if it has at least `min_language_words` words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.33
    max_word_distance: float = 0.27
    min_language_words: int = 1000


def build_reference_table(
    docs: DataFrame, text: str = "text", lang: str = "lang", common_words: int = 24
) -> DataFrame:
    """Compute each language's character class shares and `common_words` most frequent words over all documents.

    Class shares are medians across documents, so low-quality documents do not skew the reference. A common word has a
    relative frequency of at least `MIN_WORD_SHARE`, with ties broken in code point order. Returns one
    `REFERENCE_SCHEMA` row per language with at least one word, without collecting to the driver. Documents with a null
    language get their own reference.

    Two passes give exact counts without shuffling the full vocabulary. The first emits words that reach half of
    `MIN_WORD_SHARE` within a chunk. It undercounts a word by less than half that share of the corpus, so every common
    word is among at most `2 / MIN_WORD_SHARE` candidates per language. The second pass counts those candidates.
    """
    labelled = docs.select(
        F.col(lang).cast("string").alias("lang"), F.make_valid_utf8(text).alias("text")
    )
    counts = materialize(
        _sum_counts(_count_per_batch(labelled, _first_pass_counts)), "first_counts"
    )
    median_exprs = ", ".join(
        f"percentile(IF(kind = {char_class}, share, NULL), 0.5, n)"
        for char_class in CLASSES
    )
    languages = counts.groupBy(F.col("lang").alias("name")).agg(
        F.expr(f"array({median_exprs}) AS class_shares"),
        F.expr("sum(IF(kind IS NULL AND word IS NULL, n, 0)) AS n_words"),
    )
    languages = materialize(languages.filter("n_words > 0"), "languages")

    def filter_by_share(counts_df: DataFrame, min_share: float) -> DataFrame:
        return counts_df.join(
            languages,
            F.expr(f"lang <=> name AND word != '' AND n >= {min_share} * n_words"),
            "semi",
        )

    candidates = filter_by_share(counts, MIN_WORD_SHARE / 2).selectExpr(
        "lang AS name", "word AS candidate"
    )
    word_counts = _count_per_batch(labelled, lambda texts: [_word_counts(texts)])
    word_counts = word_counts.join(
        materialize(candidates, "candidates"),
        F.expr("lang <=> name AND word = candidate"),
        "semi",
    )
    common = top_per_group(
        filter_by_share(_sum_counts(word_counts), MIN_WORD_SHARE),
        "lang",
        [F.desc("n"), "word"],
        common_words,
    )
    common = common.groupBy("lang").agg(
        F.expr("sort_array(collect_list(struct(rank, word, n))) AS common")
    )
    references = languages.join(common, F.expr("lang <=> name"), "left").selectExpr(
        "name AS lang",
        "class_shares",
        "coalesce(common.word, array()) AS words",
        "coalesce(array_append(common.n, aggregate(common.n, n_words, (rest, n) -> rest - n)), array(n_words))"
        " AS word_counts",
    )
    return materialize(references, "references")


def collect_language_references(
    docs: DataFrame, text: str = "text", lang: str = "lang", common_words: int = 24
) -> list[LanguageReference]:
    """Collect the rows of `build_reference_table`, sorted by language, for inspection or reuse across sessions."""
    rows = (
        build_reference_table(docs, text, lang, common_words)
        .orderBy(F.asc_nulls_last("lang"))
        .collect()
    )
    return [LanguageReference.of(row.asDict()) for row in rows]


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame | Sequence[LanguageReference],
    thresholds: QualityThresholds = QualityThresholds(),
    text: str = "text",
    lang: str | None = "lang",
) -> DataFrame:
    """Add quality metrics over each full text and the pass/fail flag `kept`. Words are split on ASCII whitespace.

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in `SYMBOLS`);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words in a trigram that occurs more than once;
    - `base_failed`: too few words, or too many repeated words;
    - `reference_lang`, `char_distance`, `word_distance`: the reference for the document's language, falling back to
      the nearest one (the first on ties). Null if the text is too short or there is no reference;
    - `usual_characters`: `char_distance` does not exceed its threshold;
    - `words_judged`: the word check was applied, which requires a reference with enough common words;
    - `kept`: the base rules passed and neither distance exceeds its threshold.

    References are joined on `lang`, so results for a language with a reference are independent of other languages. If
    that reference has too few common words, only the character check applies. The same goes for a language with no
    reference, where whitespace counts as letters because not every script separates words with spaces. A document with
    a null language, or any document if `lang` is None, must pass both checks against some reference. Its word check is
    skipped only if the nearest language by character distance has too few common words, or if every reference does.

    Null text is treated as empty and fails. Duplicate rows are evaluated independently, empty input gives empty output,
    and existing columns with the same names as the output columns are replaced.
    """
    if not isinstance(references, DataFrame):
        rows = [
            (
                ref.lang,
                ref.class_shares.tolist(),
                list(ref.words),
                ref.word_counts.tolist(),
            )
            for ref in references
        ]
        references = materialize(
            docs.sparkSession.createDataFrame(rows, REFERENCE_SCHEMA), "references"
        )
    serialized_refs = references.selectExpr(
        "lang",
        "aggregate(word_counts, 0L, (total, n) -> total + n) AS n_words",
        "to_json(struct(lang, class_shares, words, word_counts)) AS json",
    )
    # Give the joined column a unique name to avoid collisions with input columns.
    ref_col, lang_col = F.col(ref_col_name := f"reference_{uuid4().hex}"), (
        F.col(lang) if lang else F.lit(None)
    ).cast("string")
    joined = docs.join(
        serialized_refs.select(F.struct("lang", "json").alias(ref_col_name)),
        lang_col == ref_col["lang"],
        "left",
    )
    needs_fallback = not joined.filter(ref_col.isNull()).isEmpty()
    fallback_refs = docs.sparkSession.sparkContext.broadcast(
        _collect_fallback_references(serialized_refs, thresholds)
        if needs_fallback
        else []
    )

    def evaluate_batch(batch: pa.StructArray) -> Iterator[Columns]:
        return (
            _compute_quality_metrics(
                thresholds, fallback_refs.value, texts, batch[rows]
            )
            for rows, texts in iter_text_chunks(batch.field("text"))
        )

    input_struct = F.struct(
        F.make_valid_utf8(text).alias("text"),
        ref_col["json"].alias("own"),
        lang_col.isNull().alias("unlabelled"),
    )
    return with_computed_columns(
        joined, input_struct, QUALITY_SCHEMA, evaluate_batch
    ).drop(ref_col_name)


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance between each row of `counts` and the reference counts."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = reference / max(reference.sum(), 1)
    return np.sqrt(np.maximum(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2, 0))


def _collect_fallback_references(
    serialized_refs: DataFrame, thresholds: QualityThresholds
) -> list[LanguageReference]:
    """Collect the fallback references for unmatched documents, checking their total size first."""
    fallback_df = serialized_refs.filter(
        f"lang IS NULL OR n_words >= {thresholds.min_language_words:d}"
    ).select("json")
    if (
        size := fallback_df.selectExpr("coalesce(sum(octet_length(json)), 0)").first()[
            0
        ]
    ) > MAX_SHARED_BYTES:
        raise ValueError(
            f"{size} bytes of references are too many for unlabelled documents; raise min_language_words."
        )
    return [LanguageReference.of(json.loads(row.json)) for row in fallback_df.collect()]


def _compute_quality_metrics(
    thresholds: QualityThresholds,
    fallback_refs: list[LanguageReference],
    texts: Strings,
    batch: pa.StructArray,
) -> Columns:
    words, offsets = texts.words()
    n_words, (vocab, codes) = np.diff(offsets), words.distinct()
    doc_indices = np.repeat(np.arange(len(texts), dtype=np.int32), n_words)
    class_counts = _class_counts(texts)
    n_repeats = np.bincount(
        doc_indices[_in_repeated_window(doc_indices, codes)], minlength=len(texts)
    )
    too_short = n_words < thresholds.min_words
    base_failed = too_short | (
        100 * n_repeats > thresholds.max_repeat_percent * n_words
    )

    ref_langs = np.full(len(texts), None)
    match_metrics = np.full((4, len(texts)), np.nan)
    normalized_vocab = _normalize_words(vocab)
    encoded_refs = batch.field("own").dictionary_encode()
    group_ids = pc.coalesce(
        encoded_refs.indices, pc.if_else(batch.field("unlabelled"), UNLABELLED, FOREIGN)
    ).to_numpy()
    for group_id in np.unique(group_ids[~too_short]):
        references = (
            fallback_refs
            if group_id < 0
            else [
                LanguageReference.of(
                    json.loads(encoded_refs.dictionary[group_id].as_py())
                )
            ]
        )
        if references:
            rows = np.flatnonzero((group_ids == group_id) & ~too_short)
            group_doc_indices, positions = expand(n_words[rows])
            group_codes = pa.array(
                codes[offsets[rows][group_doc_indices] + positions]
            ).dictionary_encode()
            count_words = partial(
                _word_histograms,
                normalized_vocab.take(group_codes.dictionary),
                group_codes.indices.to_numpy(),
                group_doc_indices,
                len(rows),
            )
            ref_langs[rows], match_metrics[:, rows] = _find_nearest_language(
                references,
                group_id == FOREIGN,
                thresholds,
                class_counts[rows],
                count_words,
            )

    unscored = np.isnan(match_metrics[2])
    return (
        n_words,
        class_counts.sum(axis=1) - class_counts[:, SPACE],
        class_counts[:, SYMBOL],
        _count_duplicate_lines(texts),
        n_repeats,
        base_failed,
        ~base_failed & (unscored | (match_metrics[2] == 2)),
        ref_langs,
        pa.array(match_metrics[0], mask=unscored),
        pa.array(match_metrics[1], mask=unscored),
        unscored | (match_metrics[2] > 0),
        match_metrics[3] == 1,
    )


def _word_histograms(
    bare: pa.Array,
    codes: np.ndarray,
    owners: np.ndarray,
    rows: int,
    common: Sequence[str],
) -> np.ndarray:
    """Count each common word per text, with a final bin for all other words."""
    n_bins = len(common) + 1
    bins = (
        pc.index_in(bare, pa.array(common, bare.type)).fill_null(n_bins - 1).to_numpy()
    )
    return np.bincount(owners * n_bins + bins[codes], minlength=rows * n_bins).reshape(
        -1, n_bins
    )


def _find_nearest_language(
    references: Sequence[LanguageReference],
    is_foreign: bool,
    thresholds: QualityThresholds,
    class_counts: np.ndarray,
    count_words: Callable[[Sequence[str]], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's nearest language and a four-row array of match metrics.

    The rows are character distance, word distance, consecutive checks passed (characters, then words), and whether the
    word check was applied. `is_foreign` means the texts are known to be in none of the reference languages.
    """
    references = sorted(references, key=lambda ref: (ref.lang is None, ref.lang))
    is_informative = np.array(
        [[ref.can_vouch(thresholds.max_word_distance)] for ref in references]
    )
    class_mapping = np.eye(len(CLASSES))[
        [
            LETTER if is_foreign and char_class == SPACE else char_class
            for char_class in CLASSES
        ]
    ]
    char_distances = np.array(
        [
            jensen_shannon(
                class_counts @ class_mapping, ref.class_shares @ class_mapping
            )
            for ref in references
        ]
    )
    word_distances, word_thresholds = np.empty((2, *char_distances.shape))
    for i, ref in enumerate(references):
        histograms = ref.comparable(count_words(ref.words))
        word_distances[i] = jensen_shannon(histograms, ref.comparable(ref.word_counts))
        word_thresholds[i] = _adjust_for_sample_size(
            thresholds.max_word_distance, histograms, ref.word_counts.sum()
        )

    is_labelled = np.array([[ref.lang is not None] for ref in references])
    is_nearest_by_chars = is_labelled & (
        char_distances == np.where(is_labelled, char_distances, np.inf).min(axis=0)
    )
    skip_word_check = is_foreign | ~is_informative & (
        is_nearest_by_chars | ~is_informative.any()
    )
    passes_word_check = skip_word_check | is_informative & (
        word_distances <= word_thresholds
    )
    checks_passed = (
        char_distances
        <= _adjust_for_sample_size(thresholds.max_char_distance, class_counts)
    ) * (1 + passes_word_check)
    best = np.where(
        checks_passed == checks_passed.max(axis=0), word_distances, np.inf
    ).argmin(axis=0)
    ref_langs = np.array([ref.lang for ref in references], object)
    return (
        ref_langs[best],
        np.array([char_distances, word_distances, checks_passed, ~skip_word_check])[
            :, best, np.arange(len(best))
        ],
    )


def _adjust_for_sample_size(
    limit: float, counts: np.ndarray, reference_size: float = np.inf
) -> np.ndarray:
    """Widen a threshold by the expected divergence between two samples of these sizes from the same distribution."""
    inverse_size_sum = 1 / np.maximum(counts.sum(axis=1), 1) + 1 / max(
        reference_size, 1
    )
    return np.sqrt(
        limit**2 + (counts.shape[1] - 1) * inverse_size_sum / (8 * np.log(2))
    )


def _in_repeated_window(owners: np.ndarray, codes: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(owners[:-2] == owners[2:])
    trigram_ids = factorize_rows(
        np.column_stack(
            [owners[starts], codes[starts], codes[starts + 1], codes[starts + 2]]
        )
    )
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    return is_repeated


def _count_duplicate_lines(texts: Strings) -> np.ndarray:
    line_lists = pc.split_pattern(texts.as_binary(), b"\n")
    lines = Strings.of(line_lists.flatten())
    doc_indices = pc.list_parent_indices(line_lists).to_numpy()
    non_blank = np.diff(lengths_to_offsets(~is_space(lines.data))[lines.offsets]) > 0
    keys = np.sort((doc_indices << 32 | lines.distinct()[1])[non_blank])
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _character_class(character: str) -> int:
    for chars, char_class in (
        (string.whitespace, SPACE),
        (SYMBOLS, SYMBOL),
        (".,;:。、，", STOP),
    ):
        if character in chars:
            return char_class
    category = unicodedata.category(character)
    if category in ("Lu", "Lt"):
        return CAPITAL
    return {"L": LETTER, "M": LETTER, "N": DIGIT, "P": PUNCTUATION}.get(
        category[0], OTHER
    )


@cache
def _character_classes() -> CharacterClasses:
    return CharacterClasses(_character_class)


def _class_counts(texts: Strings) -> np.ndarray:
    """Count the characters of each class in each text."""
    n_bins = len(CLASSES) + 1
    classes = _character_classes().of_bytes(texts.data)
    classes[texts.data & 0xC0 == 0x80] = len(CLASSES)
    bins = np.repeat(np.arange(len(texts)) * n_bins, texts.lengths) + classes
    return np.bincount(bins, minlength=len(texts) * n_bins).reshape(-1, n_bins)[:, :-1]


def _normalize_words(words: Strings) -> pa.Array:
    return pc.utf8_lower(pc.utf8_trim(words.as_text(), WORD_TRIM_CHARS))


def _word_counts(texts: Strings) -> pa.Table:
    vocab, codes = texts.words()[0].distinct()
    normalized_vocab = _normalize_words(vocab).dictionary_encode()
    return pa.table(
        {
            "word": normalized_vocab.dictionary,
            "n": np.bincount(normalized_vocab.indices.to_numpy()[codes]),
        }
    )


def _first_pass_counts(texts: Strings) -> list[pa.Table]:
    """Return count tables for per-text character class shares (in thousandths), total words and frequent words."""
    class_counts = _class_counts(texts)
    class_counts = class_counts[class_counts.sum(axis=1) > class_counts[:, SPACE]]
    shares = (
        np.rint(1000 * class_counts / class_counts.sum(axis=1, keepdims=True))
        .astype(np.int64)
        .ravel()
    )
    word_counts = _word_counts(texts)
    counts = word_counts["n"].to_numpy()
    return [
        pa.table(
            {
                "kind": np.tile(CLASSES, len(class_counts)),
                "share": shares,
                "n": np.ones_like(shares),
            }
        ),
        pa.table({"n": [counts.sum()]}),
        word_counts.filter(counts >= MIN_WORD_SHARE / 2 * counts.sum()),
    ]


def _sum_counts(partial_counts: DataFrame) -> DataFrame:
    return partial_counts.groupBy(COUNT_KEY_SCHEMA.names).agg(F.sum("n").alias("n"))


def _count_per_batch(
    labelled: DataFrame, count_fn: Callable[[Strings], list[pa.Table]]
) -> DataFrame:
    """Apply `count_fn` to single-language text chunks and sum `n` per batch by `lang`, `kind`, `share` and `word`."""

    def merge_counts(tables: list[pa.Table]) -> Iterator[Columns]:
        table = pa.concat_tables(
            [COUNT_KEY_SCHEMA.empty_table(), *tables], promote_options="default"
        )
        sums = table.group_by(COUNT_KEY_SCHEMA.names, use_threads=False).aggregate(
            [("n", "sum")]
        )
        return (batch.columns for batch in sums.to_batches())

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            tables = []
            languages = (
                batch["lang"]
                .cast(pa.string())
                .dictionary_encode(null_encoding="encode")
            )
            for lang_index, lang in enumerate(languages.dictionary):
                for _, texts in iter_text_chunks(
                    batch["text"].filter(pc.equal(languages.indices, lang_index))
                ):
                    tables += [
                        table.append_column("lang", pa.repeat(lang, len(table)))
                        for table in count_fn(texts)
                    ]
            yield from merge_counts(tables)

    return map_batches(
        labelled, "lang string, kind int, share int, word string, n long", count_batches
    )
