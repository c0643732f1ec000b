"""SQL expression builders for text processing, for use in `selectExpr`, `where` and `expr`.

Input is not trimmed or normalized unless a function says so.
"""

from __future__ import annotations

import re

# A token is a maximal run of Unicode letters and numbers.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def fold_case(text: str) -> str:
    """Lowercase with full Unicode case mapping: U+0130 maps to i plus a combining dot, and word-final U+03A3 to U+03C2.

    Spark's plain `lower` depends on the JVM locale. The root collation makes it locale-independent.
    """
    return f"CAST(binary(lower(collate({text}, 'UNICODE'))) AS string)"


def tokens(text: str) -> str:
    """Return the lowercased tokens in order, or null for null input. No stemming or stop word removal is applied."""
    return f"regexp_extract_all({fold_case(text)}, r'{TOKEN_PATTERN}', 0)"


def tokenize(query: str) -> list[str]:
    """Tokenize a Python string the same way as `tokens`. `\\w` matches letters, numbers and the underscore."""
    return re.findall(r"[^\W_]+", query.lower())


def term_counts(sorted_tokens: str) -> str:
    """Compute term frequencies as `array<struct<term, tf>>` from a column of sorted, non-empty token arrays.

    Counting run lengths within each row avoids the shuffle needed to group exploded tokens.
    """
    run_bounds = (
        f"filter(sequence(0, size({sorted_tokens})),"
        f" i -> NOT get({sorted_tokens}, i) <=> get({sorted_tokens}, i - 1))"
    )
    runs = (
        "transform(slice(bounds, 2, size(bounds)),"
        f" (stop, n) -> named_struct('term', {sorted_tokens}[bounds[n]], 'tf', stop - bounds[n]))"
    )
    return f"transform(array({run_bounds}), bounds -> {runs})[0]"


def tags(text: str) -> str:
    """Split a comma-separated list into distinct, trimmed, lowercased, non-empty tags."""
    normalized_tags = (
        f"transform(split({text}, ','), piece -> {fold_case('trim(piece)')})"
    )
    return f"array_distinct(array_remove({normalized_tags}, ''))"


def names(credit_line: str) -> str:
    """Split a credit line into distinct names. Commas are delimiters only if every part has multiple words."""
    by_comma = f"transform(split({credit_line}, '[,;]'), part -> trim(part))"
    by_semicolon = f"transform(split({credit_line}, ';'), part -> trim(part))"
    parts = f"IF(forall({by_comma}, part -> contains(part, ' ')), {by_comma}, {by_semicolon})"
    return f"array_distinct(array_remove({parts}, ''))"


def normalize_name_order(name: str) -> str:
    """Convert "Family, Given" to "Given Family" and normalize whitespace."""
    reordered = f"regexp_replace({name}, '^([^,]*),([^,]*)$', '$2 $1')"
    return rf"trim(regexp_replace({reordered}, r'\s+', ' '))"


def name_key(name: str) -> str:
    """Build a match key by normalizing name order, case and punctuation. Return null if the key is empty."""
    words = rf"regexp_extract_all({fold_case(normalize_name_order(name))}, r'[\p{{L}}\p{{M}}\p{{N}}]+', 0)"
    return f"nullif(array_join({words}, ' '), '')"
