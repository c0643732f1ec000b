"""URL filtering with allowlist and blocklist rules, falling back to association rules when none match.

FP-growth finds the sets of URL tokens that frequently co-occur with a verdict. Those with enough support and
confidence become rules (Liu, Hsu and Ma, "Integrating Classification and Association Rule Mining", 1998). An
inverted index from tokens to rules means each URL is checked only against the rules that share a token with it.
Classification needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.llm.tasks import prepare_tasks
from shelfwork.llm.token_sets import ItemsetIndex, count_frequent_itemsets
from shelfwork.operators.joins import lookup_join
from shelfwork.sources.scratch import (
    materialize,
    materialize_with_metric,
    scratch_scope,
)

ALLOW, BLOCK = "allow", "block"
# Mined rules are collected and broadcast, so their size is checked first: token bytes plus a per-rule overhead.
MAX_RULE_BYTES, RULE_OVERHEAD = 64 << 20, 64


@dataclass(frozen=True)
class ListedRule:
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class MinedRule:
    """Matches URLs that contain all of `tokens`. `support` is the number of labelled matches with this verdict."""

    verdict: str
    tokens: tuple[str, ...]
    confidence: float
    support: int

    def __str__(self) -> str:
        return " & ".join(self.tokens)


def extract_host(url: Column) -> Column:
    """Extract the host: the text after the first `://` up to `/`, `?` or `#`, with ASCII letters lowercased.

    Returns an empty string if the URL is null or has no `://`.
    """
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path: the text after the host up to `?` or `#`."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Return the distinct words of a URL's host, path and query, prefixed by component, e.g. `host:example`."""

    def tokenize_part(prefix: str, number: int) -> Column:
        part = F.translate(
            _extract_url_part(url, number), ascii_uppercase, ascii_lowercase
        )
        words = F.regexp_extract_all(part, F.lit(r"[\p{L}\p{N}]+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def match_listed_rule(url: Column, rules: Sequence[ListedRule]) -> Column:
    """Return a struct of the longest matching `rule` and its `verdict`, or null. Ties go to the first rule listed."""
    host = F.concat(F.lit("."), extract_host(url))
    path = extract_path(url)
    matches = [
        F.when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            F.struct(
                F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    return F.coalesce(*matches, F.lit(None).cast("struct<rule string, verdict string>"))


def join_listed_rules(
    pages: DataFrame, rules: DataFrame, output_col: str = "listed", url: str = "url"
) -> DataFrame:
    """Add the `match_listed_rule` struct as `output_col`, using a table of `verdict`, `host` and `path` of any size.

    Each host suffix is joined to the path lengths of its rules, and the URL's path prefix of each length is then used
    as a join key. A URL is therefore only ever paired with matching rules. Length ties go to the last rule in code
    point order, and `block` takes precedence over `allow`.
    """
    rules = (
        rules.selectExpr("host AS suffix", "path AS prefix", "verdict")
        .dropna()
        .distinct()
    )
    rules, max_host_labels = materialize_with_metric(
        rules, "listed_rules", "max(size(split(suffix, '[.]')))"
    )
    url_col = F.col(url)
    urls = pages.select(
        url_col.alias("url"),
        extract_host(url_col).alias("host"),
        extract_path(url_col).alias("path"),
    )
    suffixes = f"transform(sequence(1, {max_host_labels or 1}), labels -> substring_index(host, '.', -labels))"
    prefix_lengths = rules.selectExpr("suffix", "length(prefix) AS size").distinct()
    candidates = lookup_join(
        urls.withColumn("suffix", F.expr(f"explode(array_distinct({suffixes}))")),
        prefix_lengths,
        "suffix",
    )
    matches = lookup_join(
        candidates.withColumn("prefix", F.expr("left(path, size)")),
        rules,
        "suffix",
        "prefix",
    )
    longest_match = "max(struct(length(suffix || prefix), struct(suffix || prefix AS rule, verdict) AS found)).found AS found"
    best_matches = materialize(
        matches.groupBy("url").agg(F.expr(longest_match)), "listed_urls"
    )
    joined = pages.drop(output_col).join(
        best_matches.select(F.struct("*").alias(output_col)),
        url_col == F.col(output_col)["url"],
        "left",
    )
    return joined.withColumn(output_col, F.col(output_col)["found"])


def mine_rules(
    labelled: DataFrame,
    url: str = "url",
    verdict: str = "verdict",
    min_support: float = 0.005,
    min_confidence: float = 0.95,
    min_count: int = 20,
    basket_size: int = 16,
) -> list[MinedRule]:
    """Mine association rules of any length from all rows labelled `allow` or `block`, and return them best first.

    A rule must meet `min_support` (a fraction of the labelled rows), `min_count` and `min_confidence`. It is pruned
    if it is no more confident than a rule with a proper subset of its tokens. Rules are sorted by descending
    confidence and support, then by ascending length and tokens.

    Every token of every labelled URL is counted, so support and confidence are exact. URLs with more than
    `basket_size` frequent tokens that do not determine a verdict on their own are counted separately (see
    `token_sets`); the value does not affect the result. Only the final rules are collected to the driver. Raises
    `ValueError` if their size exceeds `MAX_RULE_BYTES`.
    """
    baskets = labelled.filter(F.col(verdict).isin(ALLOW, BLOCK))
    baskets = baskets.select(
        url_tokens(F.col(url)).alias("tokens"),
        (F.col(verdict) == BLOCK).alias("marked"),
    )
    with scratch_scope(labelled.sparkSession):
        baskets, n_baskets = materialize_with_metric(baskets, "url_tokens")
        support_threshold = math.ceil(max(min_count, min_support * n_baskets, 1))
        unpivot_expr = f"stack(2, '{BLOCK}', yes, part_yes, '{ALLOW}', no, part_no) AS (verdict, support, of_parts)"
        counts = count_frequent_itemsets(
            baskets, n_baskets, support_threshold, basket_size
        ).selectExpr("tokens", "yes + no AS seen", unpivot_expr)
        confidence = F.col("support") / F.col("seen")
        pruned = counts.filter(
            f"support >= {support_threshold} AND support / seen > of_parts"
        ).filter(confidence >= min_confidence)
        [(size_bytes,)] = pruned.selectExpr(
            f"sum({RULE_OVERHEAD} + octet_length(concat_ws(' ', tokens)))"
        ).collect()
        if (size_bytes or 0) > MAX_RULE_BYTES:
            raise ValueError(
                f"The rules would take {size_bytes} bytes; raise min_support or min_confidence."
            )
        rows = pruned.select("verdict", "tokens", confidence, "support").collect()
    rules = (
        MinedRule(verdict, tuple(itemset), *metrics)
        for verdict, itemset, *metrics in rows
    )
    return sorted(
        rules,
        key=lambda rule: (
            -rule.confidence,
            -rule.support,
            len(rule.tokens),
            rule.tokens,
            rule.verdict,
        ),
    )


def filter_urls(
    pages: DataFrame,
    listed_rules: Sequence[ListedRule] | DataFrame,
    mined_rules: Sequence[MinedRule],
    url: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Add `host`, `path`, the matching listed `rule` or else the first matching `mined_rule`, and the `verdict`.

    A short sequence of listed rules is matched inline. Pass a long list as a DataFrame (see `join_listed_rules`).

    Unmatched URLs get the `default` verdict. So do URLs that are null or have no `://`; their host and path are empty.
    All tokens are used for matching, regardless of URL length. Duplicate rows are each classified, empty input
    produces empty output, and existing columns with the output names are overwritten.
    """
    prepare_tasks(pages.sparkSession)
    index_bc = pages.sparkSession.sparkContext.broadcast(RuleTokenIndex(mined_rules))

    def match_mined_rule(tokens: pa.Array) -> pa.Array:
        return index_bc.value.first_fitting(tokens)

    url_col = F.col(url)
    if isinstance(listed_rules, DataFrame):
        pages = join_listed_rules(pages, listed_rules, "rule", url)
        listed_match = F.col("rule")
    else:
        listed_match = match_listed_rule(url_col, listed_rules)
    mined_match = F.arrow_udf(match_mined_rule, "rule string, verdict string")(
        F.when(listed_match.isNull(), url_tokens(url_col))
    )
    return pages.withColumns(
        {
            "host": extract_host(url_col),
            "path": extract_path(url_col),
            "rule": listed_match.rule,
            "mined_rule": mined_match.rule,
            "verdict": F.coalesce(
                listed_match.verdict, mined_match.verdict, F.lit(default)
            ),
        }
    )


class RuleTokenIndex:
    """An inverted index from tokens to the rules that contain them."""

    def __init__(self, rules: Sequence[MinedRule]):
        self._index = ItemsetIndex([rule.tokens for rule in rules])
        result_type = pa.struct({"rule": pa.string(), "verdict": pa.string()})
        self._answers = pa.array(
            [*((str(rule), rule.verdict) for rule in rules), (None, None)], result_type
        )

    def first_fitting(self, baskets: pa.ListArray) -> pa.StructArray:
        """Return the first matching rule and its verdict for each list of distinct tokens, or nulls if none match."""
        first_match = np.full(len(baskets), len(self._answers) - 1)
        for rows, rule_indices in self._index.matches(baskets):
            np.minimum.at(first_match, rows, rule_indices)
        return self._answers.take(first_match)


def _extract_url_part(url: Column, number: int) -> Column:
    return F.coalesce(
        F.regexp_extract(url, r"://([^/?#]*)([^?#]*)([^#]*)", number), F.lit("")
    )
