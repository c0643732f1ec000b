"""Extract the main text of web pages using maximum subsequence segmentation.

A page is tokenized into tags and text runs. Words get positive scores and tags negative ones, and a linear scan finds
the contiguous region with the highest sum (Pasternack and Roth, "Extracting Article Text from the Web with Maximum
Subsequence Segmentation", 2009). The probability that each token kind belongs to the main text is estimated from
labelled pages. A word's weight is that probability relative to a plain word's. A tag's cost, measured in words, is the
odds against it being in the main text. Paragraph breaks are therefore cheap, while link list and layout tags are costly.

Word weights do not depend on location. Article markup is only used as a feature of the tags, and has no effect on
their weights until the model has been trained on labelled pages.

Training also estimates how often a container with a given class or id holds main text. Containers that rarely do are
treated as boilerplate, like the HTML elements for menus and forms: each is scored as a single tag and emits no text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.llm.strings import Strings
from shelfwork.llm.tasks import (
    Columns,
    map_batches,
    iter_text_chunks,
    with_computed_text_columns,
)
from shelfwork.sources.scratch import materialize_with_metric, scratch_scope

# HTML elements grouped by their effect on text flow. Any other element is treated as layout.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
PROSE_TAGS = frozenset(
    "blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li ol p pre table tbody td tfoot th "
    "thead tr ul".split()
)
LAYOUT_TAGS = frozenset("body center div head header html section".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that are implicitly closed by the next start tag of the same name.
OPTIONAL_END_TAGS = frozenset("a dd dt li option p td th tr".split())
RAW_TEXT_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav select svg template video".split()
)
CONTAINER_TAGS = frozenset(("div", "section", "td"))
HEADING_TAGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
NOT_SHOWN, BY_NAME = "#hidden", "#named"
# Keywords in a class, id or role that indicate boilerplate, a header (boilerplate outside an article), or content.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)
HEADER_WORDS = frozenset(("head", "header", "masthead"))
ARTICLE_WORDS = frozenset(("article", "entry", "post", "story"))
CONTENT_WORDS = ARTICLE_WORDS | {"content", "main"}
# Generic layout words. A boilerplate keyword combined with any other word, as in `related-work`, does not match.
CONTAINER_WORDS = CONTENT_WORDS | frozenset(
    "area articles bar block body bottom box button buttons col column container form global icons inner item items "
    "left link links list media mobile outer page panel posts primary right secondary section site slot text top unit "
    "user wrap wrapper".split()
)

# Token kinds other than tag names. `FURNITURE` is the placeholder for a boilerplate element.
WORD, LINK_WORD, FURNITURE, LANDMARK, OTHER_TAG = (
    "#word",
    "#link",
    "#furniture",
    "#landmark",
    "#other",
)
TAG_KINDS = {name: name for name in INLINE_TAGS | PROSE_TAGS | LAYOUT_TAGS} | {
    "article": LANDMARK,
    "main": LANDMARK,
}
# Token location relative to the page's `article`, or failing that its content container; `ANYWHERE` if it has neither.
INSIDE = "inside"
OUTSIDE = "outside"
ANYWHERE = "anywhere"
# Pseudo-location used as the key for container name counts.
NAMED = "named"
# Strength of the prior, as a pseudo-count of labelled tokens or containers. For tokens, the prior also keeps a
# minimum share of the total weight regardless of sample size, since labelled pages never cover every layout.
PRIOR_TOKENS = 20
PRIOR_SHARE = 0.5
# A container is boilerplate if, given its name, the probability that it holds main text is below this threshold.
BOILERPLATE_CONTENT_PRIOR = 0.1
# Minimum relative frequency for a name to be included in the model. This bounds the model size.
MIN_NAME_SHARE = 1e-5
# Minimum cost of any tag, in words.
MIN_TAG_COST = 0.01

_MARKUP_PATTERN = re.compile(
    rf"""<!--.*?(?:(?<=--)>|\Z)
    | <(?P<raw>{"|".join(RAW_TEXT_TAGS)})(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*"[^"]*+"|=\s*'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Pre-filter to skip parsing attributes that contain none of these, as is the case for most links.
_HINT_ATTRIBUTE_PATTERN = re.compile("class|id|role|hidden|style", re.IGNORECASE)


class Token(NamedTuple):
    """A tag or text run, with its word count (`words`), output `text` and the id of its enclosing `article`."""

    kind: str
    words: int
    text: str
    article: int
    in_main: bool


class Page(NamedTuple):
    """A page's ordered `tokens`, `hidden` boilerplate tokens, and each named container's names and span (`boxes`)."""

    tokens: list[Token]
    hidden: list[Token]
    boxes: list[tuple[frozenset[str], int, int]]


@dataclass(frozen=True)
class ContentModel:
    """Main text extraction model. `counts` maps (location, token kind or name) to (main text count, total count)."""

    counts: Mapping[tuple[str, str], tuple[int, int]] = field(default_factory=dict)
    _weights: dict[tuple[str, str], float] = field(
        default_factory=dict, compare=False, repr=False
    )

    def weight(self, location: str, kind: str) -> float:
        """Return the weight of a token kind at a location: positive for words, negative for tags."""
        if (location, kind) not in self._weights:
            if kind in (WORD, LINK_WORD):
                self._weights[location, kind] = self._probability(
                    ANYWHERE, kind
                ) / self._probability(ANYWHERE, WORD)
            else:
                self._weights[location, kind] = min(
                    1 - 1 / self._probability(location, kind), -MIN_TAG_COST
                )
        return self._weights[location, kind]

    def is_furniture(self, name: str) -> bool:
        """Return whether a container name, given as space-separated lowercase words, indicates boilerplate."""
        main_count, total_count = self.counts.get((NAMED, name), (0, 0))
        prior = 0.01 if _matches_keywords(name, BOILERPLATE_WORDS) else 0.5
        return main_count + PRIOR_TOKENS * prior < BOILERPLATE_CONTENT_PRIOR * (
            total_count + PRIOR_TOKENS
        )

    def extract(self, html: str) -> str:
        tokens = tokenize(html, self.is_furniture).tokens
        locations = _places(tokens)
        scores = [
            self.weight(location, token.kind) * _size(token)
            for token, location in zip(tokens, locations)
        ]
        region = _expand_to_blocks(
            tokens, find_best_region(_apply_opening_tag_costs(scores))
        )
        expanded = _expand_to_headline(tokens, region)
        return _tokens_to_text(
            tokens[
                (
                    region
                    if OUTSIDE in locations[expanded.start : region.start]
                    else expanded
                )
            ]
        )

    def _probability(self, location: str, kind: str) -> float:
        """Estimate the main text probability. Tags inside or outside an article are smoothed to that location's mean."""
        location_counts = [
            pair
            for (loc, _), pair in self.counts.items()
            if loc == location != ANYWHERE
        ]
        main_count, total_count = map(sum, zip((_prior(kind), 1), *location_counts))
        prior_mean = main_count / total_count
        main_count, total_count = self.counts.get((location, kind), (0, 0))
        pseudo_count = max(PRIOR_TOKENS, total_count * PRIOR_SHARE / (1 - PRIOR_SHARE))
        return (main_count + pseudo_count * prior_mean) / (total_count + pseudo_count)


def train_content_model(
    pages: DataFrame, html: str = "html", main_text: str | None = None
) -> ContentModel:
    """Train a model by counting how often each token kind is part of the main text and each container name holds any.

    The `main_text` column holds each page's expected text. If it is omitted, labels are derived from each page's own
    article or content markup, so the model learns to handle pages without such markup. Unlabelled pages are skipped;
    if none remain, the priors apply. Collects a few hundred kinds and at most `1 / MIN_NAME_SHARE` names to the driver.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts: Counter[tuple[str, str, bool]] = Counter()
        for batch in batches:
            for rows, chunk in iter_text_chunks(batch["html"]):
                for page, expected in zip(
                    chunk.as_text().to_pylist(), batch["expected"][rows].to_pylist()
                ):
                    _count_labelled(page, expected, counts)
        if counts:
            yield *zip(*counts), list(counts.values())

    expected = F.make_valid_utf8(main_text) if main_text else F.lit(None).cast("string")
    labelled = pages.select(
        F.make_valid_utf8(html).alias("html"), expected.alias("expected")
    )
    schema = "place string, kind string, is_main boolean, n long"
    subtotals = map_batches(
        labelled.dropna() if main_text else labelled, schema, count_partition
    )
    totals = subtotals.groupBy("place", "kind").agg(
        F.expr("sum(n * int(is_main)) AS inside"), F.expr("sum(n) AS seen")
    )
    with scratch_scope(pages.sparkSession):
        totals, name_count = materialize_with_metric(
            totals, "content_counts", f"sum(IF(place = '{NAMED}', seen, 0))"
        )
        rows = totals.filter(
            f"place != '{NAMED}' OR seen >= {math.ceil(MIN_NAME_SHARE * (name_count or 0))}"
        ).collect()
    return ContentModel(
        {
            (location, kind): (main_count, total_count)
            for location, kind, main_count, total_count in rows
        }
    )


def extract_main_text(
    pages: DataFrame, model: ContentModel, html: str = "html"
) -> DataFrame:
    """Add a `text` column with each full page's top-scoring region, with entities decoded and whitespace collapsed.

    Null, empty and wordless pages produce an empty string. Unclosed or truncated markup is closed at the end of the
    page, and runtime is linear in page length. Ties go to the first region. Duplicate rows are processed
    independently, empty input produces empty output, and an existing `text` column is overwritten.
    """

    def extract_chunk(chunk: Strings) -> Columns:
        return ([model.extract(page) for page in chunk.as_text().to_pylist()],)

    return with_computed_text_columns(pages, html, "text string", extract_chunk)


def find_best_region(scores: Sequence[float]) -> slice:
    """Return the first maximum-sum slice using Kadane's algorithm, or an empty slice if no score is positive."""
    best_sum = 0.0
    region = slice(0, 0)
    running_sum = 0.0
    start = 0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            running_sum, start = 0.0, position
        running_sum += score
        if running_sum > best_sum:
            best_sum = running_sum
            region = slice(start, position + 1)
    return region


def tokenize(html: str, is_boilerplate: Callable[[str], bool]) -> Page:
    """Tokenize a page, keeping forms and containers like `sidebar-right` if they wrap the headline and most prose."""
    elements = _OpenElements(is_boilerplate)
    page = _scan_html(html, elements)
    if elements.around_headline and not any(
        token.kind == "h1" for token in page.tokens
    ):
        unwrapped = _scan_html(
            html, _OpenElements(is_boilerplate, wrappers=elements.around_headline)
        )
        if _count_plain_words(unwrapped.tokens) > 2 * _count_plain_words(page.tokens):
            return unwrapped
    return page


def _scan_html(html: str, elements: _OpenElements) -> Page:
    tokens, hidden, _ = elements.page

    def add_text(text: str) -> None:
        context, text = elements.context, unescape(text)
        kind = LINK_WORD if elements.has("a") else WORD
        token = Token(kind, len(text.split()), text, context.article, context.in_main)
        (hidden if context.hidden_by else tokens).append(token)

    position = 0
    for markup in _MARKUP_PATTERN.finditer(html):
        if position < markup.start():
            add_text(html[position : markup.start()])
        position = markup.end()
        _, closing, name, attributes = markup.groups()
        if not name:
            continue
        name, old_context = name.lower(), elements.context
        if closing:
            elements.close(name)
        elif name not in VOID_TAGS and not f" {attributes}".endswith(
            (" /", '"/', "'/")
        ):
            elements.open(name, attributes)
        new_context = elements.context
        separator = "" if name in INLINE_TAGS else " "
        token = Token(
            TAG_KINDS.get(name, OTHER_TAG),
            0,
            separator,
            new_context.article,
            new_context.in_main,
        )
        (hidden if old_context.hidden_by or new_context.hidden_by else tokens).append(
            token
        )
        if bool(old_context.hidden_by) != bool(new_context.hidden_by):
            tokens.append(token._replace(kind=FURNITURE))
    if position < len(html):
        add_text(html[position:])
    elements.close_all()
    return elements.page


class _ElementContext(NamedTuple):
    """Parser state that applies to the content of an element."""

    name: str = ""
    # Element id, assigned in document order starting at 1.
    number: int = 0
    # Strongest boilerplate signal, if any. In order of precedence: a tag name, `BY_NAME`, "form".
    hidden_by: str = ""
    article: int = 0
    in_main: bool = False
    # Whether a nested header is an article header rather than a site header.
    owns_header: bool = False
    # The element's classes, id and role, and its starting token offset.
    names: frozenset[str] = frozenset()
    start: int = 0


class _OpenElements:
    """Stack of open elements, innermost last. An end tag also closes any elements nested inside it.

    Elements whose ids are in `wrappers` are never classified as boilerplate. `around_headline` records the ancestor
    ids of the first `h1` that is hidden only by a form or a container name.
    """

    def __init__(
        self, is_boilerplate: Callable[[str], bool], wrappers: Collection[int] = ()
    ):
        self._is_furniture = is_boilerplate
        self.page = Page([], [], [])
        self.context = _ElementContext()
        self._stack = [self.context]
        self._counts: Counter[str] = Counter()
        self._opened, self._wrappers = 0, wrappers
        self.around_headline: set[int] = set()

    def has(self, name: str) -> bool:
        return self._counts.get(name, 0) > 0

    def open(self, name: str, attributes: str) -> None:
        if name in OPTIONAL_END_TAGS and self.context.name == name:
            self.close(name)
        elif name not in INLINE_TAGS:
            self.close("p")
        self._opened += 1
        _, _, hidden_by, article, in_main, owns_header, _, _ = self.context
        names = frozenset()
        if (
            attributes
            and name not in ("html", "body", "main")
            and _HINT_ATTRIBUTE_PATTERN.search(attributes)
        ):
            names = _names(name, attributes)

        def has_keyword(words: frozenset[str]) -> bool:
            return bool(names) and any(
                _matches_keywords(candidate, words) for candidate in names
            )

        if name == "main" or (name, hidden_by) == ("article", "form"):
            # An ancestor that wraps the whole page is not boilerplate, so clear the inherited flag.
            hidden_by = ""
        if name == "h1" and hidden_by in ("form", BY_NAME) and not self.around_headline:
            self.around_headline = {context.number for context in self._stack}
        is_article = name in ("article", "main") or has_keyword(ARTICLE_WORDS)
        is_site_header = (name == "header" or has_keyword(HEADER_WORDS)) and not (
            owns_header or is_article
        )
        if self._opened not in self._wrappers:
            if name in BOILERPLATE_TAGS or is_site_header or NOT_SHOWN in names:
                hidden_by = name if name != "form" else hidden_by or name
            elif hidden_by in ("", "form") and any(map(self._is_furniture, names)):
                hidden_by = BY_NAME
        in_main = (
            in_main
            or name == "main"
            or (name in CONTAINER_TAGS and has_keyword(CONTENT_WORDS))
        )
        article = self._opened if name == "article" else article
        start = len(self.page.tokens)
        self.context = _ElementContext(
            name,
            self._opened,
            hidden_by,
            article,
            in_main,
            owns_header or is_article,
            names,
            start,
        )
        self._stack.append(self.context)
        self._counts[name] += 1

    def close(self, name: str) -> None:
        while self.has(name) and self._close_innermost() != name:
            continue

    def close_all(self) -> None:
        while len(self._stack) > 1:
            self._close_innermost()

    def _close_innermost(self) -> str:
        closed = self._stack.pop()
        self.context = self._stack[-1]
        self._counts[closed.name] -= 1
        if closed.names:
            self.page.boxes.append((closed.names, closed.start, len(self.page.tokens)))
        return closed.name


def _names(tag: str, attributes: str) -> frozenset[str]:
    """Return an element's normalized class, id and role names, plus `NOT_SHOWN` if it is hidden.

    Names of inline elements are ignored because they only affect styling, and heading ids because they repeat the text.
    """
    name_keys = (
        ()
        if tag in INLINE_TAGS
        else ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    )
    names: frozenset[str] = frozenset()
    for key, value in _ATTRIBUTE_PATTERN.findall(attributes):
        key = key.lower()
        if key in name_keys:
            names |= _normalize_names(value)
        elif key == "hidden" or (
            key == "style" and "display:none" in value.replace(" ", "").lower()
        ):
            names |= {NOT_SHOWN}
    return names


@lru_cache(maxsize=4096)
def _normalize_names(names: str) -> frozenset[str]:
    """Convert each kebab-case, snake_case or camelCase name to space-separated lowercase words."""
    split_names = (
        re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", name)
        for name in names.strip("\"'").split()
    )
    return frozenset(" ".join(words).lower() for words in split_names if words)


@lru_cache(maxsize=4096)
def _matches_keywords(name: str, words: frozenset[str]) -> bool:
    """Return whether `name` contains one of `words` and otherwise only generic container or header words."""
    name_words = set(name.split())
    return (
        not name_words.isdisjoint(words)
        and name_words <= words | CONTAINER_WORDS | HEADER_WORDS
    )


def _size(token: Token) -> int:
    return token.words if token.kind in (WORD, LINK_WORD) else 1


def _count_plain_words(tokens: Sequence[Token]) -> int:
    return sum(token.words for token in tokens if token.kind == WORD)


def _places(tokens: Sequence[Token]) -> list[str]:
    """Return each token's location relative to the page's article or content container.

    If an article has a headline and paragraphs, those without are treated as comments or teasers. So are link-only ones.
    """
    kinds = {
        (token.article, token.kind)
        for token in tokens
        if token.article and _size(token)
    }
    headline_articles = {
        article for article, kind in kinds if kind == "h1" and (article, "p") in kinds
    }
    articles = headline_articles or {article for article, kind in kinds if kind == WORD}
    for inside_mask in (
        [token.article in articles for token in tokens],
        [token.in_main for token in tokens],
    ):
        if any(
            is_inside and token.words for is_inside, token in zip(inside_mask, tokens)
        ):
            return [INSIDE if is_inside else OUTSIDE for is_inside in inside_mask]
    return [ANYWHERE] * len(tokens)


def _prior(kind: str) -> float:
    """Return the prior probability that a token of this kind belongs to the main text."""
    is_prose = kind == WORD or kind in INLINE_TAGS or kind in PROSE_TAGS
    return {"a": 0.6, LINK_WORD: 0.3, FURNITURE: 0.4}.get(
        kind, 0.9 if is_prose else 0.15
    )


def _apply_opening_tag_costs(scores: Sequence[float]) -> Sequence[float]:
    """Move each tag's cost onto the text run directly after it, so that a region's score includes its opening tag.

    Returns the original scores if none would remain positive, which can happen on pages with very few words.
    """
    adjusted = list(scores)
    for i in range(1, len(scores)):
        if scores[i - 1] < 0 < scores[i]:
            adjusted[i - 1 : i + 1] = 0.0, scores[i - 1] + scores[i]
    return adjusted if max(adjusted, default=0) > 0 else scores


def _expand_to_blocks(tokens: Sequence[Token], region: slice) -> slice:
    """Expand a region to block boundaries so that sentences are not truncated at a link."""
    start, stop = region.start, region.stop

    def is_inline(token: Token) -> bool:
        return token.kind in (WORD, LINK_WORD) or not token.text

    while 0 < start < stop and is_inline(tokens[start - 1]):
        start -= 1
    while start < stop < len(tokens) and is_inline(tokens[stop]):
        stop += 1
    return slice(start, stop)


def _expand_to_headline(tokens: Sequence[Token], region: slice) -> slice:
    """Expand a region that has no `h1` to include the preceding one, if only tags separate them.

    Headlines are too short to offset the cost of those tags on their own.
    """
    if any(token.kind == "h1" for token in tokens[region]):
        return region
    in_headline = False
    for i in reversed(range(region.start)):
        if tokens[i].kind == "h1":
            if in_headline:
                return slice(i, region.stop)
            in_headline = True
        elif tokens[i].words and not in_headline:
            break
    return region


def _tokens_to_text(tokens: Sequence[Token]) -> str:
    return " ".join("".join(token.text for token in tokens).split())


def _count_labelled(
    html: str, expected: str | None, counts: Counter[tuple[str, str, bool]]
) -> None:
    """Count a page's container names, its tags by location, and all its tokens (even boilerplate) under `ANYWHERE`."""
    tokens, hidden, containers = tokenize(
        html, ContentModel().is_furniture if expected is None else lambda name: False
    )
    locations = _places(tokens)
    if expected is None:
        is_main = [location == INSIDE for location in locations]
    else:
        expected = " ".join(expected.split())
        match_scores = [
            token.words * (1 if _tokens_to_text([token]) in expected else -1)
            for token in tokens
        ]
        region = range(len(tokens))[find_best_region(match_scores)]
        is_main = [i in region and match_scores[i] >= 0 for i in range(len(tokens))]
    if not any(is_main):
        return
    for token, location, label in zip(tokens, locations, is_main):
        for location_key in (
            {ANYWHERE} if token.kind in (WORD, LINK_WORD) else {ANYWHERE, location}
        ):
            counts[location_key, token.kind, label] += _size(token)
    for token in hidden:
        counts[ANYWHERE, token.kind, False] += _size(token)
    cum_main_words = list(
        accumulate(
            (token.words * label for token, label in zip(tokens, is_main)), initial=0
        )
    )
    for names, start, stop in containers:
        counts.update(
            (NAMED, name, cum_main_words[stop] > cum_main_words[start])
            for name in names
        )
