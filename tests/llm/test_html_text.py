"""Tests for HTML main-content extraction. All pages are synthetic."""

import time

import pytest
from hypothesis import given, strategies
from pyspark.sql import functions as F

from shelfwork.llm.html_text import (
    ANYWHERE,
    LINK_WORD,
    WORD,
    ContentModel,
    find_best_region,
    extract_main_text,
    train_content_model,
)
from tests.llm.samples import generate_prose

FIRST, SECOND, ASIDE = (
    " ".join(generate_prose("sv", 60, seed).split()) for seed in range(3)
)
BODY = f"<h1>A  title</h1><p>{FIRST}<p>Tom &amp; <b>Je</b>rry&#33;\n <a href='/x?a>b'>See</a></p><p>{SECOND}</p><p>End."
MAIN_TEXT = f"A title {FIRST} Tom & Jerry! See {SECOND} End."
HEAD = "<!DOCTYPE html><head><title>Site</title><style>p{}</style><script>var t='</p><p>no';</script></head>"
LINKS = "<ul>" + "<li><a href='/'>Some link</a></li>" * 8 + "</ul>"

TITLE = BODY[: BODY.index("<p>")]
PARAGRAPHS = BODY[BODY.index("<p>") :]
REPLIES = "<section>" + f"<article><p>{ASIDE}</p></article>" * 3 + "</section>"

LAYOUTS = {
    "landmarks": f"""{HEAD}<header><h1>Site</h1>{LINKS}</header><nav>{LINKS}</nav><main><article>{BODY}</article>
        <section><article><p>{ASIDE}</p></article></section></main>""".replace(
        "<section>", "<section id=comments>"
    )
    + f"<aside><p>{ASIDE}</p></aside><div><p>{ASIDE}</p></div><footer>{ASIDE}</footer>",
    "named boxes": f"""{HEAD}<body class="has-sidebar menu"><div class="cookieNotice">{ASIDE}</div>
        <div id="header">{LINKS}</div><div class="post with-comments">{BODY}</div>
        <div class="comment"><p>{ASIDE}</p></div><div class='right sidebar'><p>{ASIDE}</div><form>{ASIDE}</form>""",
    "nameless boxes": f"""{HEAD}<div><div>{LINKS}</div><div>Buy it now</div></div><div><div>{BODY}</div></div>
        <div><div>{LINKS}</div><div>All rights reserved</div></div>""",
    "a box for each line": f"""<div id="main-menu">{LINKS}</div><div>{ASIDE}</div><div class="entry">
        <div class="entry-header">A title</div>{BODY.partition("</h1>")[2].replace("<p>", "<div><div>")}""",
    "table": f"<table><tr><td>{LINKS}</td><td>{BODY}</td><td>{LINKS}</td></tr><tr><td>All rights reserved</table>",
    "one big form": f"<FORM><DIV>{LINKS}</DIV><ARTICLE>{BODY}</ARTICLE><!-- <p>{ASIDE}</p> --></FORM>",
    "advert inside": f"<article>{BODY.replace('<p>Tom', f'<div class=ad><p>{ASIDE}</div><p>Tom')}</article>",
    "wrapper named after its sidebar": f"""<div class="page sidebar-right"><header><h1>Site</h1></header>
        <div class="content-sidebar-wrap"><div>{BODY}</div><div class="sidebar"><p>{ASIDE}</div></div></div>""",
    "form without an article": f"<form><div>{LINKS}</div><div id=content>{BODY}</div><button>Go</button></form>",
    "article that allows comments": f"<article class='post comments-open'>{BODY}</article><footer>{ASIDE}</footer>",
    "headlines in furniture": f"""<div class=banner><h1>Site</h1></div><div>{BODY}</div>
        <div class=comments><h1>Comments</h1>{REPLIES * 3}</div>""",
    "nameless replies inside": f"<article>{BODY}{REPLIES}</article>",
    "nameless replies after": f"<main><article>{BODY}</article>{REPLIES}</main>",
    "teasers as articles": f"<div class=story>{BODY}</div><div><article> <a href=/>Read this</a> </article></div>",
    "header of a post": f"<header>Site</header><div class=post><header>{TITLE}</header>{PARAGRAPHS}</div>",
    "boxed headline": f"<div>{LINKS}</div><div>{TITLE}</div><div class=ad>{ASIDE}</div><div>{PARAGRAPHS}</div>",
    "empty drawing": f"<article><svg/>{BODY}</article>",
    "cut off": f"{HEAD}<nav>{LINKS}</nav><article>{BODY}<img src='unfinished",
}


def make_pages_df(spark, pages):
    return spark.createDataFrame([(page,) for page in pages], "html string")


@given(strategies.lists(strategies.integers(-5, 5), max_size=12))
def test_find_best_region_returns_maximum_subarray(scores):
    max_sum = max(
        sum(scores[start:stop])
        for start in range(len(scores) + 1)
        for stop in range(start, len(scores) + 1)
    )
    assert sum(scores[find_best_region(scores)]) == max_sum


def test_find_best_region_returns_first_region_on_tie():
    assert find_best_region([2, -5, 2]) == slice(0, 1)


@pytest.fixture(scope="module")
def trained(spark):
    return train_content_model(
        make_pages_df(spark, [LAYOUTS["landmarks"]] * 50 + [None, "unlabelled"])
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_main_text(layout, trained):
    assert trained.extract(LAYOUTS[layout]) == MAIN_TEXT
    # The model needs labelled pages to learn that article boundaries outweigh adjacent prose with no class or id.
    needs_training = layout in (
        "landmarks",
        "a box for each line",
        "nameless replies inside",
        "nameless replies after",
    )
    assert (ContentModel().extract(LAYOUTS[layout]) == MAIN_TEXT) != needs_training


CELLS = "<table>" + "<tr><td>1</td><td>2</td><td></td></tr>" * 6 + "</table>"
SECTIONS = "<section id=related-work><p>Few tried.</section><section id=social-impact><p>None.</section>"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            '<article><p>It closed at <span class="share-price ad">42</span> today.</article>',
            "It closed at 42 today.",
        ),
        (
            f"<article><h1>Paper</h1><p>{FIRST}</p>{SECTIONS}</article>",
            f"Paper {FIRST} Few tried. None.",
        ),
        (
            f'<article class="post comments-open"><h2>Notes</h2><p>{FIRST}</article>',
            f"Notes {FIRST}",
        ),
        (
            f"<div><p>{FIRST}</p>{CELLS}<p>The end.</p></div><div>{LINKS}</div>",
            f"{FIRST}{' 1 2' * 6} The end.",
        ),
    ],
    ids=["named span", "named sections", "named article", "table"],
)
def test_preserves_article_content_with_boilerplate_like_attributes_or_tables(
    trained, page, text
):
    assert trained.extract(f"<nav>{LINKS}</nav>{page}<footer>{ASIDE}</footer>") == text


def test_prefers_short_article_over_longer_text_in_plain_div(trained):
    assert (
        trained.extract(
            f"<article><p>Closed today.</article><div><p>{FIRST} {ASIDE}</div>"
        )
        == "Closed today."
    )
    assert trained.extract("<div>Closed today.</div>") == "Closed today."


def test_training_learns_boilerplate_class_names(spark):
    page = f"<div class=werbung><p>{ASIDE} {SECOND}</div><div class=notice><p>{FIRST}</div>"
    labelled_df = spark.createDataFrame(
        [(page, FIRST)] * 100, "html string, label string"
    )
    assert ContentModel().extract(page) == f"{ASIDE} {SECOND}"
    assert train_content_model(labelled_df, main_text="label").extract(page) == FIRST


def test_heading_anchors_and_highlighted_code_are_not_boilerplate(trained):
    code_block = '<pre><code>x = 1 <span class="token comment"># one</span><span hidden>Copy</span></code></pre>'
    page = f'<article><p>{FIRST}<h2 id="related-work">Related work</h2>{code_block}<h2 class="ad">Buy</h2><p>{SECOND}'
    assert trained.extract(page) == f"{FIRST} Related work x = 1 # one {SECOND}"


@pytest.mark.parametrize(
    "site", ["<div class=banner><h1>Site</h1></div>", "<div><h1>Site</h1></div>"]
)
def test_site_name_is_not_used_as_fallback_headline(site, trained):
    assert trained.extract(f"{site}<article><p>{FIRST}</article>") == FIRST


def test_training_learns_positive_word_weights_and_negative_tag_weights(trained):
    assert all(
        (trained.weight(*key) > 0) == (key[1] in (WORD, LINK_WORD))
        for key in trained.counts
    )
    assert (
        trained.weight(ANYWHERE, "div")
        < ContentModel().weight(ANYWHERE, "div")
        < trained.weight(ANYWHERE, "p")
    )


def test_training_learns_layout_misclassified_by_priors(spark):
    def make_labelled_page(seed):
        lines = [
            " ".join(generate_prose("ka", 4, 10 * seed + line_index).split())
            for line_index in range(9)
        ]
        return "".join(
            f"<div>{line}</div>" for line in lines
        ) + "<hr><p>Our own shop</p>", " ".join(lines)

    labelled_df = spark.createDataFrame(
        [*map(make_labelled_page, range(60)), ("<p>x", None)],
        "html string, label string",
    )
    page, expected = make_labelled_page(99)
    assert ContentModel().extract(page) != expected
    assert train_content_model(labelled_df, main_text="label").extract(page) == expected


def test_handles_edge_cases_column_collisions_and_empty_input(spark, trained):
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>only a menu</nav>", ""),
        ("1 < 2 &gt; 0 &unknown; &lt;b&gt;", "1 < 2 > 0 &unknown; <b>"),
        ("</div></article><p>a<br>b</i></p><p>c&nbsp;d", "a b c d"),
        ("<p>a b</p></div></article><p>c d e", "c d e"),
        *[
            (
                "<article>" + "<p>many words here</p>" * 60_000,
                " ".join(["many words here"] * 60_000),
            )
        ]
        * 2,
    ]
    pages_df = make_pages_df(spark, [page for page, _ in cases]).withColumn(
        "text", F.lit(0)
    )
    assert [row.text for row in extract_main_text(pages_df, trained).collect()] == [
        text for _, text in cases
    ]
    empty_df = make_pages_df(spark, [])
    assert extract_main_text(empty_df, train_content_model(empty_df)).collect() == []


@pytest.mark.parametrize(
    "piece",
    ["<", "<a ", "<a x='", "<div>", "</b>", "<!--", "<script>", "<b><p>", "<form><h1>"],
)
def test_malformed_html_is_parsed_in_linear_time(piece):
    start_time = time.process_time()
    ContentModel().extract(piece * 100_000)
    assert time.process_time() - start_time < 10
