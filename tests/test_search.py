"""Tests for tokenization and the full-text index."""

import math
import random
from collections import Counter

import pytest
import regex
from pyspark.sql.classic.dataframe import DataFrame

from shelfwork import open_tables
from shelfwork.functions.text import tokenize
from shelfwork.jobs import index
from shelfwork.plans import linking, search
from tests.samples import TITLES
from tests.support import (
    to_multiset,
    write_data_dir,
    get_final_plan,
    make_df,
    count_scanned_rows,
)

DOCUMENT_SCHEMA = "doc_id bigint, title string, subject string"


def test_tokenization_matches_python_regex_on_full_texts(spark):
    titles = [*TITLES, "b a b " * 20_000 + "last"]
    tokenized = [regex.findall(r"[\p{L}\p{N}]+", title.lower()) for title in titles]
    assert [tokenize(title) for title in titles] == tokenized
    expected = [
        ("title", term, doc_id, tf, len(tokens))
        for doc_id, tokens in enumerate(tokenized)
        for term, tf in Counter(tokens).items()
    ]
    assert to_multiset(
        search.term_frequencies(make_df(spark, DOCUMENT_SCHEMA, enumerate(titles)))
    ) == to_multiset(expected)


def described(text_index):
    """Return an index's postings, texts, search results and field statistics as multisets for comparison."""
    doc_ids_df = text_index.postings().sparkSession.range(20).toDF("doc_id")
    search_dfs = [text_index.search("moss history sea", limit) for limit in (2, 1_001)]
    search_dfs += map(text_index.search, ("moss", "sea"))
    result_dfs = (text_index.postings(), text_index.texts(doc_ids_df), *search_dfs)
    return [
        to_multiset(df) for df in (*result_dfs, text_index.tables["field_statistics"])
    ]


def test_refresh_appends_only_changes_and_matches_full_rebuild(spark, tmp_path):
    existing = [
        (1, "Sea maps", "history"),
        (2, "Moss", "botany"),
        (3, "Stars", "history"),
    ]
    incoming = [(1, "MAPS, sea", "history"), (2, "Moss moss", None), (4, "History", "")]
    index_dir = str(tmp_path / "refreshed")
    [initial_path] = index.build_text_index(
        make_df(spark, DOCUMENT_SCHEMA, existing), index_dir, buckets=3
    ).tables.paths("postings")
    refreshed = index.refresh_text_index(
        make_df(spark, DOCUMENT_SCHEMA, incoming), index_dir
    )
    assert to_multiset(refreshed.tables["last_changes"]) == to_multiset(
        [
            ("title", "moss", 2, 1, 2),
            ("subject", "botany", 2, 1, 0),
            ("title", "history", 4, 0, 1),
        ]
    )
    retained_path, appended_path = refreshed.tables.paths("postings")
    assert (
        retained_path == initial_path and spark.read.parquet(appended_path).count() == 4
    )
    rebuilt = index.build_text_index(
        make_df(spark, DOCUMENT_SCHEMA, [*incoming, existing[2]]),
        str(tmp_path / "new"),
        buckets=3,
    )
    assert described(refreshed) == described(rebuilt)

    rerun_tables = index.refresh_text_index(
        make_df(spark, DOCUMENT_SCHEMA, incoming), index_dir
    ).tables
    assert rerun_tables["last_changes"].isEmpty()
    assert rerun_tables.paths("postings") == [retained_path, appended_path]


def test_case_folding_is_unaffected_by_turkish_locale(spark, tmp_path):
    titles = [*TITLES, "HISTORY é", "İSTANBUL ıI"]
    books = list(enumerate(titles))
    documents = [{"doc_id": n, "title": t, "subject": t} for n, t in enumerate(titles)]
    db = open_tables(
        spark, write_data_dir(tmp_path, book=books, archive_document=documents)
    )
    java_locale = spark._jvm.java.util.Locale
    original_locale = java_locale.getDefault()
    for locale_class in (java_locale, spark._jvm.com.ibm.icu.util.ULocale):
        locale_class.setDefault(locale_class("tr"))
    try:
        assert db["book"].filter("lower(title) = 'hıstory é'").count() == 1
        links = to_multiset(
            linking.title_links_to_all_documents(db).select("book_id", "doc_id")
        )
        tags = {
            row.tag for row in search.subject_facets(db["archive_document"]).collect()
        }
        terms = {
            row.term
            for row in search.term_frequencies(db["archive_document"]).collect()
        }
    finally:
        java_locale.setDefault(original_locale)
    assert links == to_multiset(
        (a, b)
        for a, book in books
        for b, document in books
        if book.lower() in document.lower()
    )
    assert tags == {title.strip(" ").lower() for title in titles} - {""}
    assert terms == {term for title in titles for term in tokenize(title)}


@pytest.fixture(scope="module")
def text_index(spark, awkward_dir, tmp_path_factory):
    index_dir = str(tmp_path_factory.mktemp("index"))
    index.build_text_index(
        open_tables(spark, awkward_dir)["archive_document"], index_dir
    )
    return index.open_text_index(spark, index_dir)


def test_batch_search_matches_individual_searches(spark, text_index, monkeypatch):
    queries = ["History history at SEA", "it's \\ ΟΔΟΣ", "absent", "?!"]
    individual_hits = [
        (query, *hit)
        for query in queries
        for hit in text_index.search(query, 4).collect()
    ]
    expected = to_multiset(
        (query, rank, doc_id, score)
        for query, rank, doc_id, _, _, score in individual_hits
    )
    assert len(expected) == 8

    queries_df = make_df(spark, "query string", [(query,) for query in queries * 2])
    assert to_multiset(text_index.search_many(queries_df, 4)) == expected
    monkeypatch.setattr(search, "MAX_PUSHED_VALUES", 2)
    assert to_multiset(text_index.search_many(queries_df, 4)) == expected


def test_search_prunes_partitions_and_pushes_down_term_filter(spark, text_index):
    plan = get_final_plan(
        text_index.search_many(make_df(spark, "query string", [("History",)]))
    )
    assert regex.search(r"PartitionFilters: \[[^\]]*bucket#\d+ = \d", plan)
    assert "EqualTo(term,history)" in plan


def generate_documents(doc_ids, seed):
    """Generate short titles and subjects with Zipf-distributed words, keyed by document ID."""
    rng = random.Random(seed)
    words = [f"w{number}" for number in range(300)]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    return {
        doc_id: [
            " ".join(rng.choices(words, weights, k=rng.randint(0, max_words)))
            for max_words in (7, 4)
        ]
        for doc_id in doc_ids
    }


def rank_brute_force(documents, query, limit=10):
    scores = Counter()
    for field in (0, 1):
        tokens = {
            doc_id: texts[field].split()
            for doc_id, texts in documents.items()
            if (texts[field] or "").strip()
        }
        mean_length = sum(map(len, tokens.values())) / len(tokens)
        for term in set(query.split()):
            counts = {
                doc_id: words.count(term)
                for doc_id, words in tokens.items()
                if term in words
            }
            idf = math.log(1 + (len(tokens) - len(counts) + 0.5) / (len(counts) + 0.5))
            for doc_id, tf in counts.items():
                scores[doc_id] += (
                    idf
                    * tf
                    / (tf + 1.2 * (0.25 + 0.75 * len(tokens[doc_id]) / mean_length))
                )
    top_hits = sorted((-round(score, 6), doc_id) for doc_id, score in scores.items())[
        :limit
    ]
    return [
        (rank, doc_id, *documents[doc_id], -score)
        for rank, (score, doc_id) in enumerate(top_hits, 1)
    ]


def make_documents_df(spark, documents):
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, *texts) for doc_id, texts in documents.items()],
    )


@pytest.fixture(scope="module")
def large_indexes(spark, tmp_path_factory):
    """Return (index, documents) pairs before and after a refresh that removes top hits and changes field statistics."""
    index_dir = str(tmp_path_factory.mktemp("large-index"))
    documents = generate_documents(
        [*range(-100, 60_000), *range(2**40, 2**40 + 500)], seed=1
    )
    # A third of the documents have identical text, so their scores tie.
    documents |= {doc_id: ["report", "w7"] for doc_id in range(0, 60_000, 3)}
    updates = {
        doc_id: [title, f"{subject} " * 9]
        for doc_id, (title, subject) in generate_documents(range(900), 2).items()
    }
    updates |= {hit[1]: [None, "gone"] for hit in rank_brute_force(documents, "w0", 7)}
    updates |= {70_000: ["w1 w1 w1", "w1 w1"], 4: [documents[4][0], "w0 w0 w0 w0"]}
    initial_index = index.build_text_index(
        make_documents_df(spark, documents), index_dir, buckets=4
    )
    return [
        (initial_index, documents),
        (
            index.refresh_text_index(make_documents_df(spark, updates), index_dir),
            documents | updates,
        ),
    ]


QUERIES = [
    "w0",
    "w1",
    "report",
    "w299",
    "w0 w1",
    "w0 w299 absent",
    "report w7 w3 w40",
    "gone",
]


def test_batch_search_matches_brute_force(spark, large_indexes):
    text_index, documents = large_indexes[1]
    hits = [
        (query, *hit) for query in QUERIES for hit in rank_brute_force(documents, query)
    ]
    actual_df = text_index.search_many(
        make_df(spark, "query string", [(query,) for query in QUERIES])
    )
    assert to_multiset(actual_df) == to_multiset(
        (query, rank, doc_id, score) for query, rank, doc_id, _, _, score in hits
    )


@pytest.mark.parametrize("query", QUERIES)
def test_search_with_block_skipping_matches_brute_force(large_indexes, query):
    for text_index, documents in large_indexes:
        assert text_index.search(query).collect() == rank_brute_force(documents, query)


@pytest.fixture
def read(monkeypatch):
    """Count the rows scanned per stored table across DataFrame.collect() calls."""
    counts = Counter()
    original_collect = DataFrame.collect

    def collect_and_count(df):
        result = original_collect(df)
        counts.update(count_scanned_rows(df))
        return result

    monkeypatch.setattr(DataFrame, "collect", collect_and_count)
    return counts


@pytest.mark.parametrize("query", ["report", "w7", "w299"])
def test_single_term_search_scans_bounds_but_not_postings(large_indexes, query, read):
    text_index, documents = large_indexes[0]
    assert text_index.search(query).collect() == rank_brute_force(documents, query)
    assert read["bounds"] > 0 == read["postings"]


@pytest.mark.parametrize("limit", [1, 3, 10, 11, 25])
def test_top_k_ranks_lower_scoring_and_tied_documents_correctly(spark, folder, limit):
    documents = {doc_id: ["moss" + " sea" * doc_id, "sea"] for doc_id in range(1, 6)}
    documents |= {doc_id: ["sea", "moss fern"] for doc_id in range(6, 30)}
    text_index = index.build_text_index(make_documents_df(spark, documents), folder)
    for query in ("moss", "fern"):
        assert text_index.search(query, limit).collect() == rank_brute_force(
            documents, query, limit
        )


# Score bounds summed over several terms prune fewer rows, and none for the last query. Even then, few are read twice.
@pytest.mark.parametrize(
    ("query", "share"),
    [("w0", 0.25), ("report", 0.25), ("w0 w299", 0.9), ("report w7", 1.25)],
)
def test_search_limits_scanned_postings_and_documents(
    large_indexes, query, share, read
):
    text_index, documents = large_indexes[0]
    assert len(text_index.search(query).collect()) == 10
    assert (
        0
        < read["postings"] + read["bounds"]
        < share * text_index.postings(query.split()).count()
    )
    assert 0 < read["documents"] < len(documents) / 5


def test_hit_ids_are_pushed_down_to_document_scan(large_indexes):
    text_index, _ = large_indexes[0]
    plan = get_final_plan(text_index.search("report", limit=2))
    assert "In(doc_id, [0,3])" in plan and "Exchange" not in plan
    assert text_index.search("report", limit=0).collect() == []
