"""Tests for approximate queries and ML models: error bounds, held-out accuracy and target leakage."""

import json
import math
import random
from collections import Counter, defaultdict
from statistics import fmean, pstdev

import pytest

from shelfwork import open_tables
from shelfwork.jobs import learn
from shelfwork.learning import popularity, subjects, years
from shelfwork.learning.topics import discover_topics
from shelfwork.queries import downloads, learning, linking
from shelfwork.schema import TABLES
from shelfwork.sources.tables import only
from tests import one_by_one
from tests.samples import make_batch
from tests.support import write_data_dir, make_df, read, run_sql


@pytest.fixture
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(params=["awkward", "sf0.1"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


def test_approx_active_documents_are_within_five_percent(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        """SELECT coalesce(month, 'all'), count(DISTINCT doc_id)
        FROM (SELECT strftime(last_access_date, '%Y-%m') AS month, doc_id FROM archive_stats)
        WHERE doc_id IS NOT NULL GROUP BY ROLLUP (month)""",
    )
    estimates = dict(downloads.approx_active_documents(spark, data_dir).collect())
    assert estimates == pytest.approx(dict(exact), rel=0.05)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    groups = defaultdict(list)
    for row in read(data_dir, "archive_document"):
        if row["downloads"] is not None:
            groups[row["language"]].append(row["downloads"])
    estimates = downloads.approx_download_quantiles(spark, data_dir).collect()
    assert {row.language: row.num_docs for row in estimates} == {
        name: len(group) for name, group in groups.items()
    }
    for language, num_docs, *values in estimates:
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            min_rank = math.floor((quantile - 0.001) * num_docs)
            max_rank = math.ceil((quantile + 0.001) * num_docs) + 1
            assert value in sorted(groups[language])[max(min_rank - 1, 0) : max_rank]


@pytest.mark.parametrize("data", ["awkward", "sf0.01"])
def test_similar_title_links_have_perfect_precision_and_high_recall(
    spark, data, awkward_dir, medium_dir
):
    data_dir = awkward_dir if data == "awkward" else medium_dir
    books = {row["book_id"]: row["title"].lower() for row in read(data_dir, "book")}
    sorted_documents = sorted(
        (row["doc_id"], row["title"].lower())
        for row in read(data_dir, "archive_document")
    )
    documents = {
        doc_id: title
        for title, doc_id in {
            title: doc_id for doc_id, title in sorted_documents
        }.items()
    }
    similarities = one_by_one.find_similar_pairs(books, documents, 0.8)
    expected = {
        (book, doc, score)
        for (book, doc), score in similarities.items()
        if books[book] not in documents[doc]
    }

    actual = linking.link_by_similar_title(spark, data_dir).collect()
    assert set(actual) <= expected
    assert len(actual) == len(set(actual)) >= math.floor(0.95 * len(expected))


def get_subjects_by_identifier(data_dir):
    """Map each document identifier to the subjects of the batches that contain it."""
    _, batches = run_sql(
        data_dir,
        "SELECT subject, archive_body FROM harvest_batch WHERE json_valid(archive_body)",
    )
    subjects_by_identifier = defaultdict(set)
    for subject, body in batches:
        for record in json.loads(body).get("response", {}).get("docs", []):
            subjects_by_identifier[record.get("identifier")].add(subject)
    return subjects_by_identifier


def test_subject_classifier_meets_held_out_accuracy_threshold(
    spark, medium_dir, folder
):
    db = open_tables(spark, medium_dir)
    store = learn.classify_subjects(db["harvest_batch"], db["archive_document"], folder)
    predictions = dict(store["estimates"].collect())

    labels = get_subjects_by_identifier(medium_dir)
    documents = read(medium_dir, "archive_document")
    test_rows = [row for row in documents if row["identifier"] in labels]
    is_correct = [
        predictions[row["doc_id"]] in labels[row["identifier"]] for row in test_rows
    ]
    assert len(predictions) == len(documents) and all(predictions.values())
    assert store["evaluation"].first() == pytest.approx(
        (len(is_correct), fmean(is_correct))
    )
    assert fmean(is_correct) >= 0.7


def test_stored_documents_are_excluded_from_training(spark):
    documents_df = make_df(
        spark, "archive_document", [(1, "stored", "Moss"), (2, "other", "Stars")]
    )
    examples = [("stored", "Moss", None, "botany"), ("x", "STARS", "", "astronomy")]
    examples += [("y", None, "sea", "travel")] * 2
    labelled_df = make_df(
        spark, "identifier string, title string, subject string, label string", examples
    )
    assert dict(subjects.classify(labelled_df, documents_df).collect()) == {
        1: "travel",
        2: "astronomy",
    }
    assert dict(
        subjects.classify(
            labelled_df.filter("label = 'botany'"), documents_df
        ).collect()
    ) == {1: None, 2: None}


def test_download_estimates_outperform_mean_baseline(spark, medium_dir, folder):
    store = learn.estimate_downloads(spark, open_tables(spark, medium_dir), folder)
    estimates = {row.doc_id: row.log_downloads for row in store["estimates"].collect()}
    documents = read(medium_dir, "archive_document")
    targets = {
        row["doc_id"]: math.log1p(row["downloads"])
        for row in documents
        if row["downloads"] is not None
    }
    rmse = math.sqrt(
        fmean((estimates[doc_id] - target) ** 2 for doc_id, target in targets.items())
    )
    assert len(estimates) == len(documents)
    assert store["evaluation"].first() == pytest.approx(
        (len(targets), rmse, pstdev(targets.values()))
    )
    assert rmse <= 0.7 * pstdev(targets.values())


def test_most_year_estimates_are_within_ten_years(spark, medium_dir, folder):
    store = learn.estimate_years(spark, open_tables(spark, medium_dir), folder)
    estimates = {
        row.book_id: row.estimated_year for row in store["estimates"].collect()
    }
    true_years = {
        row["book_id"]: row["first_publish_year"] for row in read(medium_dir, "book")
    }
    within_tolerance = [
        abs(estimates[book_id] - year) <= 10
        for book_id, year in true_years.items()
        if year
    ]
    assert estimates.keys() == true_years.keys()
    assert store["evaluation"].first() == pytest.approx(
        (len(within_tolerance), fmean(within_tolerance))
    )
    assert fmean(within_tolerance) >= 0.8


@pytest.mark.parametrize(
    ("estimate", "table", "target"),
    [
        (popularity.estimate_downloads, "archive_document", "downloads"),
        (years.estimate_years, "book", "first_publish_year"),
    ],
)
def test_estimates_have_no_target_leakage(spark, awkward_dir, estimate, table, target):
    db = dict(only(open_tables(spark, awkward_dir), *TABLES))
    test_row, *other_rows = read(awkward_dir, table)
    variants = (
        make_df(spark, table, [test_row | {target: value}, *other_rows])
        for value in (None, 2**31 - 1)
    )
    runs = [
        dict(estimate(db | {table: variant_df}).drop("is_missing").collect())
        for variant_df in variants
    ]
    row_id = test_row[TABLES[table].id_column]
    assert runs[0][row_id] == pytest.approx(runs[1][row_id], abs=1e-9)
    assert runs[0] != pytest.approx(runs[1], abs=1e-9)
    assert all(0 <= value < math.inf for run in runs for value in run.values())


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(0)
    topic_terms = [
        [f"{topic}{n}" for n in range(8)] for topic in ("sea", "star", "moss")
    ]
    rows = [
        (n, "A handbook", ", ".join(rng.sample(topic_terms[n % 3], 3)))
        for n in range(150)
    ] + [(999, "", None)]
    documents_df = make_df(spark, "doc_id bigint, title string, subject string", rows)
    *assignments, empty_doc = sorted(
        discover_topics(documents_df, topics=3, iterations=6).collect()
    )
    assert empty_doc == (999, None, None, None)
    assert sorted(
        Counter((row.doc_id % 3, row.topic_id) for row in assignments).values()
    ) == [50, 50, 50]
    assert all(
        sorted(row.topic_terms.split(", ")) == topic_terms[row.doc_id % 3]
        for row in assignments
    )


def test_topic_model_recovers_topics_from_titles_and_assigns_outliers(spark):
    rng = random.Random(0)
    topic_terms = [[f"{topic}{n}" for n in range(8)] for topic in ("sea", "star")]
    titles = [
        f"The {' '.join(rng.sample(topic_terms[n % 2], 3))} {n}" for n in range(200)
    ]
    rows = [(n, title, "misc" if n < 2 else None) for n, title in enumerate(titles)] + [
        (999, "Unheard-of", None)
    ]
    documents_df = make_df(spark, "doc_id bigint, title string, subject string", rows)
    *assignments, outlier = sorted(
        discover_topics(documents_df, topics=2, iterations=6).collect()
    )
    assert sorted(
        Counter((row.doc_id % 2, row.topic_id) for row in assignments).values()
    ) == [100, 100]
    assert (
        len({row.topic_id for row in assignments}) == 2 and outlier.topic_id is not None
    )


def test_topics_meet_purity_threshold_against_search_subjects(spark, medium_dir):
    labels = get_subjects_by_identifier(medium_dir)
    subjects_by_doc_id = {
        row["doc_id"]: labels[row["identifier"]]
        for row in read(medium_dir, "archive_document")
    }
    subject_counts_by_topic = defaultdict(Counter)
    for row in learning.discover_document_topics(spark, medium_dir).collect():
        subject_counts_by_topic[row.topic_id].update(subjects_by_doc_id[row.doc_id])
    majority_count = sum(
        max(counts.values(), default=0) for counts in subject_counts_by_topic.values()
    )
    assert majority_count >= 0.7 * sum(map(bool, subjects_by_doc_id.values()))


def test_identity_resolution_merges_name_variants_but_not_distinct_authors(
    spark, tmp_path
):
    authorships = [
        ("K1", "AU1K", "Ada King"),
        ("K2", "AU2K", "Ben Lo"),
        ("K3", "AU3K", "Ben Lo"),
        ("K1", "AU1K", "AU1K"),
    ]
    names = [
        "Ada King",
        "ADA KING ",
        "AU1K",
        "AU2K",
        "Ben Lo",
        "Ben Lo",
        "AU4K",
        "AU5K",
        "?",
    ]
    data_dir = write_data_dir(
        tmp_path,
        harvest_batch=[
            make_batch(
                1,
                [],
                [
                    {"cover_edition_key": c, "author_key": [k], "author_name": [n]}
                    for c, k, n in authorships
                ],
            )
        ],
        author=list(enumerate(names, 1)),
        book=[(n, f"Title {n}", None, f"K{n}", False) for n in (1, 2, 3, 4)],
        book_author=[(3, 5), (4, 7), (4, 1)],
        archive_document=[
            (1, "a", "Notes", "King, Ada"),
            (2, "b", "Title 2", "Ben Lo"),
            (3, "c", "Title 4", "Ada King, Cy Oh"),
        ],
        book_archive_link=[(1, 2, 2), (2, 4, 3)],
    )
    records_by_identity = defaultdict(set)
    for row in learning.resolve_author_identities(spark, data_dir).collect():
        records_by_identity[row.identity, row.canonical_name].add(
            f"{row.kind} {row.source_id}"
        )
    assert records_by_identity == {
        ("key:AU1K", "Ada King"): {
            "author 1",
            "author 2",
            "author 3",
            "creator 1",
            "creator 3",
        },
        ("key:AU2K", "Ben Lo"): {"author 4", "creator 2"},
        ("key:AU3K", "Ben Lo"): {"author 5"},
        ("name:ben lo", "Ben Lo"): {"author 6"},
        ("key:AU4K", "Cy Oh"): {"author 7", "creator 3"},
        ("key:AU5K", None): {"author 8"},
        ("author:9", None): {"author 9"},
    }
