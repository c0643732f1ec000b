"""Test the predefined queries against the generated tables."""

import hashlib
import html
import re
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfwork.llm import queries, queries_sql
from shelfwork.llm.html_text import ContentModel, train_content_model
from tests.llm.by_hand import (
    compute_degrees_and_components,
    find_similar_text_pairs,
    find_similar_vector_pairs,
    compute_water_filling_targets,
    whiten_with_svd,
)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def sql(data_dir):
    connection = duckdb.connect()
    for name in ("documents", "pages", "embeddings", "labels", "benchmark"):
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return lambda statement: sorted(connection.sql(statement).fetchall())


@pytest.fixture(scope="module")
def texts(sql):
    return dict(sql("SELECT doc_id, text FROM documents"))


@pytest.fixture
def run(spark, data_dir):
    return lambda query: sorted(query(spark, data_dir).collect())


def test_document_quality(run, sql):
    rows = run(queries.document_quality)
    assert [row[:7] for row in rows] == sql(queries_sql.BASE_QUALITY_MEASURES)
    labels = dict(sql("SELECT doc_id, quality FROM labels"))
    verdicts = [
        (labels[row.doc_id], row.kept)
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert all(kept for is_high_quality, kept in verdicts if is_high_quality)
    assert (
        np.mean([kept for is_high_quality, kept in verdicts if not is_high_quality])
        < 0.2
    )


def test_token_counts_and_files(run, texts, library_ids):
    ids_by_doc = {doc_id: library_ids(text) for doc_id, text in texts.items()}
    expected_counts = [
        (doc_id, len(texts[doc_id].encode()), len(ids), len(ids) > 1024)
        for doc_id, ids in ids_by_doc.items()
    ]
    assert run(queries.token_counts) == expected_counts
    offsets = accumulate((len(ids) + 1 for ids in ids_by_doc.values()), initial=0)
    assert run(queries.token_file_contents) == [
        (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4")))
        for (doc_id, ids), offset in zip(ids_by_doc.items(), offsets)
    ]


def article(page):
    return " ".join(
        html.unescape(
            re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0])
        ).split()
    )


def test_trained_model_extracts_articles_from_held_out_pages_without_semantic_tags(
    spark, data_dir, sql
):
    model = train_content_model(
        queries.read_table(spark, data_dir, "pages").filter("page_id % 2 = 0")
    )
    pages = [
        page for _, page in sql("SELECT page_id, html FROM pages WHERE page_id % 2 = 1")
    ]
    stripped_pages = [
        re.sub(
            r"<(/?)(?:article|aside|div|footer|header|main|nav)\b[^>]*>",
            r"<\1div>",
            page,
        )
        for page in pages
    ]

    def compute_exact_match_rate(content_model):
        return np.mean(
            [
                content_model.extract(stripped) == article(page)
                for stripped, page in zip(stripped_pages, pages)
            ]
        )

    assert (
        compute_exact_match_rate(ContentModel()) < 0.8
        and compute_exact_match_rate(model) > 0.95
    )


def test_page_texts(run, sql):
    pages = sql("SELECT page_id, url, html FROM pages")
    assert run(queries.page_texts) == [
        (page_id, url, article(page), len(article(page)))
        for page_id, url, page in pages
    ]


def test_document_languages(run, sql):
    languages = dict(sql("SELECT doc_id, lang FROM documents"))
    rows = run(queries.document_languages)
    assert [row.held_out for row in rows] == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in languages
    ]
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_url_verdicts(run, sql):
    rows = run(queries.url_verdicts)
    assert [(*row[:4], row.rule and row.verdict) for row in rows] == sql(
        queries_sql.LISTED_URL_VERDICTS
    )


def test_mined_rules_allow_and_block_given_enough_labelled_urls(spark, data_root):
    unlisted = (
        queries.url_verdicts(spark, str(data_root / "sf0.1"))
        .filter("rule IS NULL")
        .collect()
    )
    decisions = {(row.mined_rule is not None, row.verdict) for row in unlisted}
    assert decisions == {(True, "allow"), (True, "block"), (False, "allow")}


def test_piece_round_trips(run, texts, processor):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert run(queries.piece_round_trips) == [
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(processor.decode(ids)),
        )
        for doc_id, ids in zip(texts, processor.encode(list(texts.values())))
    ]


def test_duplicates(run, sql, texts):
    actual = {
        row.doc_id: (row.n_links, row.class_id)
        for row in run(queries.document_duplicates)
    }
    assert actual == compute_degrees_and_components(
        texts, find_similar_text_pairs(texts)
    )
    vectors = sql("SELECT vec_id, embedding, label FROM embeddings")
    actual = {
        row.vec_id: (row.n_links, row.component_id)
        for row in run(queries.embedding_duplicates)
    }
    assert actual == compute_degrees_and_components(
        [row[0] for row in vectors], find_similar_vector_pairs(vectors)
    )


def test_source_mix(run, sql):
    rows = run(queries.source_mix)
    assert [row[:3] for row in rows] == sql(queries_sql.DOCUMENT_AND_SOURCE_SIZES)
    for source, target in compute_water_filling_targets(
        {row.source: row.source_size for row in rows}
    ).items():
        assert sum(row.taken for row in rows if row.source == source) == pytest.approx(
            float(target), rel=0.03
        )


def test_whitened_embeddings(run, sql):
    rows = run(queries.whitened_embeddings)
    assert sorted({(row.vec_id, row.n, row.deviation) for row in rows}) == sql(
        queries_sql.EMBEDDING_DEVIATIONS
    )
    expected, explained_variance = whiten_with_svd(
        [vector for _, vector in sql("SELECT vec_id, embedding FROM embeddings")], 16
    )
    assert [row.component for row in rows] == list(range(1, 17)) * len(expected)
    assert np.reshape([row.whitened for row in rows], expected.shape) == pytest.approx(
        expected, abs=1e-8
    )
    assert [row.explained for row in rows[:16]] == pytest.approx(explained_variance)
    assert (
        len({row.identity_error for row in rows}) == 1
        and rows[0].identity_error < 1e-12
    )


def test_byte_bpe_round_trips(run, texts, rank_library, ranks_path):
    encoded = rank_library(ranks_path).encode_ordinary_batch(list(texts.values()))
    assert run(queries.byte_bpe_round_trips) == [
        (
            doc_id,
            len(ids),
            hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for (doc_id, text), ids in zip(texts.items(), encoded)
    ]


def test_benchmark_matches(run, sql):
    assert run(queries.benchmark_matches) == sql(queries_sql.BEST_DOCUMENTS_PER_ITEM)


@pytest.mark.parametrize(
    "query", [queries.whitened_embeddings, queries.byte_bpe_round_trips]
)
def test_empty_input_returns_no_rows(spark, data_dir, tmp_path, query):
    for name in ("documents", "embeddings"):
        pq.write_table(
            pq.read_schema(f"{data_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert query(spark, str(tmp_path)).collect() == []
