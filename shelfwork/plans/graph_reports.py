"""Reports on the property graph. Unlike in the relational reports, an empty or all-null sum is 0."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.joins import fan_out_join, lookup_join
from shelfwork.operators.ordering import top_per_group, top_rows
from shelfwork.operators.reach import compute_two_hop_reachability
from shelfwork.plans.graph import Graph
from shelfwork.sources.scratch import materialize


def books_in_year(graph: Graph, year: int = 1999) -> DataFrame:
    """Return books first published in `year`."""
    return (
        graph.nodes("Book")
        .filter(f"first_publish_year = {year:d}")
        .selectExpr("title", "first_publish_year")
    )


def count_fulltext_books(graph: Graph) -> DataFrame:
    """Return a single row with the number of books whose full text is available."""
    return (
        graph.nodes("Book")
        .filter("has_fulltext")
        .selectExpr("count(*) AS num_books_with_fulltext")
    )


def books_per_language(graph: Graph) -> DataFrame:
    """Count distinct books by edition language, highest count first. Null languages form their own group."""
    return (
        graph.follow("HAS_EDITION", "language")
        .select("book_id", "language")
        .distinct()
        .join(graph.nodes("Book"), "book_id")
        .groupBy("language")
        .agg(F.expr("count(*) AS num_books"))
        .orderBy(F.desc("num_books"), "language")
    )


def graph_download_summary(graph: Graph) -> DataFrame:
    """Count documents and sum downloads by year."""
    return (
        graph.nodes("ArchiveDocument")
        .groupBy("year")
        .agg(
            F.expr("count(*) AS num_docs"),
            F.expr("coalesce(sum(downloads), 0) AS total_downloads"),
        )
    )


def archive_copies(graph: Graph) -> DataFrame:
    """Return one row per book and linked document, with the document's identifier, language and downloads."""
    links_df = graph.expand(
        "LINKED_TO", source=["title"], target=["identifier", "language", "downloads"]
    )
    return links_df.select(
        "book_id", "title", "doc_id", "identifier", "language", "downloads"
    )


def _linked_books(graph: Graph) -> DataFrame:
    """Return books that have at least one link, with the `total_downloads` of their linked documents."""
    book_totals_df = (
        graph.follow("LINKED_TO", "downloads")
        .groupBy("book_id")
        .agg(F.expr("coalesce(sum(downloads), 0) AS total_downloads"))
    )
    return graph.nodes("Book").join(book_totals_df, "book_id")


def top_books_by_downloads(
    graph: Graph, after: int = 1950, limit: int = 5
) -> DataFrame:
    """Return the top books published later than `after`, ranked by downloads of their linked documents."""
    return ranked_books(graph, after, limit).drop("cover_edition_key")


def ranked_books(graph: Graph, after: int = 1950, limit: int = 5) -> DataFrame:
    """Return `top_books_by_downloads` with cover keys, which are stable across reloads. Ties go to the lower id."""
    books_df = _linked_books(graph).filter(f"first_publish_year > {after:d}")
    books_df = books_df.selectExpr(
        "book_id",
        "cover_edition_key",
        "title",
        "first_publish_year AS year",
        "total_downloads",
    )
    return top_rows(books_df, [F.desc("total_downloads"), "book_id"], limit)


def top_books_per_language(graph: Graph, limit: int = 5) -> DataFrame:
    """Return the most downloaded books per edition language. A book is ranked once in each of its languages."""
    book_languages_df = (
        graph.follow("HAS_EDITION", "language").select("book_id", "language").distinct()
    )
    candidates_df = lookup_join(book_languages_df, _linked_books(graph), "book_id")
    ranked_df = top_per_group(
        candidates_df, "language", [F.desc("total_downloads"), "book_id"], limit
    )
    return ranked_df.select("language", "rank", "book_id", "title", "total_downloads")


def author_download_reach(graph: Graph) -> DataFrame:
    """Count each author's books and distinct linked documents, and sum those documents' downloads."""
    authorship_df = graph.follow("WROTE")
    reachability = compute_two_hop_reachability(
        authorship_df.selectExpr("author_id AS src", "book_id AS via"),
        graph.follow("LINKED_TO").selectExpr("book_id AS via", "doc_id AS dst"),
    )
    author_totals_df = reachability.totals(
        graph.nodes("ArchiveDocument").selectExpr(
            "doc_id AS dst", "1 AS documents", "downloads"
        )
    )
    return (
        graph.nodes("Author")
        .join(
            authorship_df.groupBy("author_id").agg(F.expr("count(*) AS books")),
            "author_id",
            "left",
        )
        .join(
            author_totals_df.withColumnRenamed("src", "author_id"), "author_id", "left"
        )
        .selectExpr(
            "author_id",
            "name AS author_name",
            "coalesce(books, 0) AS num_books",
            "coalesce(documents, 0) AS num_documents",
            "coalesce(downloads, 0) AS total_downloads",
        )
    )


def link_coverage_by_decade(graph: Graph) -> DataFrame:
    """Count books per decade that have full text, a link, an exact archive title match, or neither text nor link."""
    linked_books_df = (
        graph.follow("LINKED_TO").selectExpr("book_id", "true AS linked").distinct()
    )
    archive_titles_df = (
        graph.nodes("ArchiveDocument")
        .selectExpr("title", "true AS in_archive")
        .distinct()
    )
    return (
        lookup_join(graph.nodes("Book"), archive_titles_df, "title", how="left")
        .join(linked_books_df, "book_id", "left")
        .groupBy(
            F.expr(
                "try_subtract(first_publish_year, pmod(first_publish_year, 10)) AS decade"
            )
        )
        .agg(
            F.expr("count(*) AS num_books"),
            F.expr("count_if(has_fulltext) AS fulltext_books"),
            F.expr("count(linked) AS linked_books"),
            F.expr("count(in_archive) AS exact_title_books"),
            F.expr(
                "count_if(NOT has_fulltext AND linked IS NULL) AS unavailable_books"
            ),
        )
    )


def monthly_book_downloads(graph: Graph) -> DataFrame:
    """Sum reported downloads by book and month. A document's downloads count in full for every linked book."""
    # Pre-aggregate reports to one row per document and month before joining to the links.
    document_totals_df = (
        graph.follow("HAS_STATS", "last_access_date", "daily_downloads")
        .groupBy("doc_id", F.expr("trunc(last_access_date, 'month') AS month_start"))
        .agg(F.expr("sum(daily_downloads) AS downloads"))
    )
    return (
        fan_out_join(
            materialize(document_totals_df, "months"),
            materialize(graph.expand("LINKED_TO"), "links"),
            "doc_id",
        )
        .groupBy("book_id", "month_start")
        .agg(
            F.expr("count(*) AS active_documents"),
            F.expr("coalesce(sum(downloads), 0) AS downloads"),
        )
    )
