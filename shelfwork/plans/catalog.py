"""Relational reports and views over the seven tables. All string comparisons are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.counting import repeat_rows, union_by_name
from shelfwork.operators.division import count_missing, relational_divide
from shelfwork.operators.joins import lookup_join
from shelfwork.schema import TABLES, Tables


def books_missing_year(db: Tables) -> DataFrame:
    """Return books with a null publication year."""
    return db["book"].filter("first_publish_year IS NULL").select("book_id", "title")


def documents_missing_downloads(db: Tables) -> DataFrame:
    """Return documents with a null download count. Zero is not treated as missing."""
    return db["archive_document"].filter("downloads IS NULL").select("doc_id", "title")


def recent_books(db: Tables, since: int = 2010) -> DataFrame:
    """Return books first published in `since` or later."""
    return (
        db["book"]
        .filter(f"first_publish_year >= {since:d}")
        .select("book_id", "title", "first_publish_year")
    )


def restricted_books(db: Tables, since: int = 2000) -> DataFrame:
    """Return the view for low-privilege users, which excludes older books, cover keys and full-text flags."""
    return recent_books(db, since)


def archive_download_summary(db: Tables) -> DataFrame:
    """Count documents and sum downloads by ascending year. The total is null for a year with no download counts."""
    return (
        db["archive_document"]
        .groupBy("year")
        .agg(
            F.expr("count(*) AS num_docs"), F.expr("sum(downloads) AS total_downloads")
        )
        .orderBy(F.asc_nulls_last("year"))
    )


def editions_inner(db: Tables) -> DataFrame:
    """Inner join editions to their books."""
    return lookup_join(db["book_edition"], db["book"], "book_id").select(
        "book_id", "title", "edition_year"
    )


def editions_left(db: Tables) -> DataFrame:
    """Left join books to their editions. A book without editions appears once."""
    return union_by_name([editions_inner(db), _books_without_editions(db)])


def editions_full(db: Tables) -> DataFrame:
    """Full outer join books and editions: `editions_left` plus orphan editions, shown with a null `book_id`."""
    editions_df = lookup_join(
        db["book_edition"],
        db["book"].selectExpr("*", "book_id AS found"),
        "book_id",
        how="left",
    )
    return union_by_name(
        [
            editions_df.selectExpr("found AS book_id", "title", "edition_year"),
            _books_without_editions(db),
        ]
    )


def _books_without_editions(db: Tables) -> DataFrame:
    """Find books without editions separately, since an outer join that preserves books cannot split a skewed key."""
    edition_book_ids_df = db["book_edition"].select("book_id").distinct()
    return (
        db["book"]
        .join(edition_book_ids_df, "book_id", "anti")
        .select("book_id", "title")
    )


def editions_in_year(db: Tables, year: int = 2015) -> DataFrame:
    """Return the title of each edition published in `year`."""
    return editions_inner(db).filter(f"edition_year = {year:d}").drop("book_id")


def authors_of_recent_editions(db: Tables, after: int = 2010) -> DataFrame:
    """Return the title and author of books with an edition later than `after`, one row per authorship."""
    recent_book_ids_df = (
        db["book_edition"]
        .filter(f"edition_year > {after:d}")
        .select("book_id")
        .distinct()
    )
    authorship_df = lookup_join(
        db["book_author"],
        db["book"].join(recent_book_ids_df, "book_id", "semi"),
        "book_id",
    )
    return lookup_join(authorship_df, db["author"], "author_id").select(
        "title", "author_name"
    )


def titles_union(db: Tables) -> DataFrame:
    """Return the distinct titles found in either source."""
    return (
        db["book"]
        .select("title")
        .union(db["archive_document"].select("title"))
        .distinct()
    )


def titles_intersect(db: Tables) -> DataFrame:
    """Return the distinct titles found in both sources."""
    return _titles(db["book"]).join(_titles(db["archive_document"]), "title", "semi")


def titles_except(db: Tables) -> DataFrame:
    """Return the distinct book titles that are not in the archive."""
    return _titles(db["book"]).join(_titles(db["archive_document"]), "title", "anti")


def titles_exists(db: Tables) -> DataFrame:
    """Return book titles that are in the archive. Unlike `titles_intersect`, this keeps duplicates."""
    return _join_book_titles(db, "semi")


def titles_not_exists(db: Tables) -> DataFrame:
    """Return book titles that are not in the archive. Unlike `titles_except`, this keeps duplicates."""
    return _join_book_titles(db, "anti")


def _join_book_titles(db: Tables, how: str) -> DataFrame:
    """Pre-aggregate by title so each title is joined once, then expand back to one row per book."""
    title_counts_df = db["book"].groupBy("title").agg(F.expr("count(*) AS books"))
    return repeat_rows(
        title_counts_df.join(_titles(db["archive_document"]), "title", how), "books"
    )


def _titles(df: DataFrame) -> DataFrame:
    """Deduplicate titles before joining to avoid skew. Spark's set operators only deduplicate after the join."""
    return df.select("title").distinct()


def authors_of_every_book(db: Tables) -> DataFrame:
    """Count the catalog books that each author did not write, and flag authors who wrote every book."""
    authors_df = count_missing(
        db["author"], db["book_author"], db["book"], "author_id", "book_id"
    )
    return authors_df.selectExpr(
        "author_id",
        "author_name",
        "missing AS books_missing",
        "missing = 0 AS wrote_every_book",
    )


def authors_covering_years(db: Tables) -> DataFrame:
    """Return authors with a book in every publication year of the catalog. Null counts as one distinct year."""
    author_years_df = lookup_join(db["book_author"], db["book"], "book_id")
    return relational_divide(
        db["author"], author_years_df, db["book"], "author_id", "first_publish_year"
    ).select("author_name")


def authors_covering_titles(db: Tables) -> DataFrame:
    """For each title shared by several books, return the authors of all of them. These indicate duplicate entries."""
    duplicate_titles_df = (
        db["book"]
        .groupBy("title")
        .agg(F.expr("count(*) AS num_books"))
        .filter("num_books > 1")
    )
    author_title_counts_df = (
        lookup_join(db["book_author"].distinct(), db["book"], "book_id")
        .groupBy("title", "author_id")
        .agg(F.expr("count(*) AS num_books"))
    )
    covering_authors_df = lookup_join(
        author_title_counts_df, duplicate_titles_df, "title", "num_books", how="semi"
    )
    return lookup_join(covering_authors_df, db["author"], "author_id").select(
        "title", "author_id", "author_name", "num_books"
    )


def books_per_year(db: Tables) -> DataFrame:
    """Count books by publication year. Null years form their own group."""
    return db["book"].groupBy("first_publish_year").agg(F.expr("count(*) AS num_books"))


def books_per_year_after(db: Tables, after: int = 2000) -> DataFrame:
    """Count books by publication year, for years later than `after`."""
    return books_per_year(db).filter(f"first_publish_year > {after:d}")


def books_per_year_having(db: Tables, more_than: int = 1) -> DataFrame:
    """Return the publication years whose book count exceeds `more_than`."""
    return books_per_year(db).filter(f"num_books > {more_than:d}")


def books_per_author(db: Tables) -> DataFrame:
    """Count authorship rows per author, including authors with none. Authors with the same name are not merged."""
    book_counts_df = (
        db["book_author"].groupBy("author_id").agg(F.expr("count(*) AS books"))
    )
    authors_df = db["author"].join(book_counts_df, "author_id", "left")
    return authors_df.selectExpr("author_name", "coalesce(books, 0) AS books_written")


def books_at_peer_mean_year(db: Tables) -> DataFrame:
    """Return books whose publication year equals the mean year of their authors' books.

    Each book, including the one being compared, contributes to the mean once per shared author. Per-author sums
    can therefore be rolled up per book, which avoids a pairwise self-join.
    """
    dated_books_df = db["book"].filter("first_publish_year IS NOT NULL")
    author_totals_df = (
        lookup_join(db["book_author"], dated_books_df, "book_id")
        .groupBy("author_id")
        .agg(F.expr("sum(first_publish_year) AS years"), F.expr("count(*) AS peers"))
    )
    book_totals_df = (
        lookup_join(db["book_author"].distinct(), author_totals_df, "author_id")
        .groupBy("book_id")
        .agg(F.expr("sum(years) AS years"), F.expr("sum(peers) AS peers"))
    )
    books_at_mean_df = dated_books_df.join(book_totals_df, "book_id").filter(
        "decimal(first_publish_year) * peers = years"
    )
    return books_at_mean_df.select("title", "first_publish_year")


VIEWS = (recent_books, restricted_books, archive_download_summary)
REPORTS = (
    editions_inner,
    editions_left,
    editions_full,
    editions_in_year,
    books_missing_year,
    documents_missing_downloads,
    books_per_year,
    books_per_year_after,
    books_per_year_having,
    authors_of_recent_editions,
    books_per_author,
    books_at_peer_mean_year,
    titles_union,
    titles_intersect,
    titles_except,
    titles_exists,
    titles_not_exists,
    authors_covering_years,
    authors_of_every_book,
    *VIEWS,
)
REPORTED_TABLES = ("author", "book", "book_author", "book_edition", "archive_document")


def register_view(name: str, df: DataFrame) -> DataFrame:
    """Register `df` as the temporary view `name`, replacing any existing view with that name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def register_sql_views(db: Tables) -> None:
    """Register the three views, and whichever of the seven tables are in `db`, for use in `spark.sql`."""
    for name in TABLES:
        if name in db:
            register_view(name, db[name])
    for view in VIEWS:
        register_view(view.__name__, view(db))
