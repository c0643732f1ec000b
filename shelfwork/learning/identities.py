"""Entity resolution that assigns one identity per person across author rows and archive creator strings.

A person can have three kinds of *mention*: author rows with their name, an author row named after their catalog
key, and a document's creator field. Catalog keys are the strongest evidence, so:

1. Each key is assigned the name it is most often paired with in harvested records. The fallback is a creator
   of the documents linked to the key's books who does not match any co-author.
2. A name that maps to a single key resolves to that key's identity, regardless of spelling variant.
3. A name shared by several keys resolves to the key it has a book in common with. Otherwise it remains a separate
   identity, so that people who are distinct in the catalog are never merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.functions import text
from shelfwork.operators.counting import union_by_name
from shelfwork.operators.joins import lookup_join
from shelfwork.plans.linking import get_stored_link_pairs
from shelfwork.schema import Tables
from shelfwork.sources.scratch import materialize, materialize_all

# Catalog key format, e.g. AU17K. Keys found in harvested records are accepted regardless of format.
KEY_PATTERN = "^[A-Z]{2}[0-9]+[A-Z]$"
MENTION_KEY_COLUMNS = ("kind", "source_id", "name_key")


def resolve_identities(db: Tables, credits: DataFrame) -> DataFrame:
    """Resolve identities, returning one row per author row (`kind` 'author') and per document creator ('creator').

    `source_id` is the author or document id, and `name` is the original text. Rows for the same person share
    an `identity` and a `canonical_name`. `evidence` records how the row was matched. `credits` maps author
    keys to names, as returned by `shelfwork.plans.records.extract_author_credits`.
    """
    credits = materialize(
        credits.selectExpr("*", f"{text.name_key('author_name')} AS name_key"),
        "credits",
    )
    real_names = credits.filter("author_name != author_key AND name_key IS NOT NULL")
    mentions = materialize(_extract_mentions(db, credits), "mentions")
    spellings = union_by_name(
        [mentions, real_names.selectExpr("name_key", "author_name AS name")]
    )
    spellings = spellings.selectExpr(
        "name_key", f"{text.normalize_name_order('name')} AS canonical_name"
    )
    lookups = materialize_all(
        {
            "books": _join_mentions_to_books(db, mentions),
            "harvested": _mode_by_group(real_names, "author_key", "name_key"),
            "spellings": _mode_by_group(spellings, "name_key", "canonical_name"),
        }
    )
    named_keys = union_by_name(
        [
            lookups["harvested"].selectExpr("*", "'harvested_name' AS naming"),
            _infer_names_from_creators(
                lookups["books"], lookups["harvested"]
            ).selectExpr("*", "'linked_creator' AS naming"),
        ]
    )
    named_keys = materialize(named_keys, "named-keys")

    resolved_by_key = lookup_join(
        mentions.filter("author_key IS NOT NULL").drop("name_key"),
        named_keys,
        "author_key",
        how="left",
    )
    resolved_by_name = _resolve_author_keys(
        db, mentions, lookups["books"], credits, named_keys
    )
    resolved = union_by_name(
        [
            resolved_by_key.selectExpr("*", "coalesce(naming, 'key_only') AS evidence"),
            resolved_by_name,
        ]
    )
    return lookup_join(
        resolved, lookups["spellings"], "name_key", how="left"
    ).selectExpr(
        "kind",
        "source_id",
        "name",
        "coalesce('key:' || author_key, 'name:' || name_key, concat(kind, ':', source_id)) AS identity",
        "canonical_name",
        "evidence",
    )


def _extract_mentions(db: Tables, credits: DataFrame) -> DataFrame:
    """Extract author and creator mentions. Each has either an `author_key` or, if it has letters or digits, a `name_key`."""
    known_keys = credits.selectExpr(
        "author_key AS author_name", "true AS is_key"
    ).distinct()
    authors = lookup_join(
        db["author"], known_keys, "author_name", how="left"
    ).selectExpr(
        "'author' AS kind",
        "author_id AS source_id",
        "author_name AS name",
        f"IF(is_key OR author_name RLIKE '{KEY_PATTERN}', author_name, NULL) AS author_key",
    )
    creators = db["archive_document"].selectExpr(
        "'creator' AS kind",
        "doc_id AS source_id",
        f"explode({text.names('creator')}) AS name",
    )
    name_key_expr = f"IF(author_key IS NULL, {text.name_key('name')}, NULL) AS name_key"
    return union_by_name([authors, creators]).selectExpr("*", name_key_expr)


def _join_mentions_to_books(db: Tables, mentions: DataFrame) -> DataFrame:
    """Join authors to their books, and creators to linked books whose title covers over half of the document title."""
    title_lower = text.fold_case("title")
    links = lookup_join(
        get_stored_link_pairs(db),
        db["book"].selectExpr("book_id", f"{title_lower} AS book_title"),
        "book_id",
    )
    title_matches = lookup_join(links, db["archive_document"], "doc_id").filter(
        f"contains({title_lower}, book_title) AND 2 * length(book_title) > length(title)"
    )
    books = union_by_name(
        [
            db["book_author"].selectExpr(
                "'author' AS kind", "author_id AS source_id", "book_id"
            ),
            title_matches.selectExpr(
                "'creator' AS kind", "doc_id AS source_id", "book_id"
            ),
        ]
    )
    return lookup_join(books, mentions.drop("name"), "kind", "source_id")


def _infer_names_from_creators(
    books: DataFrame, harvested_names: DataFrame
) -> DataFrame:
    """Infer names for keys with no harvested name, by voting over creators of books with exactly one unnamed key."""
    known_names = harvested_names.withColumnRenamed("name_key", "harvested_name")
    authors = lookup_join(
        books.filter("kind = 'author'"), known_names, "author_key", how="left"
    )
    authors = authors.selectExpr(
        "book_id", "author_key", "coalesce(name_key, harvested_name) AS name_key"
    )
    unmatched_creators = (
        books.filter("kind = 'creator'").select("book_id", "name_key").distinct()
    )
    unmatched_creators = unmatched_creators.join(
        authors.select("book_id", "name_key").distinct(),
        ["book_id", "name_key"],
        "anti",
    )
    candidate_names = lookup_join(
        unmatched_creators,
        harvested_names.select("name_key").distinct(),
        "name_key",
        how="anti",
    )
    votes = lookup_join(
        candidate_names,
        _get_unambiguous_keys(authors.filter("name_key IS NULL"), "book_id"),
        "book_id",
    )
    return _get_unambiguous_keys(
        _mode_by_group(votes, "author_key", "name_key"), "name_key"
    )


def _resolve_author_keys(
    db: Tables,
    mentions: DataFrame,
    books: DataFrame,
    credits: DataFrame,
    named_keys: DataFrame,
) -> DataFrame:
    """Return the name-only mentions, with an `author_key` where one can be matched unambiguously."""
    stored_books = (
        db["book"].groupBy("cover_edition_key").agg(F.expr("min(book_id) AS book_id"))
    )
    key_book_pairs = union_by_name(
        [books, lookup_join(credits, stored_books, "cover_edition_key")]
    ).select("author_key", "book_id")
    keys_by_book_and_name = _get_unambiguous_keys(
        lookup_join(key_book_pairs, named_keys, "author_key"), "book_id", "name_key"
    )
    book_matches = _get_unambiguous_keys(
        lookup_join(
            books.drop("author_key"), keys_by_book_and_name, "book_id", "name_key"
        ),
        *MENTION_KEY_COLUMNS,
    )

    name_mentions = mentions.filter("author_key IS NULL").drop("author_key")
    name_mentions = name_mentions.join(
        book_matches.withColumnRenamed("author_key", "key_by_book"),
        list(MENTION_KEY_COLUMNS),
        "left",
    )
    return lookup_join(
        name_mentions,
        _get_unambiguous_keys(named_keys, "name_key"),
        "name_key",
        how="left",
    ).selectExpr(
        *MENTION_KEY_COLUMNS,
        "name",
        "coalesce(key_by_book, author_key) AS author_key",
        "IF(key_by_book IS NULL, 'same_name', 'shared_book') AS evidence",
    )


def _get_unambiguous_keys(df: DataFrame, *group_columns: str) -> DataFrame:
    """Return the groups that have exactly one distinct `author_key`, along with that key."""
    key_bounds = df.groupBy(*group_columns).agg(
        F.expr("min(author_key) AS author_key"), F.expr("max(author_key) AS last")
    )
    return key_bounds.filter("author_key = last").drop("last")


def _mode_by_group(df: DataFrame, group_column: str, value_column: str) -> DataFrame:
    """Return each group's most frequent value. Ties go to the value that sorts last, e.g. "Ada" over "ADA"."""
    counts = df.groupBy(group_column, value_column).count()
    return counts.groupBy(group_column).agg(
        F.expr(f"max(struct(count, {value_column})).{value_column} AS {value_column}")
    )
