"""Detection and merging of duplicate book records for the same work."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.counting import add_counts_by_key
from shelfwork.operators.joins import lookup_join, prefilter_by_keys
from shelfwork.operators.keys import KeySet
from shelfwork.operators.networks import find_component_roots
from shelfwork.plans.linking import select_lowercase_title
from shelfwork.schema import TABLES, Tables
from shelfwork.sources.scratch import materialize

# Placeholder names that do not identify a specific author.
PLACEHOLDER_AUTHORS = ("Anonymous", "Various hands")
# Tables that reference books, keyed by the report column that holds their row count.
DEPENDENT_TABLES = {
    "num_authors": "book_author",
    "num_editions": "book_edition",
    "num_links": "book_archive_link",
}


def book_groups(
    db: Tables, placeholders: Collection[str] = PLACEHOLDER_AUTHORS
) -> DataFrame:
    """Map each `book_id` that has a duplicate to its canonical `kept_book_id`, the lowest id in its group.

    Two books match if they have the same non-empty lowercase title and share a stored author. Groups are the
    connected components of these matches. Each book gets an edge only to the lowest id with the same title and
    author, which avoids generating all pairs.
    """
    authors_df = db["author"].filter(~F.col("author_name").isin(list(placeholders)))
    authorship_df = lookup_join(db["book_author"], authors_df, "author_id", how="semi")
    candidates_df = materialize(
        lookup_join(
            authorship_df,
            select_lowercase_title(db["book"].filter("title != ''"), "book_id"),
            "book_id",
        ),
        "works",
    )
    match_keys = ("title_lower", "author_id")
    id_ranges_df = candidates_df.groupBy(*match_keys).agg(
        F.expr("min(book_id) AS dst"), F.expr("max(book_id) AS last")
    )
    roots_df = find_component_roots(
        lookup_join(
            candidates_df, id_ranges_df.filter("dst < last"), *match_keys
        ).selectExpr("book_id AS src", "dst")
    )
    canonical_df = roots_df.selectExpr("root AS node", "root").distinct()
    return roots_df.unionByName(canonical_df).selectExpr(
        "node AS book_id", "root AS kept_book_id"
    )


def plan_merge_changes(
    groups_df: DataFrame, db: Tables
) -> tuple[dict[str, list[KeySet]], dict[str, DataFrame]]:
    """Return the keys to delete and the replacement rows to insert when merging duplicates, by table.

    All authorship rows in a group are rewritten so that the canonical book lists each author once.
    """
    member_ids = KeySet.of(groups_df, "book_id")
    duplicate_ids = KeySet.of(groups_df.filter("book_id != kept_book_id"), "book_id")
    if not duplicate_ids:
        return {}, {}
    deletes = {
        "book": duplicate_ids,
        "book_author": member_ids,
        "book_edition": duplicate_ids,
        "book_archive_link": duplicate_ids,
    }
    inserts = {}
    for name in DEPENDENT_TABLES.values():
        affected_df = lookup_join(
            deletes[name].found_in(db[name]), groups_df, "book_id"
        )
        inserts[name] = affected_df.withColumn("book_id", F.col("kept_book_id")).select(
            *TABLES[name].columns
        )
    return {name: [keys] for name, keys in deletes.items()}, inserts | {
        "book_author": inserts["book_author"].distinct()
    }


def merge_report(groups_df: DataFrame, merged_tables: Tables) -> DataFrame:
    """Return each grouped book with its `group_size` and its canonical book's row counts in `merged_tables`."""
    group_sizes_df = groups_df.groupBy(F.expr("kept_book_id AS book_id")).agg(
        F.expr("count(*) AS group_size")
    )
    tables_to_count = {
        column: prefilter_by_keys(merged_tables[name], group_sizes_df, "book_id")
        for column, name in DEPENDENT_TABLES.items()
    }
    counts_df = add_counts_by_key(
        group_sizes_df, "book_id", tables_to_count
    ).withColumnRenamed("book_id", "kept_book_id")
    return lookup_join(groups_df, counts_df, "kept_book_id").select(
        "book_id", "kept_book_id", "group_size", *DEPENDENT_TABLES
    )
