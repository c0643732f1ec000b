"""Graph analytics on the co-authorship and book-document link networks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.closeness import find_nearest_neighbours
from shelfwork.operators.joins import lookup_join
from shelfwork.operators.networks import (
    find_component_roots,
    shortest_path_lengths,
    pagerank,
)
from shelfwork.plans.graph import Graph
from shelfwork.schema import Tables
from shelfwork.sources.scratch import materialize


def _authorship(db: Tables) -> DataFrame:
    book_authors = lookup_join(db["book_author"], db["author"], "author_id", how="semi")
    return book_authors.selectExpr("author_id AS node", "book_id AS via")


def coauthor_rank(db: Tables, iterations: int = 20) -> DataFrame:
    """Compute PageRank for authors who have a co-author. Edges are not weighted by the number of shared books."""
    scores = pagerank(_authorship(db), iterations)
    return scores.selectExpr("node AS author_id", "degree AS num_coauthors", "score")


def coauthor_distance(db: Tables) -> DataFrame:
    """Return each author's distance in co-authorship hops from the author with the most books; null if unreachable."""
    authorship = materialize(_authorship(db), "authorship")
    # An extra row per author preserves the ranking and yields a start node even if no author has a book.
    author_occurrences = (
        db["author"].selectExpr("author_id AS node").union(authorship.select("node"))
    )
    most_prolific = (
        author_occurrences.groupBy("node")
        .count()
        .orderBy(F.desc("count"), "node")
        .limit(1)
    )
    hops = shortest_path_lengths(authorship, most_prolific).withColumnRenamed(
        "node", "author_id"
    )
    return db["author"].join(hops, "author_id", "left").select("author_id", "hops")


def linked_work_clusters(graph: Graph) -> DataFrame:
    """Assign each linked book and document to its connected component, identified by its lowest `book_id`."""
    links = materialize(graph.expand("LINKED_TO"), "links")
    # Contract each document into its lowest-id book, which leaves a much smaller book-only graph.
    documents = links.groupBy("doc_id").agg(F.expr("min(book_id) AS node"))
    roots = find_component_roots(
        lookup_join(links, documents, "doc_id").selectExpr(
            "book_id AS src", "node AS dst"
        )
    )

    members = documents.selectExpr(
        "'document' AS kind", "doc_id AS node_id", "node"
    ).unionByName(
        links.select("book_id")
        .distinct()
        .selectExpr("'book' AS kind", "book_id AS node_id", "book_id AS node")
    )
    members = lookup_join(members, roots, "node", how="left")
    members = materialize(
        members.selectExpr("kind", "node_id", "coalesce(root, node) AS cluster_id"),
        "clusters",
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.expr("count_if(kind = 'book') AS num_books"),
        F.expr("count_if(kind = 'document') AS num_documents"),
    )
    return lookup_join(members, cluster_sizes, "cluster_id").select(
        *members.columns, "num_books", "num_documents"
    )


def related_books(graph: Graph, limit: int = 5) -> DataFrame:
    """Find each book's nearest neighbours by shared authors and documents, weighting rarer ones more heavily."""
    author_edges = graph.expand("WROTE").selectExpr(
        "book_id AS node", "'author ' || author_id AS via"
    )
    document_edges = graph.expand("LINKED_TO").selectExpr(
        "book_id AS node", "'document ' || doc_id AS via"
    )
    return find_nearest_neighbours(author_edges.union(document_edges), limit).toDF(
        "book_id", "related_book_id", "rank", "score"
    )
