"""SQL fragments shared by the reference queries."""

from shelfwork.schema import EDGES, NODE_ID_COLUMNS, NODES


def lower(text: str) -> str:
    """Build SQL for full Unicode lowercasing. DuckDB lacks the special casing rules for İ and a final Σ."""
    cased = r"\p{Lu}\p{Ll}\p{Lt}"
    ignorable = r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·’"
    final_sigma = f"([{cased}][{ignorable}]*)Σ([{ignorable}]*($|[^{cased}{ignorable}]))"
    return rf"lower(replace(regexp_replace({text}, '{final_sigma}', '\1ς\2', 'g'), 'İ', 'i' || chr(775)))"


def tokens(text: str) -> str:
    return rf"regexp_extract_all({lower(text)}, '[\p{{L}}\p{{N}}]+')"


def exported_rows_sql(name: str) -> str:
    """Build a subquery for the well-formed rows of one node label or edge type in the exported graph."""
    if name in NODES:
        source, id_columns = f"graph_node WHERE label = '{name}'", [
            NODES[name].id_column
        ]
    else:
        source = f"graph_edge WHERE edge_type = '{name}'"
        id_columns = [EDGES[name].src.id_column, EDGES[name].dst.id_column]
    null_checks = " AND ".join(
        f"({column} IS NOT NULL) = {column in id_columns}" for column in NODE_ID_COLUMNS
    )
    return f"(SELECT DISTINCT * FROM {source} AND {null_checks})"


# Distinct stored links whose book and document both exist.
LINKS = """links AS (
    SELECT DISTINCT book_id, doc_id FROM book_archive_link
    WHERE book_id IN (SELECT book_id FROM book) AND doc_id IN (SELECT doc_id FROM archive_document)
)"""

LOWERED_TITLES = f"""
lower_book AS MATERIALIZED (SELECT book_id, {lower("title")} AS title FROM book),
lower_document AS MATERIALIZED (SELECT doc_id, {lower("title")} AS title FROM archive_document),
latest AS (SELECT title, max(doc_id) AS doc_id FROM lower_document GROUP BY title)"""
