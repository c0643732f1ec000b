"""The data model: seven tables with their constraints, the property graph, and the input feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Table:
    """A table's schema and constraints, enforced by jobs rather than by storage. Nulls violate only `required`."""

    name: str
    columns: Mapping[str, str]
    primary_key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    minimums: Mapping[str, int] = field(default_factory=dict)
    # Maps each foreign key column to its parent table. The column has the same name in both tables.
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    # Foreign keys with ON DELETE RESTRICT semantics. The others cascade.
    guards: tuple[str, ...] = ()
    # True for an unvalidated, user-supplied table that may contain duplicate rows.
    has_copies: bool = False

    @property
    def id_column(self) -> str | None:
        """The surrogate key column, or None if the table has a composite key."""
        return self.primary_key[0] if len(self.primary_key) == 1 else None

    @property
    def required(self) -> tuple[str, ...]:
        return self.primary_key + self.not_null

    @property
    def unique_keys(self) -> tuple[tuple[str, ...], ...]:
        return (self.primary_key, *((column,) for column in self.unique))


AUTHOR = Table(
    "author",
    {"author_id": "bigint", "author_name": "string"},
    primary_key=("author_id",),
    not_null=("author_name",),
)
BOOK = Table(
    "book",
    {
        "book_id": "bigint",
        "title": "string",
        "first_publish_year": "int",
        "cover_edition_key": "string",
        "has_fulltext": "boolean",
    },
    primary_key=("book_id",),
    not_null=("title", "has_fulltext"),
    unique=("cover_edition_key",),
    minimums={"first_publish_year": 1},
)
BOOK_AUTHOR = Table(
    "book_author",
    {"book_id": "bigint", "author_id": "bigint"},
    primary_key=("book_id", "author_id"),
    foreign_keys={"book_id": "book", "author_id": "author"},
)
BOOK_EDITION = Table(
    "book_edition",
    {
        "edition_id": "bigint",
        "book_id": "bigint",
        "edition_number": "int",
        "edition_year": "int",
        "language": "string",
    },
    primary_key=("edition_id",),
    minimums={"edition_number": 1, "edition_year": 1},
    foreign_keys={"book_id": "book"},
)
ARCHIVE_DOCUMENT = Table(
    "archive_document",
    {
        "doc_id": "bigint",
        "identifier": "string",
        "title": "string",
        "creator": "string",
        "year": "int",
        "language": "string",
        "downloads": "int",
        "subject": "string",
    },
    primary_key=("doc_id",),
    not_null=("identifier", "title"),
    unique=("identifier",),
    minimums={"year": 1, "downloads": 0},
)
ARCHIVE_STATS = Table(
    "archive_stats",
    {
        "stat_id": "bigint",
        "doc_id": "bigint",
        "last_access_date": "date",
        "daily_downloads": "int",
    },
    primary_key=("stat_id",),
    not_null=("last_access_date",),
    minimums={"daily_downloads": 0},
    foreign_keys={"doc_id": "archive_document"},
    has_copies=True,
)
BOOK_ARCHIVE_LINK = Table(
    "book_archive_link",
    {"link_id": "bigint", "book_id": "bigint", "doc_id": "bigint"},
    primary_key=("link_id",),
    foreign_keys={"book_id": "book", "doc_id": "archive_document"},
    guards=("book_id",),
)

# In dependency order: parent tables come before their children.
TABLES = {
    table.name: table
    for table in (
        AUTHOR,
        BOOK,
        BOOK_AUTHOR,
        BOOK_EDITION,
        ARCHIVE_DOCUMENT,
        ARCHIVE_STATS,
        BOOK_ARCHIVE_LINK,
    )
}


@dataclass(frozen=True)
class NodeType:
    """A node label whose properties are the non-id columns of its source table."""

    name: str
    source: Table

    @property
    def id_column(self) -> str:
        return self.source.primary_key[0]

    @property
    def key(self) -> tuple[str, ...]:
        return (self.id_column,)

    @property
    def properties(self) -> dict[str, str]:
        """A mapping from property name to source column."""
        id_columns = {self.id_column, *self.source.foreign_keys}
        return {
            "name" if column == "author_name" else column: column
            for column in self.source.columns
            if column not in id_columns
        }

    @property
    def columns(self) -> dict[str, str]:
        """The node table's column names and types. The graph stores dates as yyyy-MM-dd strings."""
        property_types = {
            name: self.source.columns[column]
            for name, column in self.properties.items()
        }
        return {self.id_column: "bigint"} | {
            name: "string" if data_type == "date" else data_type
            for name, data_type in property_types.items()
        }


@dataclass(frozen=True)
class EdgeType:
    """A directed edge type without properties. Each source row references both endpoints by their id columns."""

    name: str
    source: Table
    src: NodeType
    dst: NodeType

    @property
    def key(self) -> tuple[str, ...]:
        return ("src", "dst")

    @property
    def referring_ends(self) -> dict[str, NodeType]:
        """The endpoints that may reference a missing node. A node built from the edge's source row always exists."""
        return {
            endpoint: node
            for endpoint, node in zip(self.key, (self.src, self.dst))
            if node.source is not self.source
        }

    @property
    def columns(self) -> dict[str, str]:
        return {"src": "bigint", "dst": "bigint"}


NODES = {
    node.name: node
    for node in (
        NodeType("Author", AUTHOR),
        NodeType("Book", BOOK),
        NodeType("BookEdition", BOOK_EDITION),
        NodeType("ArchiveDocument", ARCHIVE_DOCUMENT),
        NodeType("ArchiveStats", ARCHIVE_STATS),
    )
}
EDGES = {
    edge.name: edge
    for edge in (
        EdgeType("WROTE", BOOK_AUTHOR, NODES["Author"], NODES["Book"]),
        EdgeType("HAS_EDITION", BOOK_EDITION, NODES["Book"], NODES["BookEdition"]),
        EdgeType(
            "HAS_STATS", ARCHIVE_STATS, NODES["ArchiveDocument"], NODES["ArchiveStats"]
        ),
        EdgeType(
            "LINKED_TO", BOOK_ARCHIVE_LINK, NODES["Book"], NODES["ArchiveDocument"]
        ),
    )
}
ELEMENT_TYPES = NODES | EDGES
ELEMENT_NAMES = tuple(ELEMENT_TYPES)
NODE_ID_COLUMNS = {node.id_column: "bigint" for node in NODES.values()}

# Inputs other than the seven tables.
FEEDS = {
    # The two saved responses of one subject search. `batch_id` defines the load order.
    "harvest_batch": {
        "batch_id": "bigint",
        "subject": "string",
        "fetched_at": "timestamp",
        "archive_body": "string",
        "catalog_body": "string",
    },
    # Rows staged for insertion into any table. Only the columns of the target table, `table_name`, apply.
    "staged_row": {"row_id": "bigint", "table_name": "string"}
    | {
        column: data_type
        for table in TABLES.values()
        for column, data_type in table.columns.items()
    },
    # One row per id to delete in each request.
    "delete_request": {
        "request_id": "bigint",
        "author_id": "bigint",
        "book_id": "bigint",
        "doc_id": "bigint",
    },
    # A graph exported as one table of all nodes and one of all edges.
    "graph_node": {"label": "string"}
    | {
        column: data_type
        for node in NODES.values()
        for column, data_type in node.columns.items()
    },
    "graph_edge": {"edge_type": "string"} | NODE_ID_COLUMNS,
}

# The declared columns of every table, graph element and feed.
COLUMNS = {
    name: definition.columns for name, definition in (TABLES | ELEMENT_TYPES).items()
} | FEEDS


def get_schema_ddl(name: str) -> str:
    """Return the declared schema of a table, graph element or feed as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in COLUMNS[name].items()
    )
