"""Test data and generators. All rows, names and malformed responses are synthetic."""

import json
import random
from datetime import UTC, date, datetime, timedelta

from shelfwork.schema import COLUMNS, EDGES, NODE_ID_COLUMNS, NODES, TABLES

SMALL_CATALOG = {
    "author": [(1, "Ada"), (2, "Ben"), (3, "Cy"), (4, "Ada")],
    "book": [
        (1, "Sea", 1999, "K1", True),
        (2, "Sea", 2001, "K2", False),
        (3, "Stars", 2000, "K3", True),
        (4, "Atlas", None, None, False),
        (5, "Moss", 2010, None, False),
        (6, "Art", 1990, "K6", True),
        (7, "Moss", 2000, "K7", False),
    ],
    "book_author": [
        (book, author)
        for author, books in {1: range(1, 8), 2: (1, 3), 3: (1, 2, 3, 5, 6)}.items()
        for book in books
    ],
    "book_edition": [
        (1, 1, 2, 2015, "eng"),
        (2, 1, 3, 2011, "eng"),
        (3, 3, 1, 2010, "fre"),
        (4, None, 1, 2015, "ger"),
        (5, 2, 1, 2001, None),
    ],
    "archive_document": [
        (1, "a", "Sea", "Ada", 1999, "eng", 10, "history"),
        (2, "b", "SEA", None, 1999, "eng", 5, "History, maps"),
        (3, "c", "Earth Research", None, 2005, "eng", 7, ""),
        (4, "d", "Old Stars", None, None, "fre", None, "prehistory"),
    ],
    "archive_stats": [(1, 1, date(2024, 1, 1), 3), (2, 4, date(2024, 1, 2), 0)],
    "book_archive_link": [
        (1, 1, 2),
        (2, 1, 3),
        (3, 2, 2),
        (4, 2, 3),
        (5, 3, 4),
        (6, 6, 3),
    ],
}

TITLES = [
    *(
        "",
        " ",
        "%",
        "a_e",
        "Art",
        "ART",
        "Earth",
        "Sea",
        "sea ",
        "Research at Sea",
        '100% it\'s \\ "so"',
    ),
    *(
        "İstanbul",
        "i̇stanbul",
        "istanbul",
        "ΟΔΟΣ",
        "οδος",
        "ΟΔΟΣΑ",
        "Straße",
        "STRASSE",
        "café",
        "café",
    ),
    *(
        "two\nlines",
        "🙂 𠮷",
        "￮",
        "History of history",
        "A history of ancient civilizations: art at sea",
    ),
]
SUBJECTS = [
    None,
    "",
    "history",
    "History, maps,, maps ",
    "pre_history, ΟΔΟΣ",
    "\tart , Art",
    "world history 2",
]
NAMES = ["Ada", "ada", "Ada ", "", "Ben", "A1", "A2", "A3", "A4"]
LANGUAGES = [None, "", "eng", "ENG", "fre"]
IDS = [-7, 0, *range(1, 36), 2**31, 2**40 + 1, 2**53 + 1]
INT_MAX = 2**31 - 1

MALFORMED_BODIES = [
    *(
        None,
        "",
        "null",
        "[]",
        "<html>503</html>",
        '{"error": "timed out"}',
        '{"docs": [{"title": "cut of',
    ),
    *(
        '{"docs": {}, "response": {"docs": "none"}}',
        '{"docs": [], "response": {"docs": []}} and more',
    ),
]
EDGE_CASE_VALUES = [
    None,
    7,
    1.5,
    True,
    "",
    "19xx",
    " 7",
    "+7",
    "-0",
    "007",
    0,
    -1,
    2**31,
    [],
    [1],
    ["a", None],
    {"a": 1},
]


def make_batch(batch_id, archive=(), catalog=(), subject="art", day=0):
    """Build a harvest_batch row. Record lists or tuples are serialized as JSON; other values are used as raw bodies."""
    bodies = [
        (
            json.dumps({"response": {"docs": archive}})
            if isinstance(archive, list | tuple)
            else archive
        ),
        (
            json.dumps({"docs": catalog}, indent=1, ensure_ascii=False)
            if isinstance(catalog, list | tuple)
            else catalog
        ),
    ]
    return (
        batch_id,
        subject,
        datetime(2024, 1, 1, tzinfo=UTC) + timedelta(day),
        *bodies,
    )


def generate_edge_case_batches(seed, count=12):
    """Generate batches from low-cardinality values to force key, name and title collisions."""
    rng = random.Random(seed)
    choice = rng.choice

    def corrupt_record(record):
        if rng.random() < 0.04:
            return choice([None, 7, "text", [record]])
        retained_fields = {
            name: value for name, value in record.items() if rng.random() > 0.05
        }
        return {
            name: choice(EDGE_CASE_VALUES) if rng.random() < 0.08 else value
            for name, value in retained_fields.items()
        }

    def make_document():
        return {
            "identifier": f"id{rng.randrange(70)}",
            "title": choice([*TITLES, ["Art", "Sea"]]),
            "creator": choice(["Ada", ["Ada", "Ben"]]),
            "year": choice([1999, "2005"]),
            "language": choice([*LANGUAGES, ["eng", "fre"]]),
            "downloads": choice([0, 5, 9, INT_MAX]),
            "subject": choice([*SUBJECTS, ["history", "maps"]]),
            choice(["Title", "a.b", "shelf"]): choice(EDGE_CASE_VALUES),
        }

    def make_book():
        return {
            "cover_edition_key": f"K{rng.randrange(45)}",
            "title": choice(TITLES),
            "first_publish_year": choice([1950, 1951, "1999"]),
            "has_fulltext": choice([True, False]),
            "edition_count": choice([1, "2"]),
            "language": choice([*LANGUAGES, ["ger", "eng"], ["", "eng"]]),
            "author_name": rng.choices(NAMES[:7], k=rng.randrange(3)),
            "author_key": rng.choices(NAMES[3:], k=rng.randrange(3)),
        }

    def make_body(make_record):
        return (
            choice(MALFORMED_BODIES)
            if rng.random() < 0.2
            else [corrupt_record(make_record()) for _ in range(rng.randrange(25))]
        )

    return [
        make_batch(
            batch_id,
            make_body(make_document),
            make_body(make_book),
            choice(["art", "World History", "?!"]),
            rng.randrange(99),
        )
        for batch_id in rng.sample(IDS, count)
    ]


def generate_edge_case_tables(seed):
    """Generate all tables with nulls, duplicates, dangling foreign keys, large IDs and sums that overflow 32 bits."""
    rng = random.Random(seed)
    dates = [date(2023, 12, 31), date(2024, 1, 1), date(2024, 2, 29)]
    years = [None, -5, 0, 1, 1999, 1999, 2000, 2001, 2010, 2015, 9999]
    counts = [None, -1, 0, 3, 3, INT_MAX]
    values_by_column = {
        **dict.fromkeys([*NODE_ID_COLUMNS, "link_id"], [None, None, *IDS]),
        **dict.fromkeys(["first_publish_year", "edition_year", "year"], years),
        **dict.fromkeys(["edition_number", "downloads", "daily_downloads"], counts),
        **dict.fromkeys(["author_name", "name", "creator"], [None, *NAMES]),
        "title": [None, *TITLES],
        "subject": SUBJECTS,
        "language": LANGUAGES,
        "has_fulltext": [None, True, True, False, False],
        "cover_edition_key": [None, "", *(f"K{i}" for i in range(45))],
        "identifier": [None, *(f"id{i}" for i in range(70))],
        "last_access_date": [None, *dates],
    }

    def make_row(name, required=(), **overrides):
        candidates = {
            column: values_by_column.get(column, [0]) for column in COLUMNS[name]
        }
        sampled = {
            column: rng.choice(
                [
                    value
                    for value in values
                    if value is not None or column not in required
                ]
            )
            for column, values in candidates.items()
        }
        return sampled | overrides

    def make_id_overrides(*node_types):
        node_ids = {node.id_column: rng.choice(IDS) for node in node_types}
        return dict.fromkeys(NODE_ID_COLUMNS) | node_ids if rng.random() < 0.9 else {}

    tables = {
        name: [
            make_row(name, table.required, **{table.primary_key[0]: key})
            for key in rng.sample(IDS, 26)
        ]
        for name, table in TABLES.items()
    }
    tables["book_author"] += [
        make_row("book_author", NODE_ID_COLUMNS) for _ in range(20)
    ] + tables["book_author"][:3]
    tables["book_author"] += [
        {**book, "author_id": tables["author"][0]["author_id"]}
        for book in tables["book"]
    ]
    tables["archive_stats"] += rng.choices(tables["archive_stats"], k=12)
    tables["book_archive_link"] += [
        {**tables["book_archive_link"][n], "link_id": 100 + n} for n in range(8)
    ]

    nodes = [make_row("graph_node", label="Shelf", last_access_date=None)]
    for label, node in NODES.items():
        source_rows_by_id = {
            row[node.id_column]: row for row in tables[node.source.name]
        }
        for key in rng.sample(IDS, 25):
            stale_node = make_row(
                "graph_node",
                label=label,
                last_access_date="2024-01-01",
                **make_id_overrides(),
            )
            source_row = source_rows_by_id.get(key, {}) if rng.random() < 0.5 else {}
            synced_properties = {
                name: source_row[column]
                for name, column in node.properties.items()
                if column in source_row
            }
            nodes.append(
                stale_node
                | synced_properties
                | {node.id_column: key, "last_access_date": "2024-01-01"}
            )
    edges = [make_row("graph_edge", edge_type="CITES")]
    for name, edge in EDGES.items():
        endpoint_columns = (edge.src.id_column, edge.dst.id_column)
        edges += [
            make_row(
                "graph_edge", edge_type=name, **make_id_overrides(edge.src, edge.dst)
            )
            for _ in range(8)
        ]
        source_rows = rng.choices(tables[edge.source.name], k=20)
        edges += [
            {"edge_type": name} | {column: row[column] for column in endpoint_columns}
            for row in source_rows
        ]

    return tables | {
        "harvest_batch": generate_edge_case_batches(seed),
        "staged_row": [
            make_row(
                "staged_row", row_id=row_id, table_name=rng.choice([*TABLES, "Book"])
            )
            for row_id in rng.sample(range(-50, 950), 600)
        ],
        "delete_request": [
            make_row("delete_request", request_id=rng.randrange(12)) for _ in range(20)
        ]
        * 2,
        "graph_node": nodes + nodes[::9],
        "graph_edge": edges,
    }
