"""Brute-force reference implementations of the jobs, processing one row at a time in plain Python."""

import json
import math
import re
from collections import defaultdict
from itertools import permutations

from shelfwork.schema import TABLES

INVALID_TYPE = object()


def _is_string_list(value):
    return isinstance(value, list) and all(isinstance(item, str) for item in value)


def _parse_string(value):
    return value if value is None or isinstance(value, str) else INVALID_TYPE


def _parse_text(value):
    return ", ".join(value) if _is_string_list(value) else _parse_string(value)


def _parse_integer(value, minimum):
    if value is None:
        return None
    is_integer = (
        type(value) is int or isinstance(value, str) and re.fullmatch("-?[0-9]+", value)
    )
    return int(value) if is_integer and minimum <= int(value) < 2**31 else INVALID_TYPE


def _parse_string_list(value):
    return value if _is_string_list(value) else []


def _records(body, *path):
    try:
        value = json.loads(body)
        for key in path:
            value = value[key]
    except (TypeError, ValueError, KeyError):
        return []
    return (
        [record if isinstance(record, dict) else {} for record in value]
        if isinstance(value, list)
        else []
    )


class ReferenceDatabase:
    """In-memory reference database that stores the seven tables as lists of tuples."""

    def __init__(self, stored=None):
        self.tables = {
            name: [
                tuple(row[column] for column in table.columns)
                for row in (stored or {}).get(name, [])
            ]
            for name, table in TABLES.items()
        }

    def load(self, batches):
        for *_, archive_body, catalog_body in sorted(batches):
            catalog = _records(catalog_body, "docs")
            for record in _records(archive_body, "response", "docs"):
                self._offer_document(record)
            for record in catalog:
                self._offer_book(record)
            for name in dict.fromkeys(
                name
                for record in catalog
                for name in _parse_string_list(record.get("author_name"))
            ):
                self._add("author", name)
            for record in catalog:
                self._credit(record)
            self._link()
        return self.tables

    def insert(self, staged_rows):
        """Insert staged rows and return each row's outcome, keyed by `row_id`."""
        parents_first = sorted(
            staged_rows,
            key=lambda row: (self._is_child(row["table_name"]), row["row_id"]),
        )
        return {row["row_id"]: self._insert(row) for row in parents_first}

    def insert_with_generated_ids(self, staged_rows):
        """Insert staged rows with generated surrogate keys and return each row's outcome, keyed by `row_id`."""
        id_mapping = {
            (name, row[0]): row[0] for name, rows in self.tables.items() for row in rows
        }
        parents_first = sorted(
            staged_rows,
            key=lambda row: (self._is_child(row["table_name"]), row["row_id"]),
        )
        return {
            row["row_id"]: self._insert_relabelled(row, id_mapping)
            for row in parents_first
        }

    def _insert_relabelled(self, staged_row, id_mapping):
        table = TABLES.get(staged_row["table_name"])
        if not table:
            return "invalid"
        row = staged_row | {"has_fulltext": bool(staged_row["has_fulltext"])}
        row[table.id_column] = (
            max((stored[0] for stored in self.tables[table.name]), default=0) + 1
        )
        for column, parent in table.foreign_keys.items():
            if row[column] is not None:
                row[column] = id_mapping.get((parent, row[column]), "nobody")
        outcome = self._insert(row)
        if outcome == "inserted" and table.id_column:
            id_mapping.setdefault(
                (table.name, staged_row[table.id_column]), row[table.id_column]
            )
        return outcome

    def _is_child(self, name):
        return name in TABLES and bool(TABLES[name].foreign_keys)

    def _insert(self, row):
        table = TABLES.get(row["table_name"])
        if not table or any(row[column] is None for column in table.required):
            return "invalid"
        if any(
            row[column] is not None and row[column] < minimum
            for column, minimum in table.minimums.items()
        ):
            return "invalid"
        if any(
            self._holders(table.name, **{column: row[column] for column in key})
            for key in table.unique_keys
        ):
            return "skipped"
        for column, parent in table.foreign_keys.items():
            if row[column] is not None and not self._holders(
                parent, **{column: row[column]}
            ):
                return "orphan"
        self.tables[table.name].append(tuple(row[column] for column in table.columns))
        return "inserted"

    def _holders(self, name, **filters):
        """Return the sorted IDs of rows matching the given column values. Nulls never match."""
        rows = (
            dict(zip(TABLES[name].columns, row))
            for row in self.tables[name]
            if None not in filters.values()
        )
        return sorted(
            next(iter(row.values())) for row in rows if filters.items() <= row.items()
        )

    def _add(self, name, *values):
        self.tables[name].append(
            (max((row[0] for row in self.tables[name]), default=0) + 1, *values)
        )

    def _offer_document(self, record):
        identifier, title, *rest = values = (
            _parse_string(record.get("identifier")),
            _parse_text(record.get("title")),
            _parse_text(record.get("creator")),
            _parse_integer(record.get("year"), 1),
            _parse_text(record.get("language")),
            _parse_integer(record.get("downloads"), 0),
            _parse_text(record.get("subject", "")),
        )
        is_valid = INVALID_TYPE not in values and None not in (identifier, title)
        if is_valid and not self._holders("archive_document", identifier=identifier):
            self._add("archive_document", identifier, title, *rest)

    def _offer_book(self, record):
        title = record.get("title")
        key = record.get("cover_edition_key")
        has_fulltext = record.get("has_fulltext", False)
        year = _parse_integer(record.get("first_publish_year"), 1)
        is_valid = (
            (type(title), type(key), type(has_fulltext)) == (str, str, bool)
            and key
            and year is not INVALID_TYPE
        )
        if is_valid and not self._holders("book", cover_edition_key=key):
            self._add("book", title, year, key, has_fulltext)

    def _credit(self, record):
        for book_id in self._holders(
            "book", cover_edition_key=record.get("cover_edition_key") or None
        )[:1]:
            for key in _parse_string_list(record.get("author_key")):
                if not self._holders("author", author_name=key):
                    self._add("author", key)
                author_id = self._holders("author", author_name=key)[0]
                self._insert(
                    {
                        "table_name": "book_author",
                        "book_id": book_id,
                        "author_id": author_id,
                    }
                )
            edition = (
                _parse_integer(record.get("edition_count"), 1),
                _parse_integer(record.get("first_publish_year"), 1),
                next(
                    iter(_parse_string_list(record.get("language"))),
                    _parse_string(record.get("language")),
                ),
            )
            if all(edition) and INVALID_TYPE not in edition:
                self._add("book_edition", book_id, *edition)

    def _link(self):
        doc_ids_by_title = defaultdict(list)
        for doc_id, _, title, *_ in self.tables["archive_document"]:
            doc_ids_by_title[title.lower()].append(doc_id)
        books = [(book_id, title.lower()) for book_id, title, *_ in self.tables["book"]]
        matches = {
            (book_id, max(ids))
            for text, ids in doc_ids_by_title.items()
            for book_id, title in books
            if title in text
        }
        for pair in sorted(
            matches - {link[1:] for link in self.tables["book_archive_link"]}
        ):
            self._add("book_archive_link", *pair)


def build_adjacency(memberships):
    """Given (node, group) pairs, map each node to the set of other nodes that share a group with it."""
    members = defaultdict(set)
    for node, group in memberships:
        members[group].add(node)
    adjacency = defaultdict(set)
    for node, group in memberships:
        adjacency[node] |= members[group] - {node}
    return adjacency


def compute_pagerank(memberships, iterations):
    adjacency = {
        node: neighbors
        for node, neighbors in build_adjacency(memberships).items()
        if neighbors
    }
    scores = dict.fromkeys(adjacency, 1.0)
    for _ in range(iterations):
        scores = {
            node: 0.15
            + 0.85 * sum(scores[src] / len(adjacency[src]) for src in adjacency[node])
            for node in adjacency
        }
    return scores


def compute_hop_distances(memberships, source):
    adjacency = build_adjacency(memberships)
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbor in adjacency[node] - distances.keys():
            distances[neighbor] = distances[node] + 1
            queue.append(neighbor)
    return distances


def extract_trigrams(text):
    return {text[start : start + 3] for start in range(len(text) - 2)}


def find_similar_pairs(left, right, threshold):
    """Given two ID-to-text mappings, return the trigram Jaccard similarity of each ID pair meeting the threshold."""
    left, right = (
        {key: extract_trigrams(text) for key, text in side.items() if len(text) > 2}
        for side in (left, right)
    )
    similarities = {}
    for left_id, a in left.items():
        for right_id, b in right.items():
            overlap = len(a & b)
            if overlap / (len(a) + len(b) - overlap) >= threshold:
                similarities[left_id, right_id] = overlap / (len(a) + len(b) - overlap)
    return similarities


def closest(memberships, limit):
    """Given (node, group) pairs, return each node's top `limit` Adamic-Adar scores, keyed by (node, neighbor, rank)."""
    members = defaultdict(set)
    scores = defaultdict(lambda: defaultdict(float))
    for node, group in memberships:
        members[group].add(node)
    for group_nodes in members.values():
        for node, neighbor in permutations(group_nodes, 2):
            scores[node][neighbor] += 1 / math.log(len(group_nodes))
    return {
        (node, neighbor, rank): node_scores[neighbor]
        for node, node_scores in scores.items()
        for rank, neighbor in enumerate(
            sorted(node_scores, key=lambda n: (-round(node_scores[n], 6), n))[:limit], 1
        )
    }
