"""Parse saved responses into typed, validated records.

A record is an element of a response's array of documents, identified by `batch_id` and its index `pos`.
A body without records still produces one row, with a null `pos`, so that every batch is accounted for.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.functions import json_values
from shelfwork.operators.counting import union_by_name
from shelfwork.operators.ordering import first_per_key
from shelfwork.operators.partitioning import repartition_if_small
from shelfwork.schema import ARCHIVE_DOCUMENT, BOOK, Table
from shelfwork.session import configure_session
from shelfwork.sources.scratch import materialize

ARRIVAL_ORDER = ("batch_id", "pos")


@dataclass(frozen=True)
class Field:
    """Rules for parsing a JSON field into a column."""

    # Builds SQL that parses the field's content, yielding null if it does not have the expected type.
    read: Callable[[str], str]
    # SQL template applied to the parsed value.
    finish: str = "{}"
    # SQL for the default value when the key is missing. An explicit null stays null.
    if_missing: str = "NULL"


@dataclass(frozen=True, eq=False)
class Source:
    """One of the two search services, and the target table for its records."""

    name: str
    records_path: str
    fields: Mapping[str, Field]
    table: Table
    # SQL predicate that selects the records to load. The others are dropped, not rejected.
    wanted: str = "true"

    @property
    def key(self) -> str:
        return self.table.unique[0]

    @property
    def stored_fields(self) -> list[str]:
        return [column for column in self.table.columns if column in self.fields]


_ARRAY_JOIN_TEMPLATE = "array_join({}, ', ')"

ARCHIVE = Source(
    "archive",
    "response.docs",
    {
        "identifier": Field(json_values.as_string),
        "title": Field(json_values.as_string_or_list, _ARRAY_JOIN_TEMPLATE),
        "creator": Field(json_values.as_string_or_list, _ARRAY_JOIN_TEMPLATE),
        "year": Field(json_values.as_integer),
        "language": Field(json_values.as_string_or_list, _ARRAY_JOIN_TEMPLATE),
        "downloads": Field(json_values.as_integer),
        "subject": Field(
            json_values.as_string_or_list, _ARRAY_JOIN_TEMPLATE, if_missing="''"
        ),
    },
    ARCHIVE_DOCUMENT,
)
CATALOG = Source(
    "catalog",
    "docs",
    {
        "cover_edition_key": Field(json_values.as_string),
        "title": Field(json_values.as_string),
        "first_publish_year": Field(json_values.as_integer),
        "has_fulltext": Field(json_values.as_boolean, if_missing="false"),
        "edition_count": Field(json_values.as_integer),
        "language": Field(json_values.as_string_or_list, "get({}, 0)"),
        "author_name": Field(json_values.as_list),
        "author_key": Field(json_values.as_list),
    },
    BOOK,
    wanted="cover_edition_key != ''",
)
SOURCES = (ARCHIVE, CATALOG)


def extract_raw_records(batches: DataFrame, source: Source) -> DataFrame:
    """Explode responses into `source`, `batch_id`, `body_status`, `pos` and `content` in `json_values` format.

    The status is 'ok', 'missing' (null body), 'malformed' (not complete JSON) or 'no_docs' (no records array).
    """
    configure_session(batches.sparkSession)
    body_column = f"{source.name}_body"
    status_sql = (
        f"CASE WHEN records IS NOT NULL THEN 'ok' WHEN {body_column} IS NULL THEN 'missing'"
        f" WHEN {json_values.is_complete_json(body_column)} THEN 'no_docs' ELSE 'malformed' END"
    )
    return (
        batches.selectExpr(
            "batch_id",
            body_column,
            f"{json_values.extract_array(body_column, source.records_path)} AS records",
        )
        .selectExpr("batch_id", f"{status_sql} AS body_status", "records")
        .selectExpr(
            "batch_id", "body_status", "posexplode_outer(records) AS (pos, content)"
        )
        .selectExpr(
            f"'{source.name}' AS source", "body_status", *ARRIVAL_ORDER, "content"
        )
    )


def parse_typed_records(batches: DataFrame, source: Source) -> DataFrame:
    """Parse raw records into a column per field. A type mismatch yields null and sets the field's `_ill_typed` flag."""
    raw_columns = ("source", "body_status", *ARRIVAL_ORDER, "content")
    fields = source.fields
    parsed_records = (
        repartition_if_small(
            extract_raw_records(batches, source), *ARRIVAL_ORDER, source=batches
        )
        # Exploding a single-element array keeps Spark from reparsing the record for each referenced field.
        .selectExpr(
            *raw_columns,
            f"explode(array({json_values.extract_fields('content', fields)})) AS given",
        ).selectExpr(
            "*",
            *(
                f"{field.read(f'given.{name}')} AS {name}"
                for name, field in fields.items()
            ),
        )
    )
    return parsed_records.selectExpr(
        *raw_columns,
        *(
            f"IF(given.{name} IS NULL, {field.if_missing}, {field.finish.format(name)}) AS {name}"
            for name, field in fields.items()
        ),
        *(
            f"{name} IS NULL AND (given.{name} != {json_values.NULL}) IS TRUE AS {name}_ill_typed"
            for name in fields
        ),
    )


def scan(batches: DataFrame, source: Source) -> DataFrame:
    """Return all typed records, valid or not, with an `ill_typed` flag for a type mismatch in any field."""
    type_mismatch_sql = " OR ".join(f"{name}_ill_typed" for name in source.fields)
    records = parse_typed_records(batches, source)
    return records.selectExpr(
        "source",
        "body_status",
        *ARRIVAL_ORDER,
        *source.fields,
        f"{type_mismatch_sql} AS ill_typed",
    )


def validate_records(batches: DataFrame, source: Source) -> DataFrame:
    """Validate typed records against their table's constraints, adding a `verdict` of 'valid', 'rejected' or 'dropped'.

    A rejected record keeps its JSON in `record` and lists each invalid field in `problems`.
    """
    field_errors = {
        name: _field_error_sql(name, source.table) for name in source.stored_fields
    }
    verdict_sql = (
        f"CASE WHEN pos IS NULL THEN NULL WHEN ({source.wanted}) IS NOT TRUE THEN 'dropped'"
        f" WHEN coalesce({', '.join(field_errors.values())}) IS NULL THEN 'valid' ELSE 'rejected' END"
    )
    error_structs = ", ".join(
        f"named_struct('field', '{name}', 'problem', {sql})"
        for name, sql in field_errors.items()
    )
    return parse_typed_records(batches, source).selectExpr(
        "source",
        "body_status",
        *ARRIVAL_ORDER,
        *source.fields,
        f"{verdict_sql} AS verdict",
        f"IF({verdict_sql} = 'rejected', filter(array({error_structs}), it -> it.problem IS NOT NULL), NULL) AS problems",
        f"IF({verdict_sql} = 'rejected', {json_values.as_json('content')}, NULL) AS record",
    )


def _field_error_sql(field: str, table: Table) -> str:
    cases = [f"WHEN {field}_ill_typed THEN 'ill_typed'"]
    if field in table.required:
        cases.append(f"WHEN {field} IS NULL THEN 'required'")
    if field in table.minimums:
        cases.append(f"WHEN {field} < {table.minimums[field]} THEN 'out_of_range'")
    return f"CASE {' '.join(cases)} END"


def refused(*validated_dfs: DataFrame) -> DataFrame:
    """Return the rows to quarantine: each rejected record, and each unreadable body as a row with a null `pos`."""
    return union_by_name(
        records.filter("verdict = 'rejected' OR body_status != 'ok'").selectExpr(
            "source", *ARRIVAL_ORDER, "body_status", "problems", "record"
        )
        for records in validated_dfs
    )


def unreadable(records: DataFrame) -> DataFrame:
    """Return the responses that could not be parsed into records, with the reason in `body_status`."""
    return records.filter("body_status != 'ok'").select(
        "batch_id", "source", "body_status"
    )


def get_validation_results(batches: DataFrame, source: Source) -> DataFrame:
    """Validate records and select the columns that `reconcile` needs, with the same schema for both sources."""
    validated_records = validate_records(batches, source)
    return validated_records.selectExpr(
        "batch_id", "source", "body_status", "verdict", f"{source.key} AS key"
    )


def reconcile(records: DataFrame) -> DataFrame:
    """Count the records per response that a load into empty tables would drop, reject, skip and insert."""
    first_occurrences = (
        records.filter("verdict = 'valid'")
        .groupBy("source", "key")
        .agg(F.expr("min(batch_id) AS batch_id"))
    )
    events = union_by_name(
        [
            records,
            first_occurrences.selectExpr("batch_id", "source", "true AS is_first"),
        ]
    )
    return events.groupBy("batch_id", "source").agg(
        F.expr("max(body_status) AS body_status"),
        F.expr("count(verdict) AS num_records"),
        F.expr("count_if(verdict = 'dropped') AS dropped"),
        F.expr("count_if(verdict = 'rejected') AS rejected"),
        F.expr("count_if(verdict = 'valid') - count(is_first) AS skipped"),
        F.expr("count(is_first) AS inserted"),
    )


def profile_fields(batches: DataFrame) -> DataFrame:
    """Count records by source, top-level key and JSON type, including unexpected keys."""
    records = union_by_name(
        extract_raw_records(batches, source) for source in SOURCES
    ).filter("pos IS NOT NULL")
    counts = (
        records.selectExpr("source", f"{json_values.entries('content')} AS entries")
        .selectExpr("source", "posexplode_outer(entries) AS (place, entry)")
        .selectExpr(
            "source",
            "place",
            "entry.key AS field",
            f"{json_values.json_type('entry.value')} AS kind",
        )
        .groupBy("source", "field", "kind")
        .agg(
            F.expr("count(*) AS num_records"),
            F.expr("count_if(coalesce(place, 0) = 0) AS num_firsts"),
        )
    )
    counts = materialize(counts, "field-counts")
    # Each record is counted exactly once in `num_firsts`, even if it has no fields.
    totals = counts.groupBy("source").agg(F.expr("sum(num_firsts) AS total"))
    present_counts = counts.filter("field IS NOT NULL").drop("num_firsts")
    missing_counts = (
        present_counts.groupBy("source", "field")
        .agg(F.expr("sum(num_records) AS present"))
        .join(F.broadcast(totals), "source")
        .filter("present < total")
        .selectExpr(
            "source", "field", "'missing' AS kind", "total - present AS num_records"
        )
    )
    return present_counts.unionByName(missing_counts)


def extract_author_credits(catalog_records: DataFrame) -> DataFrame:
    """Pair author keys with names by position, skipping records whose key and name arrays differ in length."""
    credits_sql = "IF(size(author_key) = size(author_name), arrays_zip(author_key, author_name), NULL)"
    return catalog_records.selectExpr(
        "*", f"posexplode({credits_sql}) AS (place, credit)"
    ).selectExpr(
        *ARRIVAL_ORDER,
        "place",
        "nullif(cover_edition_key, '') AS cover_edition_key",
        "credit.*",
    )


def names_by_author_key(credits: DataFrame) -> DataFrame:
    """Return each author key's earliest name and its counts of distinct names and books."""
    earliest_names = first_per_key(
        credits.drop("cover_edition_key"), ["author_key"], [*ARRIVAL_ORDER, "place"]
    )
    counts = credits.groupBy("author_key").agg(
        F.expr("count(DISTINCT author_name) AS num_names"),
        F.expr("count(DISTINCT cover_edition_key) AS num_books"),
    )
    return earliest_names.select("author_key", "author_name").join(counts, "author_key")
