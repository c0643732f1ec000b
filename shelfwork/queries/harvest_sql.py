"""SQL implementations of the raw response queries."""


def _extract_string(field: str) -> str:
    return f"IF(json_type(record, '$.{field}') = 'VARCHAR', record ->> '{field}', NULL)"


def _extract_boolean(field: str) -> str:
    return f"IF(json_type(record, '$.{field}') = 'BOOLEAN', (record ->> '{field}') = 'true', NULL)"


def _extract_integer(field: str) -> str:
    return f"try_cast(IF(regexp_full_match(record ->> '{field}', '-?[0-9]+'), record ->> '{field}', NULL) AS INT)"


def _extract_list(field: str) -> str:
    non_string_types = f"list_filter(json_type(record, '$.{field}[*]'), lambda kind: kind != 'VARCHAR')"
    return f"IF(json_type(record, '$.{field}') = 'ARRAY' AND len({non_string_types}) = 0, record ->> '$.{field}[*]', NULL)"


def _extract_string_or_list(field: str) -> str:
    return f"IF({_extract_string(field)} IS NOT NULL, [{_extract_string(field)}], {_extract_list(field)})"


def _typed_fields_sql(source: str, **extractors) -> str:
    """Build a query that extracts each field as its expected type and flags type mismatches."""
    columns = ", ".join(
        f"{extract(name)} AS {name},"
        f" {extract(name)} IS NULL AND coalesce(json_type(record, '$.{name}'), 'NULL') != 'NULL' AS bad_{name}"
        for name, extract in extractors.items()
    )
    any_mismatch = " OR ".join(f"bad_{name}" for name in extractors)
    return f"SELECT *, {any_mismatch} AS ill_typed FROM (SELECT *, {columns} FROM records WHERE source = '{source}')"


def _joined(column: str) -> str:
    return f"IF(len({column}) = 0, '', array_to_string({column}, ', '))"


_RESPONSE_CTES = """
bodies AS (
    SELECT batch_id, 'archive' AS source, archive_body AS body, '$.response.docs' AS path FROM harvest_batch
    UNION ALL SELECT batch_id, 'catalog', catalog_body, '$.docs' FROM harvest_batch
),
responses AS MATERIALIZED (
    SELECT batch_id, source, json_extract(IF(json_valid(body), body, NULL), path) AS docs,
           CASE WHEN body IS NULL THEN 'missing' WHEN NOT json_valid(body) THEN 'malformed'
                WHEN json_type(docs) = 'ARRAY' THEN 'ok' ELSE 'no_docs' END AS body_status
    FROM bodies
),
records AS MATERIALIZED (
    SELECT source, batch_id, (generate_subscripts(items, 1) - 1)::INT AS pos, unnest(items) AS record
    FROM (SELECT *, json_extract(docs, '$[*]') AS items FROM responses WHERE body_status = 'ok')
)"""

_ARCHIVE_TYPED_FIELDS = _typed_fields_sql(
    "archive",
    identifier=_extract_string,
    title=_extract_string_or_list,
    creator=_extract_string_or_list,
    year=_extract_integer,
    language=_extract_string_or_list,
    downloads=_extract_integer,
    subject=_extract_string_or_list,
)
_CATALOG_TYPED_FIELDS = _typed_fields_sql(
    "catalog",
    cover_edition_key=_extract_string,
    title=_extract_string,
    first_publish_year=_extract_integer,
    has_fulltext=_extract_boolean,
    edition_count=_extract_integer,
    language=_extract_string_or_list,
    author_name=_extract_list,
    author_key=_extract_list,
)

# Defines the `responses` and `records` CTEs, plus the typed `archive` and `catalog` CTEs with a `valid` flag.
RECORDS = f"""{_RESPONSE_CTES},
archive AS MATERIALIZED (
    SELECT * REPLACE (
               {_joined("title")} AS title, {_joined("creator")} AS creator, {_joined("language")} AS language,
               IF(json_type(record, '$.subject') IS NULL, '', {_joined("subject")}) AS subject
           ),
           NOT ill_typed AND identifier IS NOT NULL AND title IS NOT NULL
               AND coalesce(year > 0, true) AND coalesce(downloads >= 0, true) AS valid
    FROM ({_ARCHIVE_TYPED_FIELDS})
),
catalog AS MATERIALIZED (
    SELECT *, coalesce(cover_edition_key, '') != '' AS keyed,
           keyed AND title IS NOT NULL AND has_fulltext IS NOT NULL
               AND NOT bad_first_publish_year AND coalesce(first_publish_year > 0, true) AS valid
    FROM (
        SELECT * REPLACE (
            language[1] AS language,
            IF(json_type(record, '$.has_fulltext') IS NULL, false, has_fulltext) AS has_fulltext
        ) FROM ({_CATALOG_TYPED_FIELDS})
    )
)"""

SCAN_ARCHIVE_RESPONSES = f"""
WITH {RECORDS}
SELECT batch_id, pos, identifier, title, creator, year, language, downloads, subject, ill_typed FROM archive"""

SCAN_CATALOG_RESPONSES = f"""
WITH {RECORDS}
SELECT batch_id, pos, cover_edition_key, title, first_publish_year, has_fulltext, edition_count, language,
       IF(len(author_name) = 0, '', array_to_string(author_name, '; ')) AS author_names,
       IF(len(author_key) = 0, '', array_to_string(author_key, '; ')) AS author_keys, ill_typed
FROM catalog"""

UNREADABLE_RESPONSES = f"""
WITH {_RESPONSE_CTES} SELECT batch_id, source, body_status FROM responses WHERE body_status != 'ok'"""

# Validation rules for correctly typed values: (source CTE, field, problem, failure condition).
_CHECKED_FIELDS = (
    ("archive", "identifier", "required", "identifier IS NULL"),
    ("archive", "title", "required", "title IS NULL"),
    ("archive", "creator", "none", "false"),
    ("archive", "year", "out_of_range", "year < 1"),
    ("archive", "language", "none", "false"),
    ("archive", "downloads", "out_of_range", "downloads < 0"),
    ("archive", "subject", "none", "false"),
    ("keyed_catalog", "title", "required", "title IS NULL"),
    ("keyed_catalog", "first_publish_year", "out_of_range", "first_publish_year < 1"),
    ("keyed_catalog", "has_fulltext", "required", "has_fulltext IS NULL"),
)
QUARANTINE_BAD_RECORDS = (
    f"WITH {RECORDS}, keyed_catalog AS (FROM catalog WHERE keyed) "
    + " UNION ALL ".join(
        f"SELECT source, batch_id, pos, '{field}' AS field, IF(bad_{field}, 'ill_typed', '{problem}') AS problem"
        f" FROM {source_cte} WHERE bad_{field} OR {condition}"
        for source_cte, field, problem, condition in _CHECKED_FIELDS
    )
)

RECONCILE_LOAD = f"""
WITH {RECORDS},
fates AS (
    SELECT source, batch_id,
           CASE WHEN NOT keyed THEN 'dropped' WHEN NOT valid THEN 'rejected'
                WHEN row_number() OVER (PARTITION BY source, valid, key ORDER BY batch_id, pos) > 1
                THEN 'skipped' ELSE 'inserted' END AS fate
    FROM (
        SELECT source, batch_id, pos, identifier AS key, true AS keyed, valid FROM archive
        UNION ALL SELECT source, batch_id, pos, cover_edition_key, keyed, valid FROM catalog
    )
)
SELECT batch_id, source, body_status, count(fate) AS num_records,
       count(*) FILTER (fate = 'dropped') AS dropped, count(*) FILTER (fate = 'rejected') AS rejected,
       count(*) FILTER (fate = 'skipped') AS skipped, count(*) FILTER (fate = 'inserted') AS inserted
FROM responses LEFT JOIN fates USING (batch_id, source) GROUP BY ALL"""

PROFILE_RAW_FIELDS = f"""
WITH {_RESPONSE_CTES},
fields AS (SELECT DISTINCT source, unnest(json_keys(record)) AS field FROM records),
types AS (
    SELECT source, field, json_type(record, '/' || replace(replace(field, '~', '~0'), '/', '~1')) AS type
    FROM records JOIN fields USING (source)
)
SELECT source, field,
       CASE WHEN type IS NULL THEN 'missing' WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(type) END AS kind,
       count(*) AS num_records
FROM types GROUP BY ALL"""

PAIR_AUTHOR_KEYS_WITH_NAMES = f"""
WITH {RECORDS},
credits AS (
    SELECT batch_id, pos, generate_subscripts(author_key, 1) AS place, cover_edition_key,
           unnest(author_key) AS key, unnest(author_name) AS name
    FROM catalog WHERE len(author_key) = len(author_name)
)
SELECT key AS author_key, first(name ORDER BY batch_id, pos, place) AS author_name,
       count(DISTINCT name) AS num_names, count(DISTINCT nullif(cover_edition_key, '')) AS num_books
FROM credits GROUP BY key"""
