"""Extract strictly typed values from loosely typed JSON. Each function takes and returns SQL expression strings.

Spark can read any JSON value as a string, but that loses its type: 7 looks like "7", and null like a missing key.
The JSON is therefore *type-tagged* before parsing: every string, including keys, is prefixed with `s`, and every null
becomes the string `nulls`. A tagged value read as a string is called its *content*. The first character of the content
identifies the type, so a single parse is enough. Variants would preserve the types, but Spark decodes their text with
the JVM's default charset and corrupts it if none is set.

Each `as_` function takes a value's content and returns null if the value is not of the expected type.
"""

from __future__ import annotations

from collections.abc import Iterable

# Tagged representation of an explicit JSON null.
NULL = "'nulls'"
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'


def is_complete_json(text: str) -> str:
    """Check whether the text is exactly one complete JSON value.

    Spark's parsers stop after the first value and ignore trailing input. Wrapping the text in an array,
    followed by a sentinel, forces them to parse all of it.
    """
    parsed = f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"
    return f"try_variant_get({parsed}, '$[1]', 'bigint') <=> xxhash64({text})"


def extract_array(text: str, path: str) -> str:
    """Extract the tagged elements of the array at a dotted path, or null if there is none or the JSON is incomplete.

    Completeness is checked as in `is_complete_json`. `transform` is only used to avoid parsing the text repeatedly.
    """
    *parents, leaf_key = keys = [f"s{key}" for key in path.split(".")]
    fields = f"{leaf_key}: array<string>"
    for parent in reversed(parents):
        fields = f"{parent}: struct<{fields}>"
    wrapped = (
        f"""concat('{{"_parts":[', {text}, ',{{"_end":', xxhash64({text}), '}}]}}')"""
    )
    tagged = rf"""regexp_replace({wrapped}, r'(?s)"({_STRING_BODY_PATTERN})"|(null)(?!\s*+:)', '"$2s$1"')"""
    parsed = (
        f"from_json({tagged}, 's_parts array<struct<{fields}, s_end: string>>, error string',"
        " map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
        " 'columnNameOfCorruptRecord', 'error'))"
    )
    is_complete = f"parsed.error IS NULL AND get(parsed.s_parts, 1).s_end = CAST(xxhash64({text}) AS string)"
    return f"transform(array({parsed}), parsed -> IF({is_complete}, parsed.s_parts[0].{'.'.join(keys)}, NULL))[0]"


def as_json(content: str) -> str:
    """Convert a tagged value back to plain JSON text."""
    quoted = f"regexp_extract(to_json(array({content})), '(?s)^.(.*).$')"
    tagged = f"IF(left({content}, 1) IN ('s', 'n'), {quoted}, {content})"
    return f"""regexp_replace({tagged}, r'"(null)s"|(")s({_STRING_BODY_PATTERN}")', '$1$2$3')"""


def extract_fields(content: str, keys: Iterable[str]) -> str:
    """Extract `keys` into a struct of tagged values, with null for missing keys. Return null for non-objects."""
    keys = list(keys)
    parsed = f"from_json({_object_or_null(content)}, '{', '.join(f's{key} string' for key in keys)}')"
    return f"CAST({parsed} AS struct<{', '.join(f'{key}: string' for key in keys)}>)"


def entries(content: str) -> str:
    """Return each distinct `key` of an object with its last tagged `value`, or null for non-objects."""
    last_value = "element_at(filter(listed, entry -> entry.key = key), -1).value"
    entry = f"struct(substr(key, 2) AS key, {last_value} AS value)"
    raw_entries = (
        f"map_entries(from_json({_object_or_null(content)}, 'map<string, string>'))"
    )
    return f"transform(array({raw_entries}), listed -> transform(array_distinct(listed.key), key -> {entry}))[0]"


def as_string(content: str) -> str:
    return f"IF(startswith({content}, 's'), substr({content}, 2), NULL)"


def as_boolean(content: str) -> str:
    return f"CASE {content} WHEN 'true' THEN true WHEN 'false' THEN false END"


def as_integer(content: str) -> str:
    """Parse a quoted or unquoted 32-bit integer written as digits with an optional minus sign."""
    return (
        rf"try_cast(nullif(regexp_extract({content}, r'\As?(-?[0-9]+)\z'), '') AS int)"
    )


def as_list(content: str) -> str:
    """Parse an array that contains only strings."""
    # Fast path: without escapes, every quote delimits an element, so the array does not need to be parsed again.
    is_plain = rf"""{content} RLIKE r'\A\[(?:"s[^"\\]*+",?+)*+\]\z'"""
    items = f"from_json({content}, 'array<string>')"
    strings = "IF(forall(items, item -> startswith(item, 's')), transform(items, item -> substr(item, 2)), NULL)"
    return (
        f"""CASE WHEN {is_plain} THEN regexp_extract_all({content}, '"s([^"]*+)"')"""
        f" WHEN startswith({content}, '[') THEN transform(array({items}), items -> {strings})[0] END"
    )


def as_string_or_list(content: str) -> str:
    """Parse an array of strings, treating a scalar string as a single-element array."""
    return f"IF(startswith({content}, 's'), array(substr({content}, 2)), {as_list(content)})"


def json_type(content: str) -> str:
    """Return the JSON type name: 'string', 'number', 'boolean', 'array', 'object' or 'null'."""
    return (
        f"CASE left({content}, 1) WHEN 'n' THEN 'null' WHEN 's' THEN 'string' WHEN 't' THEN 'boolean'"
        " WHEN 'f' THEN 'boolean' WHEN '[' THEN 'array' WHEN '{' THEN 'object' ELSE 'number' END"
    )


def _object_or_null(content: str) -> str:
    return f"IF(startswith({content}, '{{'), {content}, NULL)"
