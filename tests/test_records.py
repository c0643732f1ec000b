"""Tests for parsing loosely typed responses. All response bodies, including the malformed ones, are synthetic."""

import json
import random
import re

import pytest

from shelfwork.functions.json_values import as_json
from shelfwork.jobs.load import scan_responses
from shelfwork.plans import records
from shelfwork.plans.records import ARCHIVE, CATALOG
from shelfwork.sources.responses import read_responses, save_responses
from tests.samples import generate_edge_case_batches, make_batch
from tests.support import to_multiset, get_final_plan, make_df

BODY_STATUSES = {
    None: "missing",
    '{"docs": []}': "ok",
    ' \n{"other": {"docs": 1}, "marker": [], "docs": [1]}\n': "ok",
    '{"docs": [{"title": "a", "title": "b"}]}': "ok",
    "": "malformed",
    "<html>503</html>": "malformed",
    '{"docs": [{"title": "a"}]': "malformed",
    '{"docs": [{"title": "a"}], "more": tru}': "malformed",
    '{"docs": [{"title": "a"},]}': "malformed",
    '{"docs": []} trailing': "malformed",
    '{"docs": []}{"docs": []}': "malformed",
    '{"docs": []}, {"marker": 1}': "malformed",
    '{"docs": []}]}': "malformed",
    "{'docs': []}": "malformed",
    '{"docs": [NaN]}': "malformed",
    '{"docs": [{null : 1}]}': "malformed",
    '{"docs": [nullnull]}': "malformed",
    '{"docs": ["' + '\\" null' * 100_000: "malformed",
    '"never closed': "malformed",
    "null": "no_docs",
    '"text"': "no_docs",
    '[{"docs": []}]': "no_docs",
    '{"docs": null}': "no_docs",
    '{"docs": {"title": "a"}}': "no_docs",
    '{"docs": "[]"}': "no_docs",
    '{"Docs": []}': "no_docs",
}

INVALID_TYPE = "ill-typed"
# Map JSON text to the expected column value for each field type.
INTEGER_CASES = {
    **{
        "7": 7,
        '"7"': 7,
        '"007"': 7,
        '"-0"': 0,
        "-2147483648": -(2**31),
        '"2147483647"': 2**31 - 1,
        "null": None,
    },
    **dict.fromkeys(
        ["7.0", "7e0", "2147483648", '"2147483648"', "1" * 40, "true", "[7]", "{}"],
        INVALID_TYPE,
    ),
    **dict.fromkeys(
        ['""', '" 7"', '"7\\n"', '"+7"', '"7.0"', '"19xx"', '"٧"'], INVALID_TYPE
    ),
}
STRING_CASES = {
    '""': "",
    '" a\\u00e9\\n\\"\\ud83d\\ude42"': ' aé\n"🙂',
    '"[1]"': "[1]",
    "7": INVALID_TYPE,
    '["a"]': INVALID_TYPE,
}
STRING_CASES |= {
    '"null"': "null",
    '"nulls"': "nulls",
    r'"\":null,\\"': '":null,\\',
    "null": None,
    "1e999": INVALID_TYPE,
}
INVALID_LIST_CASES = dict.fromkeys(
    ["[null]", '["a", null]', '["a", 1]', '[["a"]]', "[[]]", "7", "false", "{}"],
    INVALID_TYPE,
)
CASES = [
    (ARCHIVE, "year", INTEGER_CASES),
    (ARCHIVE, "identifier", STRING_CASES),
    (
        ARCHIVE,
        "subject",
        {
            '"a"': "a",
            '["b", "", "a"]': "b, , a",
            "[]": "",
            "null": None,
            **INVALID_LIST_CASES,
        },
    ),
    (
        CATALOG,
        "language",
        {'"eng"': "eng", '["ger", "eng"]': "ger", "[]": None, **INVALID_LIST_CASES},
    ),
    (
        CATALOG,
        "author_key",
        {'["b", "a"]': ["b", "a"], "[]": [], '"a"': INVALID_TYPE, **INVALID_LIST_CASES},
    ),
    (
        CATALOG,
        "has_fulltext",
        {
            "true": True,
            "false": False,
            "null": None,
            '"true"': INVALID_TYPE,
            "1": INVALID_TYPE,
        },
    ),
]


def test_body_status_is_ok_only_for_valid_json_with_docs_array(spark):
    batches_df = make_df(
        spark,
        "harvest_batch",
        [make_batch(n, catalog=body) for n, body in enumerate(BODY_STATUSES)],
    )
    status_by_batch = dict(
        records.extract_raw_records(batches_df, CATALOG)
        .select("batch_id", "body_status")
        .collect()
    )
    assert {
        body: status_by_batch[n] for n, body in enumerate(BODY_STATUSES)
    } == BODY_STATUSES


def test_parsing_fuzzed_bodies_matches_python_json(spark):
    valid_body = r'{"a":null,"docs":[{"title":"null \"s\" \\","x":[null,-1.5e3]},null,"{\u00e9"],"null":true}'
    rng, bodies = random.Random(0), []
    for _ in range(3_000):
        chars = list(valid_body)
        for _ in range(rng.randint(1, 2)):
            chars[rng.randrange(len(chars))] = rng.choice(["", "null", *'"\\:, s[]{}'])
        bodies.append("".join(chars))

    def parse_with_python(body):
        try:
            docs = json.loads(body).get("docs")
        except ValueError:
            return "malformed", []
        return ("ok", docs) if isinstance(docs, list) else ("no_docs", [])

    batches_df = make_df(
        spark,
        "harvest_batch",
        [make_batch(n, catalog=body) for n, body in enumerate(bodies)],
    )
    actual = {}
    for row in (
        records.extract_raw_records(batches_df, CATALOG)
        .selectExpr("*", f"{as_json('content')} AS text")
        .collect()
    ):
        _, docs = actual.setdefault(
            (row.batch_id, bodies[row.batch_id]), (row.body_status, [])
        )
        docs += [json.loads(row.text)] if row.text else []
    assert actual == {
        (n, body): parse_with_python(body) for n, body in enumerate(bodies)
    }


@pytest.mark.parametrize(
    ("source", "field", "cases"), CASES, ids=[field for _, field, _ in CASES]
)
def test_field_accepts_only_compatible_types(spark, source, field, cases):
    docs = ", ".join(f'{{"{field}": {value}}}' for value in cases)
    body = f'{{"docs": [{docs}], "response": {{"docs": [{docs}]}}}}'
    rows = records.scan(
        make_df(spark, "harvest_batch", [make_batch(1, body, body)]), source
    ).collect()
    actual = {
        row.pos: INVALID_TYPE if row.ill_typed and row[field] is None else row[field]
        for row in rows
    }
    assert {value: actual[n] for n, value in enumerate(cases)} == cases


def test_defaults_apply_only_to_missing_keys(spark):
    docs = [
        {},
        {"subject": None, "has_fulltext": None},
        {"Subject": "x"},
        None,
        7,
        [{"subject": "x"}],
    ]
    docs.append('{"subject": "a string, although it looks like a record"}')
    batches_df = make_df(spark, "harvest_batch", [make_batch(1, docs, docs)])
    for source, field, default in (
        (ARCHIVE, "subject", ""),
        (CATALOG, "has_fulltext", False),
    ):
        actual = sorted(
            records.scan(batches_df, source).select("pos", field, "ill_typed").collect()
        )
        assert actual == [
            (pos, None if pos == 1 else default, False) for pos in range(len(docs))
        ]


def test_profile_counts_last_value_of_duplicate_key(spark):
    body = '{"docs": [{"a": 1, "a": "1", "é": null, "": 1, "": null}, {"a": 1.5e400}, [{"a": 1}], {}, "{\\"a\\": 1}"]}'
    profile_df = records.profile_fields(
        make_df(spark, "harvest_batch", [make_batch(1, None, body)])
    ).drop("source")
    sparse_key_counts = [
        (key, json_type, count)
        for key in ("é", "")
        for json_type, count in (("null", 1), ("missing", 4))
    ]
    assert to_multiset(profile_df) == to_multiset(
        [
            ("a", "string", 1),
            ("a", "number", 1),
            ("a", "missing", 3),
            *sparse_key_counts,
        ]
    )


def test_rejected_record_preserves_original_json(spark):
    docs = [
        {"title": ["é", None], "s": {"null": 'a "null" \\'}},
        None,
        7,
        "nulls",
        'say "s"\n',
        [True],
        "",
    ]
    rejected_df = records.validate_records(
        make_df(spark, "harvest_batch", [make_batch(1, docs)]), ARCHIVE
    ).orderBy("pos")
    assert [json.loads(row.record) for row in rejected_df.collect()] == docs


def test_each_body_and_record_is_parsed_once(spark, awkward_dir):
    plan = get_final_plan(
        records.validate_records(
            spark.read.parquet(f"{awkward_dir}/harvest_batch.parquet"), ARCHIVE
        )
    )
    assert sorted(re.findall(r"from_json\(StructField\((\w+)", plan)) == [
        "s_parts",
        "sidentifier",
    ]


def test_scan_reports_malformed_responses_without_failing(spark, folder):
    batches_df = make_df(
        spark,
        "harvest_batch",
        [make_batch(1, "<html>"), make_batch(2, [{"title": "Sea"}]), make_batch(3, [])],
    )
    store = scan_responses(batches_df, ARCHIVE, folder)
    assert store["unreadable"].collect() == [(1, "archive", "malformed")]
    assert store["record"].select("batch_id", "pos", "title").collect() == [
        (2, 0, "Sea")
    ]


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_saved_responses_round_trip(spark, folder, file_format):
    batches_df = make_df(spark, "harvest_batch", generate_edge_case_batches(seed=5))
    save_responses(batches_df, folder, file_format)
    assert to_multiset(read_responses(spark, folder, file_format)) == to_multiset(
        batches_df
    )


def test_reads_responses_saved_one_per_file(spark, tmp_path):
    files = {
        "batch_id=2/subject=world history/archive.json": '{"response":\n{"docs": ["é"]}}',
        "batch_id=2/subject=world history/catalog.json": "<html>",
        "batch_id=10/subject=art/catalog.json": '{"docs": []}',
        "batch_id=10/subject=art/notes.txt": "not a response",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text, encoding="utf-8")
    history_archive, history_catalog, art_catalog, _ = files.values()
    batches_df = read_responses(spark, str(tmp_path), "files").drop("fetched_at")
    assert sorted(batches_df.collect()) == [
        (2, "world history", history_archive, history_catalog),
        (10, "art", None, art_catalog),
    ]
