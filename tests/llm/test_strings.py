import numpy as np
import pyarrow as pa
from hypothesis import given, strategies
from pyspark.sql import functions as F

from shelfwork.llm import selection
from shelfwork.llm.string_table import IdCache, StringTable, pack_keys
from shelfwork.llm.strings import Strings, portions
from tests.llm.by_hand import words_of
from tests.llm.samples import EDGE_CASE_TEXT_STRATEGY


def make_strings(values):
    return Strings.of(pa.array(values, pa.binary()))


@given(strategies.lists(EDGE_CASE_TEXT_STRATEGY | strategies.none(), min_size=1))
def test_word_splitting_respects_text_boundaries(texts):
    words, offsets = Strings.of(pa.array(["skipped", *texts], pa.string())[1:]).words()
    flat_words = words.as_text().to_pylist()
    assert [
        flat_words[start:stop] for start, stop in zip(offsets, offsets[1:])
    ] == list(map(words_of, texts))


def test_hashes_depend_on_every_byte_and_its_position():
    values = [
        b"",
        b"\0",
        b"\0\0",
        b"a" * 8,
        b"a" * 9,
        b"a" * 8 + b"b" * 8,
        b"b" * 8 + b"a" * 8,
        b"a" * 99 + b"b",
    ]
    hashes = make_strings(values * 2).hashes().tolist()
    assert hashes[: len(values)] == hashes[len(values) :]
    assert len(set(hashes)) == len(values)


def test_batches_cover_all_items_and_isolate_oversized_item():
    assert list(portions(np.array([3, 3, 50, 0, 6, 1]), 6)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


@given(
    strategies.lists(
        strategies.binary(max_size=23), unique=True, min_size=1, max_size=60
    )
)
def test_table_at_capacity_finds_exactly_the_inserted_keys(values):
    capacity = len(values) // 2 + 1
    table = StringTable(capacity)
    table.add(pack_keys(make_strings(values[:capacity])))
    lookup_keys = [*values, values[0].ljust(24, b"\0")]
    assert table.find(pack_keys(make_strings(lookup_keys))).tolist() == [
        *range(capacity),
        *[-1] * (len(lookup_keys) - capacity),
    ]


def test_cache_avoids_reencoding_and_stays_correct_on_overflow():
    cache_misses = []

    def fake_encode(strings):
        cache_misses.extend(strings.as_binary().to_pylist())
        return make_strings([value * 2 for value in strings.as_binary().to_pylist()])

    cache = IdCache(fake_encode, capacity=4)
    for values in (
        [b"a", b"b"],
        [b"b", b"a", b"x" * 30],
        [b"c", b"d", b"e", b"a"],
        [bytes([n]) for n in range(9)],
    ):
        assert cache.ids(make_strings(values)).as_binary().to_pylist() == [
            value * 2 for value in values
        ]
    assert cache_misses.count(b"a") == 1


def test_sample_is_bounded_uniform_and_independent_of_partitioning(spark):
    df = spark.range(20_000)
    sample = [row.id for row in selection.bounded_sample(df, 200).collect()]
    assert len(sample) == 200 and 70 < sum(row_id >= 10_000 for row_id in sample) < 130
    assert sample == [
        row.id for row in selection.bounded_sample(df.repartition(7), 200).collect()
    ]


def test_ids_are_broadcast_only_within_limit(cluster_like, monkeypatch):
    monkeypatch.setattr(selection, "MAX_BROADCAST_IDS", 5)
    df = cluster_like.range(20).select(F.lit("x").alias("dotted.name"), "id")
    for count in (5, 6):
        filtered_df = selection.filter_by_ids(df, cluster_like.range(count), "anti")
        assert (
            "Broadcast" in filtered_df._jdf.queryExecution().executedPlan().toString()
        ) == (count == 5)
        assert sorted(filtered_df.collect()) == [
            ("x", row_id) for row_id in range(count, 20)
        ]
