"""Build a persistent full-text index and update it incrementally by appending changes."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial
from itertools import pairwise
from statistics import median_low

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.concurrency import run_in_parallel
from shelfwork.operators.keys import KeySet
from shelfwork.operators.partitioning import estimate_size_bytes, repartition_if_small
from shelfwork.plans import ranking, search
from shelfwork.plans.search import (
    INDEXED_FIELDS,
    MAX_BLOCKS,
    TextIndexLayout,
    TextIndex,
)
from shelfwork.sources.arrangement import TableLayout
from shelfwork.sources.changes import get_changes_since, get_synced_version
from shelfwork.sources.scratch import (
    materialize,
    materialize_with_metric,
    scratch_scope,
)
from shelfwork.sources.store import Snapshot, open_store

# Default target size of the postings in each bucket directory, and the cap on the default bucket count.
BUCKET_BYTES = 256 << 20
MAX_DEFAULT_BUCKETS = 16_384
MIN_BLOCK_DOCUMENTS = 128
# Id density is estimated from the median width of this many quantile ranges, so that large gaps do not skew it.
ID_SHARES = 16
# Sort columns for each table that searches read. The first column is also the bucketing key.
SORT_COLUMNS = {
    "postings": ("term", "block", "doc_id"),
    "bounds": ("term", "block"),
    "documents": ("doc_id",),
}
PAGE_ROWS = {"postings": 256, "bounds": 512, "documents": 128}

# A caller-defined JSON value that identifies the data an index was built from.
Source = str | dict | None


def open_text_index(spark: SparkSession, folder: str) -> TextIndex:
    return _as_index(open_store(spark, folder))


def build_text_index(
    documents: DataFrame, folder: str, buckets: int | None = None, source: Source = None
) -> TextIndex:
    """Index titles and subjects from scratch, partitioning each table into `buckets` directories.

    By default the bucket count is derived from the size of the postings. If `source` is given and the index in
    `folder` was built from the same source, that index is reused.
    """
    spark = documents.sparkSession
    store = open_store(spark, folder)
    if source is not None and store.state.get("source") == source:
        return _as_index(store)
    with scratch_scope(spark):
        build_postings = partial(
            materialize,
            _postings(repartition_if_small(documents, "doc_id"), sign=1),
            "postings",
        )
        postings, block_width = run_in_parallel(
            spark, build_postings, partial(_block_width, documents)
        )
        buckets = buckets or min(
            1 + estimate_size_bytes(postings) // BUCKET_BYTES, MAX_DEFAULT_BUCKETS
        )
        layout = TextIndexLayout(buckets, block_width)
        tables = _build_index_tables(documents, layout.with_block(postings), revision=0)
        staged = store.emptied().stage(
            replace=_apply_layout(layout, tables)
            | {"field_statistics": search.field_statistics(postings)},
            state={"layout": asdict(layout), "source": source, "revision": 0},
            arranged={
                name: TableLayout("bucket", page_rows)
                for name, page_rows in PAGE_ROWS.items()
            },
        )
        return _as_index(staged.publish())


def refresh_text_index(
    documents: DataFrame, folder: str, source: Source = None
) -> TextIndex:
    """Upsert documents into the index in `folder`. Write volume scales with the changed texts, not the index size.

    Afterwards, the index's `last_changes` table lists the postings whose counts changed. As appended parts accumulate,
    compaction merges them and drops entries that cancel out.
    """
    store = open_store(documents.sparkSession, folder)
    index = _as_index(store)
    doc_struct = f"struct(doc_id, {', '.join(INDEXED_FIELDS)})"
    with scratch_scope(store.spark):
        indexed_df = index.texts(documents).selectExpr("doc_id", f"{doc_struct} AS old")
        joined_df = documents.selectExpr("doc_id", f"{doc_struct} AS new").join(
            indexed_df, "doc_id", "left"
        )
        changed_df, num_changed = materialize_with_metric(
            joined_df.filter("NOT old <=> new"), "changed"
        )
        new_texts = changed_df.select("new.*")
        postings = _postings(changed_df.select("old.*"), sign=-1).union(
            _postings(new_texts, sign=1)
        )
        postings = materialize(postings, "postings")
        replacements = {"last_changes": search.frequency_changes(postings)}
        if not num_changed:
            return _as_index(
                store.stage(
                    replacements, state={"source": source} if source else None
                ).publish()
            )

        replacements["field_statistics"] = search.field_statistics(
            postings, store["field_statistics"]
        )
        state = {"source": source, "revision": store.state["revision"] + 1}
        tables = _build_index_tables(
            new_texts, index.layout.with_block(postings), state["revision"]
        )
        tables["postings"] = search.net_postings(tables["postings"])
        merge_fns = {
            name: partial(_merge_index_table, index.layout, name)
            for name in SORT_COLUMNS
        }
        return _as_index(
            store.stage(replacements, _apply_layout(index.layout, tables), state)
            .compacted(merge_fns)
            .publish()
        )


def sync_text_index(database: Snapshot, folder: str) -> TextIndex:
    """Apply new database commits, including deletes, to the index in `folder`. Build the index if it does not exist."""
    database, store = database.at(database.version), open_store(database.spark, folder)
    documents = database["archive_document"]
    if not store.version:
        return build_text_index(documents, folder, source=database.origin)
    pending_changes = get_changes_since(
        database, get_synced_version(store, database), ["archive_document"]
    )
    if not pending_changes:
        return _as_index(store)
    with scratch_scope(database.spark):
        ids = KeySet.of(pending_changes["archive_document"].touched, "doc_id")
        return refresh_text_index(
            ids.table.join(ids.found_in(documents), "doc_id", "left"),
            folder,
            database.origin,
        )


def _postings(documents: DataFrame, sign: int) -> DataFrame:
    return search.term_frequencies(documents).withColumn("sign", F.lit(sign))


def _block_width(documents: DataFrame) -> int:
    """Estimate the id range per block so that the documents fill half of the blocks, leaving the rest for growth."""
    fractions = ", ".join(f"{i / ID_SHARES}D" for i in range(ID_SHARES + 1))
    num_docs, quantiles = documents.selectExpr(
        "count(*)", f"percentile_approx(doc_id, array({fractions}), 1000)"
    ).first()
    if not quantiles:
        return 1
    estimated_id_range = ID_SHARES * median_low(
        high - low for low, high in pairwise(quantiles)
    )
    docs_per_block = max(MIN_BLOCK_DOCUMENTS, 2 * num_docs // MAX_BLOCKS)
    return min(max(estimated_id_range * docs_per_block // num_docs, 1), 1 << 62)


def _build_index_tables(
    documents: DataFrame, postings: DataFrame, revision: int
) -> dict[str, DataFrame]:
    return {
        "postings": postings,
        "bounds": ranking.compute_score_bounds(postings),
        "documents": documents.selectExpr(
            "doc_id", *INDEXED_FIELDS, f"{revision} AS revision"
        ),
    }


def _apply_layout(
    layout: TextIndexLayout, tables: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    return {
        name: layout.arranged(rows, *SORT_COLUMNS[name])
        for name, rows in tables.items()
    }


def _merge_index_table(
    layout: TextIndexLayout, name: str, rows: DataFrame
) -> DataFrame:
    merge = {
        "postings": search.net_postings,
        "bounds": ranking.merged_bounds,
        "documents": search.latest_texts,
    }[name]
    return layout.arranged(merge(rows), *SORT_COLUMNS[name])


def _as_index(store: Snapshot) -> TextIndex:
    if "layout" not in store.state:
        raise FileNotFoundError(f"{store.folder} holds no text index")
    return TextIndex(
        store,
        TextIndexLayout(**store.state["layout"]),
        is_refreshed=store.state["revision"] > 0,
    )
