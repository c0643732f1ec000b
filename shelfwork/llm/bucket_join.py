"""Compute exact link counts and connected components from LSH buckets without materializing the pairs.

Both similarity joins assign each item, along with a short bit sketch, to several buckets. The remaining steps are:

1. Oversized buckets contain groups of near-duplicates. By the triangle inequality, all members within half the
   threshold distance of a group's centre are linked to each other. They form a *core* and skip pairwise comparison.
2. Sketches are compared pairwise by Hamming distance within each bucket. Each item keeps only its minimum candidate id.
3. Following those ids groups the items into small *cells*, which are split into *blocks* of bounded size.
4. A second pass over the buckets finds the block pairs that contain a candidate pair.
5. Those block pairs are verified exactly by matrix multiplication. Two items are compared at most once, however many
   buckets they share, so link counts can be summed. Each task outputs only a spanning forest of its links.

Texts and vectors are shuffled only for candidates and for items in oversized buckets. Buckets and cells of any size are
split into *tiles* of two blocks, which bounds task memory. Exact duplicates and cores take linear time. Because counts
are exact, the cost remains quadratic for a large group whose pairwise similarities are close to the threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.llm.selection import filter_by_ids
from shelfwork.llm.strings import Strings, expand, portions
from shelfwork.llm.tasks import Columns, map_batches
from shelfwork.operators.counting import union_by_name
from shelfwork.operators.joins import lookup_join
from shelfwork.operators.networks import find_component_roots
from shelfwork.operators.ordering import first_per_key, top_per_group
from shelfwork.sources.scratch import materialize, materialize_with_metric

# Approximate limits on the item count and content size of a block.
BLOCK_ITEMS = 512
BLOCK_BYTES = 1 << 20
# Number of sketch pairs compared at a time.
PAIRS_PER_STEP = 1 << 16

# Sample size for estimating a group's centre. Results are exact for any centre; a better one gives a larger core.
CENTRE_SAMPLE = 15


class Similarity(Protocol):
    """Similarity measure used to compare the contents of a tile."""

    # Maximum Hamming distance between the sketches of a candidate pair.
    max_distance: int

    def links(self, contents: pa.Array, left: slice, right: slice) -> np.ndarray:
        """Return a boolean matrix of the `left` by `right` pairs that meet the threshold."""

    def core(self, contents: pa.Array, sample: slice, members: slice) -> np.ndarray:
        """Return a mask of the `members` close enough to the centre of `sample` that any two meet the threshold."""


class JoinItems:
    """Input to a similarity join, with exact duplicates represented by their minimum id.

    `contents` has `id` and `content`. `signatures` has the same rows with the content's `bytes` and `sketch`, any
    columns the caller needs for bucketing, and a `fingerprint`. The fingerprint is equal for exact duplicates and null
    for rows excluded from linking. Rows are deduplicated by id, choosing the content by hash.
    """

    def __init__(self, contents: DataFrame, signatures: DataFrame):
        self._contents = contents.select("id", "content")
        min_variant = F.min(
            F.struct(
                F.xxhash64("content").alias("variant"),
                *signatures.drop("id", "content").columns,
            )
        )
        by_id = signatures.groupBy("id").agg(
            F.count("*").alias("n_rows"), min_variant.alias("chosen")
        )
        rows = by_id.select("id", "n_rows", "chosen.*").drop("variant")
        self._rows = materialize(
            rows.withColumn("fingerprint", F.expr("nvl2(id, fingerprint, NULL)")),
            "described",
        )

        linkable = self._rows.filter("fingerprint IS NOT NULL").drop("n_rows")
        min_id_row = F.min(F.struct(*linkable.drop("fingerprint").columns))
        groups = linkable.groupBy("fingerprint").agg(
            F.count("*").alias("copies"), min_id_row.alias("first")
        )
        self.representatives = materialize(
            groups.select("fingerprint", "copies", "first.*"), "representatives"
        )

    def link(
        self,
        small: DataFrame,
        oversized: DataFrame,
        similarity: Similarity,
        block_items: int,
    ) -> DataFrame:
        """Return each `id` with its `n_rows`, its `n_links` to other ids, and `root`, the minimum id in its component.

        Both inputs map a representative's `id` to a `bucket`. `small` has the buckets of up to `block_items` members
        with each member's `sketch`, and `oversized` has the remaining buckets with their `size`.
        """
        tiles = small.selectExpr("bucket AS tile", "0 AS side", "id", "sketch")
        oversized, has_oversized = materialize_with_metric(
            oversized.select("bucket", "id", "size"), "crowded"
        )
        cores = oversized.selectExpr("id", "id AS core", "0L AS links").filter("false")
        if has_oversized:
            cores = self._cores(oversized, similarity, block_items)
            sketches = self.representatives.select("id", "sketch").join(
                cores.drop("links"), "id", "left"
            )
            tiles = tiles.union(
                _tile_large_buckets(
                    materialize(oversized.join(sketches, "id"), "crowded"), block_items
                )
            )

        edges = self._verified(tiles, cores.drop("links"), similarity, block_items)
        edges = edges.union(cores.select("id", "links", "core"))
        link_counts = edges.groupBy("item").agg(F.sum("links").alias("links"))
        roots = find_component_roots(
            edges.selectExpr("item AS src", "root AS dst")
        ).withColumnRenamed("node", "item")
        linked = materialize(link_counts.join(roots, "item", "left"), "linked")
        duplicates = self.representatives.filter("copies > 1").selectExpr(
            "fingerprint", "id AS item", "copies"
        )
        return (
            self._rows.join(duplicates, "fingerprint", "left")
            .selectExpr(
                "id",
                "n_rows",
                "coalesce(item, id) AS item",
                "coalesce(copies, 1) AS copies",
            )
            .join(linked, "item", "left")
            .selectExpr(
                "id",
                "n_rows",
                "copies - 1 + coalesce(links, 0) AS n_links",
                "coalesce(root, item) AS root",
            )
        )

    def _cores(
        self, oversized: DataFrame, similarity: Similarity, block_items: int
    ) -> DataFrame:
        """Return each core member's `id`, the core's minimum id as `core`, and its number of `links` within the core."""
        min_ids = oversized.groupBy("bucket").agg(F.min("id").alias("cell"))
        cells = (
            lookup_join(oversized.select("bucket", "id"), min_ids, "bucket")
            .groupBy("id")
            .agg(F.min("cell").alias("cell"))
        )
        members = self._blocks(cells, block_items)
        samples = top_per_group(
            members, "cell", [F.xxhash64("id")], CENTRE_SAMPLE
        ).select("cell", "id", "copies")
        samples = lookup_join(
            members.select("cell", "block").distinct(), samples, "cell"
        )
        assignments = union_by_name(
            [samples.withColumn("side", F.lit(1)), members.withColumn("side", F.lit(2))]
        )
        tiles = self._contents_of(members).join(
            assignments.withColumnRenamed("block", "tile"), "id"
        )
        core_members = materialize(
            _map_tiles(
                tiles,
                "id long, cell long, copies long",
                partial(_find_core_members, similarity),
            ),
            "near",
        )
        totals = core_members.groupBy("cell").agg(
            F.min("id").alias("core"), F.sum("copies").alias("total")
        )
        return materialize(
            lookup_join(core_members, totals, "cell").selectExpr(
                "id", "core", "total - copies AS links"
            ),
            "cores",
        )

    def _verified(
        self,
        tiles: DataFrame,
        cores: DataFrame,
        similarity: Similarity,
        block_items: int,
    ) -> DataFrame:
        """Verify candidates and return the `links` count and local component `root` for each `item` and block pair."""
        schema = "tile long, side int, id long, sketch binary, lowest long"
        candidates = materialize(
            _map_tiles(tiles, schema, partial(_find_min_candidates, similarity)),
            "candidates",
        )

        # Each core is its own cell. Other items get their cell by following the minimum candidate id for two hops.
        leaders = materialize(
            candidates.groupBy("id").agg(F.min("lowest").alias("leader")), "leaders"
        )
        cells = leaders.join(leaders.toDF("leader", "top"), "leader").join(
            cores, "id", "left"
        )
        cell_expr = "coalesce('core ' || core, 'near ' || top) AS cell"
        members = self._blocks(
            cells.selectExpr("id", cell_expr, "coalesce(core, id) AS core"), block_items
        )

        candidate_blocks = candidates.drop("lowest").join(
            members.select("id", "core", "block"), "id"
        )
        block_pairs = _map_tiles(
            candidate_blocks,
            "one long, other long",
            partial(_neighbouring_blocks, similarity),
        )
        sides_expr = "explode(IF(one = other, map(0, one), map(1, one, 2, other))) AS (side, block)"
        tile_blocks = block_pairs.distinct().selectExpr(
            "xxhash64(one, other) AS tile", sides_expr
        )
        assignments = tile_blocks.join(members, "block").select(
            "id", "tile", "side", "copies"
        )
        tiles = self._contents_of(members).join(assignments, "id")
        return materialize(
            _map_tiles(
                tiles, "item long, links long, root long", partial(_links, similarity)
            ),
            "links",
        )

    def _blocks(self, cells: DataFrame, block_items: int) -> DataFrame:
        """Hash-partition each `cell` into blocks, adding `copies` and `block` columns for each `id`."""
        members = materialize(
            cells.join(self.representatives.select("id", "copies", "bytes"), "id"),
            "cells",
        )
        num_blocks = F.ceil(
            F.greatest(F.count("*") / block_items, F.sum("bytes") / BLOCK_BYTES)
        )
        large_cells = materialize(
            members.groupBy("cell").agg(num_blocks.alias("parts")).filter("parts > 1"),
            "large_cells",
        )
        block = F.xxhash64(
            "cell", F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1)))
        )
        return members.join(large_cells, "cell", "left").select(
            *cells.columns, "copies", block.alias("block")
        )

    def _contents_of(self, items: DataFrame) -> DataFrame:
        contents = filter_by_ids(self._contents, items.select("id")).withColumn(
            "variant", F.xxhash64("content")
        )
        return first_per_key(contents, ["id"], ["variant"]).drop("variant")


def hamming_limit(mean: float, variance: float) -> int:
    """Return the Hamming distance that a pair at the similarity threshold exceeds with probability about 1e-4."""
    return int(np.ceil(mean + 4 * np.sqrt(variance)))


def _tile_large_buckets(postings: DataFrame, block_items: int) -> DataFrame:
    """Hash-partition each bucket, creating a `tile` per partition (`side` 0) and per partition pair (`side` 1 and 2).

    Members of a bucket's largest core go in the last partitions, which are paired only with the remaining partitions.
    """
    core_sizes = postings.filter("core IS NOT NULL").groupBy("bucket", "core").count()
    largest_cores = core_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "core")).alias("largest")
    )
    in_core = F.col("core") == F.col("largest.core")
    core_size = F.coalesce("largest.count", F.lit(0))
    non_core_parts = F.ceil((F.col("size") - core_size) / block_items)
    core_parts = F.ceil(core_size / block_items)
    row_hash = F.xxhash64("id", "bucket")
    partitioned = lookup_join(
        postings, largest_cores, "bucket", how="left"
    ).withColumns(
        {
            "own": F.when(
                in_core, non_core_parts + F.pmod(row_hash, core_parts)
            ).otherwise(F.pmod(row_hash, non_core_parts)),
            "partners": F.when(in_core, non_core_parts).otherwise(
                non_core_parts + core_parts
            ),
        }
    )
    return (
        partitioned.filter("partners > 0")
        .withColumn("other", F.expr("explode(sequence(0, partners - 1))"))
        .selectExpr(
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
            "CASE WHEN own < other THEN 1 WHEN own > other THEN 2 ELSE 0 END AS side",
            "id",
            "sketch",
        )
    )


def _map_tiles(
    rows: DataFrame, schema: str, compute: Callable[[pa.RecordBatch], Iterator[Columns]]
) -> DataFrame:
    """Apply `compute` to batches of complete tiles, sorted by tile and side. Small tiles share a single call."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            tiles = batch["tile"].to_numpy()
            first_stop = np.searchsorted(tiles, tiles[0], "right")
            last_start = np.searchsorted(tiles, tiles[-1])
            if pending and pending[0]["tile"][0].as_py() != tiles[0]:
                yield from compute(pa.concat_batches(pending))
                pending = []
            pending.append(batch[:first_stop])
            if last_start > 0:
                yield from compute(pa.concat_batches(pending))
                yield from (
                    compute(batch[first_stop:last_start])
                    if first_stop < last_start
                    else ()
                )
                pending = [batch[last_start:]]
        if pending:
            yield from compute(pa.concat_batches(pending))

    return map_batches(
        rows.repartition("tile").sortWithinPartitions("tile", "side"),
        schema,
        process_partition,
    )


def _tile_ranges(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, side 2 start offset and stop offset of each tile."""
    tiles = batch["tile"].to_numpy()
    starts = np.flatnonzero(np.append(True, tiles[1:] != tiles[:-1]))
    splits = starts + np.add.reduceat(
        batch["side"].to_numpy() < 2, starts, dtype=np.int64
    )
    return starts, splits, np.append(starts[1:], len(batch))


def _find_candidate_pairs(
    batch: pa.RecordBatch, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the pairs compared in each tile whose sketches are within `max_distance`."""
    starts, splits, stops = _tile_ranges(batch)
    tile = expand(stops - starts)[0]
    side = batch["side"].to_numpy()
    right_starts = np.choose(
        side, [np.arange(1, len(batch) + 1), splits[tile], stops[tile]]
    )
    pair_counts = stops[tile] - right_starts
    sketch_words = np.ascontiguousarray(
        Strings.of(batch["sketch"]).data.view(np.uint64).reshape(len(batch), -1).T
    )
    for chunk in portions(pair_counts, PAIRS_PER_STEP):
        left, offsets = expand(pair_counts[chunk])
        left += chunk.start
        right = right_starts[left] + offsets
        distances = np.zeros(len(left), np.uint16)
        for word in sketch_words:
            distances += np.bitwise_count(word.take(left) ^ word.take(right))
        matches = np.flatnonzero(distances <= max_distance)
        yield left[matches], right[matches]


def _find_min_candidates(
    similarity: Similarity, batch: pa.RecordBatch
) -> Iterator[Columns]:
    ids = batch["id"].to_numpy()
    min_ids = ids.copy()
    has_candidate = np.zeros(len(batch), bool)
    for left, right in _find_candidate_pairs(batch, similarity.max_distance):
        has_candidate[left] = has_candidate[right] = True
        np.minimum.at(min_ids, left, ids[right])
        np.minimum.at(min_ids, right, ids[left])
    yield *batch.select(["tile", "side", "id", "sketch"]).filter(
        has_candidate
    ).columns, min_ids[has_candidate]


def _neighbouring_blocks(
    similarity: Similarity, batch: pa.RecordBatch
) -> Iterator[Columns]:
    blocks, codes = np.unique(batch["block"].to_numpy(), return_inverse=True)
    cores = batch["core"].to_numpy()
    for left, right in _find_candidate_pairs(batch, similarity.max_distance):
        pairs = np.minimum(codes[left], codes[right]) << 32 | np.maximum(
            codes[left], codes[right]
        )
        pairs = np.unique(pairs[cores[left] != cores[right]])
        yield blocks[pairs >> 32], blocks[pairs & 0xFFFFFFFF]


def _find_core_members(
    similarity: Similarity, batch: pa.RecordBatch
) -> Iterator[Columns]:
    in_core = np.zeros(len(batch), bool)
    for start, split, stop in zip(*_tile_ranges(batch)):
        sample = slice(0, split - start)
        members = slice(split - start, stop - start)
        in_core[split:stop] = similarity.core(
            batch["content"][start:stop], sample, members
        )
    yield batch.select(["id", "cell", "copies"]).filter(in_core).columns


def _links(similarity: Similarity, batch: pa.RecordBatch) -> Iterator[Columns]:
    ids = batch["id"].to_numpy()
    copies = batch["copies"].to_numpy()
    contents = batch["content"]
    link_counts = np.zeros(len(batch), np.int64)
    roots = ids.copy()
    for start, split, stop in zip(*_tile_ranges(batch)):
        tile, size = slice(start, stop), stop - start
        left = slice(0, split - start)
        right = left if split == stop else slice(split - start, size)
        adjacency = np.zeros((size, size), bool)
        adjacency[left, right] = similarity.links(contents[tile], left, right)
        adjacency = np.triu(adjacency, 1)
        adjacency = adjacency | adjacency.T
        link_counts[tile], roots[tile] = adjacency @ copies[tile], _min_component_ids(
            adjacency, ids[tile]
        )
    yield ids[link_counts > 0], link_counts[link_counts > 0], roots[link_counts > 0]


def _min_component_ids(adjacency: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the minimum id in each row's connected component, given an adjacency matrix."""
    order = np.argsort(ids)
    labels = np.argsort(order)
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        new_labels = new_labels[order[new_labels]]
        if np.array_equal(new_labels, labels):
            return ids[order[labels]]
        labels = new_labels
