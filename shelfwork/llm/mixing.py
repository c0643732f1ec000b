"""Mix sources to target weights by capped water-filling, using only DataFrame functions.

The budget is allocated to sources by weight. A source whose allocation exceeds `max_epochs` times its size is capped,
and the excess is redistributed among the others until none exceeds its cap. Each document is then repeated once per
full epoch of its source, and a seeded sample of documents is repeated once more to cover the fractional epoch.

To draw that sample, each source is hash-bucketed into bands, which are selected in order until the fraction is met,
so nearly every document is selected or rejected by its hash alone. Only a partially selected boundary band (`margin`)
is sorted. Any capacity it leaves carries over to later bands until none of their documents fits. The sampling plan is
computed once, on a table of keys and sizes. The full documents are then only joined to their source's plan and to a
small table of individually selected keys (`picks`).

Oversized documents are sampled individually by hash, with the fraction as the probability. Sampled ones form the first
band, which leaves the most documents to compensate for them. The rest go last, unless the smaller documents cannot
reach the target without them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwork.operators.counting import union_by_name
from shelfwork.operators.ordering import assign_sequential_ids
from shelfwork.sources.scratch import materialize, materialize_with_metric

# Number of hash buckets (slices) per source. A band is a contiguous range of slices.
SLICES = 4096
# Target number of documents per band. Much larger bands are split into strata that are sampled independently.
STRATUM_SIZE = 512
# Number of passes over a stratum's unselected documents in hash order, before a final pass in size order.
FILL_PASSES = 3
# A document is oversized if it exceeds this fraction of the average band size.
LONG_SHARE = 0.25
# Broadcast threshold for the picks table. Above it, documents in boundary bands use a shuffle join instead.
MAX_BROADCAST_BYTES = 32 << 20

IS_LONG = f"size * bands > {LONG_SHARE} * source_size"
# A document's hash (`draw`) mapped to a uniform value in [0, 1).
LOT = "shiftrightunsigned(draw, 11) / power(2, 53)"
CLOSES = "size <=> closer.size AND draw <=> closer.draw"
# The sampling key. Rows of a source with the same id and size are indistinguishable.
LOOKS = ("source", "draw", "size")

RESULTS = ("source_size", "target", "repeats", "taken")
Weights = Sequence[float] | Mapping[str | None, float]


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    max_epochs: int = 3,
    budget_share: float = 1.0,
    seed: int = 0,
    id_column: str = "doc_id",
    source: str = "source",
    size: str = "size",
) -> DataFrame:
    """Add `source_size`, the source's `target` from `water_fill`, `repeats`, and `taken` (size times repeats).

    Documents are never split. Repeat counts within a source differ by at most one and never exceed `max_epochs`. Long
    and short documents are equally likely to get the extra repeat, provided the target can be met both with and
    without the document. A source misses its target by at most half the size of its smallest unselected document. The
    exception is when its last band is a boundary band with multiple strata: each stratum can then fall short by less
    than its smallest unselected document. Sampling depends only on the seed and the rows, so it is deterministic
    regardless of partitioning.

    Null is treated as a regular source. A null or negative size counts as 0, and such documents are never selected.
    Rows with duplicate or null ids are separate documents. Empty input gives empty output, and existing columns with
    the same names as the output columns are replaced.
    """
    input_cols = [
        F.col(f"`{name.replace('`', '``')}`")
        for name in docs.columns
        if name.lower() not in RESULTS
    ]
    rows = docs.select(
        F.struct(*input_cols).alias("row"),
        F.col(source).alias("own_source"),
        F.greatest(F.col(size), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), id_column).alias("draw"),
    ).withColumn("slice", F.pmod("draw", F.lit(SLICES)))

    keys = materialize(rows.drop("row"), "mix_keys")
    sources = keys.groupBy(F.col("own_source").alias("source"))
    sources = materialize(
        sources.agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size")),
        "sources",
    )
    flagged = _flag_extra_documents(
        rows,
        *_build_sampling_plan(
            keys, water_fill(sources, weights, max_epochs, budget_share)
        ),
    )
    repeats = F.expr("IF(size > 0, epochs + int(extra), 0)")
    sampled_size = repeats * F.col("size")
    return flagged.select(
        "row.*",
        "source_size",
        "target",
        repeats.alias("repeats"),
        sampled_size.alias("taken"),
    )


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """Explode each row from `mix_sources` into `repeats` rows with a 0-based `epoch`."""
    # explode_outer stops Spark from inferring a filter that would compute every text's size a second time.
    epochs = F.explode_outer(
        F.expr("transform(array_repeat(0, int(repeats)), (zero, place) -> place)")
    )
    return mixed.withColumn("epoch", epochs).filter("epoch IS NOT NULL")


def water_fill(
    sources: DataFrame, weights: Weights, max_epochs: int = 3, budget_share: float = 1.0
) -> DataFrame:
    """Add a `target` for each `source`: its allocation from a budget of `budget_share` times the total `source_size`.

    `weights` is either a mapping from source to weight, where missing sources default to 0, or a sequence assigned
    round-robin to the sources in code point order, nulls last. If the budget exceeds the sum of the caps, every source
    gets its cap. Sources are never collected to the driver; each iteration collects a single row of aggregates.
    """
    weighted = _with_weights(sources, weights)
    cap = max_epochs * F.col("source_size")
    weight = F.col("weight")

    # Track the budget and total weight of the uncapped sources. The allocation per unit of weight never decreases.
    remaining_budget = 0.0
    uncapped_weight = 1.0
    n_capped = -1
    while True:
        is_capped = cap * uncapped_weight < weight * remaining_budget
        totals = weighted.agg(
            F.count_if(is_capped).alias("clamped"),
            (
                F.sum("source_size") * budget_share
                - F.sum(F.when(is_capped, cap).otherwise(0))
            ).alias("rest"),
            F.sum(F.when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if totals.clamped <= n_capped or not totals.open_weight:
            target = F.least(
                cap.cast("double"), weight * remaining_budget / uncapped_weight
            )
            return weighted.select(*sources.columns, target.alias("target"))
        n_capped, remaining_budget, uncapped_weight = totals


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(value)
        for value in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or not all(0 <= value < float("inf") for value in values):
        raise ValueError(
            "Give at least one weight, and none that is negative or not finite."
        )
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(F.lit(name)), value)
            for name, value in zip(weights, values)
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    ranked = assign_sequential_ids(
        sources.withColumn("is_null", F.isnull("source")), ["is_null", "source"], "rank"
    )
    return ranked.withColumn(
        "weight", F.lit(values)[((F.col("rank") - 1) % len(values)).cast("int")]
    )


def _with_band(rows: DataFrame, sources: DataFrame) -> DataFrame:
    joined = rows.join(sources, F.expr("own_source <=> source"))
    band = (
        f"IF({IS_LONG}, IF({LOT} <= last_lot, -1, bands), slice * bands div {SLICES})"
    )
    return joined.withColumn("band", F.expr(band))


def _with_sampling_cutoff(keys: DataFrame, targets: DataFrame) -> DataFrame:
    """Add `last_lot`, the sampling cutoff for oversized documents.

    The cutoff is the source's fractional epoch, raised if needed to reach the remaining target. A source has at most
    `SLICES / LONG_SHARE` oversized documents.
    """
    oversized = (
        keys.join(targets, F.expr("own_source <=> source"))
        .filter(IS_LONG)
        .withColumn("lot", F.expr(LOT))
    )
    short_docs_size = "source_size - sum(size) OVER (PARTITION BY source)"
    prior_window = "PARTITION BY source ORDER BY lot, size ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    prior_size = f"{short_docs_size} + coalesce(sum(IF(size <= rest, size, 0)) OVER ({prior_window}), 0)"
    required = oversized.selectExpr(
        "source AS name", f"IF(size <= rest AND {prior_size} < rest, lot, NULL) AS lot"
    )
    joined = targets.join(
        required.groupBy("name").agg(F.max("lot").alias("lot")),
        F.expr("source <=> name"),
        "left",
    )
    cutoff = "greatest(try_divide(rest, source_size), lot) AS last_lot"
    return materialize(joined.selectExpr(*targets.columns, cutoff), "mix_targets")


def _build_sampling_plan(
    keys: DataFrame, targets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the per-source sampling plan and the picks table.

    The plan holds each source's full `epochs`, the `steps` that fill its remaining target (`rest`), and the document
    that rounds the total up (`closer`). The picks cover sampling keys that are in a boundary band or match `closer`:
    of the `n_alike` documents that share a key, `n_picked` are selected.
    """
    targets = targets.selectExpr(
        "source",
        "source_size",
        "target",
        "coalesce(floor(try_divide(target, source_size)), 0) AS epochs",
        f"least(ceil(n_docs / {STRATUM_SIZE}), {SLICES}) AS bands",
    ).withColumn("rest", F.expr("greatest(target - epochs * source_size, 0)"))
    targets = _with_sampling_cutoff(keys, targets)
    steps, boundary_samples = _compute_fill_steps(keys, targets)
    steps = steps.groupBy(F.col("source").alias("name"))
    steps = steps.agg(F.expr("sort_array(collect_list(struct(margin, room))) AS steps"))
    plan = materialize(
        targets.join(steps, F.expr("source <=> name"), "left").drop("name"), "mix_steps"
    )

    # Also select the smallest unselected document if that brings the total closer to the target.
    resolved = (
        _with_step(keys, plan)
        .filter("NOT in_margin")
        .selectExpr(*LOOKS, "fits AS extra")
    )
    round_up_docs = union_by_name([resolved, *boundary_samples]).groupBy(
        F.col("source").alias("name")
    )
    round_up_docs = round_up_docs.agg(
        F.expr("min(IF(NOT extra AND size > 0, struct(size, draw), NULL)) AS closer"),
        F.expr("sum(IF(extra, size, 0)) AS filled"),
    )
    rounded_plan = plan.join(
        round_up_docs,
        F.expr("source <=> name AND closer.size < 2 * (rest - filled)"),
        "left",
    )
    plan = materialize(rounded_plan.drop("name", "filled"), "mix_plan")

    candidates = _with_step(keys, plan).filter(f"in_margin OR {CLOSES}")
    flag_dfs = [candidates.selectExpr(*LOOKS, "false AS extra", f"{CLOSES} AS closes")]
    flag_dfs += [
        sample.filter("extra").withColumn("closes", F.lit(False))
        for sample in boundary_samples
    ]
    counts = F.expr("count_if(NOT extra) AS n_alike"), F.expr(
        "count_if(extra) + int(any(closes)) AS n_picked"
    )
    return plan, union_by_name(flag_dfs).groupBy(*LOOKS).agg(*counts).filter(
        "n_picked > 0"
    )


def _compute_fill_steps(
    keys: DataFrame, targets: DataFrame
) -> tuple[DataFrame, list[DataFrame]]:
    """Return each source's boundary bands, and DataFrames that flag their selected documents as `extra`.

    Each step finds the next boundary band among the later documents that fit in the remaining capacity (`room`).
    """
    remaining = targets.selectExpr(
        "source", "source_size", "bands", "last_lot", "-1 AS next_band", "rest AS room"
    )
    steps, boundary_samples = [], []
    while True:
        eligible = _with_band(keys, remaining).filter(
            "band >= next_band AND size > 0 AND size <= room"
        )
        step, n_active_sources = materialize_with_metric(
            _compute_margins(eligible), "margins"
        )
        steps.append(step)
        if not n_active_sources:
            return union_by_name(steps), boundary_samples
        sample = _filled(
            _with_band(keys, step).filter("band = margin AND size > 0 AND size <= room")
        )
        sample = materialize(sample, "filled")
        boundary_samples.append(sample.select(*LOOKS, "extra"))
        remaining = sample.groupBy(
            "source",
            "source_size",
            "bands",
            "last_lot",
            (F.col("margin") + 1).alias("next_band"),
        )
        remaining = materialize(
            remaining.agg(F.expr("max(wanted) - sum(IF(extra, size, 0)) AS room")),
            "gaps",
        )


def _compute_margins(eligible: DataFrame) -> DataFrame:
    """Return each source's boundary band (`margin`), its quota (`wanted`), sampling `fraction` and `strata` count."""
    source_cols = ("source", "source_size", "bands", "last_lot", "room")
    bands = eligible.groupBy(*source_cols, "band").agg(
        F.count("*").alias("n"), F.sum("size").alias("size")
    )
    quota = "room - (sum(size) OVER (PARTITION BY source ORDER BY band) - size)"
    fields = f"band AS margin, wanted, wanted / size AS fraction, ceil(n / {2 * STRATUM_SIZE}) AS strata"
    reached = bands.withColumn("wanted", F.expr(quota)).filter("wanted >= 0")
    return (
        reached.groupBy(*source_cols)
        .agg(F.expr(f"max(struct({fields})) AS last"))
        .select(*source_cols, "last.*")
    )


def _with_step(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Match each document to the fill step that covers its band.

    Adds `fits` (within the step's capacity) and `in_margin` (fits and is in the step's boundary band).
    """
    planned = _with_band(rows, plan).withColumn(
        "step", F.expr("get(filter(steps, own -> own.margin >= band), 0)")
    )
    fits = F.expr("size > 0 AND size <= step.room").eqNullSafe(True)
    return planned.withColumns(
        {"fits": fits, "in_margin": fits & F.expr("band = step.margin")}
    ).drop("steps", "step")


def _flag_extra_documents(
    rows: DataFrame, plan: DataFrame, picks: DataFrame
) -> DataFrame:
    """Flag the documents sampled for their source's fractional epoch as `extra`.

    This normally takes one scan and no shuffle. If the picks are too large to broadcast, or only some of the rows that
    share a sampling key are selected, a second scan isolates the boundary documents and shuffles them. Both paths
    select the same documents.
    """
    metrics = "struct(sum(48 + coalesce(octet_length(string(source)), 0)), count_if(n_picked < n_alike))"
    picks, (n_bytes, n_partial_keys) = materialize_with_metric(picks, "picks", metrics)
    picks = picks.selectExpr(
        *(f"{name} AS picked_{name}" for name in LOOKS), "n_picked"
    )
    join_cond = F.expr(
        "source <=> picked_source AND draw = picked_draw AND size = picked_size"
    )
    planned = _with_step(rows, plan)
    in_full_band = F.expr("fits AND NOT in_margin")
    if (n_bytes or 0) <= MAX_BROADCAST_BYTES and not n_partial_keys:
        return planned.join(F.broadcast(picks), join_cond, "left").withColumn(
            "extra", in_full_band | F.isnotnull("n_picked")
        )

    needs_lookup = F.expr(f"in_margin OR {CLOSES}")
    resolved = planned.filter(~needs_lookup).withColumn("extra", in_full_band)
    rank = F.row_number().over(
        Window.partitionBy(*LOOKS).orderBy(F.xxhash64(F.col("row").cast("string")))
    )
    matched = planned.filter(needs_lookup).join(picks, join_cond, "left")
    return resolved.unionByName(
        matched.withColumn("extra", rank <= F.zeroifnull("n_picked")).select(
            resolved.columns
        )
    )


def _filled(margins: DataFrame) -> DataFrame:
    """Greedily flag documents as `extra` until no unselected document fits in its stratum's remaining quota."""
    rows = margins.withColumns(
        {"stratum": F.expr("pmod(xxhash64(draw, size), strata)"), "extra": F.lit(False)}
    )
    size = F.col("size")
    extra = F.col("extra")
    gap = F.col("gap")
    for sort_cols in [("draw", "size")] * FILL_PASSES + [("size", "draw")]:
        window = Window.partitionBy("source", "stratum").orderBy(*sort_cols)
        running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        remaining = F.col("fraction") * F.sum(size).over(full_frame) - F.sum(
            size * extra.cast("int")
        ).over(full_frame)
        fits = ~extra & (size > 0) & (size <= gap)
        running_size = F.sum(size * fits.cast("int")).over(running_frame)
        rows = rows.withColumn("gap", remaining).withColumn(
            "extra", extra | (fits & (running_size <= gap))
        )
    return rows
