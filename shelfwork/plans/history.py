"""Version history (SCD Type 2) of archive document metadata across harvests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.joins import lookup_join
from shelfwork.operators.ordering import assign_sequential_ids
from shelfwork.plans.records import ARRIVAL_ORDER
from shelfwork.sources.scratch import materialize

# A change in any of these columns starts a new version. Download counts are excluded because they change constantly.
VERSIONED_COLUMNS = ("title", "creator", "year", "language", "subject")


def build_document_versions(records_df: DataFrame, batches_df: DataFrame) -> DataFrame:
    """Return one version per run of an identifier's valid records with equal `VERSIONED_COLUMNS`, in fetch order.

    A version is valid from the fetch time of its first record until the next version starts, and takes `downloads`
    from its last record. Records are numbered globally and self-joined on adjacent row numbers, so a skewed
    identifier never forces all of its records into a single task.
    """
    valid_df = lookup_join(
        records_df.filter("verdict = 'valid'"),
        batches_df.select("batch_id", "fetched_at"),
        "batch_id",
    )
    versioned_struct = F.struct("identifier", *VERSIONED_COLUMNS).alias("values")
    valid_df = valid_df.select(
        versioned_struct, "identifier", "fetched_at", *ARRIVAL_ORDER, "downloads"
    )
    ordered_df = assign_sequential_ids(
        materialize(valid_df, "sightings"),
        ["identifier", "fetched_at", *ARRIVAL_ORDER],
        "place",
    )

    # The full outer join adds a sentinel row after the last record, which closes the last version without opening one.
    previous_df = ordered_df.selectExpr(
        "place + 1 AS place", "values AS values_before", "downloads AS downloads_before"
    )
    version_starts_df = ordered_df.join(previous_df, "place", "full").filter(
        "NOT values <=> values_before"
    )
    version_starts_df = materialize(
        version_starts_df.select("place", "values.*", "fetched_at", "downloads_before"),
        "changes",
    )
    version_starts_df = assign_sequential_ids(version_starts_df, ["place"], "run")

    version_ends_df = version_starts_df.selectExpr(
        "run - 1 AS run",
        "struct(place, identifier, fetched_at) AS next",
        "downloads_before AS downloads",
    )
    first_runs_df = version_starts_df.groupBy("identifier").agg(
        F.expr("min(run) AS first_run")
    )
    return lookup_join(
        version_starts_df.join(version_ends_df, "run"), first_runs_df, "identifier"
    ).selectExpr(
        "identifier",
        "int(run - first_run + 1) AS version",
        *VERSIONED_COLUMNS,
        "downloads",
        "fetched_at AS valid_from",
        "IF(next.identifier = identifier, next.fetched_at, NULL) AS valid_to",
        "next.place - place AS num_records",
    )
