"""Queries that inspect saved search responses without loading them into the database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwork.jobs.load import scan_responses
from shelfwork.operators.counting import union_by_name
from shelfwork.plans import records
from shelfwork.plans.records import ARCHIVE, CATALOG, SOURCES, Source
from shelfwork.sources.responses import read_responses, save_responses
from shelfwork.sources.scratch import materialize, materialize_all, new_scratch_path
from shelfwork.sources.tables import open_tables, create_scratch_store


def scan_archive_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all archive records, including invalid ones, into typed rows."""
    return _scan_saved_responses(spark, data_dir, ARCHIVE)


def scan_catalog_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all catalog records, including invalid ones, into typed rows with both author arrays as strings."""
    array_columns = ("author_name", "author_key")
    catalog_df = _scan_saved_responses(spark, data_dir, CATALOG)
    return catalog_df.selectExpr(
        *(
            f"array_join({name}, '; ') AS {name}s" if name in array_columns else name
            for name in catalog_df.columns
        )
    )


def unreadable_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses that must be refetched, with the failure reason for each."""
    batches_df = _batches(spark, data_dir)
    no_records_df = union_by_name(
        records.extract_raw_records(batches_df, source) for source in SOURCES
    ).filter("pos IS NULL")
    # Materialize first: filtering on the status in the same plan would make Spark parse every body again.
    return records.unreadable(materialize(no_records_df.drop("content"), "recordless"))


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that fail validation and return one row per invalid field."""
    batches_df = _batches(spark, data_dir)
    rejected_df = records.refused(
        *(records.validate_records(batches_df, source) for source in SOURCES)
    )
    store = create_scratch_store(spark).stage({"quarantine": rejected_df}).publish()
    return store["quarantine"].selectExpr(
        "source", "batch_id", "pos", "inline(problems)"
    )


def reconcile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per response that a full load would drop, reject, skip and insert."""
    batches_df = _batches(spark, data_dir)
    validation_results = materialize_all(
        {
            source.name: records.get_validation_results(batches_df, source)
            for source in SOURCES
        }
    )
    return records.reconcile(union_by_name(validation_results.values()))


def profile_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw fields and their JSON types for both sources."""
    return records.profile_fields(_batches(spark, data_dir))


def pair_author_keys_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the author name and book count for each author key."""
    credits_df = records.extract_author_credits(
        records.scan(_batches(spark, data_dir), CATALOG)
    )
    return records.names_by_author_key(materialize(credits_df, "credits"))


def _batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir)["harvest_batch"]


def _scan_saved_responses(
    spark: SparkSession, data_dir: str, source: Source
) -> DataFrame:
    responses_dir = new_scratch_path(spark, "responses")
    save_responses(
        _batches(spark, data_dir).select("batch_id", "subject", f"{source.name}_body"),
        responses_dir,
    )
    return scan_responses(
        read_responses(spark, responses_dir), source, new_scratch_path(spark, "scan")
    )["record"]
