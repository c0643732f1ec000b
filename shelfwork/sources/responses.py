"""Saved search responses: one batch per subject search, with an archive and a catalog response body."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.schema import FEEDS, get_schema_ddl


def save_responses(
    batches: DataFrame, folder: str, file_format: str = "parquet"
) -> None:
    """Save batches to a new folder as Parquet or JSON Lines. Bodies are written verbatim, even if malformed."""
    batches.write.format(file_format).save(folder)


def read_responses(
    spark: SparkSession, folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Read saved batches. A missing response body is read as null, the same as for a failed request.

    The format is "parquet", "json" (one batch per line) or "files" (see `read_response_files`).
    """
    if file_format == "files":
        return read_response_files(spark, folder)
    reader = spark.read.schema(get_schema_ddl("harvest_batch")).format(file_format)
    # Fail fast: a corrupt record has no batch id, so skipping it would silently change the load.
    return reader.load(folder, mode="FAILFAST")


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read responses that a downloader saved verbatim, one per file.

    The layout is `batch_id=7/subject=art/archive.json`, with `catalog.json` in the same folder.
    """
    files = spark.read.schema(
        "path string, modificationTime timestamp, length bigint, content binary,"
        " batch_id bigint, subject string"
    ).load(folder, format="binaryFile", pathGlobFilter="{archive,catalog}.json")
    body_columns = [
        F.expr(
            f"max(IF(endswith(path, '/{source}.json'), CAST(content AS string), NULL)) AS {source}_body"
        )
        for source in ("archive", "catalog")
    ]
    batches = files.groupBy("batch_id", "subject").agg(
        F.expr("max(modificationTime) AS fetched_at"), *body_columns
    )
    return batches.select(*FEEDS["harvest_batch"])
