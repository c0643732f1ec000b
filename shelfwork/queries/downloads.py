"""Load and aggregate download statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwork.jobs.maintain import load_download_reports
from shelfwork.plans import downloads
from shelfwork.sources.tables import (
    create_empty_tables,
    open_tables,
    create_scratch_store,
)


def load_download_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the download reports into an empty table and summarize all input rows by month and outcome."""
    tables = open_tables(spark, data_dir)
    database = create_scratch_store(
        spark, create_empty_tables(spark, ["archive_stats"])
    ).beside(tables)
    return load_download_reports(database, tables["archive_stats"])["report_outcome"]


def approx_active_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of documents accessed, per month and overall."""
    return downloads.approx_active_documents(open_tables(spark, data_dir))


def approx_download_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper percentiles of downloads by document language."""
    return downloads.approx_download_quantiles(open_tables(spark, data_dir))
