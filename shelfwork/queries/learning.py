"""Queries that infer missing data with machine learning models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwork.jobs import learn
from shelfwork.learning.identities import resolve_identities
from shelfwork.learning.topics import discover_topics
from shelfwork.plans import records
from shelfwork.sources.scratch import new_scratch_path
from shelfwork.sources.tables import open_tables


def classify_document_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely search subject for each stored document."""
    tables = open_tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "subjects")
    return learn.classify_subjects(
        tables["harvest_batch"], tables["archive_document"], output_dir
    )["estimates"]


def estimate_missing_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ln(1 + downloads) for each document without using its own download count."""
    tables = open_tables(spark, data_dir)
    return learn.estimate_downloads(
        spark, tables, new_scratch_path(spark, "downloads")
    )["estimates"]


def estimate_missing_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the publication year of each book without using its own recorded year."""
    return learn.estimate_years(
        spark, open_tables(spark, data_dir), new_scratch_path(spark, "years")
    )["estimates"]


def discover_document_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on titles and subjects, and return each document's topic with its top terms."""
    return discover_topics(open_tables(spark, data_dir)["archive_document"])


def resolve_author_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run entity resolution to map each author row and archive creator to a person."""
    tables = open_tables(spark, data_dir)
    credits_df = records.extract_author_credits(
        records.scan(tables["harvest_batch"], records.CATALOG)
    )
    return resolve_identities(tables, credits_df)
