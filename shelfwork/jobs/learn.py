"""Jobs that train a model and commit its `estimates` together with their held-out `evaluation`."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfwork.learning import popularity, subjects, years
from shelfwork.schema import Tables
from shelfwork.sources.scratch import materialize, scratch_scope
from shelfwork.sources.store import Snapshot, open_store

log = logging.getLogger(__name__)


def classify_subjects(
    batches: DataFrame, documents: DataFrame, folder: str
) -> Snapshot:
    """Predict a search subject for every document and evaluate accuracy on the harvested documents."""
    with scratch_scope(batches.sparkSession):
        labelled = materialize(subjects.get_labelled_records(batches), "labelled")
        predictions = subjects.classify(labelled, documents)
        return _commit_estimates(
            predictions,
            lambda df: subjects.compute_accuracy(df, labelled, documents),
            folder,
        )


def estimate_downloads(spark: SparkSession, db: Tables, folder: str) -> Snapshot:
    """Estimate every document's downloads and compare the RMSE against a mean baseline."""
    with scratch_scope(spark):
        estimates = popularity.estimate_downloads(db)
        return _commit_estimates(
            estimates,
            lambda df: popularity.compute_held_out_rmse(df, db["archive_document"]),
            folder,
        )


def estimate_years(spark: SparkSession, db: Tables, folder: str) -> Snapshot:
    """Estimate every book's publication year and measure the fraction within ten years of the actual year."""
    with scratch_scope(spark):
        return _commit_estimates(
            years.estimate_years(db),
            lambda df: years.share_close(df, db["book"]),
            folder,
        )


def _commit_estimates(
    estimates: DataFrame, evaluate: Callable[[DataFrame], DataFrame], folder: str
) -> Snapshot:
    staged = (
        open_store(estimates.sparkSession, folder)
        .emptied()
        .stage({"estimates": estimates})
    )
    store = staged.stage({"evaluation": evaluate(staged["estimates"])}).publish()
    if log.isEnabledFor(logging.INFO):
        log.info(
            "held-out evaluation of %s: %s",
            folder,
            store["evaluation"].first().asDict(),
        )
    return store
