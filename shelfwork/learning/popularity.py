"""Estimate ln(1 + downloads) for every document using cross-fitted ridge regression.

Documents are assigned to folds by id, and each is scored by a model trained on the other folds. A document's own
download count never leaks into its estimate, so the error on known counts is a true held-out error. A single pass
aggregates the normal equations for all folds; only those few hundred values are collected to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.functions.text import fold_case
from shelfwork.operators.joins import lookup_join
from shelfwork.schema import Tables
from shelfwork.sources.scratch import materialize

# Prime, so that ids with a fixed stride are still distributed across all folds.
NUM_FOLDS = 31
RIDGE_PENALTY = 1.0

# Year range over which the download trend is assumed to be linear.
TREND_YEARS = (1800, 2100)

# The first feature is the intercept.
FEATURES = (
    "1",
    "int(num_reports IS NULL)",
    "log1p(num_reports)",
    "log1p(reported_downloads)",
    "log1p(mean_daily)",
    "int(year IS NULL)",
    "(least(greatest(coalesce(year, 2000), {first_year:d}), {last_year:d}) - 2000) / 100",
    "int(creator IS NULL)",
    "log1p(length(title))",
    "log1p(length(subject))",
    # Encode language with document and report aggregates, never the target. This supports any number of languages.
    "log1p(language_documents)",
    "language_activity",
)


def build_document_features(
    db: Tables, trend_years: tuple[int, int] = TREND_YEARS
) -> DataFrame:
    """Return each document's `fold`, `features` and `target`. The target is null if downloads are unknown."""
    report_totals = (
        db["archive_stats"]
        .filter("doc_id IS NOT NULL")
        .dropDuplicates(["stat_id"])
        .groupBy("doc_id")
        .agg(
            F.expr("count(*) AS num_reports"),
            F.expr(
                "sum(daily_downloads) FILTER (WHERE daily_downloads >= 0) AS reported_downloads"
            ),
            F.expr(
                "avg(daily_downloads) FILTER (WHERE daily_downloads >= 0) AS mean_daily"
            ),
        )
    )
    features_sql = ", ".join(f"coalesce(double({feature}), 0)" for feature in FEATURES)
    features_sql = features_sql.format(
        first_year=trend_years[0], last_year=trend_years[1]
    )
    documents = db["archive_document"].withColumn(
        "language", F.expr(f"coalesce({fold_case('language')}, '')")
    )
    documents = documents.join(
        materialize(report_totals, "report-totals"), "doc_id", "left"
    )
    language_stats = documents.groupBy("language").agg(
        F.expr("count(*) AS language_documents"),
        F.expr("avg(log1p(coalesce(reported_downloads, 0))) AS language_activity"),
    )
    return lookup_join(documents, language_stats, "language").selectExpr(
        "doc_id",
        f"int(pmod(doc_id, {NUM_FOLDS})) AS fold",
        f"array({features_sql}) AS features",
        "IF(downloads >= 0, log1p(downloads), NULL) AS target",
    )


def fit_folds(examples: DataFrame) -> np.ndarray:
    """Fit each fold's weights on all other folds. The weights are zero if those folds have no training examples."""
    num_features = len(FEATURES)
    product_sums = (
        examples.filter("target IS NOT NULL")
        .selectExpr(
            "fold", "features", "target", "posexplode(features) AS (feature, value)"
        )
        .groupBy("fold", "feature")
        .agg(
            *(F.expr(f"sum(value * features[{i}])") for i in range(num_features)),
            F.expr("sum(value * target)"),
        )
        .collect()
    )
    equations = np.zeros((NUM_FOLDS, num_features, num_features + 1))
    for fold, feature, *products in product_sums:
        equations[fold, feature] = products
    penalty = np.diag([1e-9, *[RIDGE_PENALTY] * (num_features - 1)])
    train_equations = (
        np.delete(equations, fold, axis=0).sum(axis=0) for fold in range(NUM_FOLDS)
    )
    return np.array(
        [
            np.linalg.solve(system[:, :-1] + penalty, system[:, -1])
            for system in train_equations
        ]
    )


def estimate_downloads(
    db: Tables, trend_years: tuple[int, int] = TREND_YEARS
) -> DataFrame:
    """Return each document's estimated `log_downloads` and an `is_missing` flag for unknown download counts.

    Years are clamped to `trend_years` so that a mistyped year cannot skew the linear trend.
    """
    examples = materialize(build_document_features(db, trend_years), "features")
    models = (
        ", ".join(f"{weight!r}D" for weight in weights)
        for weights in fit_folds(examples).tolist()
    )
    weights_sql = (
        f"array({', '.join(f'array({model})' for model in models)})[fold] AS weights"
    )
    estimate_sql = " + ".join(
        f"weights[{i}] * features[{i}]" for i in range(len(FEATURES))
    )
    return examples.selectExpr("*", weights_sql).selectExpr(
        "doc_id",
        "target IS NULL AS is_missing",
        f"greatest({estimate_sql}, 0D) AS log_downloads",
    )


def compute_held_out_rmse(estimates: DataFrame, documents: DataFrame) -> DataFrame:
    """Compute the RMSE on known log download counts, along with the baseline RMSE of predicting their mean."""
    targets = documents.filter("downloads >= 0").selectExpr(
        "doc_id", "log1p(downloads) AS target"
    )
    return estimates.join(targets, "doc_id").selectExpr(
        "count(*) AS num_tested",
        "sqrt(avg(pow(log_downloads - target, 2))) AS rmse",
        "stddev_pop(target) AS rmse_of_mean",
    )
