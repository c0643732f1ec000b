"""Validation and aggregation of user-supplied download reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.joins import lookup_join, prefilter_by_keys
from shelfwork.schema import ARCHIVE_STATS, Tables

# Each HyperLogLog sketch has 2^15 registers, for a standard error of 0.6%.
SKETCH_BITS = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def validate_reports(reports_df: DataFrame, db: Tables) -> DataFrame:
    """Deduplicate reports, adding a `copies` count and an `outcome`. Rows with the same `stat_id` are duplicates.

    The outcome is the first match among 'incomplete' (missing id or date), 'negative', 'unknown_document',
    'repeat' (already stored) and 'loaded'.
    """
    first_value_exprs = [
        F.expr(f"first({column}) AS {column}")
        for column in ARCHIVE_STATS.columns
        if column != "stat_id"
    ]
    is_complete_sql = " AND ".join(
        f"{column} IS NOT NULL" for column in ARCHIVE_STATS.required
    )
    stored_ids_df = (
        prefilter_by_keys(db["archive_stats"], reports_df, "stat_id")
        .selectExpr("stat_id", "true AS is_stored")
        .distinct()
    )
    deduplicated_df = (
        reports_df.filter(is_complete_sql)
        .groupBy("stat_id")
        .agg(*first_value_exprs, F.expr("count(*) AS copies"))
        .join(stored_ids_df, "stat_id", "left")
    )
    known_documents_df = db["archive_document"].selectExpr("doc_id", "true AS is_known")
    validated_df = lookup_join(
        deduplicated_df, known_documents_df, "doc_id", how="left"
    ).selectExpr(
        *ARCHIVE_STATS.columns,
        "copies",
        "CASE WHEN daily_downloads < 0 THEN 'negative'"
        " WHEN doc_id IS NOT NULL AND is_known IS NULL THEN 'unknown_document'"
        " WHEN is_stored THEN 'repeat' ELSE 'loaded' END AS outcome",
    )
    incomplete_groups = reports_df.filter(f"NOT ({is_complete_sql})").groupBy(
        *ARCHIVE_STATS.columns
    )
    return validated_df.unionByName(
        incomplete_groups.agg(
            F.expr("count(*) AS copies"), F.expr("'incomplete' AS outcome")
        )
    )


def outcomes_by_month(validated_df: DataFrame) -> DataFrame:
    """Count input rows and sum downloads by month and outcome. Extra copies of a loaded report count as 'repeat'."""
    outcome_counts_sql = "stack(2, outcome, IF(outcome = 'loaded', 1, copies), 'repeat', IF(outcome = 'loaded', copies - 1, 0))"
    return (
        validated_df.selectExpr(
            "trunc(last_access_date, 'month') AS month_start",
            "daily_downloads",
            f"{outcome_counts_sql} AS (counted_as, rows)",
        )
        .filter("rows > 0")
        .groupBy("month_start", F.expr("counted_as AS outcome"))
        .agg(
            F.expr("sum(rows) AS num_rows"),
            F.expr("coalesce(sum(rows * daily_downloads), 0) AS downloads"),
        )
    )


def daily_totals(reports_df: DataFrame, documents: DataFrame) -> DataFrame:
    """Count reports and sum downloads for known documents, by day and document language."""
    document_totals_df = reports_df.groupBy("doc_id", "last_access_date").agg(
        F.expr("count(*) AS num_reports"), F.expr("sum(daily_downloads) AS downloads")
    )
    return merge_daily_totals(
        lookup_join(
            document_totals_df, documents.select("doc_id", "language"), "doc_id"
        )
    )


def merge_daily_totals(totals: DataFrame) -> DataFrame:
    """Sum partial totals by day and language."""
    return totals.groupBy("last_access_date", "language").agg(
        F.expr("sum(num_reports) AS num_reports"),
        F.expr("coalesce(sum(downloads), 0) AS downloads"),
    )


def approx_active_documents(db: Tables) -> DataFrame:
    """Estimate distinct reported documents per month and overall (period 'all') by merging HyperLogLog sketches."""
    monthly_sketches_df = (
        db["archive_stats"]
        .filter("doc_id IS NOT NULL")
        .groupBy(F.expr("trunc(last_access_date, 'month') AS month"))
        .agg(F.expr(f"hll_sketch_agg(doc_id, {SKETCH_BITS}) AS sketch"))
        .selectExpr(
            "explode(array(date_format(month, 'yyyy-MM'), 'all')) AS period", "sketch"
        )
    )
    periods_df = monthly_sketches_df.unionByName(
        monthly_sketches_df.sparkSession.sql("SELECT 'all' AS period"),
        allowMissingColumns=True,
    )
    estimate_sql = (
        "coalesce(hll_sketch_estimate(hll_union_agg(sketch)), 0) AS active_documents"
    )
    return periods_df.groupBy("period").agg(F.expr(estimate_sql))


def approx_download_quantiles(db: Tables) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of non-null download counts, by language."""
    quantiles_sql = f"percentile_approx(downloads, array(0.5D, 0.9D, 0.99D), {QUANTILE_ACCURACY}) AS q"
    return (
        db["archive_document"]
        .filter("downloads IS NOT NULL")
        .groupBy("language")
        .agg(F.expr("count(*) AS num_docs"), F.expr(quantiles_sql))
        .selectExpr("language", "num_docs", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )
