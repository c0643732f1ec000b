"""Estimate every book's publication year without using its recorded year.

A book has up to four *signals*: its earliest edition, its earliest linked document, the years of its authors'
other books, and the mean year of all other books. For each signal kind and strength, the model learns the median
error and how often the estimate is within tolerance. Each book is then estimated from its most reliable signal.

Books are assigned to folds by id. Each fold's model is trained on the next fold, using signals computed with the
first fold's years *held out*. A book's own year therefore cannot leak into its estimate, even through the model,
and the fraction of estimates within tolerance is a true held-out metric.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.counting import union_by_name
from shelfwork.operators.joins import lookup_join
from shelfwork.plans.linking import get_stored_link_pairs
from shelfwork.schema import Tables
from shelfwork.sources.scratch import materialize

NUM_FOLDS = 3
# Maximum absolute error, in years, for an estimate to count as close.
TOLERANCE_YEARS = 10
# Prior variance of an author's publication years.
PRIOR_VARIANCE = 100
# Prior probability that each kind of signal is within tolerance, and the prior's weight as a pseudo-count of books.
PRIOR_RELIABILITY = (
    "map('edition', 0.8D, 'authors', 0.6D, 'document', 0.5D, 'catalog', 0.1D)[kind]"
)
PRIOR_BOOKS = 10

SIGNAL_TYPE_COLUMNS = ["fold", "kind", "strength"]
# Contribution of a book with a known year to the count, sum and sum of squares used for the mean and variance.
MOMENTS = {"books": "year div year", "years": "year", "squares": "year * year"}


def estimate_years(
    db: Tables, possible_years: tuple[int, int] = (1, 9999)
) -> DataFrame:
    """Return each book's `estimated_year` (null only if it has no signals) and an `is_missing` flag for its true year.

    `possible_years` is the inclusive range of valid years. Out-of-range years still count as evidence, but are
    clamped to the range so that a single mistyped year cannot skew a mean.
    """
    books = db["book"].selectExpr(
        "book_id",
        f"int(pmod(book_id, {NUM_FOLDS})) AS fold",
        f"{_clamp_year('first_publish_year', possible_years)} AS year",
    )
    # Each book appears twice: once for prediction, with no fold held out, and once to train the previous fold's model.
    examples = books.selectExpr(
        "*", f"explode(array(NULL, pmod(fold - 1, {NUM_FOLDS}))) AS hidden"
    )
    signals = [
        _earliest_copy_signals(db, examples, possible_years),
        _author_mean_signals(db, books, examples),
        _catalog_mean_signals(books, examples),
    ]
    signals = materialize(union_by_name(signals), "clues")

    model = _calibrate_signals(
        signals.filter("hidden IS NOT NULL AND year IS NOT NULL").withColumn(
            "fold", F.col("hidden")
        )
    )
    reliability_sql = f"(coalesce(close, 0) + {PRIOR_BOOKS} * {PRIOR_RELIABILITY}) / (coalesce(tried, 0) + {PRIOR_BOOKS})"
    best_estimates = (
        signals.filter("hidden IS NULL")
        # Small enough to broadcast: one row per fold, kind and strength, a few dozen in total.
        .join(F.broadcast(model), SIGNAL_TYPE_COLUMNS, "left")
        .groupBy("book_id")
        .agg(
            F.expr(
                f"max(struct({reliability_sql}, guess + coalesce(offset, 0) AS year)).year AS estimate"
            )
        )
    )
    return books.join(best_estimates, "book_id", "left").selectExpr(
        "book_id",
        "year IS NULL AS is_missing",
        f"{_clamp_year('estimate', possible_years)} AS estimated_year",
    )


def share_close(estimates: DataFrame, books: DataFrame) -> DataFrame:
    """Compute the fraction of books with a known year whose estimate is within `TOLERANCE_YEARS` of it."""
    is_close = f"abs(bigint(first_publish_year) - estimated_year) <= {TOLERANCE_YEARS}"
    labelled = estimates.filter("NOT is_missing").join(books, "book_id")
    return labelled.selectExpr(
        "count(*) AS num_tested", f"avg(IF({is_close}, 1, 0)) AS share_close"
    )


def _calibrate_signals(signals: DataFrame) -> DataFrame:
    """Compute each signal type's median error (`offset`), sample size (`tried`) and bias-corrected hits (`close`)."""
    error_counts = signals.groupBy(
        *SIGNAL_TYPE_COLUMNS, F.expr("year - guess AS error")
    ).count()
    offsets = error_counts.groupBy(*SIGNAL_TYPE_COLUMNS).agg(
        F.expr("int(percentile(error, 0.5, count)) AS offset")
    )
    return (
        error_counts.join(offsets, SIGNAL_TYPE_COLUMNS)
        .groupBy(*SIGNAL_TYPE_COLUMNS, "offset")
        .agg(
            F.expr(
                f"sum(IF(abs(error - offset) <= {TOLERANCE_YEARS}, count, 0)) AS close"
            ),
            F.expr("sum(count) AS tried"),
        )
    )


def _earliest_copy_signals(
    db: Tables, examples: DataFrame, possible_years: tuple[int, int]
) -> DataFrame:
    """Build signals from the earliest edition and the earliest archive copy, since both follow first publication."""
    editions = db["book_edition"].selectExpr(
        "book_id", "'edition' AS kind", "edition_year AS copy_year"
    )
    documents = lookup_join(get_stored_link_pairs(db), db["archive_document"], "doc_id")
    documents = documents.selectExpr(
        "book_id", "'document' AS kind", "year AS copy_year"
    )
    earliest_copies = (
        union_by_name([editions, documents])
        .filter("copy_year IS NOT NULL")
        .withColumn("copy_year", F.expr(_clamp_year("copy_year", possible_years)))
        .groupBy("book_id", "kind")
        # Strength buckets the number of copies: 1, 2, 3-4, and 5 or more.
        .agg(
            F.expr("min(copy_year) AS guess"),
            F.expr("int(least(ceil(log2(count(*))), 3)) AS strength"),
        )
    )
    return examples.join(earliest_copies, "book_id")


def _author_mean_signals(
    db: Tables, books: DataFrame, examples: DataFrame
) -> DataFrame:
    """Combine the mean years of each author's other books, weighted by precision. Placeholder authors get low weight."""
    book_authors = db["book_author"].distinct()
    author_moments = (
        lookup_join(book_authors, books, "book_id")
        .groupBy("author_id")
        .agg(*map(F.expr, _sums_per_fold()))
    )
    variance_sql = f"(squares - years * years / books + 2 * {PRIOR_VARIANCE}) / books"
    return (
        _leave_one_out_moments(
            lookup_join(
                lookup_join(book_authors, examples, "book_id"),
                author_moments,
                "author_id",
            ),
            examples.columns,
        )
        # Integer weights keep the sums independent of the order of addition.
        .selectExpr("*", f"ceil(1e6 / ({variance_sql})) AS weight")
        .groupBy(*examples.columns)
        .agg(
            F.expr("'authors' AS kind"),
            F.expr("int(round(sum(mean * weight) / sum(weight))) AS guess"),
            # One strength bucket for each halving of the variance, from about 1,000 down to 15.
            F.expr("int(least(greatest(log2(sum(weight)), 10), 16)) AS strength"),
        )
    )


def _catalog_mean_signals(books: DataFrame, examples: DataFrame) -> DataFrame:
    """Build the fallback signal: the mean year of all other books."""
    fold_sums = books.selectExpr(f"struct({', '.join(_sums_per_fold())})").scalar()
    moments = _leave_one_out_moments(
        examples.withColumn("sums", fold_sums).select("*", "sums.*"), examples.columns
    )
    return moments.selectExpr(
        *examples.columns, "'catalog' AS kind", "mean AS guess", "0 AS strength"
    )


def _sums_per_fold() -> list[str]:
    """Build SQL for each moment's array of per-fold sums. Decimals let a year be subtracted without rounding error."""

    def fold_sum_sql(expr: str, fold: int) -> str:
        return f"coalesce(sum(CAST({expr} AS decimal(20, 0))) FILTER (WHERE fold = {fold}), 0)"

    return [
        f"array({', '.join(fold_sum_sql(expr, fold) for fold in range(NUM_FOLDS))}) AS {name}"
        for name, expr in MOMENTS.items()
    ]


def _leave_one_out_moments(
    with_sums: DataFrame, passthrough_cols: list[str]
) -> DataFrame:
    """Compute the moments and `mean` excluding the held-out fold and the book itself. Drop rows with no books left."""

    def moment_sql(name: str, expr: str) -> str:
        train_sum_sql = " + ".join(
            f"IF(hidden = {fold}, 0, {name}[{fold}])" for fold in range(NUM_FOLDS)
        )
        return f"double({train_sum_sql} - coalesce({expr}, 0)) AS {name}"

    moments = with_sums.selectExpr(
        *passthrough_cols, *(moment_sql(name, expr) for name, expr in MOMENTS.items())
    )
    return moments.filter("books > 0").selectExpr(
        "*", "int(round(years / books)) AS mean"
    )


def _clamp_year(year_col: str, possible_years: tuple[int, int]) -> str:
    first, last = possible_years
    return f"int(CASE WHEN {year_col} < {first:d} THEN {first:d} WHEN {year_col} > {last:d} THEN {last:d} ELSE {year_col} END)"
