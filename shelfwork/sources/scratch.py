"""Intermediate tables in the shared folder that `spark.checkpoint.dir` names.

A written table cuts lineage and outlives any executor. It also tells the optimizer its true size, so
Spark broadcasts it only if it really is small.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfwork.concurrency import run_in_parallel
from shelfwork.schema import Tables
from shelfwork.sources.files import TemporaryFolder

_active_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return tempfile.gettempdir()
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")


@cache
def _get_application_folder(spark: SparkSession, parent: str) -> str:
    return TemporaryFolder(spark, parent).location


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up when the enclosing `scratch_scope`, or else the application, exits."""
    parent = _active_scope.get() or _get_application_folder(
        spark, get_shared_folder(spark)
    )
    return f"{parent}/{label}-{uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit. DataFrames that read them must not be used afterwards."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _active_scope.set(folder.location)
    try:
        yield
    finally:
        _active_scope.reset(token)
        folder.remove()


def materialize(
    rows: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write `rows` to a scratch table and read it back, using the `spark` session if provided."""
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(tables: Tables) -> dict[str, DataFrame]:
    """Materialize independent tables in parallel."""
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    materialized_dfs = run_in_parallel(
        spark, *(partial(materialize, df, name) for name, df in tables.items())
    )
    return dict(zip(tables, materialized_dfs))


def materialize_with_metric(
    rows: DataFrame, label: str, metric_expr: str = "count(*)"
) -> tuple[DataFrame, Any]:
    """Materialize `rows` and evaluate the SQL aggregate `metric_expr` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.expr(f"{metric_expr} AS measure")), label
    )
    return materialized_df, observation.get["measure"]
