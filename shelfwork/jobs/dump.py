"""Dump a database to a portable, self-contained text format and restore it.

A dump contains a JSON Lines folder for each of the seven tables, plus `manifest.json` with each table's schema, row
count and checksum. The manifest is written last, so a dump without one is incomplete.
"""

from __future__ import annotations

import json
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelfwork.concurrency import run_in_parallel
from shelfwork.operators.counting import content_digest, union_by_name
from shelfwork.schema import TABLES, Tables
from shelfwork.sources.files import Folder
from shelfwork.sources.store import Snapshot, open_store

MANIFEST_FILE = "manifest.json"


class IncompleteDumpError(ValueError):
    """Raised when a dump is missing its manifest or a table, or its rows do not match the original data."""


def dump_database(spark: SparkSession, db: Tables, folder: str) -> None:
    """Write the seven tables to a new `folder` as is, including duplicates and rows that violate constraints."""

    def dump_table(name: str) -> dict:
        df = db[name]
        df.write.json(
            f"{folder}/{name}", ignoreNullFields=False, encoding="UTF-8", lineSep="\n"
        )
        count, checksum = content_digest(df)
        return {
            "schema": ", ".join(map(" ".join, df.dtypes)),
            "rows": count,
            "checksum": checksum,
        }

    entries = run_in_parallel(spark, *(partial(dump_table, name) for name in TABLES))
    Folder(spark, folder).create_text(
        MANIFEST_FILE, json.dumps(dict(zip(TABLES, entries)), indent=2)
    )


def restore_database(spark: SparkSession, dump_folder: str, folder: str) -> Snapshot:
    """Overwrite the database in `folder` from a dump. Raise without committing if any row is missing or altered."""
    dump = Folder(spark, dump_folder)
    missing = [name for name in (MANIFEST_FILE, *TABLES) if not dump.has(name)]
    if missing:
        raise IncompleteDumpError(f"{dump_folder} lacks {', '.join(missing)}")
    manifest = json.loads(dump.read_text(MANIFEST_FILE))
    tables = {
        name: spark.read.json(f"{dump_folder}/{name}", manifest[name]["schema"])
        for name in TABLES
    }
    staged = open_store(spark, folder).emptied().stage(replace=tables)

    digests = run_in_parallel(
        spark, *(partial(content_digest, staged[name]) for name in TABLES)
    )
    for name, (count, checksum) in zip(TABLES, digests):
        if (count, checksum) != (manifest[name]["rows"], manifest[name]["checksum"]):
            raise IncompleteDumpError(
                f"the {count} rows in {dump_folder}/{name} are not those that were dumped"
            )
    return staged.publish()


def require_same_rows(restored: Tables, original: Tables) -> None:
    """Raise if any of the seven tables differ, including in duplicate counts. Compares rows rather than checksums."""
    diff_df = union_by_name(
        union_by_name(
            [
                restored[name].withColumn("_sign", F.lit(1)),
                original[name].withColumn("_sign", F.lit(-1)),
            ]
        )
        .groupBy(*table.columns)
        .agg(F.sum("_sign").alias("surplus"))
        .filter("surplus != 0")
        .select(F.lit(name).alias("table_name"))
        for name, table in TABLES.items()
    )
    mismatched_tables = sorted(row.table_name for row in diff_df.distinct().collect())
    if mismatched_tables:
        raise IncompleteDumpError(
            f"the restored rows differ in {', '.join(mismatched_tables)}"
        )
