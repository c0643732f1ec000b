"""Physical Parquet layout of stored tables: partitioning, bucketing and page size."""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# A lookup reads the page index of a whole row group, so tables with small pages also use small row groups.
LOOKUP_ROW_GROUP_BYTES = 16 << 20


@dataclasses.dataclass(frozen=True)
class TableLayout:
    """A table's physical layout, set when it is created or fully rewritten and preserved by later writes."""

    # The column used for directory partitioning.
    partition_by: str | None = None
    # Maximum rows per page, for selective queries on sorted data. A page is the smallest unit Parquet can skip.
    page_rows: int = 0
    # Spark bucketing: rows are hashed on `bucket_by` into `buckets` buckets. Each file belongs to one bucket.
    bucket_by: Sequence[str] = ()
    buckets: int = 0

    @classmethod
    def of(cls, entry: Mapping[str, Any]) -> TableLayout:
        """Build a layout from a table's entry in a commit."""
        return cls(
            **{
                field.name: entry[field.name]
                for field in dataclasses.fields(cls)
                if field.name in entry
            }
        )

    def as_entry(self) -> dict[str, Any]:
        entry = dataclasses.asdict(self) | {"bucket_by": list(self.bucket_by)}
        return {name: value for name, value in entry.items() if value}

    def aligned(self, df: DataFrame) -> DataFrame:
        """Repartition `df` to match the table's buckets, if any, so joining the two needs no further shuffle."""
        return df.repartition(self.buckets, *self.bucket_by) if self.buckets else df

    def write(self, df: DataFrame, path: str) -> None:
        writer = self.aligned(df).write
        if self.page_rows:
            writer.option("parquet.page.row.count.limit", self.page_rows)
            writer.option("parquet.block.size", LOOKUP_ROW_GROUP_BYTES)
        if not self.buckets:
            writer.parquet(path, partitionBy=self.partition_by)
            return
        with _temporary_table_name(df.sparkSession) as name:
            writer.bucketBy(self.buckets, *self.bucket_by).sortBy(*self.bucket_by)
            writer.saveAsTable(name, format="parquet", path=path)

    def read(
        self, spark: SparkSession, schema: StructType, root: str, parts: Sequence[str]
    ) -> DataFrame:
        read_parquet = spark.read.schema(schema).parquet
        paths = [f"{root}/{part}" for part in parts]
        # Spark's partition discovery supports only one root path at a time.
        return (
            reduce(DataFrame.unionByName, map(read_parquet, paths))
            if self.partition_by
            else read_parquet(*paths)
        )

    def read_buckets(
        self, spark: SparkSession, schema: StructType, root: str, parts: Sequence[str]
    ) -> DataFrame:
        """Read the table like `read`, but expose its bucketing metadata to Spark."""
        if not self.buckets:
            return self.read(spark, schema, root, parts)
        location = f"{root}/{{{','.join(parts)}}}".replace("'", r"\'")
        with _temporary_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet"
                f" CLUSTERED BY ({', '.join(self.bucket_by)}) INTO {self.buckets:d} BUCKETS LOCATION '{location}'"
            )
            return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only for catalog tables. The table is external, so dropping it deletes no files.
    """
    name = f"shelfwork_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
