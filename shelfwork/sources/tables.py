"""Open sets of tables by name, always with explicit schemas."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from shelfwork.schema import COLUMNS, FEEDS, TABLES, Tables, get_schema_ddl
from shelfwork.sources.scratch import new_scratch_path
from shelfwork.sources.store import Snapshot, open_store


class LazyTables(Mapping[str, DataFrame]):
    """Mapping that opens and memoizes each table on first access, so a job only opens the tables it reads."""

    def __init__(self, names: Iterable[str], open_table: Callable[[str], DataFrame]):
        self._names = tuple(names)
        self._open_table = cache(open_table)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        return self._open_table(name)

    def __contains__(self, name: object) -> bool:
        return name in self._names

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def open_tables(spark: SparkSession, path: str) -> Tables:
    """Open the tables at `path`: either a store written by a job or an export with one `<name>.parquet` per table."""
    store = open_store(spark, path)
    if store.version:
        return store
    return LazyTables(
        [*TABLES, *FEEDS],
        lambda name: spark.read.schema(get_schema_ddl(name)).parquet(
            f"{path}/{name}.parquet"
        ),
    )


def create_scratch_store(
    spark: SparkSession, seed_tables: Tables | None = None
) -> Snapshot:
    """Create a store in scratch space where a job can modify a copy of `seed_tables`."""
    return open_store(spark, new_scratch_path(spark, "store")).seeded(seed_tables or {})


def create_empty_tables(spark: SparkSession, names: Iterable[str] = TABLES) -> Tables:
    """Create empty tables. The optimizer recognizes them as empty relations and eliminates joins against them."""

    def create_empty_table(name: str) -> DataFrame:
        columns = ", ".join(
            f"CAST(NULL AS {data_type}) AS {column}"
            for column, data_type in COLUMNS[name].items()
        )
        return spark.sql(f"SELECT {columns} WHERE false")

    return LazyTables(names, create_empty_table)


def only(tables: Tables, *names: str) -> Tables:
    """Return a lazy view of `tables` restricted to `names`."""
    return LazyTables(names, lambda name: tables[name])
