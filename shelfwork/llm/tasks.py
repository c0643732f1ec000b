"""Helpers for running this package's NumPy code in Spark tasks, on size-limited chunks of text."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelfwork.llm.strings import Strings, portions
from shelfwork.sources.files import TemporaryFolder
from shelfwork.sources.scratch import get_shared_folder

# Process text in chunks of this size so that temporary arrays stay small regardless of the Arrow batch size.
PORTION_BYTES = 1 << 20
# Per-row overhead added to the text size, which limits the number of rows in a chunk.
ROW_BYTES = 256
# Several copies of an Arrow batch are held in memory, mostly off-heap, and Spark's default limit is 64 MB.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * PORTION_BYTES

Columns = Sequence[Any]


@cache
def prepare_tasks(spark: SparkSession) -> None:
    """Ship the package and cap the Arrow batch size unless it is already configured. Runs once per session."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Distribute the package through the shared folder so that all current and future executors can import it."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        # The package was imported from an archive, which Spark has already distributed.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    archive_name = f"{folder.location.rpartition('/')[2]}.zip"
    folder.create_bytes(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile(folder.uri(archive_name))


def iter_text_chunks(array: pa.Array) -> Iterator[tuple[slice, Strings]]:
    """Yield (row slice, texts) chunks of an Arrow array without splitting any text. Nulls are treated as empty."""
    texts = Strings.of(array)
    for rows in portions(texts.lengths + ROW_BYTES, PORTION_BYTES):
        yield rows, texts[rows]


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    schema: str,
    compute: Callable[[pa.Array], Iterable[Columns]],
) -> DataFrame:
    """Add the columns in `schema`, which `compute` yields for consecutive chunks of each input array.

    Only `input_col` is sent to the Python workers, and no shuffle is needed.
    """
    prepare_tasks(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_schema)

    def compute_structs(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _as_struct(columns, arrow_type)
            for array in arrays
            for columns in compute(array)
        )

    result = F.arrow_udf(compute_structs, spark_schema)(input_col)
    return df.withColumns({name: result[name] for name in spark_schema.names})


def with_computed_text_columns(
    df: DataFrame, text: str, schema: str, compute: Callable[[Strings], Columns]
) -> DataFrame:
    """Apply `with_computed_columns` to chunks of whole texts. Nulls become empty and invalid UTF-8 becomes U+FFFD."""
    return with_computed_columns(
        df,
        F.make_valid_utf8(text),
        schema,
        lambda array: (compute(texts) for _, texts in iter_text_chunks(array)),
    )


def map_batches(
    df: DataFrame,
    schema: str,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
) -> DataFrame:
    """Run `mapInArrow` with a function that yields plain columns in `schema` order."""
    prepare_tasks(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_schema)

    def compute_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in compute(batches):
            yield pa.RecordBatch.from_struct_array(_as_struct(columns, arrow_type))

    return df.mapInArrow(compute_batches, spark_schema)


def _as_struct(columns: Columns, arrow_type: pa.StructType) -> pa.StructArray:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_type, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(arrow_type))
