"""Helpers for running NumPy and Arrow kernels over a text column in slices of a few megabytes."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarebook.session import shared_folder
from tarebook.sources.files import Location

# Takes a slice of texts and any additional inputs; returns one array or list per output column.
Kernel = Callable[..., Sequence]

SLICE_BYTES = 4 << 20

_COMBINE_BYTES = 24 << 20
_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def clean_text_column(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def apply_kernel(
    spark: SparkSession,
    kernel: Kernel,
    schema: str,
    *inputs: Column,
    slice_bytes=SLICE_BYTES,
) -> Column:
    """Apply a kernel as an Arrow UDF returning one struct per row. It must preserve row order."""
    ship_package(spark)
    arrow_schema = ddl_to_arrow_schema(schema)

    def evaluate(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else [batch]
            for chunk in iter_slices(columns, slice_bytes):
                yield to_record_batch(kernel(*chunk), arrow_schema).to_struct_array()

    kernel_udf = F.arrow_udf(evaluate, StructType.fromDDL(schema))
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return kernel_udf.asNondeterministic()(*inputs)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing any columns of the same names."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def flat_map_kernel(
    df: DataFrame,
    kernel: Kernel,
    schema: str,
    slice_bytes: int = SLICE_BYTES,
    combine: bool = False,
) -> DataFrame:
    """Map each slice of `df` to any number of rows. The first input column must be the text.

    With `combine`, the last output column must be a count. Each task sums it, grouped by the other
    columns, before returning rows to Spark (a map-side combine).
    """
    ship_package(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in iter_slices(batch.columns, slice_bytes)
        )
        results = (to_record_batch(kernel(*chunk), arrow_schema) for chunk in chunks)
        yield from _combine_batches(results) if combine else results

    return df.mapInArrow(evaluate, schema)


def iter_slices(
    columns: Sequence[pa.Array], target_bytes: int
) -> Iterator[list[pa.Array]]:
    """Split columns at row boundaries, roughly every `target_bytes` of the first column."""
    first_column = columns[0]
    size_fn = (
        pc.list_value_length
        if pa.types.is_list(first_column.type)
        else pc.binary_length
    )
    sizes = size_fn(first_column).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff((sizes.cumsum() - sizes) // target_bytes, prepend=-1)
    )
    for start, stop in pairwise([*starts, len(first_column)]):
        yield [_downcast_large_string(column[start:stop]) for column in columns]
    # Workers are reused, so Arrow would otherwise retain the memory of their largest task.
    pa.default_memory_pool().release_unused()


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Iterable, arrow_schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from Arrow arrays, NumPy arrays or lists."""
    arrays = [
        (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )
        for column, data_type in zip(columns, arrow_schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=arrow_schema)


def ship_package(spark: SparkSession) -> None:
    """Ship this package to executors once per application, so it need not be installed there."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for name, source in _iter_source_files(
                resources.files("tarebook"), "tarebook"
            ):
                archive.writestr(name, source)
        target = Location(
            spark, f"{shared_folder(spark)}/tarebook-{uuid.uuid4().hex}.zip"
        )
        target.publish([zip_buffer.getvalue()])
        sc.addPyFile(str(target))
        _shipped_app_ids.add(sc.applicationId)


def _iter_source_files(folder, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def _downcast_large_string(column: pa.Array) -> pa.Array:
    return column.cast(pa.string()) if pa.types.is_large_string(column.type) else column


def _combine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) > _COMBINE_BYTES:
            yield from _sum_counts(buffer)
            buffer = []
    if buffer:
        yield from _sum_counts(buffer)


def _sum_counts(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    *key_cols, count_col = column_names = batches[0].schema.names
    grouped = pa.Table.from_batches(batches).group_by(key_cols, use_threads=False)
    return (
        grouped.aggregate([(count_col, "sum")])
        .rename_columns(column_names)
        .to_batches()
    )
