"""Fixed-shape count tables over a corpus, aggregated and processed in blocks of rows.

Each task updates a large fraction of the cells, so one Spark row per cell would make the shuffle
nearly as large as the input. Instead, tasks pre-aggregate in NumPy and emit one compressed value
per block.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarebook.llm.batches import (
    SLICE_BYTES,
    ddl_to_arrow_schema,
    to_record_batch,
    ship_package,
    iter_slices,
)
from tarebook.session import shuffle_partitions

_PARTIAL_COUNTS_SCHEMA = "block LONG, size LONG, packed BINARY"
_BLOCK_CELLS = 1 << 16
_BLOCKS_PER_TASK = 4
_MAX_BUFFERED_CELLS = 1 << 22
_CODEC = "zstd"


def build_count_table(
    texts: DataFrame,
    get_cell_indices: Callable[[pa.Array], np.ndarray],
    shape: tuple[int, int],
    process_block: Callable[[np.ndarray, np.ndarray], Sequence],
    schema: str,
) -> DataFrame:
    """Aggregate counts over a text column and return the output of `process_block` for each block.

    Args:
        get_cell_indices: Maps a slice of texts to the flat index `row * width + column` of each
            occurrence to count.
        shape: The height and width of the table.
        process_block: Builds the columns of `schema` from a block's row indices and counts. Blocks
            with no counts are skipped, so empty input produces no rows.
    """
    spark, (height, width) = texts.sparkSession, shape
    ship_package(spark)
    target_block_rows = height // (_BLOCKS_PER_TASK * shuffle_partitions(spark))
    rows_per_block = max(1, min(target_block_rows, _BLOCK_CELLS // width))
    index_dtype = np.promote_types(np.uint32, np.min_scalar_type(height * width))
    partial_schema = ddl_to_arrow_schema(_PARTIAL_COUNTS_SCHEMA)
    output_schema = ddl_to_arrow_schema(schema)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for [chunk] in iter_slices(batch.columns, SLICE_BYTES)
        )
        for cells in _coalesce_arrays(
            get_cell_indices(chunk).astype(index_dtype) for chunk in chunks
        ):
            yield to_record_batch(
                zip(*_packed(cells, rows_per_block * width)), partial_schema
            )

    def aggregate_block(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        start_row = key[0].as_py() * rows_per_block
        row_indices = np.arange(start_row, min(start_row + rows_per_block, height))
        totals = np.zeros(len(row_indices) * width)
        for batch in batches:
            for size, packed in zip(batch["size"].to_pylist(), batch["packed"]):
                cells, counts = _unpack_counts(size, packed.as_buffer())
                totals[cells] += counts
        yield to_record_batch(
            process_block(row_indices, totals.reshape(-1, width)), output_schema
        )

    return (
        texts.mapInArrow(count_partition, _PARTIAL_COUNTS_SCHEMA)
        .groupBy("block")
        .applyInArrow(aggregate_block, schema)
    )


def _coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate arrays into non-empty chunks of about `_MAX_BUFFERED_CELLS` elements."""
    buffer: list[np.ndarray] = []
    for array in filter(len, arrays):
        buffer.append(array)
        if sum(map(len, buffer)) >= _MAX_BUFFERED_CELLS:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _packed(
    cells: np.ndarray, cells_per_block: int
) -> Iterator[tuple[int, int, bytes]]:
    """Compress each non-empty block as delta-encoded cell offsets followed by their counts."""
    unique_cells, counts = np.unique(cells, return_counts=True)
    blocks, offsets = np.divmod(unique_cells.astype(np.int64), cells_per_block)
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(blocks, prepend=-1)), len(blocks)]
    ):
        entries = np.array(
            [np.diff(offsets[start:stop], prepend=0), counts[start:stop]], np.uint32
        )
        yield int(blocks[start]), entries.nbytes, pa.compress(
            entries, _CODEC, asbytes=True
        )


def _unpack_counts(size: int, packed: pa.Buffer) -> tuple[np.ndarray, np.ndarray]:
    deltas, counts = np.frombuffer(
        pa.decompress(packed, size, _CODEC), np.uint32
    ).reshape(2, -1)
    return deltas.cumsum(dtype=np.int64), counts
