"""Pack tokenised documents into training sequences with minimal padding.

A document is split only if it exceeds the sequence capacity. Spark counts the pieces of each
length, and packing patterns are planned from that histogram, which has at most `capacity` entries.
Spark then assigns the n-th piece of each length to the n-th slot planned for that length.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.llm.batches import flat_map_kernel, clean_text_column
from tarebook.llm.bin_slack import plan_packing_patterns
from tarebook.llm.tokenising import TextEncoder
from tarebook.llm.word_cache import append_to_lists
from tarebook.llm.words import lengths_to_offsets
from tarebook.session import scratch_folder, shuffle_partitions
from tarebook.sources.files import Location

ID_TYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id LONG, start LONG, length LONG, doc_tokens LONG, ids BINARY"
_LANE_SCHEMA = pa.schema({"length": pa.int64(), "lanes": pa.int64()})
_SLOT_SCHEMA = pa.schema(
    dict.fromkeys(
        ("length", "before", "places", "per_window", "window", "offset"), pa.int64()
    )
)


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1
) -> DataFrame:
    """Tokenise each full `text`, append `end_id`, and split after every `capacity` tokens.

    Returns `(doc_id, start, length, doc_tokens, ids)`, where `ids` is a binary column of
    little-endian uint32 values. A null or empty text produces one piece containing only `end_id`.
    Duplicate rows and rows with a null `doc_id` are processed normally. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(
        TextEncoder(Location(spark, tokenizer_path).read_text())
    )

    def kernel(texts: pa.Array, doc_ids: pa.Array) -> tuple:
        return _chunk_token_ids(
            doc_ids, append_to_lists(encoder.value.encode(texts), end_id), capacity
        )

    inputs = docs.select(
        clean_text_column().alias("text"), F.col("doc_id").cast("long")
    )
    return flat_map_kernel(inputs, kernel, _PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add or replace the `sequence_id` and `offset` columns on `(doc_id, start, length)` rows.

    Sequences are numbered from 0, and their pieces are contiguous from offset 0. Pieces of equal
    length are assigned to slots in hash order, which mixes the documents and is independent of
    partitioning. Duplicate rows each get a slot, and an empty input produces no rows. Raises
    `ValueError` if any length is null, below 1 or above `capacity`.
    """
    spark = pieces.sparkSession
    folder = scratch_folder(spark, "pieces")
    nested = pieces.select("length", "doc_id", "start", F.struct("*").alias("piece"))
    nested.write.parquet(folder)
    staged = spark.read.schema(nested.schema).parquet(folder)

    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(staged.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    slot_ranges = pa.Table.from_pylist(
        list(_iter_slot_ranges(histogram, capacity)), _SLOT_SCHEMA
    )

    assigned = (
        _with_index_per_length(staged, histogram)
        .join(F.broadcast(spark.createDataFrame(slot_ranges)), "length")
        .withColumn("place", F.expr("turn - before"))
        .where("place >= 0 AND place < places")
    )
    piece = (
        F.col("piece")
        .withField("sequence_id", F.expr("window + place DIV per_window"))
        .withField("offset", F.expr("offset + place % per_window * length"))
    )
    return assigned.select(piece.alias("piece")).select("piece.*")


def assemble_sequences(
    packed: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into `(sequence_id, tokens, offsets, ids)` training rows.

    `tokens` is the number of non-padding tokens, and `offsets` holds the start of each piece for
    building attention masks. `ids` is padded to `capacity` unless `tokens` is a power of two.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    padded_bytes = F.expr(
        f"int(if(bit_count(tokens) = 1, tokens, {capacity:d}) * {ID_TYPE.itemsize})"
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("tokens"), pieces.alias("pieces"))
        .select(
            "sequence_id",
            "tokens",
            F.col("pieces.offset").alias("offsets"),
            F.rpad(concatenated, padded_bytes, padding).alias("ids"),
        )
    )


def _with_index_per_length(
    pieces: DataFrame, histogram: Mapping[int, int]
) -> DataFrame:
    """Add `turn`, a zero-based index over the pieces of each length, in hash order.

    To avoid skew, a frequent length, such as that of full pieces, is split into hash-range buckets
    (`lane`). Each bucket holds at most half a task's share of all pieces, and its numbering
    continues from the previous bucket.
    """
    spark = pieces.sparkSession
    bucket_size = sum(histogram.values()) / (2 * shuffle_partitions(spark))
    bucket_counts = [
        {"length": n, "lanes": math.ceil(count / bucket_size)}
        for n, count in histogram.items()
    ]
    bucket_counts_df = spark.createDataFrame(
        pa.Table.from_pylist(bucket_counts, _LANE_SCHEMA)
    )
    bucketed = (
        pieces.join(F.broadcast(bucket_counts_df), "length")
        .withColumn("mix", F.expr("shiftrightunsigned(xxhash64(doc_id, start), 32)"))
        .withColumn("lane", F.expr("shiftright(mix * lanes, 32)"))
    )
    preceding_count = F.expr(
        "sum(count) OVER (PARTITION BY length ORDER BY lane) - count AS earlier"
    )
    bucket_offsets = (
        bucketed.groupBy("length", "lane")
        .count()
        .select("length", "lane", preceding_count)
    )
    row_number_expr = (
        "row_number() OVER (PARTITION BY length, lane ORDER BY mix, doc_id, start)"
    )
    return bucketed.join(F.broadcast(bucket_offsets), ["length", "lane"]).withColumn(
        "turn", F.expr(f"earlier + {row_number_expr} - 1")
    )


def _chunk_token_ids(
    doc_ids: pa.Array, token_ids: pa.ListArray, capacity: int
) -> tuple:
    token_counts = np.diff(token_ids.offsets.to_numpy())
    piece_counts = -(-token_counts // capacity)
    doc_idx = np.repeat(np.arange(len(token_counts)), piece_counts)
    starts = (
        np.arange(len(doc_idx)) - lengths_to_offsets(piece_counts)[doc_idx]
    ) * capacity
    lengths = np.minimum(capacity, token_counts[doc_idx] - starts)
    byte_offsets = (lengths_to_offsets(lengths) * ID_TYPE.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(token_ids.values.to_numpy().astype(ID_TYPE)),
    ]
    binary_ids = pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers)
    return doc_ids.take(doc_idx), starts, lengths, token_counts[doc_idx], binary_ids


def _iter_slot_ranges(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[dict[str, int]]:
    """Yield a range of `places` slots starting at index `before` for each pattern and length."""
    slot_counts, sequence_id = Counter(), 0
    for pattern in plan_packing_patterns(histogram, capacity):
        offset = 0
        for length, per_sequence in sorted(pattern.pieces.items(), reverse=True):
            n_slots = per_sequence * pattern.windows
            row = (
                length,
                slot_counts[length],
                n_slots,
                per_sequence,
                sequence_id,
                offset,
            )
            yield dict(zip(_SLOT_SCHEMA.names, row))
            slot_counts[length] += n_slots
            offset += per_sequence * length
        sequence_id += pattern.windows
