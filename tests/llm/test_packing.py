import os
import zlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tarebook.llm import queries
from tarebook.llm.bin_slack import find_closest_fill, plan_packing_patterns
from tarebook.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from tarebook.llm.tokenising import TextEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import configured, make_df, collect_sorted_rows

PIECES_SCHEMA = "doc_id LONG, start LONG, length LONG"
WHITESPACE_CHARS = "   \n\n\t\r\x1c\x85  　"
FRAGMENT_STRATEGY = st.sampled_from(
    [*WHITESPACE_CHARS, *"aé1.<", "'s", "the", "<|endoftext|>"]
)
EDGE_CASE_TEXT_STRATEGY = st.lists(
    FRAGMENT_STRATEGY | st.characters(codec="utf-8"), max_size=30
).map("".join)


@pytest.fixture(scope="module")
def vocabulary() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(vocabulary) -> Tokenizer:
    return Tokenizer.from_file(str(vocabulary))


@pytest.fixture(scope="module")
def encoder(vocabulary) -> TextEncoder:
    return TextEncoder(vocabulary.read_text("utf-8"))


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def sum_contiguous_lengths(
    pieces: list[dict], group_key: str, offset_key: str
) -> dict[int, int]:
    """Return the length of each document or sequence, asserting its pieces are contiguous from 0."""
    totals = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[offset_key]):
        assert piece[offset_key] == totals[piece[group_key]] and piece["length"] > 0
        totals[piece[group_key]] += piece["length"]
    return totals


@settings(max_examples=300, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=8))
def test_per_word_encoding_matches_full_text_encoding(encoder, library, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(library, text) for text in texts
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding(vocabulary):
    tokenizer_json = vocabulary.with_name("word_bpe_49k.json").read_text("utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    texts = EDGE_CASE_TEXTS[1:]
    expected = [reference_token_ids(tokenizer, text) for text in texts]
    assert TextEncoder(tokenizer_json).encode(pa.array(texts)).to_pylist() == expected


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 7), max_size=4),
    st.integers(0, 90),
)
def test_closest_fill_is_optimal(histogram, capacity):
    count_combinations = product(*(range(count + 1) for count in histogram.values()))
    totals = (
        sum(length * count for length, count in zip(histogram, counts))
        for counts in count_combinations
    )
    selected = find_closest_fill(histogram, capacity)
    assert sum(selected.elements()) == max(
        total for total in totals if total <= capacity
    )
    assert selected <= Counter(histogram)


def test_plan_for_billions_of_pieces_assigns_each_exactly_once():
    lengths = np.random.default_rng(0).lognormal(5, 1, 50_000).astype(int) % 512 + 1
    histogram = {
        n: count * 100_003 + n for n, count in Counter(lengths.tolist()).items()
    }
    assigned_counts, num_sequences = Counter(), 0
    for pattern in plan_packing_patterns(histogram, 512):
        assert sum(pattern.pieces.elements()) <= 512
        assigned_counts.update(
            {n: count * pattern.windows for n, count in pattern.pieces.items()}
        )
        num_sequences += pattern.windows
    assert assigned_counts == histogram
    assert (
        sum(n * count for n, count in assigned_counts.items())
        > 0.995 * 512 * num_sequences
    )


def test_edge_case_documents_round_trip_through_packing(spark, vocabulary, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *["a copy"] * 100,
        " a" * 63,
        " a" * 64,
        generate_text(0, 5000),
    ]
    pieces_df = chunk_documents(
        with_conflicting_columns(documents(spark, texts), "ids"), str(vocabulary), 64
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "offset", "piece", "turn"), 64
    )
    packed_rows = packed_df.toArrow().to_pylist()
    sequences = collect_by_id(
        assemble_sequences(packed_df, 64, pad_id=7), "sequence_id"
    )

    sequence_lengths = sum_contiguous_lengths(packed_rows, "sequence_id", "offset")
    assert sorted(sequence_lengths) == list(range(len(sequences)))
    for sequence_id, sequence in sequences.items():
        size = sequence_lengths[sequence_id]
        padding = [] if size.bit_count() == 1 else [7] * (64 - size)
        assert (
            size <= 64
            and np.frombuffer(sequence["ids"], "<u4")[size:].tolist() == padding
        )
    restored_ids = defaultdict(list)
    for piece in sorted(packed_rows, key=lambda piece: piece["start"]):
        ids = np.frombuffer(sequences[piece["sequence_id"]]["ids"], "<u4")
        restored_ids[piece["doc_id"]] += ids[piece["offset"] :][
            : piece["length"]
        ].tolist()
    assert restored_ids == {
        doc_id: [*reference_token_ids(library, text), 1]
        for doc_id, text in enumerate(texts)
    }


def test_packing_keeps_duplicates_and_is_independent_of_partitioning(spark):
    pieces_df = make_df(
        spark,
        PIECES_SCHEMA,
        [(1, 0, 5), (1, 0, 5), (None, 0, 3), (2, 0, 3), (3, None, 4)],
    )
    single_partition_df, multi_partition_df = (
        pack_pieces(pieces_df.repartition(n), 8) for n in (1, 4)
    )
    assert collect_sorted_rows(single_partition_df) == collect_sorted_rows(
        multi_partition_df
    )
    packed_rows = single_partition_df.toArrow().to_pylist()
    assert sum_contiguous_lengths(packed_rows, "sequence_id", "offset") == {
        0: 8,
        1: 8,
        2: 4,
    }


def test_equal_length_pieces_do_not_cause_partition_skew(spark):
    pieces_df = spark.range(4000).selectExpr(
        "id AS doc_id", "0L AS start", "2L AS length"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        packed_rows = collect_sorted_rows(
            pack_pieces(pieces_df, 8).selectExpr("*", "spark_partition_id()")
        )
    assert max(Counter(row[-1] for row in packed_rows).values()) < 4000 / 3
    assert sorted(row[3:5] for row in packed_rows) == list(
        product(range(1000), range(0, 8, 2))
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="length"):
        pack_pieces(make_df(spark, PIECES_SCHEMA, [(1, 0, length)]), 8)


def test_empty_table(spark, vocabulary):
    packed_df = pack_pieces(chunk_documents(documents(spark, []), str(vocabulary)))
    assert packed_df.collect() == assemble_sequences(packed_df).collect() == []


def test_sample_is_fully_packed_with_low_padding(spark, data_dir, library):
    pieces = queries.packed_pieces(spark, data_dir).toArrow().to_pylist()
    ids_by_doc = {
        doc["doc_id"]: [*reference_token_ids(library, doc["text"]), 1]
        for doc in read_sample_rows(data_dir)
    }
    assert sum_contiguous_lengths(pieces, "doc_id", "start") == {
        n: len(token_ids) for n, token_ids in ids_by_doc.items()
    }
    for piece in pieces:
        token_ids = np.array(ids_by_doc[piece["doc_id"]], "<u4")
        assert piece["doc_tokens"] == len(token_ids)
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["start"] :][: piece["length"]].tobytes()
        )
    sequence_lengths = sum_contiguous_lengths(pieces, "sequence_id", "offset").values()
    assert max(sequence_lengths) <= 2048 and sum(sequence_lengths) > 0.995 * 2048 * len(
        sequence_lengths
    )
