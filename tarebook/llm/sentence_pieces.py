"""SentencePiece encoding and decoding for byte-pair encoding (BPE) vocabularies.

Every pair of adjacent symbols that forms a piece goes into a priority queue ordered by the piece's
score. The highest-scoring pair is merged, leftmost first on ties, and any new pairs are enqueued.

Each Arrow batch is validated against the sentencepiece library and fails on a mismatch. Validation
covers every merged word, plus a sample of full rows to check that splitting and joining also match.
"""

import codecs
import re
from collections.abc import Mapping
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tarebook.llm.batches import apply_kernel, clean_text_column, with_struct_fields
from tarebook.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    PieceModel,
    disable_dummy_prefix,
)
from tarebook.llm.word_cache import WordCache, append_to_lists
from tarebook.llm.words import lengths_to_offsets, to_list_array, to_utf8_buffer
from tarebook.sources.files import Location

_SPACE_MARKER = "▁"
_INNER_SPACE_MARKER = re.compile(f"[^{_SPACE_MARKER}]{_SPACE_MARKER}")
_DECODE_ERROR_HANDLER = "tarebook.each_bad_byte"
_MISMATCH_MESSAGE = "The result differs from that of the sentencepiece library"
_WORDS_PER_CHECK = 512

codecs.register_error(_DECODE_ERROR_HANDLER, lambda error: ("�", error.start + 1))


def encode_texts(docs: DataFrame, model_path: str, check_every: int = 32) -> DataFrame:
    """Add or replace `ids` with the token ids of the full `text`, followed by the EOS id.

    Rows are encoded independently, and a null or empty text yields only the EOS id. Every word is
    validated against the library, as is one full row in every `check_every` (at least one per batch).
    """
    codec = _broadcast_codec(docs, model_path, check_every)

    def kernel(texts: pa.Array) -> list[pa.Array]:
        return [codec.value.encode(texts)]

    return with_struct_fields(
        docs,
        apply_kernel(docs.sparkSession, kernel, "ids ARRAY<INT>", clean_text_column()),
    )


def decode_ids(rows: DataFrame, model_path: str, check_every: int = 32) -> DataFrame:
    """Add or replace `decoded` with the text decoded from each row's `ids`.

    Null lists, null ids and control ids produce no text. Out-of-vocabulary ids decode as the
    unknown piece, and each invalid UTF-8 byte decodes as U+FFFD.
    """
    codec = _broadcast_codec(rows, model_path, check_every)

    def kernel(id_lists: pa.Array) -> list[pa.Array]:
        return [codec.value.decode(id_lists)]

    ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<int>")
    return with_struct_fields(
        rows, apply_kernel(rows.sparkSession, kernel, "decoded STRING", ids)
    )


def encode_and_decode(
    docs: DataFrame, model_path: str, check_every: int = 32
) -> DataFrame:
    """Combine `encode_texts` and `decode_ids` in one pass, avoiding a JVM round trip for the ids."""
    codec = _broadcast_codec(docs, model_path, check_every)

    def kernel(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        ids = codec.value.encode(texts)
        return ids, codec.value.decode(ids)

    schema = "ids ARRAY<INT>, decoded STRING"
    return with_struct_fields(
        docs, apply_kernel(docs.sparkSession, kernel, schema, clean_text_column())
    )


def merge_symbols(word: str, costs: Mapping[str, float]) -> list[str]:
    """Merge a word's characters into pieces, given each piece's negated score."""
    length, get_cost = len(word), costs.get
    # Symbols are indexed by start offset. An end of 0 marks a symbol merged into its predecessor.
    ends = list(range(1, length + 2))
    prev_starts = list(range(-1, length))
    heap = [
        (cost, start, start + 2)
        for start in range(length - 1)
        if (cost := get_cost(word[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (cost := get_cost(word[prev_starts[start] : end])) is not None:
            heappush(heap, (cost, prev_starts[start], end))
        if end < length and (cost := get_cost(word[start : ends[end]])) is not None:
            heappush(heap, (cost, start, ends[end]))
    return [word[start:end] for start, end in enumerate(ends[:length]) if end]


class PieceCodec:
    """SentencePiece encoder and decoder for Arrow arrays. Caches are built lazily on each worker."""

    def __init__(self, model_proto: bytes, check_every: int):
        if check_every < 1:
            raise ValueError("check_every must be at least 1")
        self._content = model_proto
        self._check_every = check_every
        self._model = model = PieceModel.parse(model_proto)
        self._ids = {
            p: id for id, p in enumerate(model.pieces) if model.kinds[id] == NORMAL
        }
        self._costs = {piece: -model.scores[id] for piece, id in self._ids.items()}
        self._byte_ids = [model.pieces.index(f"<0x{byte:02X}>") for byte in range(256)]
        self._cuts_words = not any(map(_INNER_SPACE_MARKER.search, self._ids))
        self._cuts_lines = not any("\n" in piece[1:] for piece in self._ids)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids and append the EOS id."""
        normalised = pc.replace_substring_regex(texts, _SPACE_MARKER, " ")
        if self._model.dummy_prefix:
            prefixed = pc.binary_join_element_wise("", normalised, " ")
            normalised = pc.if_else(pc.equal(normalised, ""), normalised, prefixed)
        data, offsets = to_utf8_buffer(normalised)
        # Split only at boundaries that no piece can span, so each part can be encoded independently.
        is_space = data == ord(" ")
        split_mask = (data == ord("\n")) & self._cuts_lines
        split_mask[1:] |= is_space[1:] & ~is_space[:-1] & self._cuts_words
        ids = append_to_lists(
            self._cache.encode_texts(data, offsets, split_mask), self._model.end_id
        )
        self._check(texts, ids, lambda text: self._library.encode(text, add_eos=True))
        return ids

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        kinds = np.array(self._model.kinds, np.int8)
        vocab_size = len(self._model.kinds)
        ids = id_lists.flatten().to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        ids = np.where(
            (ids >= 0) & (ids < vocab_size), ids, self._model.kinds.index(UNKNOWN)
        )
        non_control_indices = np.append(
            np.flatnonzero(kinds.take(ids) != CONTROL), len(ids)
        )
        first_token_indices = non_control_indices[
            np.searchsorted(non_control_indices, offsets[:-1])
        ]
        surface_indices = ids.copy()
        surface_indices[
            first_token_indices[first_token_indices < offsets[1:]]
        ] += vocab_size
        surfaces = to_list_array(self._surfaces.take(surface_indices), offsets)
        joined = pc.binary_join(surfaces, b"").to_pylist()
        decoded = [content.decode(errors=_DECODE_ERROR_HANDLER) for content in joined]
        # A control id between byte pieces prevents them from decoding as a single character.
        splits = np.flatnonzero(kinds.take(ids[:-1]) == CONTROL)
        splits = splits[kinds.take(ids[splits + 1]) == BYTE]
        for row in np.unique(np.searchsorted(offsets, splits, "right") - 1):
            runs = (b"".join(run) for _, run in groupby(surfaces[row].as_py(), bool))
            decoded[row] = "".join(
                run.decode(errors=_DECODE_ERROR_HANDLER) for run in runs
            )
        texts = pa.array(decoded, pa.string())
        self._check(
            to_list_array(ids, offsets),
            texts,
            lambda row_ids: self._library.decode(row_ids) or "",
        )
        return texts

    def _check(self, inputs: pa.Array, outputs: pa.Array, reference_fn) -> None:
        for row in range(0, len(inputs), self._check_every):
            if outputs[row].as_py() != reference_fn(inputs[row].as_py()):
                raise RuntimeError(_MISMATCH_MESSAGE)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        escaped_words = pc.replace_substring(words, " ", _SPACE_MARKER).to_numpy(
            zero_copy_only=False
        )
        ids, lengths = [], []
        for start in range(0, len(escaped_words), _WORDS_PER_CHECK):
            batch = escaped_words[start : start + _WORDS_PER_CHECK].tolist()
            encoded = [self._encode_word(word) for word in batch]
            if encoded != self._word_library.encode(batch, num_threads=1):
                raise RuntimeError(_MISMATCH_MESSAGE)
            ids += chain.from_iterable(encoded)
            lengths += map(len, encoded)
        return to_list_array(np.array(ids, np.int32), lengths_to_offsets(lengths))

    def _encode_word(self, word: str) -> list[int]:
        ids, get_id = [], self._ids.get
        for piece in merge_symbols(word, self._costs):
            if (piece_id := get_id(piece)) is not None:
                ids.append(piece_id)
            else:
                ids += [self._byte_ids[byte] for byte in piece.encode()]
        return ids

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _word_library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=disable_dummy_prefix(self._content))

    @cached_property
    def _surfaces(self) -> pa.Array:
        """Decoded bytes by token id: all mid-text forms, followed by all start-of-text forms."""
        model = self._model

        def decode_piece(piece: str, kind: int, prefix: str) -> bytes:
            if kind == BYTE:
                return bytes([int(piece[1:-1], 16)])
            special_texts = {CONTROL: "", UNKNOWN: model.unknown_text}
            return special_texts.get(
                kind, piece.removeprefix(prefix).replace(_SPACE_MARKER, " ")
            ).encode()

        prefixes = ("", _SPACE_MARKER if model.dummy_prefix else "")
        entries = list(zip(model.pieces, model.kinds))
        return pa.array(
            [decode_piece(*entry, prefix) for prefix in prefixes for entry in entries]
        )


def _broadcast_codec(rows: DataFrame, model_path: str, check_every: int):
    """Broadcast a codec so that workers reuse it, and its word cache, across tasks."""
    model_proto = Location(rows.sparkSession, model_path).read_bytes()
    return rows.sparkSession.sparkContext.broadcast(
        PieceCodec(model_proto, check_every)
    )
