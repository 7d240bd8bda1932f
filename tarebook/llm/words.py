"""Vectorized word, character and shingle operations on batches of texts, using flat arrays.

Words are delimited by the six ASCII whitespace characters: space, and tab through carriage return.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITESPACE = " \t\n\x0b\x0c\r"

_CODE_POINTS = 0x110000
_SHINGLE_SEED = 42


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, so each distinct word is processed only once.

    Attributes:
        distinct: The distinct words.
        ids: The index into `distinct` of each word occurrence, in reading order.
        bounds: Offsets into `ids`. Text `i` has the words `ids[bounds[i]:bounds[i + 1]]`.
    """

    distinct: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        return cls.listed(*split_words(texts))

    @classmethod
    def listed(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The text index of each word occurrence."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def respelled(self, replacements: pa.Array) -> "Words":
        """Map each entry of `distinct` to its replacement, merging any resulting duplicates."""
        encoded = replacements.dictionary_encode()
        return Words(
            encoded.dictionary, encoded.indices.to_numpy().take(self.ids), self.bounds
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over the words of each text, given one value per distinct word."""
        return segment_sums(values.take(self.ids), self.bounds)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace, returning a flat array of words and per-text offsets."""
    trimmed = pc.ascii_trim_whitespace(texts)
    has_words = pc.binary_length(trimmed).to_numpy() > 0
    word_lists = pc.ascii_split_whitespace(trimmed.filter(has_words))
    counts = np.zeros(len(texts), np.int64)
    counts[has_words] = word_lists.value_lengths().to_numpy()
    return word_lists.flatten(), lengths_to_offsets(counts)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment of `values`, or 0 for an empty segment."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in order of appearance, and each input key's index among them."""
    encoded = pa.array(keys).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated UTF-8 bytes, and per-text offsets."""
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert `to_utf8_buffer`. Offsets must fall on character boundaries."""
    offset_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offset_buffer, pa.py_buffer(data)
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated code points and per-text offsets."""
    joined = to_utf8_buffer(texts)[0].tobytes().decode()
    lengths = pc.utf8_length(texts).to_numpy()
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), lengths_to_offsets(
        lengths
    )


@cache
def character_table(test: Callable[[str], bool]) -> np.ndarray:
    """Build a boolean lookup table of the code points that satisfy the predicate `test`."""
    return np.fromiter(map(test, map(chr, range(_CODE_POINTS))), bool, _CODE_POINTS)


@cache
def character_set(characters: str) -> np.ndarray:
    """Build a boolean lookup table of the code points in `characters`."""
    table = np.zeros(_CODE_POINTS, bool)
    table[[ord(character) for character in characters]] = True
    return table


def shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash and text index of every shingle of `size` words.

    Words are ASCII-lowercased and joined by a single space. A text with fewer than `size` words
    produces one shingle, and a text with no words produces none.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    words, lengths = words.cast(pa.binary()), np.diff(offsets)
    text_indices = np.repeat(np.arange(len(texts)), lengths)
    count = max(0, len(words) - size + 1)
    shingles = pc.binary_join_element_wise(
        *(words[i : i + count] for i in range(size)), b" "
    )
    in_one_text = text_indices[:count] == text_indices[size - 1 :]
    short_text_indices = np.flatnonzero((lengths > 0) & (lengths < size))
    short_shingles = pc.binary_join(
        to_list_array(words, offsets).take(short_text_indices), b" "
    )
    return (
        np.concatenate(
            [_hash_values(shingles)[in_one_text], _hash_values(short_shingles)]
        ),
        np.concatenate([text_indices[:count][in_one_text], short_text_indices]),
    )


def _hash_values(values: pa.Array) -> np.ndarray:
    items = values.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, items, repeat(_SHINGLE_SEED)), np.uint64
    )
