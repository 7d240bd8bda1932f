"""Tokenize texts word by word, caching token ids to avoid re-encoding repeated words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tarebook.llm.words import from_utf8_buffer, to_list_array

_CAPACITY_BYTES = 40 << 20


class WordCache:
    """A memory-bounded LFU cache of token ids by word. Usage is counted once per slice."""

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.ListArray],
        capacity: int = _CAPACITY_BYTES,
    ):
        self._encode, self._capacity = encode, capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int32)

    def encode_texts(
        self, data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
    ) -> pa.ListArray:
        """Encode texts in `to_utf8_buffer` format. No token may cross a boundary in `split_mask`."""
        is_boundary = np.append(split_mask, True)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_utf8_buffer(data, word_offsets).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)]
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        uncached_words = words.take(misses)
        self._words, self._ids, self._uses = (
            pa.concat_arrays([self._words, uncached_words]),
            pa.concat_arrays([self._ids, self._encode(uncached_words)]),
            np.pad(self._uses, (0, len(misses))),
        )
        self._uses[cache_indices] += 1
        token_ids = self._ids.take(cache_indices)
        self._make_room()
        return token_ids

    def _make_room(self) -> None:
        while self._words.nbytes + self._ids.nbytes > self._capacity and len(
            self._words
        ):
            keep_indices = np.sort(
                np.argsort(-self._uses, kind="stable")[: len(self._uses) * 2 // 3]
            )
            self._words, self._ids = self._words.take(keep_indices), self._ids.take(
                keep_indices
            )
            self._uses = self._uses[keep_indices]


def append_to_lists(lists: pa.ListArray, value: int) -> pa.ListArray:
    """Append `value` to each list in an array built by `to_list_array`."""
    offsets = lists.offsets.to_numpy()
    values = np.insert(lists.values.to_numpy(), offsets[1:], value)
    return to_list_array(values, offsets + np.arange(len(offsets)))
