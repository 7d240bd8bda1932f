"""Tokenise text using a `tokenizers` file, with a cache so each distinct word is encoded once."""

import json
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tarebook.llm.word_cache import WordCache
from tarebook.llm.words import (
    lengths_to_offsets,
    from_utf8_buffer,
    to_list_array,
    to_utf8_buffer,
)

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_WORDS_PER_CALL = 256


class TextEncoder:
    """Encoder that matches the `tokenizers` output for full texts, without adding special tokens.

    A byte-level tokenizer always starts a new token at a space or newline followed by
    non-whitespace, so texts are split at those boundaries and encodings are cached per word. Other
    tokenizers fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        self._added = {token["id"]: token["content"].encode() for token in added_tokens}
        self._cuts_words = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not config["model"].get("continuing_subword_prefix")
            and not config["model"].get("end_of_word_suffix")
            and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
            and all([content] == content.split() for content in self._added.values())
        )
        self._begins_word = np.arange(256) > ord(" ")
        self._begins_word[
            [*_SPACE_LEAD_BYTES, *(token[0] for token in self._added.values())]
        ] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._cuts_words:
            return pa.array(self._library_ids(texts), pa.list_(pa.int32()))
        data, offsets = to_utf8_buffer(texts)
        return self._cache.encode_texts(data, offsets, self._cuts(data))

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        separator_indices = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        split_mask = np.zeros(len(data), bool)
        split_mask[separator_indices] = self._begins_word.take(
            data.take(separator_indices + 1)
        )
        return split_mask

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in concatenated chunks, then split the ids per word by token byte length."""
        data, offsets = to_utf8_buffer(words)
        can_concatenate = self._cuts(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        can_concatenate[::_WORDS_PER_CALL] = False
        chunks = from_utf8_buffer(data, offsets[np.append(~can_concatenate, True)])
        ids = np.fromiter(chain.from_iterable(self._library_ids(chunks)), np.int32)
        return to_list_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes.take(ids)), offsets),
        )

    def _library_ids(self, texts: pa.Array) -> list[list[int]]:
        # Encode one text per call so the library does not parallelise beyond this task's core.
        encode = self._tokenizer.encode_batch_fast
        return [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length by token id. Each character of a byte-level token represents one byte."""
        id_to_token = {
            id: token for token, id in self._tokenizer.get_vocab().items()
        } | self._added
        return np.array(
            [len(id_to_token.get(id, "")) for id in range(max(id_to_token) + 1)]
        )

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)
