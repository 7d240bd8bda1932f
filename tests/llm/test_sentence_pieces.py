import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tarebook.llm import queries, sentence_pieces
from tarebook.llm.piece_model import PieceModel
from tarebook.llm.sentence_pieces import (
    PieceCodec,
    decode_ids,
    encode_texts,
    merge_symbols,
)
from tarebook.llm.word_cache import WordCache
from tarebook.llm.words import to_utf8_buffer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df

EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from(" ▁\n\tatheéß.😀日") | st.characters(codec="utf-8"), max_size=40
)


@pytest.fixture(scope="module")
def model() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(model))


@pytest.fixture(scope="module")
def codec(model) -> PieceCodec:
    return PieceCodec(model.read_bytes(), check_every=1000)


def test_merges_lowest_cost_pair_first_and_leftmost_on_ties():
    assert merge_symbols("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert merge_symbols("aaa", {"aa": 1}) == ["aa", "a"]
    assert merge_symbols("abcd", {"ab": 5, "cd": 6, "abc": 1}) == ["abc", "d"]
    assert merge_symbols("", {}) == []


@settings(max_examples=150, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=8))
def test_encoding_matches_sentencepiece_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [library.encode(text, add_eos=True) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_decoding_arbitrary_ids_matches_sentencepiece(codec, library):
    rng = random.Random(0)
    byte_fallback_ids = [3 + byte for byte in " é€😀".encode()]
    candidate_ids = [0, 1, 2, 258, 259, 264, 28705, 28708, *byte_fallback_ids]
    id_lists = [rng.choices(candidate_ids, k=rng.randint(1, 6)) for _ in range(3000)]
    decoded = codec.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in id_lists]


def test_mismatch_with_sentencepiece_fails_batch(model, monkeypatch):
    monkeypatch.setattr(
        sentence_pieces, "merge_symbols", lambda word, costs: list(word)
    )
    with pytest.raises(RuntimeError, match="differs"):
        PieceCodec(model.read_bytes(), 32).encode(pa.array(["the text"]))


def test_detects_incorrectly_encoded_word_in_any_row(model, monkeypatch):
    def faulty_merge_symbols(word, costs):
        return list(word) if word == "▁text" else merge_symbols(word, costs)

    monkeypatch.setattr(sentence_pieces, "merge_symbols", faulty_merge_symbols)
    with pytest.raises(RuntimeError, match="differs"):
        PieceCodec(model.read_bytes(), 32).encode(
            pa.array(["the first row", "the text"])
        )


def test_rejects_unsupported_model_type():
    with pytest.raises(ValueError, match="merge"):
        PieceModel.parse(b"")


def test_cache_eviction_does_not_change_token_ids():
    cache_misses = []

    def encode(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordCache(encode, capacity=4000)
    for seed in [*range(20), *range(20)]:
        text = f" always {generate_text(seed, 50)}"
        data, offsets = to_utf8_buffer(pa.array([text, ""]))
        assert cache.encode_texts(data, offsets, data == 32).to_pylist() == [
            list(text.encode()),
            [],
        ]
    assert cache_misses.count(" always") == 1 and len(cache_misses) > len(
        set(cache_misses)
    )


def test_encodes_and_decodes_edge_case_rows(spark, model, library):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 100_000)]
    docs = with_conflicting_columns(documents(spark, texts), "ids", "decoded")
    results = decode_ids(
        encode_texts(docs.union(docs), str(model)), str(model)
    ).collect()
    assert len(results) == 2 * len(texts)
    for row in results:
        assert row.ids == library.encode(row.text or "", add_eos=True)
        assert row.decoded == library.decode(row.ids)

    ids_df = make_df(
        spark, "doc_id LONG, ids ARRAY<LONG>", enumerate([None, [], [None, 264], [-1]])
    )
    decoded = collect_by_id(decode_ids(ids_df, str(model)))
    assert [decoded[doc_id]["decoded"] for doc_id in range(4)] == ["", "", "a", " ⁇ "]
    assert encode_texts(documents(spark, []), str(model)).collect() == []


def test_sample_round_trip_matches_sentencepiece(spark, data_dir, library):
    results = collect_by_id(queries.piece_round_trip(spark, data_dir))
    for doc in read_sample_rows(data_dir):
        ids = library.encode(doc["text"] or "", add_eos=True)
        hash_inputs = (" ".join(map(str, ids)), library.decode(ids))
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs]
        assert list(results[doc["doc_id"]].values()) == [
            doc["doc_id"],
            len(ids),
            *digests,
        ]
