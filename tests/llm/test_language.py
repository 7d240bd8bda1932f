import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tarebook.llm import language, queries
from tarebook.llm.words import Words, lengths_to_offsets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df

LABELLED_DOCS_SCHEMA = "doc_id LONG, text STRING, lang STRING"

# Synthetic languages, two of which share a script.
SYLLABLES = {
    "aa": "ka to mi ru sen lo pa di",
    "bb": "sch ung eit ber ach zu pf ö",
    "cc": "ка то ми ру сен ло па ди",
}


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (n, generate_text(n, 80, SYLLABLES[lang]), lang)
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    rows += [
        (100, None, "aa"),
        (101, "no label", None),
        (102, "123", "digits"),
        (103, "x", "und"),
    ]
    return language.train_language_profiles(
        with_conflicting_columns(make_df(spark, LABELLED_DOCS_SCHEMA, rows), "place")
    )


def test_viterbi_finds_optimal_path():
    rng, penalty = np.random.default_rng(0), 2.0
    scores = rng.integers(-5, 1, (12, 3)).astype(np.float32)
    offsets = lengths_to_offsets(rng.integers(0, 8, 60))
    words = Words(pa.array([""] * 12), rng.integers(0, 12, offsets[-1]), offsets)
    starts, languages = language.viterbi_decode(scores, words, penalty)
    labels = np.repeat(languages, np.diff([*starts, offsets[-1]]))

    def score_path(word_ids, path) -> float:
        return scores[word_ids, list(path)].sum() - penalty * sum(
            a != b for a, b in pairwise(path)
        )

    for start, stop in pairwise(offsets):
        word_ids = words.ids[start:stop]
        best_score = max(
            score_path(word_ids, path)
            for path in product(range(3), repeat=len(word_ids))
        )
        assert score_path(word_ids, labels[start:stop]) == best_score


def test_mixed_text_spans_align_with_language_boundaries(spark, profiles):
    segment_specs = [("bb", 30), ("aa", 120), ("cc", 20), ("aa", 30)]
    segments = [
        generate_text(200 + size, size, SYLLABLES[lang]) + " 😀\n"
        for lang, size in segment_specs
    ]
    result = language.identify_languages(
        documents(spark, ["".join(segments)]), profiles
    ).first()
    segment_bounds = pairwise(
        lengths_to_offsets([len(segment) for segment in segments])
    )
    assert [(s.lang, (s.start, s.end)) for s in result.spans] == [
        (lang, bounds) for (lang, _), bounds in zip(segment_specs, segment_bounds)
    ]
    assert result.lang_pred == "aa" and 0.6 < result.score < 0.8


def test_single_word_switches_language_only_with_different_script_or_zero_penalty(
    spark, profiles
):
    base_text = generate_text(1, 30, SYLLABLES["aa"])
    docs = documents(
        spark,
        [
            f"{base_text} {foreign_word} {base_text}"
            for foreign_word in ("schungeit", "катоми")
        ],
    )

    def detect_span_languages(penalty: float) -> list[list[str]]:
        results = collect_by_id(language.identify_languages(docs, profiles, penalty))
        return [[span["lang"] for span in results[n]["spans"]] for n in range(2)]

    assert detect_span_languages(10) == [["aa"], ["aa", "cc", "aa"]]
    assert detect_span_languages(0)[0] == ["aa", "bb", "aa"]


def test_edge_case_rows_get_valid_labels(spark, profiles):
    late_switch_text = (
        generate_text(1, 9000, SYLLABLES["aa"])
        + " "
        + generate_text(2, 21_000, SYLLABLES["bb"])
    )
    texts = [*EDGE_CASE_TEXTS, late_switch_text]
    docs = with_conflicting_columns(documents(spark, texts), "score", "spans")
    results = collect_by_id(language.identify_languages(docs, profiles))
    assert profiles.languages == ("aa", "bb", "cc")
    for doc_id, text in enumerate(texts):
        row = results[doc_id]
        if any(map(str.isalpha, text or "")):
            assert row["lang_pred"] in SYLLABLES and 0 <= row["score"] <= 1
            assert (row["spans"][0]["start"], row["spans"][-1]["end"]) == (0, len(text))
        else:
            assert (row["lang_pred"], row["score"], row["spans"]) == ("und", 0, [])
    assert results[len(EDGE_CASE_TEXTS)]["lang_pred"] == "bb"


def test_filter_keeps_matching_rows_unchanged(spark, profiles):
    texts = [
        generate_text(7, 40, SYLLABLES["aa"]),
        generate_text(7, 40, SYLLABLES["cc"]),
        "日本語 です",
        "12",
        None,
    ]
    docs = with_conflicting_columns(documents(spark, texts), "lang_pred")
    filtered_df = language.filter_by_language(docs.union(docs), profiles)
    assert filtered_df.schema == docs.schema
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, 0, 1, 1]
    assert list(
        collect_by_id(language.filter_by_language(docs, profiles, wanted=["cc"]))
    ) == [1]


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = make_df(spark, LABELLED_DOCS_SCHEMA, [])
    empty_profiles = language.train_language_profiles(empty_df)
    assert language.identify_languages(empty_df, empty_profiles).collect() == []
    [row] = language.identify_languages(
        documents(spark, ["text"]), empty_profiles
    ).collect()
    assert row.lang_pred == "und"


def test_accuracy_on_held_out_sample_documents(spark, data_dir):
    results = collect_by_id(queries.document_languages(spark, data_dir))
    docs = read_sample_rows(data_dir)
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2]
    assert len(results) == len(docs)
    assert {n for n in results if results[n]["held_out"]} == {
        doc["doc_id"] for doc in held_out
    }
    assert (
        np.mean(
            [results[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out]
        )
        > 0.97
    )
