import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tarebook.llm import queries
from tarebook.llm.class_model import score_texts, train_class_model
from tarebook.llm.exchange import (
    ContextCounts,
    count_class_bigrams,
    exchange_classes,
    log_likelihood,
    compute_move_gains,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_by_id,
    documents,
    lower_ascii,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

END_TOKEN = " "
WORD_CLASSES = [
    ("the", "a", "some"),
    ("cat", "dog", "owl", "elk"),
    ("sees", "eats", "likes"),
]


def tokens(text: str | None) -> list[str]:
    return [*WORD_PATTERN.findall(lower_ascii(text)), END_TOKEN]


def reference_base_scores(text: str | None, counts: Counter, total: int) -> dict:
    smoothed_total = total + 0.1 * (len(counts) + 1)
    score = sum(
        math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens(text)
    )
    return {
        "n_tokens": len(tokens(text)),
        "n_known": sum(token in counts for token in tokens(text)),
        "base_score": pytest.approx(score),
    }


def sentence(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORD_CLASSES[position % 3]) for position in range(11))


def test_exchange_classes_reaches_local_optimum():
    bigrams = np.random.default_rng(0).poisson(1.5, (25, 25)).astype(float) ** 2
    classes = exchange_classes(bigrams, 5, tolerance=1e-12)
    best_log_likelihood = log_likelihood(count_class_bigrams(bigrams, classes, 5))
    assert list(np.flatnonzero(classes == 0)) == [0]
    for word in range(1, 25):
        for target_class in range(1, 5):
            new_classes = np.where(np.arange(25) == word, target_class, classes)
            assert (
                log_likelihood(count_class_bigrams(bigrams, new_classes, 5))
                <= best_log_likelihood + 1e-6
            )


def test_move_gain_equals_change_in_log_likelihood():
    bigrams = np.random.default_rng(1).poisson(3, (12, 12)).astype(float)
    classes = np.arange(12) % 4
    is_other_word = np.arange(12) != 5
    left_counts, right_counts = (
        np.bincount(classes, context * is_other_word)
        for context in (bigrams[:, 5], bigrams[5])
    )
    counts = count_class_bigrams(bigrams, classes, 4)
    gains = compute_move_gains(
        counts, classes[5], ContextCounts(left_counts, right_counts, bigrams[5, 5])
    )
    for target_class, gain in enumerate(gains):
        new_counts = count_class_bigrams(
            bigrams, np.where(is_other_word, classes, target_class), 4
        )
        assert gain == pytest.approx(
            log_likelihood(new_counts) - log_likelihood(counts)
        )


def test_rare_words_with_same_suffix_can_get_different_classes(spark):
    rare_word_texts = [
        "the king sees a dog",
        "some owl sing the elk",
        "a ring ring eats a cat",
    ] * 6
    texts = [*map(sentence, range(200)), *rare_word_texts]
    model = train_class_model(documents(spark, texts), classes=4, frequent_words=10)
    words = sorted({token for text in texts for token in tokens(text)})
    class_by_word = dict(zip(words, model.classes[model.units.of(pa.array(words))])) | {
        END_TOKEN: 0
    }
    assert (
        class_by_word["king"]
        == class_by_word["cat"]
        != class_by_word["sing"]
        == class_by_word["eats"]
    )

    expected_mass = np.full(4, 0.1)
    for token, count in Counter(
        token for text in texts for token in tokens(text)
    ).items():
        expected_mass[class_by_word[token]] += count + 0.1 * (token != END_TOKEN)
    assert model.class_mass == pytest.approx(expected_mass)


def test_model_learns_parts_of_speech_and_word_order(spark):
    model = train_class_model(documents(spark, map(sentence, range(200))), classes=4)
    classes = [
        set(model.classes[model.units.of(pa.array(words))]) for words in WORD_CLASSES
    ]
    assert sorted(map(tuple, classes)) == [(1,), (2,), (3,)]

    docs = documents(spark, ["a cat eats the elk", "elk the eats cat a"])
    results = collect_by_id(score_texts(docs, model))
    assert results[0]["base_score"] == pytest.approx(results[1]["base_score"])
    assert results[0]["score"] > results[0]["base_score"] > results[1]["score"]


def test_scores_match_per_token_reference(spark, either_size):
    train_texts = [*EDGE_CASE_TEXTS[::2], *(generate_text(n, 60) for n in range(40))]
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 60), generate_text(99, 30_000)]
    model = train_class_model(
        documents(spark, train_texts), classes=6, frequent_words=30, endings=10
    )
    docs = with_conflicting_columns(documents(spark, texts), "score", "word", "sums")
    results = score_texts(docs.union(docs), model, broadcast_words=50).collect()

    counts = Counter(token for text in train_texts for token in tokens(text))
    words = sorted({token for text in train_texts + texts for token in tokens(text)})
    class_by_word = dict(zip(words, model.classes[model.units.of(pa.array(words))])) | {
        END_TOKEN: 0
    }
    class_mass = Counter()
    for token, count in counts.items():
        class_mass[class_by_word[token]] += count + 0.1 * (token != END_TOKEN)
    assert model.transitions.sum(axis=1) == pytest.approx(1)
    assert len(results) == 2 * len(texts)
    for row in results:
        text = texts[row.doc_id]
        expected = reference_base_scores(text, counts, counts.total())
        assert {name: row[name] for name in expected} == expected
        probabilities = (
            model.transitions[class_by_word[previous], class_by_word[current]]
            * (counts[current] + 0.1)
            / (class_mass[class_by_word[current]] + 0.1)
            for previous, current in pairwise([END_TOKEN, *tokens(text)])
        )
        assert row.score == pytest.approx(sum(map(math.log10, probabilities)))
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


def test_model_trained_on_empty_corpus_can_score(spark):
    model = train_class_model(documents(spark, []))
    assert score_texts(documents(spark, []), model).collect() == []
    [row] = score_texts(documents(spark, ["new words"]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, pytest.approx(0))
    assert -20 < row.score < 0


def test_class_model_beats_unigram_baseline_on_held_out_documents(spark, data_dir):
    results = collect_by_id(queries.document_perplexities(spark, data_dir))
    docs = read_sample_rows(data_dir)
    train_docs = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 10]
    counts = Counter(token for doc in train_docs for token in tokens(doc["text"]))
    total = counts.total()
    for doc in docs:
        expected = reference_base_scores(doc["text"], counts, total) | {
            "train_tokens": total
        }
        assert {name: results[doc["doc_id"]][name] for name in expected} == expected
    held_out = [row for row in results.values() if row["held_out"]]
    assert len(held_out) == len(docs) - len(train_docs)
    assert np.mean([row["score"] > row["base_score"] for row in held_out]) > 0.9
