"""Span-level language identification for mixed-language text.

A word's scripts rule out the languages that do not use them. The remaining languages are scored
on the word's character n-grams, and the Viterbi algorithm finds the best language sequence for
the whole text, with a penalty for each language switch.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarebook.llm.batches import (
    apply_kernel,
    flat_map_kernel,
    temp_column_name,
    clean_text_column,
    with_struct_fields,
)
from tarebook.llm.scripts import SCRIPTS, is_spelling, script_table
from tarebook.llm.words import (
    WHITESPACE,
    Words,
    character_set,
    character_table,
    code_points,
    to_list_array,
    segment_sums,
)

UNDETERMINED = "und"

_PREDICTION_SCHEMA = """lang_pred STRING, score DOUBLE,
    spans ARRAY<STRUCT<lang: STRING, start: LONG, end: LONG, confidence: DOUBLE>>"""

_NGRAM_ORDER = 4
_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Each language takes 512 KiB, so this caps the model size at 128 MiB.
_MAX_LANGUAGES = 256
_MIN_SCRIPT_SHARE = 0.02
_POOLED_WEIGHT = 0.02
# Caps how much one word can penalise a language, unless the word's script excludes the language.
_MAX_WORD_PENALTY = 6.0
_EXCLUDED_SCORE = -1e4
_WORDS_PER_STEP = 1 << 13


@dataclass(frozen=True)
class LanguageProfiles:
    """Trained script and n-gram profiles for each language.

    Attributes:
        languages: Language labels in descending order of frequency. This order also breaks ties.
        scripts: Per-language bitmask of the `SCRIPTS` that the language is written in.
        weights: Log probability of each hashed n-gram in each language. The last row is all
            zeros and is used for positions with no n-gram.
    """

    languages: tuple[str, ...]
    scripts: np.ndarray
    weights: np.ndarray


def train_language_profiles(
    docs: DataFrame, examples_per_language: int = 5000
) -> LanguageProfiles:
    """Train language profiles on the full text of `(text, lang)` rows.

    Languages with more than `examples_per_language` rows are downsampled to about that many by a
    hash of `doc_id`. Rows with a null or `und` label and texts without letters are ignored; if no
    rows remain, the profiles contain no languages. Rows are not deduplicated.
    """
    labelled = docs.where(F.col("lang") != UNDETERMINED)
    lang_counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    row_counts = dict(lang_counts.limit(_MAX_LANGUAGES + 1).collect())
    if len(row_counts) > _MAX_LANGUAGES:
        raise ValueError(f"lang should hold at most {_MAX_LANGUAGES} different labels")

    languages = F.lit(list(row_counts)).cast("array<string>")
    fractions = F.lit(
        [examples_per_language / count for count in row_counts.values()]
    ).cast("array<double>")
    lang_idx = (F.array_position(languages, F.col("lang")) - 1).cast("int")
    is_sampled = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < F.get(
        fractions, lang_idx
    ) * (1 << 40)
    examples = labelled.where(is_sampled).select(
        clean_text_column().alias("text"), lang_idx.alias("place")
    )
    features = (
        flat_map_kernel(
            examples, _count_features, "place INT, feature INT, n LONG", combine=True
        )
        .groupBy("place", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(row_counts), _BUCKETS + len(SCRIPTS)), np.float32)
    counts[features["place"].to_numpy(), features["feature"].to_numpy()] = features[
        "n"
    ].to_numpy()
    return _build_profiles(
        list(row_counts), counts[:, :_BUCKETS], counts[:, _BUCKETS + 1 :]
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, switch_penalty: float = 10.0
) -> DataFrame:
    """Add or replace the `lang_pred`, `score` and `spans` columns, predicted from `text`.

    Spans use code point offsets and cover the text without gaps or overlaps. `lang_pred` is the
    language with the most letters and `score` is its fraction of all letters, with each letter
    weighted by its span's confidence. Letters in a script that no language uses are not credited
    to any language. `switch_penalty` is in nats.

    The result is `und` with score 0 and no spans if the text is null or has no letters, or if the
    profiles are empty. Each row is labelled independently, and texts are never truncated.
    """
    return with_struct_fields(
        docs, _prediction_column(docs.sparkSession, profiles, switch_penalty)
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    wanted: Sequence[str] | None = None,
    min_score: float = 0.3,
    switch_penalty: float = 10.0,
) -> DataFrame:
    """Filter to rows whose predicted language is in `wanted` and scores at least `min_score`.

    `wanted` defaults to all languages in `profiles`, so `und` texts are dropped.
    """
    temp_col = temp_column_name()
    prediction = F.col(temp_col)
    is_wanted = prediction["lang_pred"].isin(
        list(profiles.languages if wanted is None else wanted)
    )
    labelled = docs.withColumn(
        temp_col, _prediction_column(docs.sparkSession, profiles, switch_penalty)
    )
    return labelled.where(is_wanted & (prediction["score"] >= min_score)).drop(temp_col)


def viterbi_decode(
    scores: np.ndarray, words: Words, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Viterbi paths of all texts as the first word index and language of each run.

    `scores` has one row per distinct word and one column per language. Decoding is vectorised
    across texts, one word per step. Because the switch penalty is uniform, a switch always comes
    from the best-scoring language. Each step is therefore linear in the number of languages, and
    backtracking needs only the best language at each word and the start of that language's run.
    """
    longest_first = np.argsort(-words.lengths, kind="stable")
    first_words = words.bounds[longest_first]
    lengths = words.lengths[longest_first]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    path_scores = np.zeros((len(first_words), scores.shape[1]), scores.dtype)
    start_steps = np.zeros(path_scores.shape, np.int32)
    row_starts = np.arange(len(first_words)) * scores.shape[1]
    best_langs, best_start_steps = np.empty((2, len(words.ids)), np.int32)
    # Break ties in favour of the later switch so trailing punctuation stays with its own run.
    switch_threshold = -max(penalty, np.finfo(scores.dtype).tiny)
    for step, n_active in enumerate(active_counts.tolist()):
        word_idx = first_words[:n_active] + step
        path_scores = path_scores[:n_active]
        start_steps = start_steps[:n_active]
        np.putmask(start_steps, path_scores <= switch_threshold, step)
        np.maximum(path_scores, -penalty, out=path_scores)
        path_scores += scores.take(words.ids.take(word_idx), axis=0)
        best_langs[word_idx] = best_lang = path_scores.argmax(axis=1)
        flat_idx = row_starts[:n_active] + best_lang
        best_start_steps[word_idx] = start_steps.take(flat_idx)
        path_scores -= path_scores.take(flat_idx)[:, None]

    run_language = np.full(len(words.ids), -1, np.int32)
    last_words = first_words + lengths - 1
    while (is_active := last_words >= first_words).any():
        first_words = first_words[is_active]
        last_words = last_words[is_active]
        run_starts = first_words + best_start_steps[last_words]
        run_language[run_starts] = best_langs[last_words]
        last_words = run_starts - 1
    starts = np.flatnonzero(run_language >= 0)
    return starts, run_language[starts]


def _iter_word_features(
    words: pa.Array,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each word batch's slice, word offsets, and per-character scripts and n-gram buckets."""
    for start in range(0, len(words), _WORDS_PER_STEP):
        batch = slice(start, start + _WORDS_PER_STEP)
        padded = pc.binary_join_element_wise("", pc.utf8_lower(words[batch]), "", " ")
        codes, bounds = code_points(padded)
        chars_left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(codes))
        letter_codes = np.pad(
            codes * character_table(is_spelling).take(codes), (0, _NGRAM_ORDER)
        )
        ngrams = np.empty((_NGRAM_ORDER, len(codes)), np.uint32)
        hashes = np.ones(len(codes), np.uint32)
        has_letter = np.zeros(len(codes), bool)
        for offset in range(_NGRAM_ORDER):
            last_codes = letter_codes[offset : offset + len(codes)]
            hashes = (hashes + last_codes) * _HASH_MULTIPLIER
            has_letter |= last_codes > 0
            buckets = hashes >> (32 - _BUCKET_BITS)
            ngrams[offset] = np.where(
                has_letter & (chars_left > offset), buckets, _BUCKETS
            )
        yield batch, bounds, script_table().take(codes), ngrams


def _count_features(texts: pa.Array, places: pa.Array) -> np.ndarray:
    """Count features per language index in `places`: n-gram buckets first, then scripts."""
    results = []
    for lang_idx in places.unique():
        words = Words.of(texts.filter(pc.equal(places, lang_idx)))
        word_counts = np.bincount(words.ids)
        counts = np.zeros(_BUCKETS + len(SCRIPTS))
        for batch, bounds, scripts, ngrams in _iter_word_features(words.distinct):
            weights = np.repeat(word_counts[batch], np.diff(bounds))
            counts[_BUCKETS:] += np.bincount(scripts, weights, len(SCRIPTS))
            for buckets in ngrams:
                counts[:_BUCKETS] += np.bincount(buckets, weights, _BUCKETS)[:_BUCKETS]
        seen = np.flatnonzero(counts)
        results.append(
            np.stack(
                [np.full(len(seen), lang_idx.as_py()), seen, counts[seen].astype(int)]
            )
        )
    return np.concatenate(results, axis=1)


def _build_profiles(
    languages: list[str], ngram_counts: np.ndarray, script_counts: np.ndarray
) -> LanguageProfiles:
    trained_idx = np.flatnonzero(script_counts.any(axis=1))
    ngram_counts = ngram_counts[trained_idx]
    script_counts = script_counts[trained_idx]
    uses_script = script_counts >= _MIN_SCRIPT_SHARE * script_counts.sum(
        axis=1, keepdims=True
    )
    probs = ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    # Smooth towards the pooled distribution so that an unseen n-gram favours no language.
    pooled = (probs.sum(axis=0) + 1 / _BUCKETS) / (len(trained_idx) + 1)
    weights = np.log((1 - _POOLED_WEIGHT) * probs + _POOLED_WEIGHT * pooled)
    return LanguageProfiles(
        tuple(languages[lang_idx] for lang_idx in trained_idx),
        uses_script @ (1 << np.arange(1, len(SCRIPTS))),
        np.ascontiguousarray(np.pad(weights, ((0, 0), (0, 1))).T, np.float32),
    )


def _score_words(words: pa.Array, profiles: LanguageProfiles) -> tuple[np.ndarray, ...]:
    """Return each word's language scores, letter count, and whether any language uses its script."""
    scores = np.empty((len(words), len(profiles.languages)), np.float32)
    letter_counts = np.empty(len(words), np.int32)
    is_known = np.empty(len(words), bool)
    for batch, bounds, scripts, ngrams in _iter_word_features(words):
        script_mask = (
            np.bitwise_or.reduceat(1 << scripts.astype(np.int64), bounds[:-1]) & ~1
        )[:, None]
        overlap = script_mask & profiles.scripts
        is_candidate = np.where(
            (overlap == script_mask).any(axis=1, keepdims=True),
            overlap == script_mask,
            overlap > 0,
        )
        is_known[batch] = is_candidate.any(axis=1)
        letter_counts[batch] = segment_sums(scripts > 0, bounds)

        log_probs = sum(profiles.weights.take(buckets, axis=0) for buckets in ngrams)
        # Each character is counted once per n-gram order, so average over the orders.
        raw_scores = np.add.reduceat(log_probs, bounds[:-1]) / _NGRAM_ORDER
        raw_scores -= raw_scores.max(
            axis=1, keepdims=True, where=is_candidate, initial=raw_scores.min()
        )
        masked_scores = np.where(
            is_candidate, np.maximum(raw_scores, -_MAX_WORD_PENALTY), _EXCLUDED_SCORE
        )
        scores[batch] = masked_scores * is_known[batch, None]
    return scores, letter_counts, is_known


def _prediction_column(
    spark: SparkSession, profiles: LanguageProfiles, penalty: float
) -> Column:
    broadcast_profiles = spark.sparkContext.broadcast(profiles)
    # Larger slices amortise the Viterbi steps, but the cost per text grows with the language count.
    slice_bytes = (64 << 20) // max(8, len(profiles.languages))
    return apply_kernel(
        spark,
        lambda texts: _predict_languages(texts, broadcast_profiles.value, penalty),
        _PREDICTION_SCHEMA,
        clean_text_column(),
        slice_bytes=slice_bytes,
    )


def _predict_languages(
    texts: pa.Array, profiles: LanguageProfiles, penalty: float
) -> tuple:
    n_texts = len(texts)
    if not profiles.languages:
        return [UNDETERMINED] * n_texts, np.zeros(n_texts), [[]] * n_texts
    words = Words.of(texts)
    scores, letter_counts, is_known = _score_words(words.distinct, profiles)
    starts, languages = viterbi_decode(scores, words, penalty)

    runs = Words(words.distinct, words.ids, np.append(starts, len(words.ids)))
    run_scores = np.stack(
        [runs.total(column) for column in np.ascontiguousarray(scores.T)], axis=1
    )
    odds = np.exp(run_scores - run_scores.max(axis=1, keepdims=True))
    confidence = odds[np.arange(len(starts)), languages] / odds.sum(axis=1)
    text_idx = np.searchsorted(words.bounds, starts, "right") - 1
    support = np.zeros((n_texts, len(profiles.languages)))
    np.add.at(
        support,
        (text_idx, languages),
        confidence * runs.total(letter_counts * is_known),
    )

    total_letters = words.total(letter_counts)
    labels = pa.array([*profiles.languages, UNDETERMINED])
    offsets = _compute_run_offsets(texts, starts - words.bounds[text_idx], text_idx)
    spans = pa.StructArray.from_arrays(
        [labels.take(languages), *offsets, confidence],
        ["lang", "start", "end", "confidence"],
    )
    has_letters = total_letters[text_idx] > 0
    return (
        labels.take(
            np.where(total_letters > 0, support.argmax(axis=1), len(labels) - 1)
        ),
        np.minimum(1.0, support.max(axis=1) / np.maximum(total_letters, 1)),
        to_list_array(
            spans.filter(has_letters),
            np.searchsorted(text_idx[has_letters], np.arange(n_texts + 1)),
        ),
    )


def _compute_run_offsets(
    texts: pa.Array, first_words: np.ndarray, text_idx: np.ndarray
) -> list[np.ndarray]:
    """Return each run's start and end offsets in its text, given the index of its first word."""
    starts = np.zeros(len(text_idx), np.int64)
    ends = pc.utf8_length(texts).to_numpy()[text_idx]
    for row in np.unique(text_idx[first_words > 0]):
        first, stop = np.searchsorted(text_idx, [row, row + 1])
        is_whitespace = character_set(WHITESPACE).take(
            code_points(texts[row : row + 1])[0]
        )
        word_starts = np.flatnonzero(
            ~is_whitespace & np.append(True, is_whitespace[:-1])
        )
        switch_offsets = word_starts[first_words[first + 1 : stop]]
        starts[first + 1 : stop] = ends[first : stop - 1] = switch_offsets
    return [starts, ends]
