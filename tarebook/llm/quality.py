"""Document quality filtering with interpretable rules learned from labelled documents."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarebook.llm.batches import (
    apply_kernel,
    temp_column_name,
    clean_text_column,
    with_struct_fields,
)
from tarebook.llm.decision_lists import DecisionList, learn_decision_list
from tarebook.llm.words import (
    Words,
    character_set,
    character_table,
    code_points,
    factorize,
    segment_sums,
)

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_digits",
    "n_punctuation",
    "n_letterless_words",
)
# Features available to the rules, each defined as a (numerator, denominator) pair of counts.
_FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
}
# Small enough for a slice's hash tables to fit in the CPU cache.
_SLICE_BYTES = 512 << 10


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add or replace count columns computed over the full `text`. Null text is treated as empty.

    The columns are `n_words`, `n_letterless_words`, `n_letters`, `n_capitals`, `n_digits`,
    `n_punctuation` and:

    - `word_chars`: code points in words;
    - `n_symbols`: characters in `SYMBOLS`;
    - `n_lines`, `n_dup_lines`: non-blank lines, and those that duplicate an earlier line;
    - `n_repeat_words`: words in any trigram that occurs more than once in the text.
    """
    return with_struct_fields(docs, _statistics_column(docs))


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> DecisionList:
    """Learn filtering rules from `(doc_id, quality)` labels, where 0 marks a bad document.

    Up to `max_examples` labelled documents are sampled by a hash of their id. Documents that fail
    the base rules of `classify_quality` never reach the learned rules, so they are excluded from
    training. Null labels and labels with no matching document are ignored, and conflicting labels
    resolve to the lowest. With no examples, the decision list is empty and keeps every document.
    """
    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        labels.where("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("min(int(quality)) > 0 AS is_good"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(*sample_order)
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    examples = (
        labelled.select("doc_id", "is_good", _statistics_column(docs).alias("counts"))
        .where(~_fails_base_rules(F.col("counts")))
        .withColumns(_feature_columns(F.col("counts")))
        .drop("counts")
        .orderBy(*sample_order, *_FEATURES)
        .limit(max_examples)
        .toArrow()
    )
    features = {name: examples[name].to_numpy() for name in _FEATURES}
    return learn_decision_list(features, examples["is_good"].to_numpy())


def classify_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add or replace the `with_text_statistics` columns and the quality classification columns.

    `base_failed` flags texts with fewer than `MIN_WORDS` words, including null and empty texts, or
    with more than `MAX_REPEAT_PERCENT` of their words in repeated trigrams. `kept` is false for
    these rows and is otherwise determined by `rules`. `rule` is the first matching rule, or null.
    Rows are classified independently, so duplicate rows get the same result.
    """
    counts = F.struct(*_COUNT_COLUMNS)
    result_columns = {
        "base_failed": _fails_base_rules(counts),
        "kept": _passes_quality_rules(counts, rules),
        "rule": rules.deciding_rule(_feature_columns(counts)),
    }
    return with_text_statistics(docs).withColumns(result_columns)


def filter_by_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Filter to rows that `classify_quality` would mark as `kept`, without adding columns."""
    temp_col = temp_column_name()
    return (
        docs.withColumn(temp_col, _statistics_column(docs))
        .where(_passes_quality_rules(F.col(temp_col), rules))
        .drop(temp_col)
    )


def _statistics_column(docs: DataFrame) -> Column:
    schema = ", ".join(f"{name} LONG" for name in _COUNT_COLUMNS)
    return apply_kernel(
        docs.sparkSession, _count, schema, clean_text_column(), slice_bytes=_SLICE_BYTES
    )


def _feature_columns(counts: Column) -> dict[str, Column]:
    return {
        name: counts[numerator] / F.greatest(counts[denominator], F.lit(1))
        for name, (numerator, denominator) in _FEATURES.items()
    }


def _fails_base_rules(counts: Column) -> Column:
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _passes_quality_rules(counts: Column, rules: DecisionList) -> Column:
    return ~_fails_base_rules(counts) & rules.verdict(_feature_columns(counts))


def _count(texts: pa.Array) -> list[np.ndarray]:
    words = Words.of(texts)
    codes, bounds = code_points(words.distinct)

    def count_per_word(table: np.ndarray) -> np.ndarray:
        return segment_sums(table.take(codes), bounds)

    letter_counts = count_per_word(character_table(str.isalpha))
    n_lines, n_distinct_lines = _count_lines(texts)
    counts = {
        "n_words": words.lengths,
        "word_chars": words.total(np.diff(bounds)),
        "n_symbols": words.total(count_per_word(character_set(SYMBOLS))),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": segment_sums(_mark_repeated_trigrams(words), words.bounds),
        "n_lines": n_lines,
        "n_letters": words.total(letter_counts),
        "n_capitals": words.total(count_per_word(character_table(str.isupper))),
        "n_digits": words.total(count_per_word(character_table(str.isdigit))),
        "n_punctuation": words.total(count_per_word(character_table(_is_punctuation))),
        "n_letterless_words": words.total(letter_counts == 0),
    }
    return [counts[name] for name in _COUNT_COLUMNS]


def _is_punctuation(character: str) -> bool:
    return unicodedata.category(character)[0] in "PS"


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = pc.split_pattern(texts, "\n")
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())).to_numpy() > 0
    )
    text_idx = lines.value_parent_indices().to_numpy()[has_word]
    line_ids = lines.flatten().dictionary_encode().indices.to_numpy()[has_word]
    distinct, _ = factorize(text_idx << 32 | line_ids)
    return tuple(
        np.bincount(rows, minlength=len(texts)) for rows in (text_idx, distinct >> 32)
    )


def _mark_repeated_trigrams(words: Words) -> np.ndarray:
    """Return a mask of the words that belong to a trigram repeated within the same text."""
    word_ids, text_idx = words.ids, words.owners
    starts = np.flatnonzero(text_idx[:-2] == text_idx[2:])
    prefix_ids = text_idx[starts]
    # A trigram can repeat only if its prefix does, so few candidates remain after the second word.
    for offset in range(3):
        _, prefix_ids = factorize(prefix_ids << 32 | word_ids.take(starts + offset))
        repeated_idx = np.flatnonzero(np.bincount(prefix_ids).take(prefix_ids) > 1)
        starts = starts.take(repeated_idx)
        prefix_ids = prefix_ids.take(repeated_idx)
    mask = np.zeros(len(word_ids), bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask
