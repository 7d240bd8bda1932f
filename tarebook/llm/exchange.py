"""The exchange algorithm for word clustering.

Each word in turn is reassigned to the class that maximizes the corpus likelihood under a class
bigram model (Martin, Liermann and Ney, "Algorithms for bigram and trigram word clustering", 1998).
Only the bigram counts are needed, not the corpus.
"""

from typing import NamedTuple

import numpy as np


class ContextCounts(NamedTuple):
    """A word's predecessor and successor counts by class, with self-bigrams counted separately."""

    before: np.ndarray
    after: np.ndarray
    doubled: float

    def add_to(self, counts: np.ndarray, class_id: int, sign: int = 1) -> None:
        """Add the word to the class bigram counts under `class_id`, or remove it if `sign` is -1."""
        counts[class_id] += sign * self.after
        counts[:, class_id] += sign * self.before
        counts[class_id, class_id] += sign * self.doubled


def count_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, class_count: int
) -> np.ndarray:
    """Aggregate word bigram counts into class bigram counts."""
    membership = np.eye(class_count)[classes]
    return membership.T @ bigrams @ membership


def log_likelihood(counts: np.ndarray) -> float:
    """Compute the class-dependent term of the corpus log likelihood from class bigram counts."""
    return (
        _xlogx(counts).sum() - _xlogx(counts.sum(0)).sum() - _xlogx(counts.sum(1)).sum()
    )


def exchange_classes(
    bigrams: np.ndarray, class_count: int, tolerance: float = 1e-3
) -> np.ndarray:
    """Assign a class to each word, where `bigrams[i, j]` counts word `j` following word `i`.

    Word 0 is the text boundary marker and the only member of class 0. Iteration stops when a pass
    gains no more than `tolerance` nats per token. On a tie, a word keeps its current class.
    """
    words_by_frequency = 1 + np.argsort(-bigrams.sum(axis=1)[1:], kind="stable")
    classes = np.zeros(len(bigrams), np.int64)
    classes[words_by_frequency] = 1 + np.arange(len(words_by_frequency)) % (
        class_count - 1
    )
    counts = count_class_bigrams(bigrams, classes, class_count)
    while True:
        prev_log_likelihood = log_likelihood(counts)
        for word in words_by_frequency:
            _reassign_word(word, bigrams, classes, counts)
        if log_likelihood(counts) - prev_log_likelihood <= tolerance * counts.sum():
            return classes


def compute_move_gains(
    counts: np.ndarray, current_class: int, contexts: ContextCounts
) -> np.ndarray:
    """Compute the log likelihood gain of moving a word from `current_class` to each class."""
    before, after, self_bigrams = contexts
    counts = counts.copy()
    contexts.add_to(counts, current_class, -1)
    baseline = _xlogx(counts)
    row_deltas = _xlogx(counts + after) - baseline
    column_deltas = _xlogx(counts + before[:, None]) - baseline
    gains = (
        row_deltas.sum(axis=1)
        + column_deltas.sum(axis=0)
        - row_deltas.diagonal()
        - column_deltas.diagonal()
    )
    gains += _xlogx_delta(counts.diagonal(), after + before + self_bigrams)
    # Each class's marginals must still include its bigrams with the word, which were removed above.
    gains -= _xlogx_delta(counts.sum(axis=1) + before, after.sum() + self_bigrams)
    gains -= _xlogx_delta(counts.sum(axis=0) + after, before.sum() + self_bigrams)
    return gains - gains[current_class]


def _reassign_word(
    word: int, bigrams: np.ndarray, classes: np.ndarray, counts: np.ndarray
) -> None:
    """Move a word to its best class, updating `classes` and the class bigram `counts` in place."""
    current_class = classes[word]
    self_bigrams = bigrams[word, word]
    after = np.bincount(classes, bigrams[word], len(counts))
    before = np.bincount(classes, bigrams[:, word], len(counts))
    after[current_class] -= self_bigrams
    before[current_class] -= self_bigrams
    contexts = ContextCounts(before, after, self_bigrams)
    gains = compute_move_gains(counts, current_class, contexts)
    if gains[best_class := 1 + gains[1:].argmax()] > 0:
        classes[word] = best_class
        contexts.add_to(counts, current_class, -1)
        contexts.add_to(counts, best_class)


def _xlogx_delta(counts: np.ndarray, increment: np.ndarray | float) -> np.ndarray:
    return _xlogx(counts + increment) - _xlogx(counts)


def _xlogx(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
