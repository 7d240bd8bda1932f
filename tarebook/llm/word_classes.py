"""Assign the words of a corpus to classes using two-stage exchange clustering.

The first stage clusters a small table of *units*: each frequent word is its own unit, and the
remaining words are grouped by suffix. This gives every word a class, including unseen words.

A parallel pass then considers the suffix-grouped words individually. Spark counts each word's
context classes, and the executors evaluate its moves against the same class bigram counts
(Uszkoreit and Brants, "Distributed word clustering for large scale class-based language modeling
in machine translation", 2008).
"""

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.functions.columns import exprs
from tarebook.llm.count_tables import build_count_table
from tarebook.llm.exchange import (
    ContextCounts,
    count_class_bigrams,
    exchange_classes,
    compute_move_gains,
)
from tarebook.llm.words import Words
from tarebook.operators.sizing import Measured

# Unit id and class id of the end-of-text marker.
END_MARKER = 0

_SUFFIX_LENGTH = 3
_MIN_UNIT_COUNT = 5
# Cap the length of broadcast words so that the word count bounds the broadcast size.
_IS_SHORT_WORD = "octet_length(word) <= 64"


@dataclass(frozen=True)
class ClusterUnits:
    """The units to cluster: the end marker, individual words, frequent suffixes and a catch-all."""

    words: pa.Array
    endings: pa.Array

    def __len__(self) -> int:
        return len(self.words) + len(self.endings) + 2

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the unit id of each word."""
        suffix_indices = pc.index_in(
            pc.utf8_slice_codeunits(words, -_SUFFIX_LENGTH), self.endings
        )
        fallback_indices = pc.add(
            suffix_indices.fill_null(len(self.endings)), len(self.words)
        )
        indices = pc.coalesce(pc.index_in(words, self.words), fallback_indices)
        return 1 + indices.to_numpy().astype(np.int32)


@dataclass(frozen=True)
class WordClasses:
    """A mapping from any word to its class.

    Attributes:
        units: The mapping from words to units.
        classes: The class of each unit.
        sizes: The number of distinct training words in each class.
        bigrams: How often class `j` follows class `i` in the training texts.
    """

    units: ClusterUnits
    classes: np.ndarray
    sizes: np.ndarray
    bigrams: np.ndarray

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the class of each word."""
        return self.classes.take(self.units.of(words))


def cluster_units(
    texts: DataFrame,
    vocabulary: Measured,
    class_count: int,
    max_words: int,
    max_suffixes: int,
) -> WordClasses:
    """Cluster up to `max_words` frequent words and `max_suffixes` suffixes until convergence."""
    units, unit_sizes = _choose_units(vocabulary, max_words, max_suffixes)
    bigrams = _count_bigrams(texts, units, np.arange(len(units)), len(units))
    classes = exchange_classes(bigrams, class_count)
    sizes = np.bincount(classes, unit_sizes, class_count)
    return WordClasses(
        units, classes, sizes, count_class_bigrams(bigrams, classes, class_count)
    )


def exchange_words(
    texts: DataFrame, vocabulary: Measured, initial: WordClasses, min_share: float
) -> WordClasses:
    """Try reassigning each suffix-grouped word that makes up at least `min_share` of the corpus.

    There are at most `1 / min_share` such words, which bounds the broadcast size. A word moves only
    if the gain exceeds the cost of encoding its class, which limits moves caused by noise.
    """
    spark = texts.sparkSession
    class_count = len(initial.sizes)
    min_count = max(_MIN_UNIT_COUNT, min_share * vocabulary.facts["words"])
    frequent_df = (
        vocabulary.rows.where(_IS_SHORT_WORD)
        .where(F.col("n") >= min_count)
        .select("word")
    )
    candidates = frequent_df.toArrow()["word"].combine_chunks().cast(pa.string()).sort()
    candidates = candidates.filter(pc.invert(pc.is_in(candidates, initial.units.words)))
    broadcast = spark.sparkContext.broadcast((candidates, initial))
    moves_df = build_count_table(
        texts,
        lambda batch: _context_indices(batch, *broadcast.value),
        (len(candidates), 2 * class_count + 1),
        lambda word_ids, contexts: _choose_moves(word_ids, contexts, *broadcast.value),
        "word INT, target INT",
    )
    moves = moves_df.toArrow().sort_by("word")
    moved = candidates.take(moves["word"].to_numpy())
    targets = moves["target"].to_numpy()
    units = ClusterUnits(
        pa.concat_arrays([moved, initial.units.words]), initial.units.endings
    )
    classes = np.insert(initial.classes, END_MARKER + 1, targets)
    added, removed = (
        np.bincount(ids, minlength=class_count) for ids in (targets, initial.of(moved))
    )
    bigrams = _count_bigrams(texts, units, classes, class_count)
    return WordClasses(units, classes, initial.sizes + added - removed, bigrams)


def bigram_indices(words: Words, symbols: np.ndarray, symbol_count: int) -> np.ndarray:
    """Return each token's flat index into a square (previous symbol, current symbol) matrix."""
    sequence = _to_symbol_sequence(words, symbols, END_MARKER)
    return np.roll(sequence, 1) * symbol_count + sequence


def most_frequent_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return the words above the lowest count threshold that keeps at most `limit` of them.

    Words are sorted by descending count. The threshold comes from a coarse histogram of the counts,
    because a top-k would send `limit` words from every partition to a single task.
    """
    bucketed = vocabulary.where(_IS_SHORT_WORD).withColumn(
        "band", F.expr("floor(8 * log2(n))")
    )
    histogram = sorted(bucketed.groupBy("band").count().collect(), reverse=True)
    cumulative_counts = accumulate(count for _, count in histogram)
    buckets = [
        bucket
        for (bucket, _), total in zip(histogram, cumulative_counts)
        if total <= limit
    ]
    top_words = bucketed.where(F.col("band").isin(buckets)).drop("band").toArrow()
    return top_words.sort_by(
        [("n", "descending"), ("word", "ascending")]
    ).combine_chunks()


def _choose_units(
    vocabulary: Measured, max_words: int, max_suffixes: int
) -> tuple[ClusterUnits, list[int]]:
    """Return the units to cluster and the number of distinct training words in each."""
    frequent = most_frequent_words(vocabulary.rows, max_words)["word"].to_pylist()
    frequent_df = vocabulary.rows.sparkSession.createDataFrame(
        pa.table({"word": pa.array(frequent, pa.string())})
    )
    suffix_rows = (
        vocabulary.rows.join(F.broadcast(frequent_df), "word", "anti")
        .groupBy(F.right("word", F.lit(_SUFFIX_LENGTH)).alias("ending"))
        .agg(*exprs("sum(n) AS n", "count(*) AS words"))
        .where(F.col("n") >= _MIN_UNIT_COUNT)
        .orderBy(F.desc("n"), "ending")
        .limit(max_suffixes)
        .collect()
    )
    sizes = [0, *[1] * len(frequent), *(row.words for row in suffix_rows)]
    arrays = (
        pa.array(values, pa.string())
        for values in (frequent, [r.ending for r in suffix_rows])
    )
    return ClusterUnits(*arrays), [*sizes, vocabulary.count - sum(sizes)]


def _to_symbol_sequence(
    words: Words, symbols: np.ndarray, end_marker: int
) -> np.ndarray:
    """Return each token's symbol. The final end marker wraps around to precede the first word."""
    return np.insert(symbols.take(words.ids), words.bounds[1:], end_marker)


def _count_bigrams(
    texts: DataFrame, units: ClusterUnits, symbols: np.ndarray, symbol_count: int
) -> np.ndarray:
    """Return the square matrix of symbol bigram counts, given the symbol of each unit."""
    broadcast = texts.sparkSession.sparkContext.broadcast(
        (units, symbols.astype(np.int32))
    )

    def to_indices(batch: pa.Array) -> np.ndarray:
        unit_lookup, unit_symbols = broadcast.value
        words = Words.of(pc.ascii_lower(batch))
        return bigram_indices(
            words, unit_symbols.take(unit_lookup.of(words.distinct)), symbol_count
        )

    def to_columns(rows: np.ndarray, counts: np.ndarray) -> tuple:
        return rows, list(counts)

    table = build_count_table(
        texts,
        to_indices,
        (symbol_count, symbol_count),
        to_columns,
        "row INT, n ARRAY<DOUBLE>",
    ).toArrow()
    bigrams = np.zeros((symbol_count, symbol_count))
    bigrams[table["row"].to_numpy()] = (
        pc.list_flatten(table["n"]).to_numpy().reshape(-1, symbol_count)
    )
    return bigrams


def _context_indices(
    texts: pa.Array, candidates: pa.Array, initial: WordClasses
) -> np.ndarray:
    """Return flat indices into a context count table with one row per candidate word.

    The columns are the preceding classes, the following classes and finally self-transitions.
    """
    words = Words.of(pc.ascii_lower(texts))
    class_count = len(initial.sizes)
    word_ids = _to_symbol_sequence(
        words, pc.index_in(words.distinct, candidates).fill_null(-1).to_numpy(), -1
    )
    classes = _to_symbol_sequence(words, initial.of(words.distinct), END_MARKER)
    positions = np.flatnonzero(word_ids >= 0)
    current_ids = word_ids[positions].astype(np.int64)
    self_column = 2 * class_count
    row_start = current_ids * (self_column + 1)
    before = row_start + np.where(
        word_ids[positions - 1] == current_ids, self_column, classes[positions - 1]
    )
    after = (row_start + class_count + classes[positions + 1])[
        word_ids[positions + 1] != current_ids
    ]
    return np.concatenate([before, after])


def _choose_moves(
    word_ids: np.ndarray,
    contexts: np.ndarray,
    candidates: pa.Array,
    initial: WordClasses,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and target classes of words whose best move exceeds the gain threshold."""
    gains = np.array(
        [
            compute_move_gains(
                initial.bigrams,
                current_class,
                ContextCounts(*row[:-1].reshape(2, -1), row[-1]),
            )
            for current_class, row in zip(
                initial.of(candidates.take(word_ids)), contexts
            )
        ]
    )
    gains[:, END_MARKER] = 0
    should_move = gains.max(axis=1) > np.log(len(initial.sizes))
    return word_ids[should_move], gains.argmax(axis=1)[should_move]
