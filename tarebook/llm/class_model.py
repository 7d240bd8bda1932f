"""Text scoring with a class-based bigram language model (Brown et al., 1992).

    P(word | previous word) = P(its class | previous class) * P(word | its class)

Tokens are ASCII-lowercased words plus one end marker per text. Every corpus token is counted.
`word_classes` uses exchange clustering to assign a class to every word, including unseen ones.

The vocabulary grows with the corpus, so it stays in a DataFrame. The most frequent words are
broadcast, which removes the hot keys from the join used to look up the remaining words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.functions.columns import exprs
from tarebook.llm.batches import apply_kernel, flat_map_kernel, clean_text_column
from tarebook.llm.word_classes import (
    END_MARKER,
    ClusterUnits,
    bigram_indices,
    cluster_units,
    exchange_words,
    most_frequent_words,
)
from tarebook.llm.words import Words, lengths_to_offsets, to_list_array, segment_sums
from tarebook.operators.joins import skew_aware_join
from tarebook.operators.sizing import Measured, checkpoint, measure

SMOOTHING = 0.1

_PARTIAL_SCORE_SCHEMA = """n_tokens LONG, n_known LONG, log_counts DOUBLE, log_steps DOUBLE,
    rest ARRAY<STRING>"""


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based bigram language model.

    Attributes:
        vocabulary: Every training word with its count, as `(word, n)`.
        texts: The number of training texts, which equals the end marker count.
        units: The mapping from words to clustering units.
        classes: The class of each unit.
        transitions: P(class j | class i), Witten-Bell smoothed towards the class frequencies.
        class_mass: The per-class denominator of P(word | class), whose numerator is the word's
            count plus `SMOOTHING`. Each class reserves probability mass for one unknown word.
    """

    vocabulary: Measured
    texts: int
    units: ClusterUnits
    classes: np.ndarray
    transitions: np.ndarray
    class_mass: np.ndarray

    @property
    def tokens(self) -> int:
        return self.vocabulary.facts["words"] + self.texts

    @property
    def distinct_tokens(self) -> int:
        return self.vocabulary.count + (self.texts > 0)


def train_class_model(
    docs: DataFrame,
    classes: int = 64,
    frequent_words: int = 1500,
    endings: int = 500,
    min_frequency: float = 1e-6,
) -> ClassModel:
    """Train on the full `text` of every row, including duplicates. Null text is treated as empty.

    Initial clustering uses a square bigram matrix with at most `frequent_words + endings` rows.
    Words with a relative frequency of at least `min_frequency` are then reassigned individually,
    while rarer words keep the class of their suffix. Words with equal counts are treated alike.
    Empty input produces an empty model that can still be used for scoring.
    """
    if classes < 2:
        raise ValueError("The end mark and the words need a class each")
    if min_frequency <= 0:
        raise ValueError("min_share must be above 0")
    texts = docs.select(clean_text_column().alias("text"))
    vocabulary = measure(
        flat_map_kernel(texts, _count_words, "word STRING, n LONG", combine=True)
        .groupBy("word")
        .agg(F.sum("n").alias("n")),
        words=F.expr("coalesce(sum(n), 0)"),
    ).compact()
    initial_clustering = cluster_units(
        texts, vocabulary, classes, frequent_words, endings
    )
    clustering = exchange_words(texts, vocabulary, initial_clustering, min_frequency)
    token_counts = clustering.bigrams.sum(axis=0)
    class_mass = token_counts + SMOOTHING * (clustering.sizes + 1)
    transitions = _witten_bell(clustering.bigrams)
    return ClassModel(
        vocabulary,
        int(token_counts[END_MARKER]),
        clustering.units,
        clustering.classes,
        transitions,
        class_mass,
    )


def score_texts(
    docs: DataFrame, model: ClassModel, broadcast_words: int = 400_000
) -> DataFrame:
    """Score the full `text` of every row, returning one row per input row with its `doc_id` and:

    - `n_tokens`, the token count, and `n_known`, the number of those tokens seen in training;
    - `score`, the log10 probability under the model, and `perplexity` per token;
    - `base_score`, the log10 probability under a unigram model with additive smoothing.

    A null or empty text is scored as a single end marker. Duplicate rows and IDs are scored
    separately, and other columns are ignored. `broadcast_words` only affects performance.
    """
    spark = docs.sparkSession
    common_words = most_frequent_words(model.vocabulary.rows, broadcast_words)
    transition_scores = np.log10(model.transitions / model.class_mass)
    broadcast_model = spark.sparkContext.broadcast(
        (common_words, model.units, model.classes, transition_scores)
    )
    partial_score_col = apply_kernel(
        spark,
        lambda texts: _compute_partial_scores(texts, *broadcast_model.value),
        _PARTIAL_SCORE_SCHEMA,
        clean_text_column(),
    )
    partial_sums = checkpoint(
        docs.select("doc_id", partial_score_col.alias("sums")).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "sums.*"
        )
    )
    rare_word_sums = (
        skew_aware_join(
            partial_sums.selectExpr("row", "explode(rest) AS word"),
            model.vocabulary,
            ["word"],
        )
        .groupBy("row")
        .agg(
            *exprs(
                "count(*) AS rare_known", f"sum(log10(n + {SMOOTHING}D)) AS rare_counts"
            )
        )
    )
    n_known_words = F.expr("n_known + coalesce(rare_known, 0)")
    log_counts = (
        F.expr("log_counts + coalesce(rare_counts, 0)")
        + (F.col("n_tokens") - 1 - n_known_words) * np.log10(SMOOTHING)
        + np.log10(model.texts + SMOOTHING)
    )
    total_mass = model.tokens + SMOOTHING * (model.distinct_tokens + 1)
    score = log_counts + F.col("log_steps")
    return partial_sums.join(rare_word_sums, "row", "left").select(
        "doc_id",
        "n_tokens",
        (n_known_words + int(model.texts > 0)).alias("n_known"),
        (log_counts - F.col("n_tokens") * np.log10(total_mass)).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _witten_bell(counts: np.ndarray) -> np.ndarray:
    frequencies = (counts.sum(axis=0) + 1) / (counts.sum() + len(counts))
    n_successors = np.maximum(1, np.count_nonzero(counts, axis=1))[:, None]
    return (counts + n_successors * frequencies) / (
        counts.sum(axis=1, keepdims=True) + n_successors
    )


def _count_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    return words.distinct, np.bincount(words.ids)


def _compute_partial_scores(
    texts: pa.Array,
    common_words: pa.Table,
    units: ClusterUnits,
    classes: np.ndarray,
    transition_scores: np.ndarray,
) -> tuple:
    """Return each text's partial scores and the rare words whose counts still need a lookup."""
    words = Words.of(pc.ascii_lower(texts))
    word_indices = pc.index_in(common_words["word"], words.distinct).fill_null(
        len(words.distinct)
    )
    counts = np.bincount(
        word_indices.to_numpy(), common_words["n"].to_numpy(), len(words.distinct) + 1
    )[:-1]
    is_common = counts > 0
    n_common = words.total(is_common)
    transition_indices = bigram_indices(
        words, classes.take(units.of(words.distinct)), len(transition_scores)
    )
    rare_words = words.distinct.take(words.ids[~is_common.take(words.ids)])
    return (
        words.lengths + 1,
        n_common,
        words.total(np.log10(counts + SMOOTHING) * is_common),
        segment_sums(
            transition_scores.take(transition_indices),
            lengths_to_offsets(words.lengths + 1),
        ),
        to_list_array(rare_words, lengths_to_offsets(words.lengths - n_common)),
    )
