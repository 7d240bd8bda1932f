"""Exact similarity self-join of strings within a Levenshtein distance of two.

If the shorter string of a matching pair is split into six segments, two edits affect at most two
of them. The other four appear unchanged in the longer string, shifted by at most two positions.
Each way of masking two segments gives a blocking key, and only strings that share a block are
compared.

Strings with a long common substring would produce an oversized block. All strings in a block are
equal outside the mask, so such a block is split by applying the same rule to the masked
remainders, until it is small or at most two characters remain. No pairs are missed and no blocks
are truncated.
"""

from functools import reduce
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.operators.joins import skew_aware_join
from tarebook.operators.sizing import checkpoint, measure, spread

MAX_EDITS = 2

_NUM_SEGMENTS = 6
_BLOCK_SPLIT_THRESHOLD = 64


def find_similar_pairs(texts: DataFrame) -> DataFrame:
    """Return pairs of distinct `text` values within two edits, as `(text_a, text_b, edits)`.

    Each pair appears once, with `text_a < text_b`.
    """
    # `extra` is how much longer an entry is than its candidate match. Anchors are the entries
    # split at their own segment boundaries; every entry is compared with its block's anchors.
    entries = spread(checkpoint(texts.select("text").distinct()), "text").selectExpr(
        "text",
        "text AS rest",
        "0L AS block",
        f"explode(sequence(0, {MAX_EDITS})) AS extra",
    )
    entries = entries.where("length(rest) >= extra").withColumn(
        "is_anchor", F.expr("extra = 0")
    )
    pair_dfs = []
    while True:
        entries = _split_blocks(entries)
        anchors = entries.where("is_anchor")
        oversized_blocks = measure(
            anchors.groupBy("block")
            .agg(
                F.expr(
                    f"count(*) > {_BLOCK_SPLIT_THRESHOLD} AND max(length(rest)) > {MAX_EDITS} AS crowded"
                )
            )
            .where("crowded")
            .select("block")
        )
        pair_dfs.append(
            _verify_candidates(
                skew_aware_join(anchors, oversized_blocks, ["block"], "anti"), entries
            )
        )
        if not oversized_blocks.count:
            return reduce(DataFrame.union, pair_dfs).distinct()
        entries = checkpoint(
            skew_aware_join(entries, oversized_blocks, ["block"], "semi").distinct()
        )


def _segment_masks_sql() -> str:
    """Build a SQL array of masks: segments `i` and `j` and their length changes in the match."""
    length_deltas = [
        (delta_i, delta_j)
        for delta_i, delta_j in product(range(-1, MAX_EDITS + 1), repeat=2)
        if abs(delta_i) + abs(delta_j) <= MAX_EDITS and delta_i + delta_j >= 0
    ]
    # Adjacent segments form one masked span, so only their total length change matters.
    masks = [
        f"struct({i} AS i, {j} AS j, {delta_i} AS grow_i, {delta_j} AS grow_j)"
        for i, j in combinations(range(_NUM_SEGMENTS), 2)
        for delta_i, delta_j in length_deltas
        if j > i + 1 or delta_j == 0
    ]
    return f"array({', '.join(masks)})"


def _split_blocks(entries: DataFrame) -> DataFrame:
    """Explode entries by mask, hashing unmasked text into `block` and keeping masked text in `rest`."""

    def segment_start(segment: str) -> str:
        return f"int(({segment}) * base DIV {_NUM_SEGMENTS})"

    return (
        entries.selectExpr("*", "bigint(length(rest) - extra) AS base")
        .selectExpr("*", f"inline({_segment_masks_sql()})")
        .where("grow_i + grow_j = extra")
        .selectExpr(
            "*",
            f"{segment_start('i')} AS from_i",
            f"{segment_start('i + 1')} + grow_i AS to_i",
            f"{segment_start('j')} + grow_i AS from_j",
            f"{segment_start('j + 1')} + extra AS to_j",
        )
        .where("to_i >= from_i AND to_j >= from_j")
        .selectExpr(
            "text",
            "concat(substr(rest, from_i + 1, to_i - from_i), "
            "substr(rest, from_j + 1, to_j - from_j)) AS rest",
            "xxhash64(block, base, i, j, substr(rest, 1, from_i), "
            "substr(rest, to_i + 1, from_j - to_i), substr(rest, to_j + 1)) AS block",
            "extra",
            "is_anchor AND grow_i = 0 AS is_anchor",
        )
    )


def _verify_candidates(anchors: DataFrame, entries: DataFrame) -> DataFrame:
    """Prefilter each block's candidate pairs on their remainders, then verify the full strings."""
    # Spark estimates the size of both sides from the rows before they were exploded, so without
    # the merge hint it could broadcast far more data than it expects.
    return (
        anchors.selectExpr("block", "text AS anchor", "rest AS anchor_rest")
        .hint("merge")
        .join(entries.select("block", "text", "rest", "is_anchor"), "block")
        .where(
            "if(is_anchor, anchor < text, anchor <> text) "
            f"AND levenshtein(anchor_rest, rest, {MAX_EDITS}) > 0"
        )
        .selectExpr(
            "least(anchor, text) AS text_a",
            "greatest(anchor, text) AS text_b",
            f"levenshtein(anchor, text, {MAX_EDITS}) AS edits",
        )
        .where("edits > 0")
    )
