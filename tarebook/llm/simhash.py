"""Near-duplicate document detection using SimHash fingerprints and Golay-code fuzzy hashing.

Each fingerprint is split into three segments. If two fingerprints differ by at most two bits, one
segment is identical and the next differs within the tolerance of its Golay keys. They therefore
always share a join key of about 33 bits, made of one segment and a Golay key of the next. Candidate
pairs are then verified by exact Hamming distance. There are no false negatives.

Fingerprints are deduplicated before the join, so exact copies of a text do not add to its cost.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarebook.functions.columns import exprs
from tarebook.llm import golay
from tarebook.llm.batches import apply_kernel, ship_package, clean_text_column
from tarebook.llm.words import shingle_hashes
from tarebook.operators.components import connected_components
from tarebook.operators.joins import skew_aware_join
from tarebook.operators.sizing import checkpoint, measure

MAX_DISTANCE = 2

_BITS = 64
# The bit offset and width of each segment.
_SEGMENTS = ((0, 21), (21, 21), (42, 22))
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)
_SLICE_BYTES = 512 << 10


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return one `(doc_id, fingerprint, component_id)` row for each `(doc_id, text)` row.

    A fingerprint bit is set if it is set in over half of the full text's shingle hashes, so a tie
    gives 0. Documents are connected if their fingerprints differ in at most `max_distance` bits,
    and `component_id` is the minimum `doc_id` in the connected component.

    Null, empty and blank texts have fingerprint 0, which is matched like any other. Duplicate rows
    are preserved. Rows with a null id are matched too, but never supply a group's id. Other columns
    are ignored.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance)
    return grouped.selectExpr("doc_id", "fingerprint", "first.doc_id AS component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep the row with the minimum `doc_id` in each group from `find_near_duplicate_groups`.

    Exactly one row per group is returned, unchanged, even if that id is null or appears on several
    rows of the group.
    """
    is_canonical = "first.doc_id <=> doc_id AND first.fingerprint = fingerprint"
    keep_flags = checkpoint(
        _assign_groups(docs, shingle_words, max_distance).selectExpr(
            "struct(doc_id) AS id", "fingerprint", f"{is_canonical} AS stays"
        )
    )
    duplicate_ids = measure(
        keep_flags.groupBy("id")
        .agg(*exprs("count(*) > 1 AS is_shared", "every(stays) AS stays"))
        .where("is_shared OR NOT stays"),
        shared=F.expr("count_if(is_shared)"),
    )
    keyed_docs = docs.select(F.struct("doc_id").alias("id"), F.struct("*").alias("row"))
    deduplicated = skew_aware_join(
        keyed_docs, duplicate_ids.select("id"), ["id"], "anti"
    ).select("row")
    if duplicate_ids.facts["shared"]:
        # These ids are not unique, so recompute fingerprints to distinguish their rows.
        shared_id_docs = skew_aware_join(
            keyed_docs, duplicate_ids.where("is_shared").select("id"), ["id"], "semi"
        )
        fingerprinted = shared_id_docs.withColumn(
            "fingerprint", _fingerprint_column(docs, "row.text", shingle_words)
        )
        keys = ["id", "fingerprint"]
        canonical_docs = skew_aware_join(
            fingerprinted,
            keep_flags.where("stays").select(*keys).distinct(),
            keys,
            "semi",
        )
        deduplicated = deduplicated.union(
            canonical_docs.groupBy(*keys)
            .agg(F.expr("min_by(row, row.text)"))
            .drop(*keys)
        )
    return deduplicated.select("row.*")


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, max_bucket_size: int = 64
) -> DataFrame:
    """Return the pairs `a < b` within `max_distance` bits, among distinct `fingerprint` values.

    A pair may appear more than once. Buckets larger than `max_bucket_size` skip the all-pairs
    comparison. Their fingerprints are instead keyed by their own value and every single-bit flip
    of it, which is still exact and caps each bucket at 65 members.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"Golay keys find every link only up to a distance of {MAX_DISTANCE}"
        )
    ship_package(fingerprints.sparkSession)
    keyed_fingerprints = fingerprints.select("fingerprint").mapInArrow(
        _golay_keys, "key LONG, fingerprint LONG"
    )
    buckets = keyed_fingerprints.groupBy("key").count().where("count > 1")
    members = (
        measure(skew_aware_join(keyed_fingerprints, buckets, ["key"])).compact().rows
    )
    is_oversized = F.col("count") > max_bucket_size
    flip_masks = f"array_append(transform(sequence(0, {_BITS - 1}), bit -> shiftleft(1L, bit)), 0L)"
    neighbour_keys = (
        members.where(is_oversized)
        .select("fingerprint")
        .distinct()
        .selectExpr("fingerprint", f"explode({flip_masks}) AS flip")
        .selectExpr("fingerprint ^ flip AS key", "fingerprint")
    )
    candidates = members.where(~is_oversized).drop("count").unionByName(neighbour_keys)
    left, right = (candidates.withColumnRenamed("fingerprint", side) for side in "ab")
    is_near_duplicate = F.expr(f"a < b AND bit_count(a ^ b) <= {max_distance}")
    return (
        left.join(right.hint("merge"), "key").where(is_near_duplicate).select("a", "b")
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's `doc_id` and `fingerprint`, with its group's canonical row as `first`."""
    fingerprinted = measure(
        docs.select("doc_id", _fingerprint_column(docs, "text", shingle_words))
    ).compact()
    distinct_fingerprints = measure(
        fingerprinted.rows.groupBy("fingerprint").agg(
            *exprs("min(doc_id) AS doc_id", "count(*) AS rows")
        )
    ).compact()
    components = connected_components(
        find_near_duplicate_pairs(distinct_fingerprints.rows, max_distance)
    )
    fingerprint_components = components.withColumnRenamed("node", "fingerprint")
    sort_key = "struct(doc_id IS NULL AS is_nameless, doc_id, fingerprint)"
    group_members = (
        skew_aware_join(
            distinct_fingerprints.rows, fingerprint_components, ["fingerprint"], "left"
        )
        .where("rows > 1 OR component IS NOT NULL")
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    canonical_docs = group_members.groupBy("component").agg(
        F.expr(f"min({sort_key}) AS first")
    )
    canonical_lookup = skew_aware_join(
        group_members, canonical_docs, ["component"]
    ).select("fingerprint", "first")
    return skew_aware_join(
        fingerprinted.rows, canonical_lookup, ["fingerprint"], "left"
    ).selectExpr("doc_id", "fingerprint", f"coalesce(first, {sort_key}) AS first")


def _fingerprint_column(docs: DataFrame, text_col: str, shingle_words: int) -> Column:
    kernel = partial(_compute_simhash, shingle_words)
    text = clean_text_column(text_col)
    result = apply_kernel(
        docs.sparkSession, kernel, "bits LONG", text, slice_bytes=_SLICE_BYTES
    )
    return result["bits"].alias("fingerprint")


def _compute_simhash(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    """Compute each text's SimHash, using per-byte histograms to count set bits eight at a time."""
    hashes, row_indices = shingle_hashes(texts, shingle_words)
    shingle_counts = np.bincount(row_indices, minlength=len(texts))[:, None]
    bin_offsets = row_indices << 8
    fingerprint_bytes = []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        histograms = np.bincount(bin_offsets + byte, minlength=len(texts) << 8).reshape(
            -1, 256
        )
        fingerprint_bytes.append(
            np.packbits(2 * (histograms @ _BYTE_BITS) > shingle_counts, axis=1)
        )
    return [np.hstack(fingerprint_bytes).view(np.int64).ravel()]


def _golay_keys(batches):
    """Yield join keys that pack a segment's index and value with each codeword index of the next."""
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        segments = [
            fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
        ]
        for segment_index, segment in enumerate(segments):
            codeword_indices = golay.find_nearby_codewords(
                segments[(segment_index + 1) % len(segments)]
            )
            rows, cols = np.nonzero(np.diff(codeword_indices, prepend=-1))
            key_prefixes = (
                segment_index << golay.WORD_BITS | segment[rows]
            ) << golay.INDEX_BITS
            yield pa.record_batch(
                {
                    "key": key_prefixes | codeword_indices[rows, cols],
                    "fingerprint": fingerprints[rows],
                }
            )
