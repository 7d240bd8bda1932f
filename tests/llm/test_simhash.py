import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tarebook.llm import golay, queries
from tarebook.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    documents,
    lower_ascii,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows


def reference_fingerprint(text: str | None) -> int:
    words = WORD_PATTERN.findall(lower_ascii(text))
    shingles = [
        words[start : start + 3] for start in range(max(1, len(words) - 2)) if words
    ]
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        "u8",
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(texts: dict[int, str | None]) -> list[tuple[int, int, int]]:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    group_ids = {doc_id: doc_id for doc_id in fingerprints}
    while any(group_ids[a] != group_ids[b] for a, b in edges):
        for a, b in edges:
            group_ids[a] = group_ids[b] = min(group_ids[a], group_ids[b])
    return sorted(
        (doc_id, fingerprints[doc_id], group_ids[doc_id]) for doc_id in fingerprints
    )


def test_words_within_hamming_distance_two_share_a_golay_key():
    # The code is linear, so testing one word per syndrome covers all words.
    words = np.arange(1 << 11) ^ 0x5A5800
    keys = golay.find_nearby_codewords(words)
    assert {len(set(row)) for row in keys.tolist()} == {1, 6} and keys.max() < 4096
    for first_bit, second_bit in combinations(range(24), 2):
        neighbour_keys = golay.find_nearby_codewords(
            words ^ (1 << first_bit | 1 << second_bit) & (1 << 23) - 1
        )
        assert (keys[:, :, None] == neighbour_keys[:, None, :]).any(axis=(1, 2)).all()


@pytest.mark.parametrize("distance, bucket_size", [(2, 10_000), (2, 8), (2, 1), (1, 8)])
def test_finds_all_pairs_regardless_of_bucket_size(spark, distance, bucket_size):
    rng = random.Random(0)
    centres = [0, *(rng.getrandbits(64) for _ in range(300))]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for centre in centres * 4 + centres[:2] * 400
    }
    signed = np.sort(np.array(list(fingerprints), np.uint64).view(np.int64))
    hamming_distances = np.bitwise_count((signed[:, None] ^ signed).view(np.uint64))
    expected = [
        (signed[a], signed[b])
        for a, b in np.argwhere(np.triu(hamming_distances <= distance, 1))
    ]
    fingerprints_df = make_df(spark, "fingerprint LONG", zip(signed.tolist()))
    assert len(expected) > 500
    assert (
        collect_sorted_rows(
            find_near_duplicate_pairs(fingerprints_df, distance, bucket_size).distinct()
        )
        == expected
    )


def test_rejects_unsupported_hamming_distance(spark):
    with pytest.raises(ValueError, match="distance"):
        find_near_duplicate_pairs(make_df(spark, "fingerprint LONG", []), 3)


def test_edge_cases_and_transitive_groups_match_brute_force(spark, either_size):
    words = generate_text(1, 1500).split()
    sliding_windows = [" ".join(words[start : start + 1400]) for start in range(40)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\nWORDS",
        "a b c d",
        *sliding_windows,
        generate_text(2, 100_000),
    ]
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, texts), "fingerprint", "first")
    )
    unsigned_rows = [
        (doc_id, fingerprint % (1 << 64), group_id)
        for doc_id, fingerprint, group_id in collect_sorted_rows(groups_df)
    ]
    assert unsigned_rows == reference_groups(dict(enumerate(texts)))


def test_deduplication_keeps_one_row_per_group_despite_duplicate_ids(
    spark, either_size
):
    a, b, c, d, e = (generate_text(seed, 100) for seed in range(5))
    rows = [
        (1, a),
        (1, a),
        (2, a.upper()),
        (2, b),
        (None, b),
        (None, c),
        (None, c),
        (7, d),
        (6, d),
    ]
    rows += [(8, None), (9, ""), (10, e)]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id LONG, text STRING", rows), "id", "stays"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [(None, c), (1, a), (2, b), (6, d), (8, None), (10, e)]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == expected


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sample_groups_match_brute_force(spark, data_dir):
    expected = reference_groups(
        {doc["doc_id"]: doc["text"] for doc in read_sample_rows(data_dir)}
    )
    results = collect_sorted_rows(queries.near_duplicates(spark, data_dir))
    assert results == [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    ]
