"""Tests for sparse joins, where few rows have a matching join key."""

import pytest

from tarebook.operators.joins import skew_aware_join, split_by_bloom_filter
from tarebook.operators.sizing import measure
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_sparse_join_matches_native_join(spark, as_if_huge, how):
    df = spark.range(600).selectExpr("id", "int(nullif(id % 300, 7)) AS key")
    lookup_df = spark.range(40).selectExpr(
        "nullif(id % 20 * 7, 14) AS key", "id AS partner"
    )
    actual_df = skew_aware_join(df, lookup_df, ["key"], how, sparse=True)
    expected_df = df.join(lookup_df, "key", how)
    assert actual_df.dtypes == expected_df.dtypes
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    measured_lookup = measure(spark.range(0, 100_000, 100))
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(100_000), measured_lookup, ["id"]
    )
    assert unmatched_df.where("id % 100 = 0").isEmpty()
    assert candidates_df.count() == 100_000 - unmatched_df.count() < 3000
