"""Tests for the skew-resistant operators against naive reference implementations."""

import math
import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tarebook.operators import ordering
from tarebook.operators.components import connected_components
from tarebook.operators.intervals import (
    count_events_within,
    join_next_event,
    overlapping_pairs,
)
from tarebook.operators.joins import skew_aware_join, salted_full_outer_join
from tarebook.operators.similarity import find_similar_pairs
from tarebook.operators.sizing import measure
from tarebook.operators.spatial import points_in_circles
from tests.support import configured, make_df, collect_sorted_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def max_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_measure_returns_row_count_size_and_aggregates(spark):
    df = make_df(spark, "k INT, text STRING", [(1, "x" * 1000), (2, None)])
    measured = measure(df, top=F.max("k"))
    assert (measured.count, measured.facts) == (2, {"top": 2})
    assert measured.bytes > 1000 > measured.select(key="k").bytes


def test_size_estimates_do_not_compound_in_a_loop(spark):
    df, estimates = spark.range(3), set()
    for _ in range(3):
        df = measure(df.join(df, "id")).rows
        estimates.add(
            str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        )
    assert len(estimates) == 1


@pytest.mark.parametrize("by", [["k"], []])
def test_in_order_matches_native_window_functions(spark, either_size, by):
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None, None, *"abcdefgh"]
    rows = [(rng.choice(keys), n, rng.choice([None, None, n % 7])) for n in range(400)]
    rows += [("gap", n, None) for n in range(400, 500)]
    df = make_df(spark, "k STRING, n INT, v INT", rows)
    actual_df = ordering.in_order(
        df,
        by,
        ["-n"],
        place=ordering.row_number(),
        so_far=ordering.running_sum("v"),
        total=ordering.group_sum("v"),
        before=ordering.lag("v"),
        after=ordering.lead("v"),
        known_before=ordering.previous_non_null("v"),
        known_after=ordering.next_non_null("v"),
    )
    partition_clause = f"PARTITION BY {by[0] if by else 0}"
    over_clause = f"OVER ({partition_clause} ORDER BY n DESC)"
    expected_df = df.selectExpr(
        "*",
        f"row_number() {over_clause}",
        f"coalesce(sum(v) {over_clause}, 0)",
        f"sum(v) OVER ({partition_clause})",
        *(
            f"{f}(v) {nulls} {over_clause}"
            for nulls in ("", "IGNORE NULLS")
            for f in ("lag", "lead")
        ),
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        expected_df.toDF(*actual_df.columns)
    )


def test_row_number_spreads_duplicate_rows_across_partitions(spark, as_if_huge):
    with configured(spark, NO_COALESCE_CONF):
        df = spark.range(20_000).selectExpr("'copy' AS k")
        numbered = measure(
            ordering.in_order(df, [], ["k"], place=ordering.row_number())
        )
    assert collect_sorted_rows(numbered.rows, "place") == [
        (n + 1,) for n in range(20_000)
    ]
    assert max_partition_share(numbered.rows) < 0.25


def test_row_number_spreads_hot_key_across_partitions(spark, as_if_huge):
    with configured(spark, NO_COALESCE_CONF):
        df = spark.range(20_000).selectExpr("'hot' AS k", "id")
        numbered_df = ordering.in_order(df, ["k"], ["id"], place=ordering.row_number())
        correct = measure(numbered_df.where("place = id + 1"))
    assert correct.count == 20_000
    assert max_partition_share(correct.rows) < 0.25


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_aware_join_matches_native_join(spark, either_size, how):
    keys = [1] * 200 + [2, 3, None]
    df = make_df(spark, "k INT, n INT", [(k, n % 3) for n, k in enumerate(keys)])
    lookup_df = make_df(
        spark, "k INT, v STRING", [(1, "a"), (1, "b"), (2, "c"), (4, "d"), (None, "e")]
    )
    assert collect_sorted_rows(
        skew_aware_join(df, lookup_df, ["k"], how)
    ) == collect_sorted_rows(df.join(lookup_df, "k", how))


def test_skew_aware_join_spreads_hot_key_across_partitions(spark, as_if_huge):
    with configured(spark, NO_COALESCE_CONF):
        df = spark.range(4000).selectExpr("id % 1 AS k", "id")
        joined = measure(
            skew_aware_join(df, spark.range(3).selectExpr("id AS k"), ["k"])
        )
    assert joined.count == 4000
    assert max_partition_share(joined.rows) < 0.25


def test_salted_full_outer_join_spreads_hot_key_across_partitions(spark, as_if_huge):
    left_df = spark.range(203).selectExpr("if(id < 200, 0, id) AS k", "id AS a")
    right_df = spark.range(103).selectExpr("if(id < 100, 0, id + 102) AS k", "id AS b")
    joined_df = measure(
        salted_full_outer_join(left_df, right_df, ["k"], most_per_key=200)
    ).rows
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "k", "full")
    )
    assert max_partition_share(joined_df) < 0.25


def test_connected_components_handles_long_chain_star_and_degenerate_edges(
    spark, either_size
):
    chain = random.Random(2).sample(range(1000), 300)
    edges = [*zip(chain, chain[1:]), *((2000, n) for n in range(2001, 2100))]
    edges += [(3000, 3001), (3001, 3000), (4000, 4000), (5000, None)]
    members = defaultdict(set)
    for node, component in collect_sorted_rows(
        connected_components(make_df(spark, "a INT, b INT", edges))
    ):
        members[component].add(node)
    assert sorted(members.values(), key=min) == [
        set(chain),
        set(range(2000, 2100)),
        {3000, 3001},
    ]
    assert all(component in nodes for component, nodes in members.items())


@pytest.fixture
def spans():
    rng = random.Random(3)
    starts = [(rng.choice("aab"), rng.randrange(100)) for _ in range(250)]
    return [
        (k, n, start, start + rng.choice([1, 2, 5, 90]))
        for n, (k, start) in enumerate(starts)
    ]


SPANS_SCHEMA = "k STRING, n INT, opened INT, closed INT"


def test_overlapping_pairs(spark, either_size, spans):
    pairs_df = overlapping_pairs(
        make_df(spark, SPANS_SCHEMA, spans), ["k"], "opened", "closed"
    )
    id_pairs_df = pairs_df.selectExpr(
        "least(earlier.n, later.n)", "greatest(earlier.n, later.n)"
    )
    assert collect_sorted_rows(id_pairs_df) == [
        (a[1], b[1])
        for a, b in combinations(spans, 2)
        if a[0] == b[0] and a[2] < b[3] and b[2] < a[3]
    ]


@pytest.mark.parametrize("include_end", [True, False])
def test_count_events_within(spark, either_size, spans, include_end):
    event_times = [ts for ts in range(0, 100, 3) for _ in range(ts % 4)]
    events_df = make_df(spark, "k STRING, at INT", [("a", ts) for ts in event_times])
    counts_df = count_events_within(
        make_df(spark, SPANS_SCHEMA, spans),
        events_df,
        ["k"],
        ("opened", "closed"),
        "at",
        include_end,
    )
    expected = []
    for k, n, start, end in spans:
        matches = [
            ts for ts in event_times if k == "a" and start < ts < end + include_end
        ]
        expected.append(
            (n, len(matches), min(matches, default=None), max(matches, default=None))
        )
    assert (
        collect_sorted_rows(counts_df, "n", "events", "first_at", "last_at") == expected
    )


def test_next_event_is_strictly_later(spark, either_size, spans):
    events_df = make_df(spark, "k STRING, at INT", [("a", 10), ("a", 11), ("a", 80)])
    joined_df = join_next_event(
        make_df(spark, SPANS_SCHEMA, spans), events_df, ["k"], "opened", "at"
    )
    assert collect_sorted_rows(joined_df.select("n", "event.at")) == [
        (n, min((ts for ts in (10, 11, 80) if k == "a" and ts > start), default=None))
        for k, n, start, _ in spans
    ]


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize("common", ["", "a long and very common trading name " * 2])
def test_finds_all_similar_pairs_even_in_large_blocks(spark, common):
    rng = random.Random(4)
    suffixes = {"".join(rng.choices("abж🏗", k=rng.randrange(1, 8))) for _ in range(700)}
    for _ in range(150):
        chars = list("building supplies ltd")
        for _ in range(2):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randrange(2)] = rng.choice(["", "x"])
        suffixes.add("".join(chars))
    distances = (
        (a, b, edit_distance(a, b)) for a, b in combinations(sorted(suffixes), 2)
    )
    expected = [
        (common + a, common + b, distance)
        for a, b, distance in distances
        if distance <= 2
    ]
    texts_df = make_df(
        spark, "text STRING", [(common + suffix,) for suffix in suffixes]
    )
    assert collect_sorted_rows(find_similar_pairs(texts_df)) == expected


def haversine_metres(lat_a, lon_a, lat_b, lon_b):
    phi_a, phi_b, delta_lon = map(math.radians, (lat_a, lat_b, lon_b - lon_a))
    haversine = (
        math.sin((phi_b - phi_a) / 2) ** 2
        + math.cos(phi_a) * math.cos(phi_b) * math.sin(delta_lon / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(min(haversine, 1)))


def test_points_in_circles_handles_any_radius_and_location(spark, either_size):
    rng = random.Random(5)

    def random_coordinates():
        latitude, longitude = rng.choice([(89.98, 0), (-89.98, 90), (0, 180), (20, 5)])
        longitude += rng.uniform(-1, 1) * (180 if abs(latitude) > 89 else 0.02)
        return latitude + rng.uniform(-0.02, 0.02), (longitude + 180) % 360 - 180

    points = [(n, *random_coordinates()) for n in range(300)]
    radii = [300, 749, 751, 2000, 60_000, 9_000_000, 2**31 - 1]
    circles = [(n, *random_coordinates(), radii[n % len(radii)]) for n in range(42)]
    matches_df = points_in_circles(
        make_df(spark, "point INT, latitude DOUBLE, longitude DOUBLE", points),
        make_df(
            spark,
            "circle INT, latitude DOUBLE, longitude DOUBLE, radius_m INT",
            circles,
        ),
    )
    assert collect_sorted_rows(matches_df, "point", "circle") == [
        (p[0], c[0])
        for p in points
        for c in circles
        if haversine_metres(*p[1:], *c[1:3]) <= c[3]
    ]
