"""Tests for sketch estimates against exact results, on inputs that exceed sketch capacity."""

import math
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tarebook.analytics import queries, sketches
from tarebook.analytics.baskets import compute_material_pairs
from tarebook.operators.lifecycle import filter_well_formed
from tarebook.sources.tables import read_shipments
from tests.support import make_df, collect_sorted_rows, shipment


def generate_shipments(spark, num_rows, **column_exprs):
    """Generate shipments from SQL expressions over `id`, leaving unspecified columns null."""
    df = spark.range(num_rows).withColumns(
        {name: F.expr(sql) for name, sql in column_exprs.items()}
    )
    return make_df(spark, "shipments", []).unionByName(df, allowMissingColumns=True)


def test_rolling_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, store
):
    # Days 1, 2 and 8 each have a disjoint set of 40,000 trucks and share the same 10 customers.
    shipments_df = generate_shipments(
        spark,
        120_000,
        plant="'1000'",
        weighout_date="array('20240301', '20240302', '20240308')[int(id % 3)]",
        weighout_time="'100000'",
        truck_number="string(id)",
        customer_no="if(id % 11 = 0, '', string(id % 11))",
    )
    sketches.store_daily_sketches(shipments_df, store)
    initial_estimates = collect_sorted_rows(sketches.estimate_active_fleet(store))
    assert [(row[1].day, row[2], row[4]) for row in initial_estimates] == [
        (d, 40_000, 10) for d in (1, 2, 8)
    ]
    for row, expected_trucks in zip(initial_estimates, (40_000, 80_000, 80_000)):
        assert abs(row[3] - expected_trucks) <= 0.03 * expected_trucks

    sketches.store_daily_sketches(
        shipments_df.union(shipments_df).repartition(3), store
    )
    assert [
        row[3:] for row in collect_sorted_rows(sketches.estimate_active_fleet(store))
    ] == [row[3:] for row in initial_estimates]


def test_wait_percentiles_are_within_rank_error_tolerance(spark):
    num_rows = 80_000
    shipments_df = generate_shipments(
        spark,
        num_rows,
        plant="'1000'",
        planning_date="'20240305'",
        planning_time="'000000'",
        weighin_date="'20240305'",
        weighin_time="format_string('%02d%02d%02d', id DIV 3600, id DIV 60 % 60, id % 60)",
    )
    [(_, hour, wait_count, *estimates)] = collect_sorted_rows(
        sketches.estimate_wait_percentiles(shipments_df)
    )
    assert (hour, wait_count) == (0, num_rows)
    for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
        assert abs(estimate + 1 - quantile * num_rows) <= 0.001 * num_rows


def test_finds_frequent_customers_in_long_tailed_distribution(spark):
    customer_expr = """
        CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 300 IN (1, 2, 4) THEN 'one percent'
             WHEN id % 300 = 5 THEN 'too small' ELSE string(id) END"""
    frequent_df = sketches.find_frequent_customers(
        generate_shipments(spark, 150_000, plant="'1'", customer_no=customer_expr)
    )
    estimates = dict(collect_sorted_rows(frequent_df, "customer_no", "estimated_rows"))
    assert estimates.keys() == {"third", "one percent"}
    assert (
        abs(estimates["third"] - 50_000) <= 300
        and abs(estimates["one percent"] - 1500) <= 300
    )


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    return filter_well_formed(read_shipments(spark, data_dir)).toPandas()


def test_active_fleet_on_sample_data(spark, data_dir, sample):
    departure_dates = sample.weighout_datetime.dt.normalize()
    estimates = collect_sorted_rows(queries.approx_active_fleet(spark, data_dir))
    assert len(estimates) == sample.groupby(["plant", departure_dates]).ngroups
    for plant, day, departures, *distinct_counts in estimates:
        age_days = (pd.Timestamp(day) - departure_dates[sample.plant == plant]).dt.days
        week_pdf = sample.loc[age_days.index[age_days.between(0, 6)]]
        exact_counts = [
            len(set(week_pdf[name]) - {None, ""})
            for name in ("truck_number", "customer_no")
        ]
        assert (departures, distinct_counts) == (
            (age_days == 0).sum(),
            pytest.approx(exact_counts, rel=0.03),
        )


def test_wait_percentiles_on_sample_data(spark, data_dir, sample):
    waits = (sample.weighin_datetime - sample.planning_datetime).dt.total_seconds()
    groups = waits[waits >= 0].groupby([sample.plant, sample.planning_datetime.dt.hour])
    estimates = collect_sorted_rows(queries.approx_wait_percentiles(spark, data_dir))
    assert len(estimates) == groups.ngroups
    for plant, hour, count, *percentiles in estimates:
        sorted_waits = sorted(groups.get_group((plant, hour)))
        assert count == len(sorted_waits)
        for quantile, seconds in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = math.floor((quantile - 0.001) * count)
            max_rank = math.ceil((quantile + 0.001) * count)
            assert seconds in sorted_waits[max(min_rank - 1, 0) : max_rank]


def test_frequent_customers_on_sample_data(spark, data_dir):
    valid_df = read_shipments(spark, data_dir).where(
        "plant IS NOT NULL AND customer_no <> ''"
    )
    pairs = collect_sorted_rows(valid_df, "plant", "customer_no")
    exact_counts = Counter(pairs)
    plant_counts = Counter(plant for plant, _ in pairs)
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.approx_heavy_customers(spark, data_dir))
    }
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * plant_counts[key[0]]
    } <= estimates.keys()
    for key, (estimate, plant_rows) in estimates.items():
        assert (
            plant_rows == plant_counts[key[0]]
            and exact_counts[key] >= 0.005 * plant_rows
        )
        assert abs(estimate - exact_counts[key]) <= 0.002 * plant_rows


def test_multi_chunk_baskets_produce_each_pair_once(spark):
    rows = [
        shipment(customer_no=c, material_no=f"{n:03}")
        for c in "abc"
        for n in range(600)
    ]
    pairs_df = compute_material_pairs(make_df(spark, "shipments", rows))
    assert collect_sorted_rows(pairs_df.groupBy("baskets", "lift").count()) == [
        (3, 1.0, math.perm(600, 2))
    ]
