"""Tests for the physical plan properties that report performance depends on."""

import re

import pytest

from tarebook.analytics import queries
from tarebook.models import anomalies
from tarebook.models import queries as models
from tarebook.operators.cohorts import filter_active
from tarebook.operators.ordering import in_order
from tarebook.plans import archive, tables
from tarebook.session import BROADCAST_BYTES_CONF
from tarebook.settings import STORED_RUN
from tarebook.sources.feed import feed_records
from tarebook.sources.tables import read_shipments, read_table
from tarebook.tracking import queries as tracking
from tests.support import configured

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    explain_conf = {
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, explain_conf):
        yield explain


@pytest.mark.parametrize("compute", [tables.plant_rows, tables.packer_rows])
def test_report_table_uses_one_pruned_scan_and_one_shuffle(
    spark, data_dir, plan_of, compute
):
    plan = plan_of(
        compute(filter_active(read_shipments(spark, data_dir), STORED_RUN), STORED_RUN)
    )
    [scan] = re.findall("FileScan.*", plan)
    assert "GreaterThanOrEqual(planning_date,20240226)" in scan and "In(plant" in scan
    assert "customer_name" not in scan
    assert plan.count("Exchange") == 1
    assert "Join" not in plan and "Python" not in plan


def test_date_range_jobs_push_down_date_filters(
    spark, data_dir, store, plan_of, monkeypatch
):
    checkpoint_inputs = []
    monkeypatch.setattr(
        archive, "checkpoint", lambda df: checkpoint_inputs.append(df) or df
    )
    archive.backfill_status(
        read_shipments(spark, data_dir), store, STORED_RUN.day, STORED_RUN.day
    )
    for df, column, start, end_exclusive in [
        (checkpoint_inputs[0], "planning_date", 20240226, 20240306),
        (models.demand_forecast(spark, data_dir), "planning_date", 20240101, 20240304),
        (
            queries.daily_dispatch_trend(spark, data_dir),
            "weighout_date",
            20231225,
            20240306,
        ),
    ]:
        pushed_filters = "".join(re.findall("PushedFilters.*", plan_of(df)))
        assert f"GreaterThanOrEqual({column},{start})" in pushed_filters
        assert f"LessThan({column},{end_exclusive})" in pushed_filters


def test_only_per_truck_joins_shuffle_departures(spark, data_dir, plan_of, monkeypatch):
    captured_dfs = []

    def spy(df, *args, **kwargs):
        captured_dfs.append(df)
        return in_order(df, *args, **kwargs)

    monkeypatch.setattr(anomalies, "in_order", spy)
    with configured(
        spark,
        {BROADCAST_BYTES_CONF: "8000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        models.weighing_anomaly_scores(spark, data_dir)
        shuffle_join_keys = re.findall(
            r"SortMergeJoin \[(\w+)#", plan_of(captured_dfs[-1])
        )
    assert sorted(shuffle_join_keys) == ["tare_peers", "truck_number"]


def test_small_tracks_are_ordered_without_checkpointing(spark, data_dir, plan_of):
    assert "gps_points.parquet" in plan_of(tracking.location_visits(spark, data_dir))


def test_timestamps_and_response_bodies_are_parsed_once(spark, data_dir, plan_of):
    active_df = filter_active(read_shipments(spark, data_dir), STORED_RUN)
    records_df = feed_records(read_table(spark, data_dir, "feed_responses")).where(
        "plant = '1000'"
    )
    assert plan_of(active_df).count("make_timestamp") == 3
    assert plan_of(records_df).count("regexp_replace(body") == 1


def test_generated_methods_stay_below_jit_size_limit(spark, data_dir, plan_of):
    records_df = feed_records(read_table(spark, data_dir, "feed_responses"))
    code = plan_of(
        tables.plant_rows(filter_active(records_df, STORED_RUN), STORED_RUN), "codegen"
    )
    code += plan_of(records_df, "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < HUGE_METHOD_LIMIT
    )


@pytest.mark.parametrize(
    "query", [queries.top_customers, queries.weighing_audit_sample]
)
def test_top_n_limit_is_applied_before_shuffle(spark, data_dir, plan_of, query):
    assert re.search("WindowGroupLimit.*Partial", plan_of(query(spark, data_dir)))
