"""Tests for model accuracy on held-out days and for target leakage."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarebook.models import anomalies, forecast, predictions, queries, scales, segments
from tarebook.operators.lifecycle import filter_well_formed
from tarebook.sources.tables import read_shipments, read_table
from tests.support import make_df, collect_sorted_rows, shipment

CUTOFF_DATE = date(2024, 2, 26)


def mean_absolute_error(actual, predicted):
    return np.abs(np.asarray(actual, float) - np.asarray(predicted, float)).mean()


def test_dwell_time_model_beats_median_baseline(spark, data_dir):
    predictions_pdf = queries.stay_time_model(spark, data_dir).toPandas()
    assert (
        np.isfinite(predictions_pdf.predicted_seconds).all()
        and (predictions_pdf.predicted_seconds > 0).all()
    )
    labelled_pdf = predictions_pdf.dropna(subset="actual_seconds")
    baseline_mae = mean_absolute_error(
        labelled_pdf.actual_seconds, labelled_pdf.actual_seconds.median()
    )
    assert (
        mean_absolute_error(labelled_pdf.actual_seconds, labelled_pdf.predicted_seconds)
        < 0.6 * baseline_mae
    )


def test_no_show_model_meets_auc_threshold_and_is_calibrated(spark, data_dir):
    predictions_pdf = queries.no_show_model(spark, data_dir).toPandas()
    positive_scores, negative_scores = (
        predictions_pdf.probability[predictions_pdf.no_show == label].values
        for label in (True, False)
    )
    assert predictions_pdf.probability.between(0, 1).all()
    assert (positive_scores[:, None] > negative_scores).mean() > 0.65
    assert predictions_pdf.probability.mean() == pytest.approx(
        predictions_pdf.no_show.mean(), rel=0.25
    )


def test_net_weight_imputation_beats_planned_quantity_baseline(spark, data_dir):
    predictions_pdf = queries.net_weight_imputation(spark, data_dir).toPandas()
    assert (
        set(predictions_pdf.row_role) == {"imputed", "holdout"}
        and (predictions_pdf.estimated_net_weight > 0).all()
    )
    holdout_pdf = predictions_pdf[predictions_pdf.row_role == "holdout"]
    baseline_mae = mean_absolute_error(holdout_pdf.net_weight, holdout_pdf.planned_qty)
    assert (
        mean_absolute_error(holdout_pdf.net_weight, holdout_pdf.estimated_net_weight)
        < 0.4 * baseline_mae
    )


def test_fill_ratio_is_learned_per_material_at_high_cardinality(spark, tmp_path):
    rng = random.Random(3)
    ratios = [rng.uniform(0.8, 1.2) for _ in range(2000)]
    bulk_fields = {"division": "02", "planned_qty": 30}
    rows = [
        shipment(
            left=f"{day} 080000",
            material_no=str(n),
            net_weight=round(30 * ratio, 3),
            **bulk_fields,
        )
        for n, ratio in enumerate(ratios)
        for day in (20240201, 20240202, 20240203, 20240301)
    ]
    shipments_df = make_df(spark, "shipments", rows)
    holdout_pdf = predictions.impute_net_weights(
        shipments_df, CUTOFF_DATE, f"{tmp_path}/model"
    ).toPandas()
    baseline_mae = mean_absolute_error(holdout_pdf.net_weight, holdout_pdf.planned_qty)
    assert len(holdout_pdf) == 2000
    assert (
        mean_absolute_error(holdout_pdf.net_weight, holdout_pdf.estimated_net_weight)
        < 0.2 * baseline_mae
    )


def test_waiting_truck_eta_beats_median_baseline(spark, data_dir):
    predictions_pdf = queries.waiting_truck_eta(
        spark, f"{data_dir}/../sf0.1"
    ).toPandas()
    assert (
        np.isfinite(predictions_pdf.eta_seconds).all()
        and (predictions_pdf.eta_seconds > 0).all()
    )
    labelled_pdf = predictions_pdf.dropna(subset="actual_seconds")
    baseline_mae = mean_absolute_error(
        labelled_pdf.actual_seconds, labelled_pdf.actual_seconds.median()
    )
    assert predictions_pdf.as_of.nunique() == 9
    assert (
        mean_absolute_error(labelled_pdf.actual_seconds, labelled_pdf.eta_seconds)
        < 0.93 * baseline_mae
    )


@pytest.mark.parametrize(
    ("model", "known_then", "prior"),
    [
        (predictions.DWELL_TIME_MODEL, ["packerid", "weighin_datetime"], np.log(3600)),
        (predictions.NO_SHOW_MODEL, ["customer_no", "planning_datetime"], 0.5),
        (predictions.FILL_RATIO_MODEL, ["material_description"], 0.0),
    ],
)
def test_models_fall_back_to_prior_and_need_only_prediction_time_features(
    spark, tmp_path, model, known_then, prior
):
    shipments_df = filter_well_formed(
        make_df(spark, "shipments", [{}, shipment(plant="unseen", planned_qty=-1)])
    )
    label_columns = {"actual_seconds": F.lit(1), "no_show": F.lit(True)}
    model.train(shipments_df.limit(0).withColumns(label_columns), f"{tmp_path}/model")
    order_features = [
        "plant",
        "division",
        "distribution_channel",
        "material_no",
        "planned_qty",
    ]
    scored_df = model.score(
        shipments_df.select(*order_features, *known_then), f"{tmp_path}/model"
    )
    assert collect_sorted_rows(scored_df, "estimate") == [(pytest.approx(prior),)] * 2


def test_demand_forecast_beats_trailing_mean_without_leakage(spark, data_dir):
    shipments_df = read_shipments(spark, data_dir)
    plants_df = read_table(spark, data_dir, "plants")
    forecast_df = queries.demand_forecast(spark, data_dir)
    trailing_mean_df = (
        filter_well_formed(shipments_df)
        .where(f"datediff(DATE '{CUTOFF_DATE}', planning_datetime) BETWEEN 1 AND 28")
        .groupBy("plant", "division")
        .agg(F.expr("double(sum(planned_qty)) / 28 AS mean_qty"))
    )
    daily_pdf = (
        forecast_df.join(trailing_mean_df, ["plant", "division"], "left")
        .fillna(0)
        .toPandas()
    )
    baseline_mae = mean_absolute_error(daily_pdf.actual_qty, daily_pdf.mean_qty)
    assert len(daily_pdf) == plants_df.count() * 2 * 7
    assert (
        mean_absolute_error(daily_pdf.actual_qty, daily_pdf.forecast_qty)
        < 0.8 * baseline_mae
    )

    history_only_forecast_df = forecast.demand_forecast(
        shipments_df.where("planning_date < '20240226'"), plants_df, CUTOFF_DATE
    )
    history_only_qty, full_qty = (
        [row[-1] for row in collect_sorted_rows(df)]
        for df in (history_only_forecast_df, forecast_df)
    )
    assert history_only_qty == pytest.approx(full_qty)
    cold_start_forecast_df = forecast.demand_forecast(
        shipments_df.limit(0), plants_df, CUTOFF_DATE
    )
    assert set(
        collect_sorted_rows(cold_start_forecast_df, "actual_qty", "forecast_qty")
    ) == {(0, 0)}


def test_customer_segments_explain_most_variance(spark, data_dir):
    customers_pdf = queries.customer_segments(spark, data_dir).toPandas()
    features = customers_pdf[["loads", "mean_qty", "bulk_share"]].assign(
        loads=np.log(customers_pdf.loads)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(customers_pdf.segment).transform("mean")
    assert set(customers_pdf.segment) == set(range(5))
    assert (residuals.values**2).sum() < 0.45 * (features.values**2).sum()


@pytest.mark.parametrize("quantities", [[], [10, 10], [10, 10, 30]])
def test_small_inputs_get_one_segment_per_distinct_feature_vector(
    spark, store, quantities
):
    rows = [
        shipment(customer_no=str(n), planned_qty=qty)
        for n, qty in enumerate(quantities)
    ]
    assignments_df = segments.customer_segments(
        make_df(spark, "shipments", rows), store
    )
    expected_segment_count = len(set(quantities))
    assert (
        len(set(collect_sorted_rows(assignments_df, "mean_qty", "segment")))
        == expected_segment_count
    )
    assert (
        len(collect_sorted_rows(store.read(segments.SEGMENT_CENTRES)))
        == expected_segment_count
    )


def test_weighbridge_bias_matches_least_squares_solution(spark):
    rng = random.Random(6)
    connected_plants = ["1000", "a", "b", "c"]
    readings = [
        (
            truck,
            plant,
            round(
                10 + truck + 0.1 * connected_plants.index(plant) + rng.gauss(0, 0.2), 3
            ),
        )
        for truck in range(12)
        for plant in connected_plants[truck % 4 : truck % 4 + 2]
        for _ in range(rng.randrange(1, 9))
    ]
    design_matrix = [
        [t == n for n in range(12)] + [p == c for c in connected_plants[1:]]
        for t, p, _ in readings
    ]
    solution = np.linalg.lstsq(
        np.array(design_matrix, float), [r[2] for r in readings], rcond=None
    )[0]
    disconnected_readings = [
        (90, "x", 10),
        (90, "y", 11),
        (91, "z", 12),
        (0, "z", 0),
        ("", "z", 5),
    ]
    rows = [
        shipment(truck_number=str(t), plant=p, weighin=w)
        for t, p, w in readings + disconnected_readings
    ]
    offsets = collect_sorted_rows(
        scales.weighbridge_bias(make_df(spark, "shipments", rows))
    )
    assert [row[-1] for row in offsets] == pytest.approx(
        [0, *solution[12:], None, None, None]
    )


@pytest.mark.parametrize("count, step", [(1, 0), (2, 0), (2, 0.5), (60, 0.125)])
def test_weighbridge_bias_collects_at_most_one_row_per_plant(
    spark, monkeypatch, count, step
):
    plants = range(count)
    rows = [
        shipment(truck_number="T", plant=str(1000 + n), weighin=10 + n * step)
        for n in plants
    ]
    shipments_df = make_df(spark, "shipments", rows)

    def with_row_count_check(action):
        def wrapper(self):
            result = action(self)
            assert len(result) <= count
            return result

        return wrapper

    df_class = type(shipments_df)
    for method_name in ("collect", "toArrow", "toPandas"):
        monkeypatch.setattr(
            df_class, method_name, with_row_count_check(getattr(df_class, method_name))
        )
    offsets = collect_sorted_rows(scales.weighbridge_bias(shipments_df))
    assert [row[-1] for row in offsets] == pytest.approx([n * step for n in plants])


def test_injected_anomalies_rank_highest_with_expected_reasons(spark):
    rng = random.Random(7)

    def make_weighed_shipment(
        shipment_no,
        truck,
        driver=None,
        extra_tare=0,
        weight_discrepancy=0,
        weighout_time="080000",
    ):
        tare = round(12 + truck + extra_tare + rng.gauss(0, 0.1), 2)
        net = round(rng.gauss(30, 0.2), 2)
        return shipment(
            shipment_no,
            *(
                f"20240305 {time}"
                for time in ("060000", f"07{rng.randrange(20):02}00", weighout_time)
            ),
            truck_number=f"T{truck}",
            driver_code=driver or f"D{truck}",
            division="02",
            material_no="1",
            planned_qty=30,
            weighin=tare,
            weighout=round(tare + net + weight_discrepancy, 2),
            net_weight=net,
        )

    rows = [make_weighed_shipment("normal", n % 3) for n in range(600)] + [
        shipment("bare", left="20240305 080000")
    ]
    rows += [
        make_weighed_shipment("tare", 0, extra_tare=2),
        make_weighed_shipment("balance", 1, weight_discrepancy=1),
    ]
    rows += [make_weighed_shipment("stay", 2, weighout_time="230000")]
    rows += [
        make_weighed_shipment("stranger", 0, driver="D9"),
        make_weighed_shipment("tare", 0, driver="D8", extra_tare=2),
    ]
    scores_df = anomalies.weighing_anomaly_scores(make_df(spark, "shipments", rows))
    ranked_rows = collect_sorted_rows(
        scores_df, "anomaly_rank", "shipment_no", "main_reason", "driver_code"
    )
    assert [rank for rank, *_ in ranked_rows] == list(range(1, len(rows) + 1))
    assert ranked_rows[0][1:] == ("tare", "tare", "D8")
    assert all(shipment_no == reason for _, shipment_no, reason, _ in ranked_rows[:4])
    assert ("stranger", "driver") in [row[1:3] for row in ranked_rows[:10]]
