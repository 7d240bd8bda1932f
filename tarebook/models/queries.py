"""Model queries over a data directory, evaluated on the days leading up to the report."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tarebook.models import (
    anomalies,
    forecast,
    predictions,
    queue_times,
    scales,
    segments,
)
from tarebook.session import scratch_folder
from tarebook.settings import STORED_RUN, ReportRun
from tarebook.sources.store import scratch_store
from tarebook.sources.tables import read_shipments, read_table

# A truck that has not arrived this long after its planning date counts as a no-show.
_SETTLING_TIME = timedelta(days=3)


def stay_time_model(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Return predicted and actual dwell times of trucks weighed in during the lookback window."""
    model_path = scratch_folder(spark, "stay-time-model")
    return predictions.predict_dwell_times(
        read_shipments(spark, data_dir), run.first_day, model_path
    )


def no_show_model(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Predict no-shows for shipments with known outcomes, starting a week before the lookback."""
    return predictions.predict_no_shows(
        read_shipments(spark, data_dir),
        cutoff=run.first_day - timedelta(weeks=1),
        last_settled=run.day - _SETTLING_TIME,
        model_path=scratch_folder(spark, "no-show-model"),
    )


def net_weight_imputation(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Impute missing or implausible bulk net weights."""
    model_path = scratch_folder(spark, "net-weight-model")
    return predictions.impute_net_weights(
        read_shipments(spark, data_dir), run.first_day, model_path
    )


def waiting_truck_eta(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Return predicted and actual time to weigh-in for trucks waiting on each lookback day."""
    shipments = read_shipments(spark, data_dir)
    model_path = scratch_folder(spark, "queue-model")
    return queue_times.waiting_truck_eta(
        shipments, run, model_path, days=run.history + 1
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Return forecast and actual daily demand for the first week of the lookback window."""
    plants = read_table(spark, data_dir, "plants")
    return forecast.demand_forecast(
        read_shipments(spark, data_dir), plants, run.first_day
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by ordering behaviour."""
    store = scratch_store(spark, "segments")
    return segments.customer_segments(read_shipments(spark, data_dir), store)


def weighbridge_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each plant's weighbridge offset relative to plant 1000."""
    return scales.weighbridge_bias(read_shipments(spark, data_dir))


def weighing_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departures by a combined anomaly score over weights, times, truck and driver."""
    return anomalies.weighing_anomaly_scores(read_shipments(spark, data_dir))
