"""Named analytics queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tarebook.analytics import (
    baskets,
    customers,
    packers,
    sketches,
    trucks,
    volumes,
    yard,
)
from tarebook.settings import FIRST_DAY, STORED_RUN, ReportRun
from tarebook.sources.store import scratch_store
from tarebook.sources.tables import read_shipments, read_table


def waiting_queue(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Return each waiting truck with its queue position and the quantity ahead of it."""
    return yard.waiting_queue(read_shipments(spark, data_dir), run)


def trucks_on_site(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Summarise the trucks physically on site at each plant as of the report time."""
    return yard.trucks_on_site(read_shipments(spark, data_dir), run)


def hourly_status_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status transition counts and the closing backlog per plant and hour."""
    return yard.hourly_status_timeline(read_shipments(spark, data_dir))


def yard_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of trucks on site per plant and day."""
    return yard.yard_peak_occupancy(read_shipments(spark, data_dir))


def turnaround_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact weekly percentiles of wait time and time on site."""
    return yard.turnaround_statistics(read_shipments(spark, data_dir))


def queue_overtaking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each truck's planned and actual queue positions."""
    return yard.queue_overtaking(read_shipments(spark, data_dir))


def packer_shift_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank packers by output within each plant and shift."""
    return packers.packer_shift_output(read_shipments(spark, data_dir))


def packer_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than two hours between a packer's consecutive departures."""
    return packers.packer_idle_gaps(read_shipments(spark, data_dir))


def loading_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare net weight with planned quantity for each packer's bagged loads."""
    return packers.loading_accuracy(read_shipments(spark, data_dir))


def truck_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each truck's plant visits and the time between them."""
    return trucks.truck_round_trips(read_shipments(spark, data_dir))


def truck_double_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipment pairs with overlapping on-site intervals for the same truck."""
    return trucks.truck_double_booking(read_shipments(spark, data_dir))


def tare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weigh-ins that deviate by more than 5% from the truck's median tare weight."""
    return trucks.tare_outliers(read_shipments(spark, data_dir))


def haulier_fleets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer fleets from trucks that share drivers."""
    return trucks.haulier_fleets(read_shipments(spark, data_dir))


def customer_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bagged and bulk quantities by day, plant, customer and material."""
    return customers.customer_daily_totals(read_shipments(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by volume per plant, division (bagged or bulk) and month."""
    return customers.top_customers(read_shipments(spark, data_dir))


def customer_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to ABC classes by cumulative share of volume."""
    return customers.customer_abc_classes(read_shipments(spark, data_dir))


def customer_weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new customers."""
    return customers.customer_weekly_retention(read_shipments(spark, data_dir))


def customer_name_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate names, which split a customer across multiple report rows."""
    return customers.customer_name_near_matches(read_shipments(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer numbers that are linked by shared names."""
    return customers.customer_identity_groups(read_shipments(spark, data_dir))


def material_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of materials that customers order in the same week."""
    return baskets.compute_material_pairs(read_shipments(spark, data_dir))


def dispatch_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departures by month, plant, channel and material, with all subtotals."""
    return volumes.dispatch_cube(read_shipments(spark, data_dir))


def daily_dispatch_trend(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Return daily output per listed plant, with 7-day, month-to-date and prior-week metrics."""
    plants = read_table(spark, data_dir, "plants")
    return volumes.daily_dispatch_trend(
        read_shipments(spark, data_dir), plants, FIRST_DAY, run.day
    )


def approx_active_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 7-day distinct trucks and customers per plant from stored daily sketches."""
    store = scratch_store(spark, "daily-sketches")
    sketches.store_daily_sketches(read_shipments(spark, data_dir), store)
    return sketches.estimate_active_fleet(store)


def approx_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate wait time percentiles by plant and hour of day."""
    return sketches.estimate_wait_percentiles(read_shipments(spark, data_dir))


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which customers account for at least 1% of a plant's shipments."""
    return sketches.find_frequent_customers(read_shipments(spark, data_dir))


def weighing_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five departed shipments per plant and day for a manual ticket audit."""
    return sketches.weighing_audit_sample(read_shipments(spark, data_dir))
