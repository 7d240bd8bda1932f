"""Individual report steps, run over the tables in a data directory.

Use them to trace a reported value to its source: each returns the intermediate output of one
stage of the report, for all plants.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarebook import schema
from tarebook.functions import numbers, times
from tarebook.operators import cohorts, display, joins, totals
from tarebook.operators.lifecycle import departures
from tarebook.operators.sizing import checkpoint
from tarebook.plans import tables
from tarebook.schema import BAGGED, BULK, QUANTITY_FIELDS, STEPS
from tarebook.session import scratch_folder
from tarebook.settings import STORED_RUN, ReportRun
from tarebook.sources import feed, landing
from tarebook.sources.tables import read_responses, read_shipments, read_table


def scan_shipments_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the responses as JSON files and read them back as typed records."""
    landing_dir = scratch_folder(spark, "landing")
    landing.land_responses(read_table(spark, data_dir, "feed_responses"), landing_dir)
    return feed.feed_records(landing.read_landed(spark, landing_dir))


def project_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 26 fields of the stored shipments, failing if any is missing."""
    return schema.project_shipments(read_table(spark, data_dir, "shipments"))


def scan_lookback(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Return the shipments planned within the lookback window."""
    return cohorts.scan_lookback(read_shipments(spark, data_dir), run)


def lookback_cutoff(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Return each fetch's requested date alongside its expected planning date cutoff."""
    cutoff = times.lookback_cutoff("fetched_at", run.history).alias("cutoff")
    responses = read_table(spark, data_dir, "feed_responses")
    return responses.select("response_id", "request_date", cutoff)


def format_report_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format a report title from each fetch's timestamp."""
    title = times.report_title("fetched_at").alias("report_title")
    return read_table(spark, data_dir, "feed_responses").select("response_id", title)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every value in the feed's quantity fields, returning null for invalid numbers."""
    keys = [feed.FEED_KEYS[field] for field in QUANTITY_FIELDS]
    return (
        feed.explode_record_entries(
            feed.check_responses(read_responses(spark, data_dir))
        )
        .where(F.col("json_key").isin(*keys) & F.col("text").isNotNull())
        .where(f"verdict = '{feed.ACCEPTED}'")
        .select(
            "response_id", "json_key", numbers.coerce_numeric("text").alias("quantity")
        )
    )


def parse_packed_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each shipment's three timestamps, returning null where missing or malformed."""
    return read_shipments(spark, data_dir).select(
        "shipment_no",
        *(
            times.parse_packed_timestamp(f"{step}_date", f"{step}_time").alias(
                f"{step}_datetime"
            )
            for step in STEPS
        ),
    )


def is_report_day(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Flag whether each departure matches the report day, by day of month and by full date."""
    return departures(read_shipments(spark, data_dir)).select(
        "shipment_no",
        "weighout_datetime",
        times.is_report_day("weighout_datetime", run.day, "day_of_month").alias(
            "by_day"
        ),
        times.is_report_day("weighout_datetime", run.day, "date").alias("by_date"),
    )


def filter_waiting(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Return the shipments behind the "Trucks Awaiting Weigh In" metric."""
    return cohorts.filter_waiting(_read_recent_shipments(spark, data_dir, run))


def filter_weighed_in_today(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Return the shipments behind the "Trucks Inside" metric."""
    return cohorts.filter_weighed_in_today(
        _read_recent_shipments(spark, data_dir, run), run
    )


def filter_departed_today(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Return the shipments behind the "Trucks Departed" metric."""
    return cohorts.filter_departed_today(
        _read_recent_shipments(spark, data_dir, run), run
    )


def filter_plant(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Filter shipments to the report's plants."""
    return cohorts.filter_plant(read_shipments(spark, data_dir), run.plants)


def filter_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter shipments to bagged and bulk, the only divisions included in customer tables."""
    return cohorts.filter_division(read_shipments(spark, data_dir), BAGGED, BULK)


def count_trucks_by_material(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Count trucks per cohort and material."""
    memberships = cohorts.filter_active(
        read_shipments(spark, data_dir), run
    ).selectExpr(
        "material_description",
        "stack(3, 'waiting', is_waiting, 'inside', is_inside, 'departed', is_departed) "
        "AS (cohort, is_member)",
    )
    return totals.count_trucks_by_material(memberships.where("is_member"), ["cohort"])


def sum_waiting_qty(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Sum the planned quantity of waiting shipments per material."""
    return totals.sum_qty_by_material(filter_waiting(spark, data_dir, run))


def sum_bagged_by_customer(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Sum today's planned bagged quantity per plant, customer and material."""
    return _customer_sums(filter_departed_today(spark, data_dir, run), BAGGED)


def sum_bulk_by_customer(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Sum today's weighed bulk quantity per plant, customer and material."""
    return _customer_sums(filter_departed_today(spark, data_dir, run), BULK)


def sum_qty_by_packer(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Sum today's planned quantity per plant and packer."""
    return totals.sum_qty_by_packer(filter_departed_today(spark, data_dir, run))


def cast_exact_integer(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Return today's bagged sums with an integer `qty_bagged`, null if the sum is fractional."""
    integer_qty = numbers.cast_exact_integer("qty")
    return sum_bagged_by_customer(spark, data_dir, run).withColumn(
        "qty_bagged", integer_qty
    )


def join_bagged_bulk(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Join each customer's bagged sums to its bulk sums."""
    return tables.join_customer_sums(filter_departed_today(spark, data_dir, run))


def join_status_metrics(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Outer join the four status metrics on material, with null where a cohort has no rows."""
    flagged = cohorts.filter_active(read_shipments(spark, data_dir), run)
    flags = tables.STATUS_COUNTS.values()
    rows = checkpoint(flagged.select("material_description", "planned_qty", *flags))
    waiting_qty = totals.sum_qty_by_material(rows.where("is_waiting"))
    counts = [
        totals.count_trucks_by_material(rows.where(flag)).withColumnRenamed(
            "trucks", name
        )
        for name, flag in tables.STATUS_COUNTS.items()
    ]
    return joins.outer_join_aggregates([waiting_qty, *counts], ["material"])


def fill_zero(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Return the four status metrics per material, with 0 where a cohort has no rows."""
    return display.fill_zero(
        join_status_metrics(spark, data_dir, run), tables.STATUS_METRICS
    )


def total_numeric_columns(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Return the total waiting quantity per plant."""
    details = totals.sum_qty_by_material(
        filter_waiting(spark, data_dir, run), ["plant"]
    )
    return totals.total_numeric_columns(details, "material", ["plant"])


def append_total_row(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Return the packer table with a total row appended for each plant."""
    details = checkpoint(sum_qty_by_packer(spark, data_dir, run))
    total = totals.total_numeric_columns(details, "packer_id", ["plant"])
    return totals.append_total_row(details, total)


def order_report_rows(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Number each plant's customer rows in display order."""
    spec = tables.CUSTOMER_DELIVERIES
    return display.order_report_rows(
        join_bagged_bulk(spark, data_dir, run), spec.order, spec.by
    )


def blank_zeros(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Format the consolidated status as text, leaving zeros blank."""
    rows = tables.consolidated_rows(
        cohorts.filter_active(read_shipments(spark, data_dir), run), run
    )
    return display.blank_zeros(rows, list(tables.STATUS_HEADERS))


def blank_nulls(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Format the customer rows as text, leaving the unmatched side of the join blank."""
    joined = join_bagged_bulk(spark, data_dir, run)
    return display.blank_nulls(joined, list(tables.CUSTOMER_HEADERS))


def label_columns(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Rename the consolidated status columns to their display headers."""
    return display.label_columns(
        blank_zeros(spark, data_dir, run), tables.STATUS_HEADERS
    )


def render_html_tables(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Render each plant's packer table as HTML."""
    spec = tables.PACKER_OUTPUT
    rows = display.order_report_rows(
        sum_qty_by_packer(spark, data_dir, run), spec.order, spec.by
    )
    return display.render_html_tables(spec.display(rows), spec.by, spec.headers)


def _read_recent_shipments(
    spark: SparkSession, data_dir: str, run: ReportRun
) -> DataFrame:
    return cohorts.filter_recent(read_shipments(spark, data_dir), run)


def _customer_sums(departed: DataFrame, division: str) -> DataFrame:
    return totals.sum_qty_by_customer(cohorts.filter_division(departed, division)).drop(
        "division"
    )
