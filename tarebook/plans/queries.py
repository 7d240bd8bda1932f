"""Dispatch report queries over the tables in a data directory."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tarebook.operators.cohorts import filter_active
from tarebook.operators.sizing import checkpoint
from tarebook.plans import archive, audits, fetches, page, tables
from tarebook.plans.report import build_report
from tarebook.session import scratch_folder
from tarebook.settings import FETCHED_RUN, FIRST_DAY, STORED_RUN, ReportRun
from tarebook.sources.landing import land_responses
from tarebook.sources.store import scratch_store
from tarebook.sources.tables import read_shipments, read_table


def report_from_feed(
    spark: SparkSession, data_dir: str, run: ReportRun = FETCHED_RUN
) -> DataFrame:
    """Land the archived responses, publish the status page and return the text of its rows."""
    scratch_dir = scratch_folder(spark, "report")
    land_responses(
        read_table(spark, data_dir, "feed_responses"), f"{scratch_dir}/landing"
    )
    plants = read_table(spark, data_dir, "plants")
    report = page.publish_report_from_feed(
        spark, f"{scratch_dir}/landing", f"{scratch_dir}/status.html", run, plants
    )
    return report.cells


def last_good_report(
    spark: SparkSession, data_dir: str, run: ReportRun = FETCHED_RUN
) -> DataFrame:
    """Treat each response as a report run and return a log of the published state after each."""
    scratch_dir = scratch_folder(spark, "runs")
    land_responses(
        read_table(spark, data_dir, "feed_responses"),
        f"{scratch_dir}/landing",
        stamped=True,
    )
    plants = read_table(spark, data_dir, "plants")
    result = fetches.publish_last_good(
        spark, f"{scratch_dir}/landing", f"{scratch_dir}/status.html", plants, scope=run
    )
    return result.log.drop("fetched_at", "file_name")


def status_consolidated(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Return the waiting quantity and waiting, weighed-in and departed truck counts by material."""
    quarantine_store = scratch_store(spark, "status-faults")
    return tables.build_validated_status(
        read_shipments(spark, data_dir), run, quarantine_store
    )


def status_by_plant(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Build the status table, including a total row, for each of the report's plants."""
    return tables.STATUS_BY_PLANT.build(read_shipments(spark, data_dir), run)


def customer_deliveries(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Return today's departures per plant and customer, with bagged and bulk side by side."""
    return tables.CUSTOMER_DELIVERIES.build(read_shipments(spark, data_dir), run)


def packer_output(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Sum the planned quantity of today's departures per packer."""
    return tables.PACKER_OUTPUT.build(read_shipments(spark, data_dir), run)


def fractional_bagged_sums(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Return the non-integer bagged sums, which the customer table leaves blank."""
    return tables.fractional_bagged_sums(
        filter_active(read_shipments(spark, data_dir), run), run
    )


def status_display(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Return the status of every plant in the `plants` table, formatted for display."""
    plants = read_table(spark, data_dir, "plants")
    return tables.status_display(read_shipments(spark, data_dir), plants, run)


def assemble_report(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Build the report and return its HTML sections with their headings."""
    report = build_report(read_table(spark, data_dir, "shipments"), run)
    return report.sections(read_table(spark, data_dir, "plants"))


def render_customer_pages(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Publish and return the paginated customer table of every plant in the `plants` table."""
    plants = read_table(spark, data_dir, "plants")
    pages = checkpoint(
        page.customer_pages(read_shipments(spark, data_dir), plants, run)
    )
    page.publish_customer_pages(pages, scratch_folder(spark, "customer-pages"), run)
    return pages


def sink_report(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Archive yesterday and today, rerun today for the first plant only, and return a summary."""
    shipments = read_table(spark, data_dir, "shipments")
    store = scratch_store(spark, "report-archive")
    yesterday = replace(run, as_of=run.as_of - timedelta(days=1))
    for report_run in (yesterday, run, replace(run, plants=run.plants[:1])):
        archive.sink_report(build_report(shipments, report_run), store)
    return archive.summarize_archive(store)


def report_backfill(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Backfill the end-of-day status per plant and material for every day up to the report day."""
    store = scratch_store(spark, "report-backfill")
    archive.backfill_status(
        read_shipments(spark, data_dir), store, FIRST_DAY, run.day, run.history
    )
    return store.read(archive.END_OF_DAY_STATUS)


def day_match_audit(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Audit how the lookback window and day-of-month matching affect the truck counts."""
    return audits.day_match_audit(read_shipments(spark, data_dir), run)


def report_reconciliation(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Reconcile the report's tables and explain the discrepancies between them."""
    return audits.report_reconciliation(read_shipments(spark, data_dir), run)


def report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare departures as first reported and after all late-arriving updates."""
    return audits.report_restatement(read_table(spark, data_dir, "shipment_changes"))
