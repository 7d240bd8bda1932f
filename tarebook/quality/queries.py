"""Data quality checks over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tarebook.operators.sizing import spread
from tarebook.quality import differences, profile, responses, rules
from tarebook.settings import STORED_RUN, ReportRun
from tarebook.sources.feed import feed_records
from tarebook.sources.store import scratch_store
from tarebook.sources.tables import read_responses, read_shipments, read_table


def feed_response_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every feed response and quarantine the rejected ones."""
    store = scratch_store(spark, "responses")
    return responses.validate_and_quarantine_responses(
        read_responses(spark, data_dir), store
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys and JSON types observed in the feed."""
    return responses.schema_drift(read_responses(spark, data_dir))


def snapshot_diff(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Compare the stored snapshot with the later fetch."""
    fetched_df = feed_records(read_responses(spark, data_dir))
    return differences.snapshot_diff(read_shipments(spark, data_dir), fetched_df, run)


def duplicate_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipment numbers that the report counts more than once."""
    return differences.duplicate_shipments(read_shipments(spark, data_dir))


def late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes made to report fields after the weigh-out."""
    return differences.late_corrections(read_table(spark, data_dir, "shipment_changes"))


def shipment_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timestamp and weight rule violations, and store the full offending rows."""
    store = scratch_store(spark, "violations")
    return rules.record_violations(read_shipments(spark, data_dir), store)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the 26 shipment fields for null, empty, distinct and most frequent values."""
    return profile.column_profile(spread(read_shipments(spark, data_dir)))
