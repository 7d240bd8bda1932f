"""Definitions of the stored tables shared across jobs."""

from tarebook.settings import ReportRun
from tarebook.sources.store import OTHER_PARTITION, PartitionFilter, Table

# Malformed planning dates share one partition, so bad data cannot add or misname partitions.
SHIPMENTS = Table(
    "shipments",
    partition_by="planning_date",
    partition_value=r"if(planning_date RLIKE r'^\d{8}\z', planning_date, NULL)",
    sort_by=("shipment_no",),
)

# Records with a malformed timestamp, stored as received.
QUARANTINE = Table("quarantine")

# Feed responses that failed validation, with their body and verdict.
REJECTED_RESPONSES = Table("rejected_responses")

# Change records without a usable shipment number or timestamp.
REJECTED_CHANGES = Table("rejected_changes")


def lookback_partitions(run: ReportRun) -> PartitionFilter:
    """Return a filter for `SHIPMENTS` partitions that may hold rows in a run's lookback window."""
    return lambda partition: partition == OTHER_PARTITION or partition >= run.cutoff
