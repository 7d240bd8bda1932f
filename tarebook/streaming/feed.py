"""Streaming ingestion of newly landed feed responses into the shipment store."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.functions.numbers import sum_quantity
from tarebook.operators.lifecycle import malformed, filter_well_formed
from tarebook.sources.feed import KEY_PREFIX, split_responses
from tarebook.sources.landing import coalesce_splits
from tarebook.sources.layout import QUARANTINE, REJECTED_RESPONSES, SHIPMENTS
from tarebook.sources.store import Commit, Store
from tarebook.streaming.runner import LiveJob


def feed_ingest(
    responses: DataFrame, store: Store, key_prefix: str = KEY_PREFIX
) -> LiveJob:
    """Build a job to store valid records, quarantine malformed ones and save rejected responses."""
    return LiveJob(responses, store, partial(_append_records, key_prefix=key_prefix))


def ingested_totals(store: Store) -> DataFrame:
    """Aggregate the stored and quarantined records by planning date and plant."""
    columns = ("planning_date", "plant", "planned_qty", "net_weight")
    return (
        store.read(SHIPMENTS)
        .selectExpr("'store' AS destination", *columns)
        .union(store.read(QUARANTINE).selectExpr("'quarantine'", *columns))
        .groupBy("destination", "planning_date", "plant")
        .agg(
            F.expr("count(*) AS records"),
            sum_quantity("planned_qty").alias("planned_qty"),
            sum_quantity("net_weight").alias("net_weight"),
        )
    )


def _append_records(responses: DataFrame, commit: Commit, key_prefix: str) -> None:
    records_df, rejected_df = split_responses(coalesce_splits(responses), key_prefix)
    commit.append(SHIPMENTS, filter_well_formed(records_df))
    commit.append(QUARANTINE, malformed(records_df))
    commit.append(REJECTED_RESPONSES, rejected_df)
