"""Shipment version history with validity periods (SCD Type 2)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.functions.columns import all_non_empty
from tarebook.functions.times import parse_record_stamp
from tarebook.ingest.merging import Batch, replace_rows_by_key, quarantine_changes
from tarebook.operators.ordering import lead, in_order, row_number
from tarebook.operators.sizing import max_group_size, measure
from tarebook.schema import FIELDS
from tarebook.sources.store import Store, Table

HISTORY_TABLE = Table(
    "shipment_history",
    partition_by="valid_from",
    partition_value="date(valid_from)",
    sort_by=("shipment_no",),
)

_VERSION_COLUMNS = ("change_id", "valid_from", "deleted", *FIELDS)


def merge_history(changes: DataFrame, store: Store) -> None:
    """Merge a batch of changes, including late-arriving ones, into the history table."""
    parsed_df = changes.withColumn("valid_from", parse_record_stamp("modifiedon"))
    is_valid = all_non_empty("shipment_no") & F.col("valid_from").isNotNull()
    batch = Batch.of(
        parsed_df.where(is_valid).selectExpr(*_VERSION_COLUMNS), "shipment_no"
    )
    existing_df = batch.matching(store.read(HISTORY_TABLE, like=batch.rows)).selectExpr(
        *_VERSION_COLUMNS
    )
    # Versions are never removed, so the merged rows cover all partitions of the existing rows.
    merged = measure(
        with_validity_periods(batch.rows.union(existing_df)),
        touched=HISTORY_TABLE.partitions(),
    )
    with store.commit() as commit:
        replace_rows_by_key(
            commit, HISTORY_TABLE, batch, merged.rows, merged.facts["touched"]
        )
        quarantine_changes(commit, parsed_df.where(~is_valid).drop("valid_from"))


def with_validity_periods(versions: DataFrame) -> DataFrame:
    """Keep the latest change per shipment and `valid_from`, and add the SCD Type 2 columns."""
    deduplicated_df = (
        versions.groupBy("shipment_no", "valid_from")
        .agg(
            F.expr(
                f"max_by(struct({', '.join(versions.columns)}), change_id) AS version"
            )
        )
        .select("version.*")
    )
    return in_order(
        deduplicated_df,
        ["shipment_no"],
        ["valid_from"],
        max_group_size(versions, ["shipment_no"]),
        version_no=row_number(),
        valid_to=lead("valid_from"),
    ).withColumns(
        {
            "version_no": F.expr("int(version_no)"),
            "is_current": F.expr("valid_to IS NULL AND NOT deleted"),
        }
    )
