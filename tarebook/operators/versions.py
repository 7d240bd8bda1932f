"""Deduplication of shipment change records to one version per shipment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# SQL ordering keys for changes; the highest is kept. A null `modifiedon` sorts lowest.
LATEST_MODIFIED = "struct(modifiedon, change_id)"
FIRST_REPORTED = "~change_id"


def deduplicate_changes(
    changes: DataFrame, precedence: str = LATEST_MODIFIED
) -> DataFrame:
    """Return the highest-precedence change for each shipment number, even if it is a delete.

    Map-side partial aggregation avoids shuffling every version of a frequently edited shipment.
    """
    return (
        changes.groupBy("shipment_no")
        .agg(
            F.expr(
                f"max_by(struct({', '.join(changes.columns)}), {precedence}) AS winner"
            )
        )
        .select("winner.*")
    )
