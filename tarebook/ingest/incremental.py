"""Incrementally maintained aggregates over the current version of each shipment.

Each batch is compared with the stored current versions. A newer version is added to the totals and
the version it supersedes is retracted. A replayed batch has no newer versions, so updates are
idempotent. Versions are range-partitioned by shipment number, and a batch reads and rewrites only
the affected partitions, so the cost scales with the batch size rather than the full history.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarebook.functions.columns import exprs, all_non_empty
from tarebook.functions.numbers import sum_quantity
from tarebook.ingest.merging import Batch, replace_rows_by_key
from tarebook.operators.lifecycle import IS_MALFORMED, with_timestamps
from tarebook.operators.versions import LATEST_MODIFIED
from tarebook.sources.store import Commit, Store, Table

VERSIONS_TABLE = Table("versions", partition_by="shipment_no", sort_by=("shipment_no",))
VERSION_KEYS = ("shipment_no", "modifiedon", "change_id")

_MIN_RANGE_WIDTH = 1000
# Partition numbers wrap around at this value, so outlier keys cannot inflate the partition count.
_TARGET_RANGE_PARTITIONS = 1024


def get_versions_table(batch: Batch, commit: Commit) -> Table:
    """Return the store's range-partitioned `VERSIONS_TABLE`, with ranges sized by the first batch."""
    default_width = max(
        _MIN_RANGE_WIDTH, 4 * batch.measured.count // _TARGET_RANGE_PARTITIONS
    )
    width = commit.notes.setdefault("range_width", default_width)
    numeric_key = (
        "try_cast(right(regexp_replace(shipment_no, '[^0-9]', ''), 18) AS BIGINT)"
    )
    return replace(
        VERSIONS_TABLE,
        partition_value=f"{numeric_key} DIV {width} % {_TARGET_RANGE_PARTITIONS}",
    )


def upsert_versions(
    batch: Batch, commit: Commit, target: Table, precedence: str = LATEST_MODIFIED
) -> Batch:
    """Upsert a batch's newer versions and return the signed deltas to apply to `target`.

    Only versions whose `counts` flag is true are returned: new current versions with `sign` 1,
    and the versions they supersede with -1. The result's `facts["touched"]` lists the affected
    partitions of `target`.
    """
    version_struct = f"struct({', '.join(batch.rows.columns)})"
    versions_table = get_versions_table(batch, commit)
    pruned_df = commit.store.read(
        versions_table, batch.partitions(versions_table), like=batch.rows
    )
    existing_df = batch.matching(pruned_df)
    deltas = Batch.of(
        existing_df.selectExpr("*", "true AS is_logged")
        .unionByName(batch.rows.selectExpr("*", "false AS is_logged"))
        .groupBy("shipment_no")
        .agg(
            F.expr(f"max_by({version_struct}, {precedence}) AS new"),
            F.expr(
                f"max_by({version_struct}, {precedence}) FILTER (WHERE is_logged) AS old"
            ),
        )
        .where("new.change_id IS DISTINCT FROM old.change_id")
        .selectExpr("stack(2, 1, new, -1, old) AS (sign, version)")
        .where("sign = 1 OR version.counts")
        .selectExpr("sign", "version.*"),
        "shipment_no",
        touched=F.collect_set(F.when(F.col("counts"), target.partition())),
        ranges=versions_table.partitions(),
    )
    upserts_df = deltas.rows.where("sign = 1").drop("sign")
    replace_rows_by_key(
        commit, versions_table, deltas, upserts_df, deltas.facts["ranges"]
    )
    return deltas.where("counts")


@dataclass(frozen=True)
class IncrementalAggregate:
    """A materialised table of counts and sums over each shipment's current version.

    Expressions can reference a change's fields and parsed timestamps. A current version is
    excluded if it is deleted or has a malformed timestamp or a null grouping key.

    Attributes:
        keys: The grouping columns.
        quantities: SQL expressions for the tonnes that a version contributes to each sum.
        counts: The predicate for each count. Versions that match none are excluded entirely.
        eligible: SQL predicate that a change must satisfy to become the current version.
        precedence: SQL ordering expression; the highest-ranked eligible change is current.
    """

    table: Table
    keys: Mapping[str, Column]
    quantities: Mapping[str, str]
    counts: Mapping[str, Column] = field(
        default_factory=lambda: {"trucks": F.lit(True)}
    )
    eligible: str = "true"
    precedence: str = LATEST_MODIFIED

    def apply(self, changes: DataFrame, commit: Commit) -> None:
        """Apply a batch of changes, rewriting only the affected partitions."""
        batch = Batch.of(self._contributions(changes), "shipment_no")
        deltas = upsert_versions(batch, commit, self.table, self.precedence)
        adjustments_df = deltas.rows.selectExpr(
            *self.keys,
            *(f"if({name}, sign, 0) AS {name}" for name in self.counts),
            *(f"sign * {name} AS {name}" for name in self.quantities),
        )
        totals_df = (
            commit.store.read(self.table, deltas.facts["touched"], like=adjustments_df)
            .unionByName(adjustments_df)
            .groupBy(*self.keys)
            .agg(
                *exprs(*(f"sum({name}) AS {name}" for name in self.counts)),
                *(sum_quantity(name).alias(name) for name in self.quantities),
            )
            .where(f"{' + '.join(self.counts)} > 0")
        )
        commit.replace(self.table, totals_df, deltas.facts["touched"])

    def _contributions(self, changes: DataFrame) -> DataFrame:
        """Compute what each eligible change would add to the totals as the current version."""
        conditions = (
            f"NOT (deleted OR {IS_MALFORMED})",
            f"({' OR '.join(self.counts)}) IS TRUE",
            *(f"{key} IS NOT NULL" for key in self.keys),
        )
        return (
            with_timestamps(changes.where(all_non_empty("shipment_no")))
            .where(self.eligible)
            .withColumns({**self.keys, **self.counts})
            .selectExpr(
                *VERSION_KEYS,
                f"{' AND '.join(conditions)} AS counts",
                *self.keys,
                *self.counts,
                *(
                    f"{quantity} AS {name}"
                    for name, quantity in self.quantities.items()
                ),
            )
        )


def daily_totals() -> IncrementalAggregate:
    """Define the aggregate of departures per day, plant and material."""
    return IncrementalAggregate(
        table=Table("daily_totals", partition_by="departure_date"),
        keys={
            "departure_date": F.to_date("weighout_datetime"),
            "plant": F.col("plant"),
            "material": F.col("material_description"),
        },
        quantities={"planned_qty": "planned_qty", "net_weight": "net_weight"},
    )


def catch_up(
    aggregate: IncrementalAggregate, changes: DataFrame, store: Store
) -> list[date]:
    """Apply changes in daily batches ordered by arrival date, and return the dates processed.

    Each completed day is recorded with its change count. Later runs skip it unless more
    changes have since arrived for that day.
    """
    processed_counts = store.notes.get("finished_days", {})
    daily_stats = changes.groupBy(F.expr("date(received_at) AS day")).agg(
        *exprs("count(*) AS changes", "min(change_id)", "max(change_id)")
    )
    pending_days = sorted(
        row
        for row in daily_stats.collect()
        if processed_counts.get(str(row.day)) != row.changes
    )
    for day, count, min_id, max_id in pending_days:
        # IDs are assigned on arrival, so filtering on their range skips the other days' files.
        day_filter = f"change_id BETWEEN {min_id} AND {max_id} AND date(received_at) = DATE '{day}'"
        processed_counts = processed_counts | {str(day): count}
        with store.commit() as commit:
            aggregate.apply(changes.where(day_filter), commit)
            commit.notes["finished_days"] = processed_counts
    if store.version == 0:
        with store.commit() as commit:
            aggregate.apply(changes, commit)
    return [row.day for row in pending_days]
