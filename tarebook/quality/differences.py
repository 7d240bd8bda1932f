"""Shipment diffs: between duplicate rows, between snapshots and between consecutive changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.functions.columns import exprs, all_non_empty
from tarebook.operators.cohorts import scan_lookback
from tarebook.operators.joins import skew_aware_join
from tarebook.operators.ordering import in_order, lag
from tarebook.operators.sizing import checkpoint, max_group_size, measure
from tarebook.schema import FIELDS, project_shipments
from tarebook.settings import ReportRun

# Fields whose late corrections affect a report metric.
AUDITED_FIELDS = (
    "plant",
    "division",
    "customer_name",
    "material_description",
    "packerid",
    "planned_qty",
    "net_weight",
    "weighout_date",
    "weighout_time",
)

_FIELD_LIST = "array_join(sort_array(collect_set(field)), ',')"


def duplicate_shipments(shipments: DataFrame) -> DataFrame:
    """Return duplicated shipment numbers and the fields in which their rows differ.

    Duplicate keys are found from `shipment_no` alone, so full rows are shuffled only for them.
    """
    keyed_df = shipments.where(all_non_empty("shipment_no"))
    duplicate_keys = (
        keyed_df.groupBy("shipment_no").count().where("count > 1").select("shipment_no")
    )
    versions = checkpoint(
        skew_aware_join(keyed_df, duplicate_keys, ["shipment_no"], "semi")
        .groupBy(*FIELDS)
        .count()
    )
    counts = versions.groupBy("shipment_no").agg(
        *exprs(
            "sum(count) AS row_count",
            "count(*) AS distinct_rows",
            "max(modifiedon) AS last_modifiedon",
        )
    )
    conflicts = (
        _unpivot_fields(versions)
        .groupBy("shipment_no", "field")
        .agg(F.expr("count(DISTINCT struct(value)) AS variants"))
        .where("variants > 1")
        .groupBy("shipment_no")
        .agg(F.expr(f"{_FIELD_LIST} AS fields"))
    )
    return counts.join(conflicts, "shipment_no", "left").selectExpr(
        "shipment_no",
        "row_count",
        "distinct_rows",
        "coalesce(fields, '') AS differing_fields",
        "last_modifiedon",
    )


def snapshot_diff(old_df: DataFrame, new_df: DataFrame, run: ReportRun) -> DataFrame:
    """Return shipments in the lookback window added, removed or changed between two snapshots.

    A field counts as changed if its set of values across the shipment's rows differs. Full rows
    are compared first; only shipments with an unmatched row are then compared field by field.
    """
    snapshots = [
        project_shipments(df).selectExpr("*", f"{is_old} AS is_old")
        for df, is_old in ((old_df, True), (new_df, False))
    ]
    versions = checkpoint(
        scan_lookback(snapshots[0].union(snapshots[1]), run)
        .where(all_non_empty("shipment_no"))
        .groupBy(*FIELDS)
        .agg(*exprs("count_if(is_old) AS old_rows", "count_if(NOT is_old) AS new_rows"))
    )
    row_counts = exprs("sum(old_rows) AS old_rows", "sum(new_rows) AS new_rows")
    is_unmatched = "old_rows = 0 OR new_rows = 0"
    mismatched_shipments = measure(
        versions.groupBy("shipment_no")
        .agg(F.expr(f"bool_or({is_unmatched}) AS is_unequal"), *row_counts)
        .where("is_unequal")
    )
    candidates_df = skew_aware_join(
        versions,
        mismatched_shipments.where(f"NOT ({is_unmatched})"),
        ["shipment_no"],
        "semi",
    )
    changed_df = (
        _unpivot_fields(candidates_df, "old_rows", "new_rows")
        .groupBy("shipment_no", "field", "value")
        .agg(*row_counts)
        .where(is_unmatched)
        .groupBy("shipment_no")
        .agg(F.expr(f"{_FIELD_LIST} AS changed_fields"))
    )
    change_kind_sql = "CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END"
    return (
        mismatched_shipments.rows.join(changed_df, "shipment_no", "left")
        .where(f"{is_unmatched} OR changed_fields IS NOT NULL")
        .withColumn("change_kind", F.expr(change_kind_sql))
        .select("shipment_no", "change_kind", "changed_fields", "old_rows", "new_rows")
    )


def late_corrections(
    changes: DataFrame, fields: Sequence[str] = AUDITED_FIELDS
) -> DataFrame:
    """Return one row per change and field that was modified after the truck's weigh-out."""
    distinct_changes = (
        changes.where(all_non_empty("shipment_no"))
        .withColumn("is_out", all_non_empty("weighout_date"))
        .select("shipment_no", "modifiedon", "change_id", "deleted", "is_out", *fields)
        .distinct()
    )
    previous_row = lag(f"struct(deleted, is_out, {', '.join(fields)})")
    stack_args = ", ".join(
        f"'{field}', string(before.{field}), string({field})" for field in fields
    )
    max_changes = max_group_size(
        changes.where(all_non_empty("shipment_no")), ["shipment_no"]
    )
    return (
        in_order(
            distinct_changes,
            ["shipment_no"],
            ["modifiedon", "change_id"],
            max_changes,
            before=previous_row,
        )
        .where("before.is_out AND NOT before.deleted AND NOT deleted")
        .selectExpr(
            "*",
            f"stack({len(fields)}, {stack_args}) AS (field_name, old_value, new_value)",
        )
        .where("old_value IS DISTINCT FROM new_value")
        .select(
            "change_id",
            "field_name",
            "shipment_no",
            "modifiedon",
            "old_value",
            "new_value",
        )
    )


def _unpivot_fields(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Unpivot to one `(shipment_no, field, value)` row per field, casting values to string."""
    stack_args = ", ".join(f"'{field}', string({field})" for field in FIELDS)
    return df.selectExpr(
        "shipment_no",
        *passthrough_columns,
        f"stack({len(FIELDS)}, {stack_args}) AS (field, value)",
    )
