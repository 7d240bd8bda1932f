"""The report's four table types, each computed from a run's `filter_active` output."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.functions.columns import exprs
from tarebook.functions.numbers import cast_exact_integer, sum_quantity
from tarebook.operators.cohorts import (
    filter_active,
    filter_division,
    filter_plant,
    scan_lookback,
)
from tarebook.operators.display import (
    blank_nulls,
    blank_zeros,
    fill_zero,
    order_report_rows,
)
from tarebook.operators.joins import salted_full_outer_join
from tarebook.operators.lifecycle import malformed
from tarebook.operators.sizing import measure
from tarebook.operators.totals import (
    TOTAL_LABEL,
    sum_qty_by_customer,
    sum_qty_by_packer,
)
from tarebook.schema import BAGGED, BULK
from tarebook.session import run_concurrently
from tarebook.settings import ReportRun
from tarebook.sources.layout import QUARANTINE
from tarebook.sources.store import Store
from tarebook.sources.tables import parameter_table

logger = logging.getLogger(__name__)

# Each table's columns in display order, with their headers.
STATUS_HEADERS = {
    "material": "Material",
    "qty": "Qty",
    "trucks_awaiting_weigh_in": "Trucks Awaiting Weigh In",
    "trucks_inside": "Trucks Inside",
    "trucks_departed": "Trucks Departed",
}
CUSTOMER_HEADERS = {
    "customer_name": "Customer Name",
    "bagged_material": "Bagged Material Description",
    "qty_bagged": "Qty Bagged",
    "bulk_material": "Bulk Material Description",
    "qty_bulk": "Qty Bulk",
}
PACKER_HEADERS = {"packer_id": "Packer id", "qty": "Qty"}

# Maps each truck count column of a status table to its cohort flag.
STATUS_COUNTS = {
    "trucks_awaiting_weigh_in": "is_waiting",
    "trucks_inside": "is_inside",
    "trucks_departed": "is_departed",
}
STATUS_METRICS = ("qty", *STATUS_COUNTS)

_IS_FRACTIONAL = f"division = '{BAGGED}' AND qty % 1 <> 0"


def status_rows(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Aggregate status metrics by group and material, with a total row even for empty groups.

    `groups` holds the grouping columns, or is a single row with no columns for a global aggregate.
    All metrics and totals are computed with one scan and one shuffle.
    """
    group_keys = groups.columns
    with_material = rows.where("material_description IS NOT NULL").selectExpr(
        *group_keys,
        "material_description AS material",
        "planned_qty",
        "trucks",
        *STATUS_COUNTS.values(),
    )
    counts = (
        f"sum(if({flag}, trucks, 0)) AS {name}" for name, flag in STATUS_COUNTS.items()
    )
    return (
        with_material.unionByName(groups, allowMissingColumns=True)
        .groupingSets([[*group_keys, "material"], group_keys], *group_keys, "material")
        .agg(
            sum_quantity("planned_qty", "is_waiting").alias("qty"),
            *exprs(*counts),
            F.expr("grouping(material) = 1 AS is_total"),
        )
        .where("is_total OR material IS NOT NULL")
        .fillna(TOTAL_LABEL, "material")
    )


def consolidated_rows(rows: DataFrame, run: ReportRun) -> DataFrame:
    """Compute the status across all plants, which can exceed the sum over the run's plants."""
    return status_rows(rows, rows.sparkSession.range(1, numPartitions=1).drop("id"))


def plant_rows(rows: DataFrame, run: ReportRun) -> DataFrame:
    """Compute the status for each of the run's plants."""
    groups = parameter_table(rows.sparkSession, plant=run.plants)
    return status_rows(filter_plant(rows, run.plants), groups)


def packer_rows(rows: DataFrame, run: ReportRun) -> DataFrame:
    """Sum the planned quantity of today's departures per packer."""
    return sum_qty_by_packer(_filter_departed(rows, run))


def customer_rows(rows: DataFrame, run: ReportRun) -> DataFrame:
    """Aggregate today's departures from the run's plants per customer."""
    return join_customer_sums(_filter_departed(rows, run))


def join_customer_sums(departed: DataFrame) -> DataFrame:
    """Full outer join the bagged and bulk sums on plant and customer.

    The many-to-many join repeats quantities, so the result is for display and must not be summed.
    A fractional bagged sum becomes null and is logged as an error.
    """
    fractional_label = f"if({_IS_FRACTIONAL}, concat_ws(' / ', plant, customer_name, material, qty), NULL)"
    sums = measure(
        sum_qty_by_customer(departed),
        materials=F.expr("approx_count_distinct(material, 0.1)"),
        fractions=F.expr(f"count({fractional_label})"),
        example=F.expr(f"min({fractional_label})"),
    )
    if sums.facts["fractions"]:
        logger.error(
            "%(fractions)d bagged sums are not whole and are left blank, such as %(example)s",
            sums.facts,
        )
    join_keys = ("plant", "customer_name")
    bagged, bulk = (
        filter_division(sums.rows, division).selectExpr(
            *join_keys, f"material AS {side}_material", f"qty AS qty_{side}"
        )
        for side, division in (("bagged", BAGGED), ("bulk", BULK))
    )
    joined = fill_zero(
        salted_full_outer_join(bagged, bulk, join_keys, sums.facts["materials"]),
        ["qty_bagged"],
    )
    return joined.withColumn("qty_bagged", cast_exact_integer("qty_bagged"))


def fractional_bagged_sums(rows: DataFrame, run: ReportRun) -> DataFrame:
    """Return the non-integer bagged sums, which the customer table leaves blank."""
    return (
        sum_qty_by_customer(_filter_departed(rows, run))
        .where(_IS_FRACTIONAL)
        .drop("division")
    )


def _filter_departed(rows: DataFrame, run: ReportRun) -> DataFrame:
    return filter_plant(rows, run.plants).where("is_departed")


@dataclass(frozen=True)
class ReportTable:
    """Specification of how a report table is computed, sorted and displayed."""

    name: str
    heading: str
    compute: Callable[[DataFrame, ReportRun], DataFrame]
    order: Sequence[str]
    headers: Mapping[str, str]
    by: Sequence[str] = ("plant",)
    shows_zeros: bool = False

    @property
    def columns(self) -> list[str]:
        hidden_sort_keys = [key for key in self.order if key not in self.headers]
        return [*self.by, "row_no", *self.headers, *hidden_sort_keys]

    def build(self, shipments: DataFrame, run: ReportRun) -> DataFrame:
        """Build the table with typed columns and row numbers."""
        return order_report_rows(
            self.compute(filter_active(shipments, run), run), self.order, self.by
        )

    def display(self, table: DataFrame) -> DataFrame:
        """Format the table's display columns as text."""
        display_cols = list(self.headers)
        return blank_nulls(
            table if self.shows_zeros else blank_zeros(table, display_cols),
            display_cols,
        )


STATUS_CONSOLIDATED = ReportTable(
    name="status_consolidated",
    heading="Consolidated Dispatch Status",
    compute=consolidated_rows,
    order=("is_total", "material"),
    headers=STATUS_HEADERS,
    by=(),
)
STATUS_BY_PLANT = ReportTable(
    name="status_by_plant",
    heading="Dispatch Status",
    compute=plant_rows,
    order=("is_total", "material"),
    headers=STATUS_HEADERS,
)
CUSTOMER_DELIVERIES = ReportTable(
    name="customer_deliveries",
    heading="Customers",
    compute=customer_rows,
    order=("customer_name", "bagged_material", "bulk_material"),
    headers=CUSTOMER_HEADERS,
)
PACKER_OUTPUT = ReportTable(
    name="packer_output",
    heading="Packer",
    compute=packer_rows,
    order=("packer_id",),
    headers=PACKER_HEADERS,
    shows_zeros=True,
)

# In page order.
REPORT_TABLES = (
    STATUS_CONSOLIDATED,
    STATUS_BY_PLANT,
    CUSTOMER_DELIVERIES,
    PACKER_OUTPUT,
)


def build_validated_status(
    shipments: DataFrame, run: ReportRun, quarantine_store: Store
) -> DataFrame:
    """Build the consolidated status, quarantining the full rows that have a malformed timestamp."""

    def write_quarantine() -> None:
        with quarantine_store.commit() as commit:
            commit.replace(QUARANTINE, malformed(scan_lookback(shipments, run)))

    build_status = partial(STATUS_CONSOLIDATED.build, shipments, run)
    return run_concurrently(shipments.sparkSession, build_status, write_quarantine)[0]


def status_display(
    shipments: DataFrame, plants: DataFrame, run: ReportRun, with_headers: bool = False
) -> DataFrame:
    """Return the status of every plant in `plants`, including idle ones, formatted for display.

    If `with_headers` is true, the display columns are renamed to their report headers.
    """
    active_shipments = filter_active(shipments, run).join(plants, "plant", "semi")
    table = order_report_rows(
        status_rows(active_shipments, plants.select("plant")),
        STATUS_BY_PLANT.order,
        STATUS_BY_PLANT.by,
    )
    return (
        STATUS_BY_PLANT.display(table)
        .join(plants, "plant")
        .select("plant", "plant_label", "row_no", *STATUS_HEADERS)
        .withColumnsRenamed(STATUS_HEADERS if with_headers else {})
    )
