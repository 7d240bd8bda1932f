"""Compute all tables for a report run together and arrange them in sections."""

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarebook.functions.columns import exprs
from tarebook.operators.cohorts import filter_active
from tarebook.operators.display import (
    html_bodies,
    html_table,
    order_report_rows,
    table_start,
)
from tarebook.operators.sizing import Measured, checkpoint, measure
from tarebook.plans.tables import (
    REPORT_TABLES,
    STATUS_COUNTS,
    ReportTable,
    fractional_bagged_sums,
)
from tarebook.schema import project_shipments
from tarebook.settings import ReportRun
from tarebook.sources.tables import parameter_table

CELL_COLUMNS = tuple(
    f"cell_{n + 1}" for n in range(max(len(t.headers) for t in REPORT_TABLES))
)

_CELL_EXPRS = tuple(f"get(cells, {n})" for n in range(len(CELL_COLUMNS)))
# Only departures from the run's plants are reported at this granularity.
_DETAIL_COLUMNS = ("division", "customer_name", "packerid")
_SECTION_KEY = ("table_name", "section_no")


@dataclass(frozen=True)
class Report:
    """The results of a report run.

    Attributes:
        shipments: The pre-aggregated active shipments, from which all tables are derived.
        rows: The union of all tables' numbered rows, tagged with `table_name`.
    """

    run: ReportRun
    shipments: DataFrame
    rows: DataFrame

    def stored(self) -> "Report":
        """Return a copy with its rows checkpointed, for jobs that read them more than once."""
        return replace(self, rows=checkpoint(self.rows))

    def table(self, spec: ReportTable) -> DataFrame:
        """Return the typed rows of the given report table."""
        return self.rows.where(f"table_name = '{spec.name}'").selectExpr(*spec.columns)

    def errors(self) -> DataFrame:
        """Return the non-integer bagged sums, which the report leaves blank."""
        return fractional_bagged_sums(self.shipments, self.run)

    @property
    def cells(self) -> DataFrame:
        """Every row of the page as trimmed text; cells beyond a table's width are null."""
        aliased_exprs = (
            f"{expr} AS {name}" for expr, name in zip(_CELL_EXPRS, CELL_COLUMNS)
        )
        return self.rows.selectExpr("section_no", "row_no", *aliased_exprs)

    def outline(self, plants: DataFrame) -> DataFrame:
        """Return each section's number, heading and opening markup.

        The heading falls back to the plant code if the plant is missing from `plants`.
        """
        sections = _list_sections(self.run)
        return (
            parameter_table(
                plants.sparkSession,
                section_no=range(1, len(sections) + 1),
                plant=[plant for _, plant in sections],
                subject=[spec.heading for spec, _ in sections],
                start=[
                    table_start(list(spec.headers.values())) for spec, _ in sections
                ],
            )
            .join(plants, "plant", "left")
            .selectExpr(
                "section_no",
                "concat_ws(' ', coalesce(plant_label, plant), subject) AS heading",
                "start",
            )
        )

    def sections(self, plants: DataFrame) -> DataFrame:
        """Return one row per section, including empty ones, with its table rendered as HTML."""
        bodies = html_bodies(self.rows, _SECTION_KEY, _CELL_EXPRS)
        return (
            self.outline(plants)
            .join(bodies.hint("merge"), "section_no", "left")
            .select(
                "section_no",
                F.lit(self.run.title).alias("report_title"),
                "heading",
                F.expr("coalesce(row_count, 0) AS row_count"),
                html_table(F.col("start"), F.col("rows")).alias("html"),
            )
        )


def build_report(shipments: DataFrame, run: ReportRun) -> Report:
    """Compute every table in one pass over the shipments and number the rows in one sort."""
    return build_report_from_aggregates(
        preaggregate_shipments(filter_active(project_shipments(shipments), run), run),
        run,
    )


def preaggregate_shipments(
    flagged: DataFrame, run: ReportRun, *extra_keys: str, **metrics: Column
) -> Measured:
    """Aggregate shipments to the finest grain the report needs, with the row count as `trucks`."""
    is_itemised = F.col("is_departed") & F.col("plant").isin(*run.plants)
    detail_exprs = (
        f"if(is_itemised, {column}, NULL) AS {column}" for column in _DETAIL_COLUMNS
    )
    group_keys = (
        "plant",
        "material_description",
        *STATUS_COUNTS.values(),
        *extra_keys,
        *exprs(*detail_exprs),
    )
    sums = (
        f"sum({quantity}) AS {quantity}" for quantity in ("planned_qty", "net_weight")
    )
    grouped = flagged.withColumn("is_itemised", is_itemised).groupBy(*group_keys)
    return measure(
        grouped.agg(*exprs("count(*) AS trucks", *sums)),
        materials=F.expr("approx_count_distinct(material_description, 0.1)"),
        itemised=F.count("customer_name"),
        **metrics,
    )


def build_report_from_aggregates(shipments: Measured, run: ReportRun) -> Report:
    """Build the report from active shipments aggregated by `preaggregate_shipments`."""
    all_rows = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            _with_section_cells(spec.compute(shipments.rows, run), spec, run)
            for spec in REPORT_TABLES
        ),
    )
    # Each table's rows are null in the other tables' sort keys, so one key list sorts them all.
    sort_keys = list(dict.fromkeys(key for spec in REPORT_TABLES for key in spec.order))
    max_pairs = shipments.facts["itemised"] * shipments.facts["materials"]
    max_rows = max(max_pairs, shipments.count + 1)
    return Report(
        run,
        shipments.rows,
        order_report_rows(all_rows, sort_keys, _SECTION_KEY, max_rows),
    )


def _list_sections(run: ReportRun) -> list[tuple[ReportTable, str | None]]:
    return [
        (spec, plant)
        for spec in REPORT_TABLES
        for plant in (run.plants if spec.by else [None])
    ]


def _with_section_cells(
    table: DataFrame, spec: ReportTable, run: ReportRun
) -> DataFrame:
    """Add each row's section key and its display-formatted `cells`."""
    section_offset = [section_spec for section_spec, _ in _list_sections(run)].index(
        spec
    )
    position = (
        F.array_position(F.lit(list(run.plants)), F.col("plant"))
        if spec.by
        else F.lit(1)
    )
    cell_exprs = ", ".join(f"trim({name})" for name in spec.headers)
    return spec.display(table.selectExpr("*", "struct(*) AS typed")).select(
        "typed.*",
        *exprs(f"array({cell_exprs}) AS cells", f"'{spec.name}' AS table_name"),
        (position + section_offset).cast("int").alias("section_no"),
    )
