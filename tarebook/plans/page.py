"""Publish the report as an HTML status page and paginated customer tables."""

import logging
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarebook.functions.columns import exprs
from tarebook.functions.text import escape_html
from tarebook.operators.cohorts import (
    IS_ACTIVE,
    cohort_flags,
    filter_departed_today,
    in_lookback,
    filter_recent,
)
from tarebook.operators.display import (
    TABLE_END,
    html_row,
    html_rows,
    html_table,
    order_report_rows,
    table_start,
)
from tarebook.operators.lifecycle import IS_MALFORMED, MALFORMED_STEPS, with_timestamps
from tarebook.operators.sizing import Measured
from tarebook.plans.report import (
    CELL_COLUMNS,
    Report,
    build_report_from_aggregates,
    preaggregate_shipments,
)
from tarebook.plans.tables import CUSTOMER_DELIVERIES, join_customer_sums
from tarebook.schema import FIELDS
from tarebook.session import run_concurrently
from tarebook.settings import ReportRun
from tarebook.sources.feed import KEY_PREFIX, decode_responses
from tarebook.sources.files import Location, publish_lines, write_files
from tarebook.sources.landing import read_landed
from tarebook.sources.layout import QUARANTINE, REJECTED_RESPONSES
from tarebook.sources.store import Store, Table

logger = logging.getLogger(__name__)

FRACTIONAL_SUMS = Table("fractional_bagged_sums")

_EDITION = re.compile(r"\d{8}-\d{4}-[0-9a-f]{8,12}")

# The byte-order mark lets desktop mail and office programs recognise the page as UTF-8.
_PAGE_START = """\N{BYTE ORDER MARK}<!DOCTYPE html>
<html lang="en">
<head>
<meta charset="utf-8">
<title>{title}</title>
<style>
body {{ font-family: sans-serif; max-width: 70rem; margin: 2rem auto; }}
table {{ border-spacing: 0; inline-size: 100%; }}
th, td {{ border-bottom: thin solid silver; padding: 0.4em 0.8em; text-align: start; }}
thead {{ background: gainsboro; position: sticky; top: 0; }}
</style>
</head>
<body>
<h1>{title}</h1>
"""
_PAGE_END = "</body>\n</html>\n"


class BadFetchError(RuntimeError):
    """Raised when a fetch fails validation in strict mode."""


def publish_report_from_feed(
    spark: SparkSession,
    landing_dir: str,
    page_path: str,
    run: ReportRun,
    plants: DataFrame,
    key_prefix: str = KEY_PREFIX,
    strict: bool = False,
) -> Report:
    """Build and publish the status page from a directory of landed responses.

    Rejected responses, records with a malformed timestamp and fractional bagged sums are
    quarantined for follow-up in the store `<page_path>.faults`.

    Args:
        landing_dir: Directory of JSON files, one per response.
        page_path: Path of the HTML file to write or replace.
        run: Report time, lookback and plants.
        plants: Lookup table of `plant` and `plant_label`, used for the headings.
        key_prefix: Prefix of the field names in the feed.
        strict: If true, any such error or an empty fetch raises `BadFetchError` and leaves the
            page unchanged. Otherwise the page is built from the valid data.
    """
    aggregates = _aggregate_fetch(read_landed(spark, landing_dir), run, key_prefix)
    if aggregates.facts["rejected"]:
        logger.warning("%d feed responses were rejected", aggregates.facts["rejected"])
    report = build_report_from_aggregates(
        aggregates.where("rejection IS NULL AND malformed IS NULL"), run
    )

    def extract_invalid_rows(column: str) -> DataFrame:
        invalid = aggregates.rows.where(f"{column} IS NOT NULL")
        return invalid.selectExpr(f"inline(array_repeat({column}, int(trucks)))")

    def write_quarantine() -> None:
        with Store(spark, f"{page_path}.faults").commit() as commit:
            commit.replace(REJECTED_RESPONSES, extract_invalid_rows("rejection"))
            commit.replace(QUARANTINE, extract_invalid_rows("malformed"))
            commit.replace(FRACTIONAL_SUMS, report.errors())

    def publish() -> Report:
        if strict:
            _raise_on_faults(aggregates.facts, report)
        checkpointed = report.stored()
        publish_page(checkpointed, plants, page_path)
        return checkpointed

    return run_concurrently(spark, publish, write_quarantine)[0]


def _aggregate_fetch(responses: DataFrame, run: ReportRun, key_prefix: str) -> Measured:
    """Parse responses once and pre-aggregate them, retaining full rows only for invalid data."""
    record_fields = ", ".join(["response_id", "record_no", *FIELDS, MALFORMED_STEPS])
    flags = {name: flag & in_lookback(run) for name, flag in cohort_flags(run).items()}
    flagged = with_timestamps(decode_responses(responses, key_prefix)).withColumns(
        {
            "malformed": F.expr(f"if({IS_MALFORMED}, struct({record_fields}), NULL)"),
            "is_record": F.expr("record_no IS NOT NULL"),
            **flags,
        }
    )
    metrics = {
        "rejected": F.count("rejection"),
        "malformed": F.count("malformed"),
        "records": F.count_if("is_record"),
    }
    aggregates = preaggregate_shipments(
        flagged, run, "rejection", "malformed", "is_record", **metrics
    )
    return aggregates.where(
        f"{IS_ACTIVE} OR rejection IS NOT NULL OR malformed IS NOT NULL"
    )


def _raise_on_faults(counts: Mapping[str, int], report: Report) -> None:
    checks = {
        "rejected responses": counts["rejected"],
        "no records": not counts["records"],
        "malformed times": counts["malformed"],
        "fractional bagged sums": not report.errors().isEmpty(),
    }
    if failures := [name for name, failed in checks.items() if failed]:
        raise BadFetchError(
            f"The fetch has {' and '.join(failures)}, so the page was left as it was"
        )


def publish_page(report: Report, plants: DataFrame, path: str) -> None:
    """Write the page line by line from the executors, so that no table is ever held in memory."""
    heading = F.format_string("<h2>%s</h2>\n%s", escape_html("heading"), "start")
    section_markup = report.outline(plants).select(
        "section_no",
        F.stack(F.lit(2), F.lit(0), heading, F.lit(2), F.lit(TABLE_END)).alias(
            "part", "line"
        ),
    )
    rows = report.cells.select(
        "section_no",
        F.lit(1).alias("part"),
        "row_no",
        html_row(CELL_COLUMNS).alias("line"),
    )
    lines = rows.unionByName(section_markup, allowMissingColumns=True)
    publish_lines(
        lines.orderBy("section_no", "part", "row_no").select("line"),
        path,
        head=_PAGE_START.format(title=report.run.title),
        tail=_PAGE_END,
    )


def customer_pages(
    shipments: DataFrame, plants: DataFrame, run: ReportRun, page_size: int = 50
) -> DataFrame:
    """Paginate the customer table of each plant in `plants`; an idle plant gets one empty page."""
    spec = CUSTOMER_DELIVERIES
    departed = filter_departed_today(filter_recent(shipments, run), run).join(
        plants, "plant", "semi"
    )
    rows = spec.display(
        order_report_rows(join_customer_sums(departed), spec.order, spec.by)
    )
    paginated = rows.selectExpr(
        "*",
        f"int((row_no - 1) DIV {page_size} + 1) AS page_no",
        f"(row_no - 1) % {page_size} + 1 AS line_no",
    )
    opening_html = F.lit(table_start(list(spec.headers.values())))
    return (
        paginated.unionByName(
            plants.selectExpr("plant", "1 AS page_no"), allowMissingColumns=True
        )
        .groupBy("plant", "page_no")
        .agg(
            *exprs(
                "count(row_no) AS row_count",
                "min_by(customer_name, row_no) AS first_customer",
                "max_by(customer_name, row_no) AS last_customer",
            ),
            html_table(opening_html, html_rows(list(spec.headers), "line_no")).alias(
                "html"
            ),
        )
    )


def publish_customer_pages(pages: DataFrame, output_dir: str, run: ReportRun) -> str:
    """Write pages to a new version directory, point `index.html` at it and return its path.

    Each version holds the pages of a single run, so readers never see a stale or missing page.
    Earlier versions are then removed; those of other runs are archived in `<output_dir>.retired`.
    """
    root = Location(pages.sparkSession, output_dir)
    version = str(root.new_folder(f"{run.as_of:%Y%m%d-%H%M}")).rpartition("/")[2]
    head = _PAGE_START.format(title=run.title)
    page_files = pages.withColumn(
        "name",
        F.expr("format_string('plant=%s/page-%06d.html', url_encode(plant), page_no)"),
    )
    content = F.concat(F.lit(head), "html", F.lit("\n" + _PAGE_END))
    write_files(page_files.withColumn("content", content), f"{output_dir}/{version}")

    link = F.format_string(
        f'<p><a href="{version}/%s">Plant %s, page %d</a> %s</p>',
        F.expr("replace(name, '%', '%25')"),
        escape_html("plant"),
        "page_no",
        escape_html("concat_ws(' to ', first_customer, last_customer)"),
    )
    index = page_files.orderBy("plant", "page_no").select(link)
    publish_lines(index, f"{output_dir}/index.html", head=head, tail=_PAGE_END)
    for name in set(filter(_EDITION.fullmatch, root.names())) - {version}:
        (root / name).retire(Location(pages.sparkSession, f"{root}.retired/{name}"))
    return f"{output_dir}/{version}"
