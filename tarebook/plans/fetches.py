"""Run the report per fetch, keeping the last valid page when a fetch fails validation."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarebook.functions.columns import exprs, all_not_null
from tarebook.functions.numbers import sum_quantity
from tarebook.functions.times import clock, is_report_day, lookback_cutoff
from tarebook.operators.lifecycle import IS_MALFORMED, with_timestamps
from tarebook.operators.ordering import in_order, previous_non_null, row_number
from tarebook.operators.sizing import Measured, measure
from tarebook.plans.page import publish_page
from tarebook.plans.report import build_report
from tarebook.plans.tables import STATUS_COUNTS, STATUS_METRICS
from tarebook.schema import BAGGED
from tarebook.settings import FETCHED_RUN, ReportRun
from tarebook.sources.feed import KEY_PREFIX, decode_responses, feed_records
from tarebook.sources.landing import read_fetches
from tarebook.sources.store import Store, Table

logger = logging.getLogger(__name__)

RUN_LOG = Table("run_log", sort_by=("fetched_at",))

# Uniquely identifies a run and doubles as the sort key.
_RUN_KEY = ("fetched_at", "response_id", "file_name")
_IS_PUBLISHED = "outcome = 'published'"


@dataclass(frozen=True)
class PublishResult:
    """The full run log, and whether any fetch in this batch passed validation."""

    log: DataFrame
    succeeded: bool


def publish_last_good(
    spark: SparkSession,
    landing_dir: str,
    page_path: str,
    plants: DataFrame,
    key_prefix: str = KEY_PREFIX,
    scope: ReportRun = FETCHED_RUN,
) -> PublishResult:
    """Publish the latest valid fetch, treating each landed response as one run's full input.

    The store `<page_path>.runs` logs each run's `outcome` and the state after it: the published
    response, its consolidated total, and the number of consecutive failed runs. Reprocessing a run
    upserts its log row. If no fetch is valid, or a later one is already published, the page is
    left untouched.

    Args:
        landing_dir: Directory of JSON files. `read_fetches` determines their fetch times.
        page_path: Path of the HTML file to write or replace.
        plants: Lookup table of `plant` and `plant_label`, used for the headings.
        key_prefix: Prefix of the field names in the feed.
        scope: Lookback, plants and day-matching rule for all runs. Each run's `as_of` is its
            fetch time.
    """
    fetches = read_fetches(spark, landing_dir)
    store = Store(spark, f"{page_path}.runs")
    runs = _union_with_run_log(validate_fetches(fetches, scope, key_prefix), store)
    latest = runs.rows.where(_IS_PUBLISHED).orderBy(*map(F.desc, _RUN_KEY)).first()
    if latest and latest.is_new:
        file_fetches = fetches.where(F.col("file_name") == latest.file_name)
        records = feed_records(
            file_fetches.where(f"fetched_at = {clock(latest.fetched_at)}"), key_prefix
        )
        publish_page(
            build_report(records, replace(scope, as_of=latest.fetched_at)),
            plants,
            page_path,
        )
    with store.commit() as commit:
        commit.replace(RUN_LOG, _with_last_published(runs))
    if not runs.facts["good"]:
        logger.error(
            "No fetch in %s was good, so the page was left as it was", landing_dir
        )
    return PublishResult(store.read(RUN_LOG), runs.facts["good"] > 0)


def validate_fetches(
    fetches: DataFrame, scope: ReportRun, key_prefix: str = KEY_PREFIX
) -> DataFrame:
    """Compute the `outcome` and consolidated total of every fetch in a single pass."""
    today = "date(fetched_at)"
    is_counted = all_not_null("material_description") & (
        F.col("planning_date") >= lookback_cutoff("fetched_at", scope.history)
    )
    cohorts = {
        "is_waiting": F.expr("weighin_datetime IS NULL"),
        "is_inside": is_report_day("weighin_datetime", today, scope.day_match),
        "is_departed": is_report_day("weighout_datetime", today, scope.day_match),
    }
    is_reported_bagged = F.col("plant").isin(*scope.plants) & F.expr(
        f"is_departed AND division = '{BAGGED}' AND customer_name IS NOT NULL"
    )
    bagged_key = F.when(
        is_reported_bagged, F.struct("plant", "customer_name", "material_description")
    )
    outcome = """
        CASE WHEN any(is_rejected) THEN 'rejected'
             WHEN sum(records) = 0 THEN 'empty'
             WHEN any(is_malformed) THEN 'malformed_time'
             WHEN any(bagged_sum IS NOT NULL AND planned % 1 <> 0) THEN 'fractional_bagged'
             ELSE 'published' END AS outcome"""
    return (
        with_timestamps(decode_responses(fetches, key_prefix, _RUN_KEY))
        .withColumns({name: is_counted & flag for name, flag in cohorts.items()})
        .groupBy(*_RUN_KEY, bagged_key.alias("bagged_sum"))
        .agg(
            sum_quantity("planned_qty", "is_waiting").alias("qty"),
            *exprs(
                "any(rejection IS NOT NULL) AS is_rejected",
                f"any({IS_MALFORMED}) AS is_malformed",
                "count(record_no) AS records",
                "sum(planned_qty) AS planned",
                *(
                    f"count_if({flag}) AS {name}"
                    for name, flag in STATUS_COUNTS.items()
                ),
            ),
        )
        .groupBy(*_RUN_KEY)
        .agg(
            F.expr(outcome),
            sum_quantity("qty").alias("qty"),
            *exprs(*(f"sum({name}) AS {name}" for name in STATUS_COUNTS)),
        )
    )


def _union_with_run_log(new_runs: DataFrame, store: Store) -> Measured:
    """Merge new and logged runs by key, preferring new ones. `good` counts the valid new runs."""
    # A published run's logged totals are its own, and the totals of other runs are never used.
    logged_runs = store.read(RUN_LOG, like=new_runs).selectExpr(
        *new_runs.columns, "false AS is_new"
    )
    result_fields = ", ".join(["outcome", *STATUS_METRICS, "is_new"])
    runs = (
        logged_runs.union(new_runs.selectExpr("*", "true"))
        .groupBy(*_RUN_KEY)
        .agg(F.expr(f"max_by(struct({result_fields}), is_new) AS result"))
        .select(*_RUN_KEY, "result.*")
    )
    return measure(runs, good=F.expr(f"count_if(is_new AND {_IS_PUBLISHED})"))


def _with_last_published(runs: Measured) -> DataFrame:
    numbered = in_order(runs.rows, [], _RUN_KEY, runs.count, run_no=row_number())
    published_expr = f"if({_IS_PUBLISHED}, struct(run_no, response_id, {', '.join(STATUS_METRICS)}), NULL)"
    return (
        in_order(
            numbered, [], _RUN_KEY, runs.count, before=previous_non_null(published_expr)
        )
        .withColumn("shown", F.expr(f"coalesce({published_expr}, before)"))
        .selectExpr(
            *_RUN_KEY,
            "outcome",
            "shown.response_id AS shown_response_id",
            "run_no - coalesce(shown.run_no, 0) AS failed_runs",
            *(f"shown.{metric}" for metric in STATUS_METRICS),
        )
    )
