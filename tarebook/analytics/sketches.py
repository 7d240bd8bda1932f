"""Sketch-based approximate aggregations and deterministic sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.functions.columns import exprs, all_non_empty, all_not_null
from tarebook.functions.times import seconds_between
from tarebook.operators.lifecycle import departures, filter_well_formed
from tarebook.operators.sizing import checkpoint
from tarebook.sources.store import Store, Table

DAILY_SKETCHES = Table("daily_sketches", sort_by=("departure_date",))

# 2^14 hashes per sketch: exact below that cardinality, with a 0.8% standard error above it.
_SKETCH_LG_NOM_ENTRIES = 14
_PERCENTILE_ACCURACY = 2000
_COUNTERS_PER_REPORTED_ITEM = 16


def store_daily_sketches(shipments: DataFrame, store: Store) -> None:
    """Store departure counts and theta sketches of trucks and customers per plant and day.

    Theta sketches retain the smallest hashes, so row order and duplicates do not affect them.
    """
    sketches = (
        departures(shipments.where(all_not_null("plant")))
        .groupBy("plant", "departure_date")
        .agg(
            *exprs(
                "count(*) AS departures",
                f"theta_sketch_agg(nullif(truck_number, ''), {_SKETCH_LG_NOM_ENTRIES}) AS trucks",
                f"theta_sketch_agg(nullif(customer_no, ''), {_SKETCH_LG_NOM_ENTRIES}) AS customers",
            )
        )
    )
    with store.commit() as commit:
        commit.replace(DAILY_SKETCHES, sketches)


def estimate_active_fleet(store: Store, window_days: int = 7) -> DataFrame:
    """Estimate rolling distinct truck and customer counts per plant using only stored sketches."""
    estimate_exprs = (
        f"theta_sketch_estimate(theta_union_agg({column}, {_SKETCH_LG_NOM_ENTRIES})) AS {column}_{window_days}_days"
        for column in ("trucks", "customers")
    )
    return (
        store.read(DAILY_SKETCHES)
        .selectExpr("*", f"explode(sequence(0, {window_days - 1})) AS age")
        .groupBy("plant", F.expr("departure_date + age AS departure_date"))
        .agg(
            *exprs(
                "sum(departures) FILTER (WHERE age = 0) AS departures", *estimate_exprs
            )
        )
        .where("departures IS NOT NULL")
    )


def estimate_wait_percentiles(shipments: DataFrame) -> DataFrame:
    """Estimate wait time percentiles per plant and planning hour, with at most 0.05% rank error."""
    percentiles = (50, 90, 99)
    wait_seconds = seconds_between("planning_datetime", "weighin_datetime")
    quantiles = F.percentile_approx(
        wait_seconds, [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        filter_well_formed(shipments.where(all_not_null("plant")))
        .where("weighin_datetime >= planning_datetime")
        .groupBy("plant", F.expr("hour(planning_datetime) AS planning_hour"))
        .agg(F.expr("count(*) AS waits"), quantiles.alias("quantiles"))
        .withColumns(
            {
                f"p{p}_seconds": F.expr(f"quantiles[{i}]")
                for i, p in enumerate(percentiles)
            }
        )
        .drop("quantiles")
    )


def find_frequent_customers(shipments: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find customers that account for at least `min_share` of a plant's rows.

    Builds a frequent-items sketch per plant in a single pass. The threshold is set 25% below
    `min_share`, a margin well above the sketch error, so there are no false negatives.
    Customers slightly below `min_share` may also be returned.
    """
    threshold = 0.75 * min_share
    k = int(1 / threshold) + 1
    top_k_expr = f"approx_top_k(customer_no, {k}, {k * _COUNTERS_PER_REPORTED_ITEM})"
    return (
        shipments.where(all_not_null("plant") & all_non_empty("customer_no"))
        .groupBy("plant")
        .agg(*exprs("count(*) AS plant_rows", f"{top_k_expr} AS heaviest"))
        .selectExpr(
            "plant", "inline(heaviest) AS (customer_no, estimated_rows)", "plant_rows"
        )
        .where(f"estimated_rows >= plant_rows * {threshold}D")
    )


def weighing_audit_sample(
    shipments: DataFrame, sample_size: int = 5, seed: str = "audit:"
) -> DataFrame:
    """Deterministically sample up to `sample_size` departed shipments per plant and day.

    Shipments are ranked by a seeded hash of the shipment number. Each task applies the limit
    before the shuffle, so a large stratum is never sorted in a single task.
    """
    stratum_keys = ["plant", "departure_date"]
    population = checkpoint(
        departures(
            shipments.where(all_not_null("plant") & all_non_empty("shipment_no"))
        )
        .select(*stratum_keys, "shipment_no")
        .distinct()
    )
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(stratum_keys)} ORDER BY digest) AS draw_no"
    return (
        population.withColumn(
            "digest", F.sha2(F.concat(F.lit(seed), "shipment_no"), 256)
        )
        .selectExpr(*stratum_keys, row_number_expr, "shipment_no")
        .where(f"draw_no <= {sample_size}")
        .join(
            population.groupBy(*stratum_keys).agg(F.expr("count(*) AS stratum_size")),
            stratum_keys,
        )
        .withColumn(
            "sample_weight",
            F.expr(f"stratum_size / least(stratum_size, {sample_size})"),
        )
    )
