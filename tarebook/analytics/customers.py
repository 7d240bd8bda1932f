"""Customer analytics: delivery volumes, segmentation, retention and entity resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.functions.columns import all_non_empty
from tarebook.functions.numbers import DELIVERED_QTY, safe_divide, sum_quantity
from tarebook.functions.text import normalise_name
from tarebook.functions.times import month_start, week_start
from tarebook.operators.cohorts import filter_division
from tarebook.operators.components import linked_groups
from tarebook.operators.joins import skew_aware_join
from tarebook.operators.lifecycle import departures
from tarebook.operators.ordering import group_sum, in_order, row_number, running_sum
from tarebook.operators.similarity import find_similar_pairs
from tarebook.operators.sizing import checkpoint, measure
from tarebook.operators.totals import grouped
from tarebook.schema import BAGGED, BULK


def get_deliveries(shipments: DataFrame) -> DataFrame:
    """Return bagged and bulk departures, with the report's delivered quantity as `qty`."""
    deliveries = departures(filter_division(shipments, BAGGED, BULK))
    return deliveries.withColumn("qty", F.expr(DELIVERED_QTY))


def customer_daily_totals(shipments: DataFrame) -> DataFrame:
    """Aggregate deliveries by day, plant, customer, division and material.

    Unlike those in the report's table, these totals are additive.
    """
    group_keys = ("departure_date", "plant", "customer_name", "division", "material")
    return grouped(get_deliveries(shipments), *group_keys).agg(
        F.expr("count(*) AS trucks"),
        sum_quantity("qty").alias("qty"),
        F.expr("count_if(qty IS NULL) AS trucks_without_qty"),
    )


def top_customers(shipments: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` customers by volume per plant, division and month, including ties.

    Spark applies the rank limit in each task before the shuffle, so no single task has to rank
    all of a plant's customers.
    """
    partition_keys = ("plant", "division", "month_start")
    rank_expr = f"rank() OVER (PARTITION BY {', '.join(partition_keys)} ORDER BY qty DESC) AS customer_rank"
    deliveries = get_deliveries(shipments).withColumn(
        "month_start", month_start("departure_date")
    )
    return (
        grouped(deliveries, *partition_keys, "customer_name")
        .agg(F.expr("count(*) AS trucks"), sum_quantity("qty").alias("qty"))
        .selectExpr(*partition_keys, "customer_name", rank_expr, "trucks", "qty")
        .where(f"customer_rank <= {top_n}")
    )


def customer_abc_classes(
    shipments: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign ABC classes per division by the cumulative volume share of higher-ranked customers."""
    volumes = (
        get_deliveries(shipments.where(all_non_empty("customer_no")))
        .groupBy("division", "customer_no")
        .agg(sum_quantity("qty").alias("qty"))
        .where("qty > 0")
    )
    abc_class_expr = f"""
        CASE WHEN (through - qty) * 100 < total * {a_percent} THEN 'A'
             WHEN (through - qty) * 100 < total * {b_percent} THEN 'B'
             ELSE 'C' END AS abc_class"""
    return in_order(
        volumes,
        ["division"],
        ["-qty", "customer_no"],
        row_no=row_number(),
        through=running_sum("qty"),
        total=group_sum("qty"),
    ).select(
        "division",
        "customer_no",
        "row_no",
        "qty",
        safe_divide("through", "total").alias("cumulative_share"),
        F.expr(abc_class_expr),
    )


def customer_weekly_retention(shipments: DataFrame) -> DataFrame:
    """Compute weekly customer retention, with cohorts defined by the week of first departure."""
    return (
        departures(shipments.where(all_non_empty("customer_no")))
        .groupBy("customer_no")
        # The set size is bounded by the number of calendar weeks, regardless of shipment count.
        .agg(F.collect_set(week_start("departure_date")).alias("weeks"))
        .selectExpr("array_min(weeks) AS cohort_week", "weeks")
        .selectExpr("cohort_week", "explode(weeks) AS week")
        .groupBy(
            "cohort_week",
            F.expr("int(datediff(week, cohort_week) DIV 7) AS weeks_later"),
        )
        .agg(F.expr("count(*) AS active_customers"))
        .withColumn(
            "cohort_size",
            F.expr("max(active_customers) OVER (PARTITION BY cohort_week)"),
        )
        .withColumn("retention", safe_divide("active_customers", "cohort_size"))
    )


def customer_name_near_matches(shipments: DataFrame) -> DataFrame:
    """Find all customer name pairs within an edit distance of two, ignoring case and spacing."""
    names = measure(
        shipments.groupBy("customer_name")
        .count()
        .select(
            normalise_name("customer_name").alias("text"),
            F.expr("struct(*) AS spelling"),
        )
    ).where("text <> ''")
    duplicate_names = names.rows.groupBy("text").count().where("count > 1")
    pairs = checkpoint(
        find_similar_pairs(names.rows).union(
            duplicate_names.selectExpr("text", "text", "0")
        )
    )
    pairs = skew_aware_join(
        pairs, names.select(text_a="text", a="spelling"), ["text_a"]
    )
    pairs = skew_aware_join(
        pairs, names.select(text_b="text", b="spelling"), ["text_b"]
    )
    return pairs.where("edits > 0 OR a < b").selectExpr(
        "least(a, b).customer_name AS name_a",
        "greatest(a, b).customer_name AS name_b",
        "edits",
        "least(a, b).count AS rows_a",
        "greatest(a, b).count AS rows_b",
    )


def customer_identity_groups(shipments: DataFrame) -> DataFrame:
    """Group customer numbers into connected components linked by shared names."""
    edges = shipments.where(
        all_non_empty("customer_no", "trim(customer_name)")
    ).selectExpr("customer_no AS member", "lower(trim(customer_name)) AS link")
    return linked_groups(edges).selectExpr(
        "member AS customer_no",
        "group_id",
        "members AS group_numbers",
        "links AS group_names",
    )
