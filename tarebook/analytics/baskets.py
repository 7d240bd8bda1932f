"""Market basket analysis of materials that are ordered together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.functions.columns import all_non_empty
from tarebook.functions.times import week_start
from tarebook.operators.joins import skew_aware_join
from tarebook.operators.lifecycle import filter_well_formed
from tarebook.operators.ordering import group_sum, in_order, row_number
from tarebook.operators.sizing import measure
from tarebook.session import shuffle_partitions

_BASKET_KEYS = ("customer_no", "week")
_ITEMS_PER_CHUNK = 256


def compute_material_pairs(shipments: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Compute confidence and lift for material pairs planned for the same customer and week."""
    basket_items = (
        filter_well_formed(shipments.where(all_non_empty("customer_no", "material_no")))
        .where("planning_datetime IS NOT NULL")
        .select(
            "customer_no", week_start("planning_datetime").alias("week"), "material_no"
        )
        .distinct()
    )
    indexed_items = measure(
        in_order(
            basket_items,
            _BASKET_KEYS,
            ["material_no"],
            place=row_number(),
            size=group_sum("1"),
        ),
        baskets=F.expr("count_if(place = 1)"),
    )
    # Prune infrequent materials first: a pair's support cannot exceed that of either material.
    frequent_items = measure(
        indexed_items.rows.groupBy("material_no")
        .count()
        .where(f"count >= {min_baskets}")
    )
    candidates = skew_aware_join(
        indexed_items.rows.where("size > 1"), frequent_items, ["material_no"], "semi"
    )
    pairs = (
        _count_cooccurrences(candidates)
        .where(f"baskets >= {min_baskets}")
        .selectExpr("stack(2, a, b, b, a) AS (material_a, material_b)", "baskets")
    )
    pairs = skew_aware_join(
        pairs,
        frequent_items.select(material_a="material_no", with_a="count"),
        ["material_a"],
    )
    pairs = skew_aware_join(
        pairs,
        frequent_items.select(material_b="material_no", with_b="count"),
        ["material_b"],
    )
    return pairs.selectExpr(
        "material_a",
        "material_b",
        "baskets",
        "baskets / with_a AS confidence",
        f"confidence * {indexed_items.facts['baskets']} / with_b AS lift",
    )


def _count_cooccurrences(items: DataFrame) -> DataFrame:
    """Count the baskets containing each material pair `(a, b)`, where `a < b`.

    Baskets are split into chunks of bounded size and processed as chunk pairs, which distributes
    very large baskets across tasks. Most chunk pairs are duplicates, so they are grouped and
    exploded only once, directly into a partial aggregation.
    """
    chunks = items.groupBy(
        *_BASKET_KEYS,
        F.expr(f"(place - 1) DIV {_ITEMS_PER_CHUNK} AS chunk"),
        F.expr(f"(size - 1) DIV {_ITEMS_PER_CHUNK} AS last_chunk"),
    ).agg(F.expr("sort_array(collect_list(material_no)) AS materials"))
    chunk_pairs = (
        chunks.selectExpr("*", "explode(sequence(0, last_chunk)) AS other")
        .groupBy(
            *_BASKET_KEYS,
            F.expr("least(chunk, other)"),
            F.expr("greatest(chunk, other)"),
        )
        .agg(
            F.expr("max(materials) FILTER (WHERE chunk <= other) AS lower"),
            F.expr("max(materials) FILTER (WHERE chunk >= other) AS upper"),
        )
    )
    return (
        chunk_pairs.groupBy("lower", "upper")
        .count()
        # Chunk pairs are small but expensive to explode, so stop AQE from coalescing partitions.
        .repartition(shuffle_partitions(items.sparkSession), "lower", "upper")
        .selectExpr("explode(lower) AS a", "upper", "count")
        .selectExpr("a", "explode(upper) AS b", "count")
        .where("a < b")
        .groupBy("a", "b")
        .agg(F.expr("sum(count) AS baskets"))
    )
