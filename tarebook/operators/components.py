"""Connected components by iterative graph contraction.

Each node merges into the node with the smallest hash among itself and its neighbours. This removes
a constant fraction of the nodes per iteration regardless of path length. It needs only grouped
minima and lookups, so high-degree nodes are not a bottleneck (Łącki, Mirrokni and Włodarczyk,
"Connected Components at Scale via Local Contractions", 2018).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.functions.columns import exprs
from tarebook.operators.joins import skew_aware_join
from tarebook.operators.sizing import Measured, checkpoint, measure


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return `(node, component)` labels for the undirected graph with edges `(a, b)`.

    Each component is identified by one of its nodes. Isolated nodes are omitted.
    """
    graph = _deduplicate_edges(edges_df)
    leader_mappings = []
    while graph.count or not leader_mappings:
        leader_mappings.append(_pick_leaders(graph.rows, seed=len(leader_mappings)))
        graph = _contract_edges(graph.rows, leader_mappings[-1])

    components_df = leader_mappings.pop().rows.withColumnRenamed("leader", "component")
    for leaders in reversed(leader_mappings):
        leader_components_df = components_df.withColumnRenamed("node", "leader")
        components_df = skew_aware_join(
            leaders.rows, leader_components_df, ["leader"], "left"
        ).selectExpr("node", "coalesce(component, leader) AS component")
    return components_df


def linked_groups(pairs_df: DataFrame) -> DataFrame:
    """Group the members in `(member, link)` rows that share a link, directly or transitively.

    Both columns are strings, and a null link connects no members. Returns one row per member with
    `group_id` (the smallest member) and the group's counts of `members`, `links` and input `rows`.
    """
    edges_df = checkpoint(
        pairs_df.groupBy(
            *exprs("concat('m', member) AS a", "concat('l', link) AS b")
        ).count()
    )
    nodes_df = (
        edges_df.selectExpr("stack(2, a, count, b, 0L) AS (node, rows)")
        .where("node IS NOT NULL")
        .groupBy("node")
        .agg(F.expr("sum(rows) AS rows"))
    )
    labelled_df = skew_aware_join(
        nodes_df, connected_components(edges_df), ["node"], "left"
    ).selectExpr(
        "if(startswith(node, 'm'), substr(node, 2), NULL) AS member",
        "coalesce(component, node) AS component",
        "rows",
    )
    groups_df = labelled_df.groupBy("component").agg(
        *exprs(
            "min(member) AS group_id",
            "count(member) AS members",
            "count_if(member IS NULL) AS links",
            "sum(rows) AS rows",
        )
    )
    members_df = labelled_df.where("member IS NOT NULL").drop("rows")
    return skew_aware_join(members_df, groups_df, ["component"]).drop("component")


def _deduplicate_edges(edges_df: DataFrame) -> Measured:
    normalized_df = edges_df.where("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return measure(normalized_df.distinct()).compact()


def _pick_leaders(edges_df: DataFrame, seed: int) -> Measured:
    candidates_df = edges_df.selectExpr(
        "explode(array(a, b)) AS node",
        f"if(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b) AS offer",
    )
    leader = F.expr(f"min_by(offer, xxhash64({seed}, offer)) AS leader")
    return measure(candidates_df.groupBy("node").agg(leader)).compact()


def _contract_edges(edges_df: DataFrame, leaders: Measured) -> Measured:
    for endpoint in ("a", "b"):
        joined_df = skew_aware_join(
            edges_df.withColumnRenamed(endpoint, "node"), leaders, ["node"]
        )
        edges_df = joined_df.drop("node").withColumnRenamed("leader", endpoint)
    return _deduplicate_edges(edges_df)
