"""Weighbridge bias estimation for each plant."""

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.analytics.trucks import get_tare_weighings
from tarebook.functions.columns import exprs, all_not_null
from tarebook.operators.components import connected_components
from tarebook.operators.joins import skew_aware_join
from tarebook.operators.sizing import checkpoint, measure

_CONVERGENCE_PARAMS = {"maxIter": 2**31 - 1, "tol": 0.0}


def weighbridge_bias(shipments: DataFrame, reference_plant: str = "1000") -> DataFrame:
    """Estimate each scale's offset relative to `reference_plant` by least squares.

    A tare reading is modelled as the truck's weight plus the scale's offset. The offset is null
    for plants not connected to the reference plant through a chain of shared trucks.
    """
    truck_plant_df = checkpoint(
        get_tare_weighings(shipments)
        .where(all_not_null("plant"))
        .groupBy("truck_number", "plant")
        .agg(*exprs("count(*) AS readings", "double(sum(weighin)) AS tonnes"))
    )
    equations_df = checkpoint(_normal_equations(truck_plant_df))
    components_df = checkpoint(connected_components(equations_df))
    reference_component_df = components_df.where(
        F.col("node") == reference_plant
    ).select("component")
    connected_df = skew_aware_join(
        components_df, reference_component_df, ["component"], "semi"
    ).select("node")
    other_plants = (
        connected_df.where(F.col("node") != reference_plant)
        .toArrow()["node"]
        .to_pylist()
    )
    plants = [reference_plant, *sorted(other_plants)]
    offsets = pa.table(
        {"plant": plants, "scale_offset": _solve_offsets(equations_df, plants)}
    )
    totals_df = truck_plant_df.groupBy("plant").agg(
        *exprs("sum(readings) AS readings", "count(*) AS trucks")
    )
    return totals_df.join(
        shipments.sparkSession.createDataFrame(offsets), "plant", "left"
    )


def _normal_equations(truck_plant_df: DataFrame) -> DataFrame:
    """Build one equation per pair of plants `a < b` that share a truck, omitting other pairs.

    Eliminating the truck weights leaves a weighted least-squares problem in which offset `a` minus
    offset `b` has target `pull / weight` and sample weight `weight`.
    """
    # Each truck's array has one entry per plant, regardless of how often it was weighed.
    visits_sql = (
        "collect_list(struct(plant, readings, tonnes / readings AS mean)) AS visits"
    )
    weight_sql = "here.readings / readings * there.readings"
    mean_diff_sql = "(here.mean - there.mean)"
    return (
        truck_plant_df.groupBy("truck_number")
        .agg(*exprs(visits_sql, "sum(readings) AS readings"))
        .selectExpr("*", "explode(visits) AS here")
        .selectExpr("readings", "here", "explode(visits) AS there")
        .where("here.plant < there.plant")
        .groupBy(*exprs("here.plant AS a", "there.plant AS b"))
        .agg(
            *exprs(
                f"sum({weight_sql}) AS weight",
                f"sum({weight_sql} * {mean_diff_sql}) AS pull",
            )
        )
    )


def _solve_offsets(equations_df: DataFrame, plants: list[str]) -> np.ndarray:
    """Solve for connected plants' offsets from the first plant by weighted regression in Spark."""
    num_features = len(plants) - 1
    if not num_features:
        return np.zeros(1)
    # The first plant's offset is fixed at 0, so it is excluded from the feature vector.
    index_table = pa.table({"plant": plants, "place": np.arange(-1, num_features)})
    index_lookup = measure(equations_df.sparkSession.createDataFrame(index_table))
    for plant_col in ("a", "b"):
        indexed_df = skew_aware_join(
            equations_df.withColumnRenamed(plant_col, "plant"), index_lookup, ["plant"]
        )
        equations_df = indexed_df.drop("plant").withColumnRenamed("place", plant_col)

    @F.udf(returnType=VectorUDT(), useArrow=False)
    def encode_difference(a: int, b: int) -> SparseVector:
        return SparseVector(
            num_features,
            {index: sign for index, sign in ((a, 1.0), (b, -1.0)) if index >= 0},
        )

    # MLlib ignores constant features, so also emit each equation with `a` and `b` swapped.
    symmetric_sql = (
        "stack(2, a, b, pull / weight, b, a, -pull / weight) AS (a, b, label)"
    )
    training_df = equations_df.selectExpr("weight", symmetric_sql).withColumn(
        "features", encode_difference("a", "b")
    )
    regression = LinearRegression(
        weightCol="weight", fitIntercept=False, **_CONVERGENCE_PARAMS
    )
    return np.append(
        0.0, regression.fit(checkpoint(training_df)).coefficients.toArray()
    )
