"""Export of shipments to Parquet, globally sorted by planning time when read in file name order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarebook.operators.joins import skew_aware_join
from tarebook.operators.lifecycle import filter_well_formed
from tarebook.operators.ordering import in_order, running_sum
from tarebook.schema import project_shipments


def export_in_planning_order(shipments: DataFrame, export_dir: str) -> None:
    """Write valid rows to a new folder, sorted by planning time and shipment number, nulls last."""
    # The last sort key acts as a salt, so a large group of tied rows can span several files.
    (
        filter_well_formed(project_shipments(shipments))
        .withColumn("_split", F.spark_partition_id())
        .orderBy(
            F.asc_nulls_last("planning_datetime"),
            F.asc_nulls_last("shipment_no"),
            "_split",
        )
        .drop("_split")
        .write.parquet(export_dir)
    )


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read an export and derive a global `row_no` from file metadata, without sorting the rows."""
    df = spark.read.parquet(export_dir).selectExpr(
        "_metadata.file_name AS _file", "_metadata.row_index AS _index", "*"
    )
    # Part numbers exceed their zero padding in very large exports, so sort by name length first.
    file_counts = in_order(
        df.groupBy("_file").count(),
        [],
        ["length(_file)", "_file"],
        through=running_sum("count"),
    )
    file_offsets = file_counts.selectExpr("_file", "through - count AS _before")
    return skew_aware_join(df, file_offsets, ["_file"]).selectExpr(
        "_before + _index + 1 AS row_no", "* EXCEPT (_file, _index, _before)"
    )
