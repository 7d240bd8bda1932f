"""Readers for the input tables, stored as `<name>.parquet` in one data folder."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarebook.operators.sizing import spread
from tarebook.schema import project_shipments


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its stored schema, so a missing column fails instead of reading as null."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shipments table and select the 26 shipment fields."""
    return project_shipments(read_table(spark, data_dir, "shipments"))


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived feed responses, repartitioned so that parsing uses every core."""
    return spread(read_table(spark, data_dir, "feed_responses"), "response_id")


def parameter_table(spark: SparkSession, **columns: Iterable) -> DataFrame:
    """Build a DataFrame of job parameters from per-column values, without a Python worker."""
    arrays = [F.lit(list(values)).alias(name) for name, values in columns.items()]
    return spark.range(1, numPartitions=1).select(F.inline(F.arrays_zip(*arrays)))
