"""Column-level data profiling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.functions.columns import exprs
from tarebook.sources.tables import parameter_table


def column_profile(df: DataFrame) -> DataFrame:
    """Compute exact null, empty, distinct and top-value counts for each column, cast to string.

    The table is scanned once and values are partially aggregated before the shuffle, so a skewed
    value shuffles only one row per task.
    """
    string_casts = ", ".join(f"string({column})" for column in df.columns)
    profiles = (
        df.selectExpr(f"posexplode(array({string_casts})) AS (position, value)")
        .groupBy("position", "value")
        .count()
        .groupBy("position")
        .agg(
            *exprs(
                "sum(count) AS row_count",
                "sum(count) FILTER (WHERE value IS NULL) AS null_count",
                "sum(count) FILTER (WHERE value = '') AS empty_count",
                "count(value) AS distinct_count",
                "max(length(value)) AS max_length",
                "min(struct(-count, value)) FILTER (WHERE value IS NOT NULL).value AS top_value",
                "max(count) FILTER (WHERE value IS NOT NULL) AS top_count",
            )
        )
    )
    column_names_df = parameter_table(
        df.sparkSession, position=range(len(df.columns)), column_name=df.columns
    )
    count_columns = [column for column in profiles.columns if column.endswith("_count")]
    # There is at most one profile per column, and none if the table is empty.
    return (
        column_names_df.join(F.broadcast(profiles), "position", "left")
        .drop("position")
        .fillna(0, count_columns)
    )
