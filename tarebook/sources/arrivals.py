"""Splitting an archived log into batches in arrival order."""

from pyspark.sql import DataFrame


def split_into_arrival_batches(
    log_df: DataFrame, id_column: str, num_batches: int
) -> list[DataFrame]:
    """Split a log into similarly sized ranges of a non-null id assigned on arrival."""
    probabilities = [i / num_batches for i in range(1, num_batches)]
    bounds = log_df.approxQuantile(id_column, probabilities, relativeError=0.001) or [
        0
    ] * len(probabilities)
    batches = []
    for bound in map(int, bounds):
        batches.append(log_df.where(f"{id_column} <= {bound}"))
        log_df = log_df.where(f"{id_column} > {bound}")
    return [*batches, log_df]
