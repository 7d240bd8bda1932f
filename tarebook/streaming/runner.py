"""Write streams to a store with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tarebook.schema import SCHEMAS
from tarebook.session import batched_listing, setting
from tarebook.sources.store import Commit, Store

_AQE_ENABLED_CONF = "spark.sql.adaptive.enabled"


def read_table_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    bytes_per_batch: int = 64 << 30,
) -> DataFrame:
    """Stream an input table from the Parquet files that arrive under `input_dir`."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(input_dir, recursiveFileLookup=True)


@dataclass(frozen=True)
class LiveJob:
    """A stream and the function that applies each of its micro-batches to a store.

    The batch ID is committed atomically with the batch's writes. This makes them idempotent: a
    batch that Spark replays after a restart is detected and skipped. The stream's checkpoint is
    kept inside the store, so that the two are always moved or restored together.
    """

    stream: DataFrame
    store: Store
    apply: Callable[[DataFrame, Commit], None]
    output_mode: str = "append"

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start the query in the background, for example with `processingTime="1 minute"`."""
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store.root}/_stream")
            .foreachBatch(self._on_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def run(self, **trigger: Any) -> None:
        """Start the query and block until it terminates or fails."""
        with batched_listing(self.stream.sparkSession):
            self.start(**trigger).awaitTermination()

    def catch_up(self) -> None:
        """Process all new data and stop. The tables are created even if there is no input."""
        self.run(availableNow=True)
        if self.store.version == 0:
            with self.store.commit() as commit:
                empty_df = self.store.spark.createDataFrame([], self.stream.schema)
                self.apply(empty_df, commit)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.store.notes.get("last_batch", -1):
            # Stateful operators save their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with self.store.commit() as commit:
            self.apply(batch_df, commit)
            commit.notes["last_batch"] = batch_id


class StatefulJob(LiveJob):
    """A streaming job that uses Spark's state store.

    Spark disables adaptive query execution (AQE) for stateful streams and then does not rebalance
    their writes, so every task would write a file to every partition. A micro-batch's stateful
    operators are already planned, so it can be written with the AQE setting of the store's session.
    """

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with setting(
            batch_df.sparkSession,
            _AQE_ENABLED_CONF,
            self.store.spark.conf.get(_AQE_ENABLED_CONF),
        ):
            super()._on_batch(batch_df, batch_id)
