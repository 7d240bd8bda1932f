"""Nearest-neighbour search by cosine similarity, using one vantage-point tree per shard.

Vectors are hash-partitioned into shards by id, so duplicates and clusters are spread evenly.
Queries are written once to shared storage in blocks, which are grouped into partitions by `lane`.
Each task builds the tree for one shard and streams one lane's blocks through it, so it holds at
most one shard and one block in memory.

Shards are searched in waves of increasing size, and each wave emits only candidates that beat a
query's current k-th nearest neighbour. Because every shard is a random sample, this is a constant
number of rows per query per wave. Emitting every shard's top k would instead shuffle
O(queries * shards) rows.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarebook.llm.batches import ship_package
from tarebook.llm.vantage_tree import NO_SCORE, KnnSearch, VantageTree
from tarebook.operators.sizing import checkpoint
from tarebook.session import scratch_folder, shuffle_partitions
from tarebook.sources.files import Location

_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_CELL_KEYS = ("dimensions", "shard", "lane")
_BLOCKS_PER_LANE = 32
_WAVE_GROWTH = 16
# Spark sorts NaN above infinity, so the bounds checks exclude both.
_IS_VALID_VECTOR = """vec_id IS NOT NULL AND size(array_compact(embedding)) = size(embedding)
    AND array_max(embedding) < double('inf') AND array_min(embedding) > double('-inf')
    AND (array_max(embedding) <> 0 OR array_min(embedding) <> 0)"""


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    relaxation: float = 3.0,
    shard_values: int = 1 << 20,
) -> DataFrame:
    """Return the `k` nearest vectors for each query as `(query_id, rank, vec_id, score)`.

    Both inputs need `(vec_id, embedding)`; other columns are ignored. The score is the exact
    cosine similarity, ties go to the smaller id, and a query never matches its own id. A query
    with fewer than `k` candidates returns all of them, so an empty input produces no rows.

    Rows with a null id are skipped, as are vectors that are null, empty, zero or have a null or
    non-finite component. Only vectors of the same dimension are compared. Rows that share an id
    are deduplicated, keeping the best score.

    Args:
        relaxation: 1 runs an exact search. Larger values prune more of each tree and may miss
            neighbours; measure the effect with `compute_recall`.
        shard_values: Approximate number of vector components per shard or query block.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1")
    ship_package(vectors.sparkSession)
    valid_vectors = _select_valid_vectors(vectors)
    valid_queries = _select_valid_vectors(queries)
    n_shards, n_blocks = (
        _estimate_partitions(df, shard_values) for df in (valid_vectors, valid_queries)
    )
    sharded = valid_vectors.withColumn(
        "shard", F.expr(f"pmod(xxhash64(id), {n_shards})")
    )

    first_wave, *later_waves = _iter_shard_waves(n_shards)
    unbounded_queries = valid_queries.withColumns(
        {"rival": F.lit(0), "to_beat": F.lit(NO_SCORE)}
    )
    top_k = _select_top_k(
        _search_wave(sharded, first_wave, unbounded_queries, n_blocks, k, relaxation), k
    )
    for wave in later_waves:
        top_k = checkpoint(top_k)
        thresholds = top_k.where(F.col("rank") == k).selectExpr(
            "query_id AS id", "vec_id AS rival", "score AS to_beat"
        )
        bounded_queries = valid_queries.join(thresholds, "id", "left").fillna(
            {"rival": 0, "to_beat": NO_SCORE}
        )
        candidates = _search_wave(
            sharded, wave, bounded_queries, n_blocks, k, relaxation
        )
        top_k = _select_top_k(top_k.drop("rank").unionByName(candidates), k)
    return top_k


def compute_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if there are none."""
    hits = retrieved.select("query_id", "vec_id", F.lit(1.0).alias("hit"))
    recall = F.expr("coalesce(avg(coalesce(hit, 0)), 1)")
    return exact.join(hits, ["query_id", "vec_id"], "left").agg(recall).first()[0]


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    return df.where(_IS_VALID_VECTOR).selectExpr(
        "bigint(vec_id) AS id", "embedding AS vector", "size(embedding) AS dimensions"
    )


def _estimate_partitions(df: DataFrame, values_per_partition: int) -> int:
    return math.ceil(
        (df.agg(F.sum("dimensions")).first()[0] or 1) / values_per_partition
    )


def _iter_shard_waves(n_shards: int) -> Iterator[range]:
    start, stop = 0, _WAVE_GROWTH
    while start < n_shards:
        yield range(start, min(stop, n_shards))
        start, stop = stop, stop * _WAVE_GROWTH


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _search_wave(
    sharded: DataFrame,
    wave: range,
    queries: DataFrame,
    n_blocks: int,
    k: int,
    relaxation: float,
) -> DataFrame:
    """Search each shard in a wave for up to `k` vectors per query that beat its current k-th best."""
    uri = _write_query_blocks(queries, n_blocks)
    n_lanes = math.ceil(n_blocks / _BLOCKS_PER_LANE)

    def search_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        dimensions, _, lane = (value.as_py() for value in key)
        shard, vectors = _deduplicate_vectors(pa.Table.from_batches(batches))
        tree = VantageTree(shard["id"].to_numpy(), vectors)
        for block in _read_query_blocks(f"{uri}/lane={lane}", dimensions):
            yield from _search_block(tree, block, k, relaxation).to_batches()

    # Groups are compute-heavy for their size, so their partitions must not be coalesced by size.
    n_partitions = max(shuffle_partitions(sharded.sparkSession), len(wave) * n_lanes)
    return (
        sharded.where(F.col("shard").between(wave[0], wave[-1]))
        .withColumn("lane", F.expr(f"explode(sequence(0, {n_lanes - 1}))"))
        .repartition(n_partitions, *_CELL_KEYS)
        .groupBy(*_CELL_KEYS)
        .applyInArrow(search_shard, "query_id LONG, vec_id LONG, score DOUBLE")
    )


def _write_query_blocks(queries: DataFrame, n_blocks: int) -> str:
    """Write the queries partitioned by `lane`, keeping all rows for an id in one file."""
    folder = scratch_folder(queries.sparkSession, "queries")
    block_expr = f"pmod(xxhash64(id), {n_blocks})"
    with_lane = queries.withColumn(
        "lane", F.expr(f"{block_expr} DIV {_BLOCKS_PER_LANE}")
    )
    writer = with_lane.repartition(n_blocks, F.expr(block_expr)).write.option(
        "maxRecordsPerFile", 0
    )
    writer.parquet(folder, partitionBy="lane")
    return Location(queries.sparkSession, folder).address


def _read_query_blocks(uri: str, dimensions: int) -> Iterator[pa.Table]:
    filesystem, root = arrow_fs.FileSystem.from_uri(uri)
    for entry in filesystem.get_file_info(
        arrow_fs.FileSelector(root, allow_not_found=True)
    ):
        if entry.extension == "parquet":
            with pq.ParquetFile(entry.path, filesystem=filesystem) as file:
                table = file.read(use_threads=False)
            if (
                block := table.filter(pc.equal(table["dimensions"], dimensions))
            ).num_rows:
                yield block


def _search_block(
    tree: VantageTree, block: pa.Table, k: int, relaxation: float
) -> pa.Table:
    block, queries = _deduplicate_vectors(block)
    query_ids, *thresholds = (
        block[name].to_numpy() for name in ("id", "rival", "to_beat")
    )
    # Distinct vectors with the same id each take a result slot and are deduplicated afterwards.
    n_slots = np.sort(np.unique(tree.ids, return_counts=True)[1])[-k:].sum()
    search = KnnSearch(tree, query_ids, queries, n_slots, relaxation, thresholds)
    is_match = search.found
    columns = [
        query_ids[is_match.nonzero()[0]],
        search.ids[is_match],
        search.scores[is_match],
    ]
    pairs = pa.table(columns, schema=_MATCH_SCHEMA).group_by(
        ["query_id", "vec_id"], use_threads=False
    )
    return pairs.aggregate([("score", "max")]).rename_columns(_MATCH_SCHEMA.names)


def _deduplicate_vectors(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Deduplicate on `(id, vector)` and return the non-vector columns and a matrix of vectors."""
    ids = table["id"].to_numpy()
    vectors = (
        table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    )
    unique_idx = list(
        {(ids[row], vectors[row].tobytes()): row for row in range(len(ids))}.values()
    )
    return table.drop_columns("vector").take(unique_idx), vectors[unique_idx]
