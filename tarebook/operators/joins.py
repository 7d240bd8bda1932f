"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.operators.sizing import Measured, checkpoint, max_group_size, measure
from tarebook.session import broadcast_bytes, rows_per_task, shuffle_partitions

JoinType = Literal["inner", "left", "semi", "anti"]

_MAX_HOT_KEYS = 10_000
_MAX_SALTS = 4096
_SAMPLES_PER_SALT = 100
_BLOOM_KEYS_PER_WORD = 4
_BLOOM_MAX_WORDS = 1 << 20


def skew_aware_join(
    left: DataFrame,
    right: DataFrame | Measured,
    on: Sequence[str],
    how: JoinType = "inner",
    keys_from: DataFrame | None = None,
    fans_out: bool = False,
    sparse: bool = False,
) -> DataFrame:
    """Join `left`, whose join keys may be skewed, to `right`.

    The right side is measured first and broadcast if it is small enough. Otherwise both sides
    are shuffled, and hot keys are salted to distribute their rows across several tasks.

    Args:
        keys_from: A cheaper DataFrame with the same keys as `left`, used to detect hot keys.
        fans_out: Whether `right` may have many rows per key. If so, each task receives
            proportionally fewer left rows.
        sparse: Whether most left rows have no match. If so, a Bloom filter keeps them out of
            the shuffle.
    """
    measured = right if isinstance(right, Measured) else measure(right)
    if is_broadcastable(measured):
        return left.join(F.broadcast(measured.rows), list(on), how)
    if sparse:
        candidates, unmatched = split_by_bloom_filter(left, measured, on)
        joined = skew_aware_join(
            checkpoint(candidates), measured, on, how, fans_out=fans_out
        )
        keep_unmatched = how in ("left", "anti")
        return (
            joined.unionByName(unmatched, allowMissingColumns=True)
            if keep_unmatched
            else joined
        )
    right_df = (
        measured.rows.select(*on).distinct()
        if how in ("semi", "anti")
        else measured.rows
    )
    max_fanout = max(1, max_group_size(right_df, on)) if fans_out else 1
    rows_per_salt = max(1, rows_per_task(left.sparkSession) // max_fanout)
    salted, replicated = _salt(left, right_df, list(on), rows_per_salt, keys_from)
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def is_broadcastable(table: Measured) -> bool:
    """Return whether the table's measured size is within the broadcast threshold."""
    return table.bytes <= broadcast_bytes(table.rows.sparkSession)


def split_by_bloom_filter(
    left: DataFrame, right: Measured, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `left` into possible matches and definite non-matches without shuffling it.

    Each key in `right` sets three bits in one word of a size-capped Bloom filter, which is
    broadcast. False positives increase as more keys share a word; there are no false negatives.
    """
    num_words = min(max(1, right.count // _BLOOM_KEYS_PER_WORD), _BLOOM_MAX_WORDS)
    dtypes = dict(right.rows.dtypes)
    key_hash = (
        f"xxhash64({', '.join(f'try_cast({key} AS {dtypes[key]})' for key in on)})"
    )
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_exprs = (
        f"pmod(shiftright({key_hash}, 18), {num_words}) AS _word",
        f"{bitmask} AS _bits",
    )
    bloom_filter = (
        right.rows.selectExpr(*bloom_exprs)
        .groupBy("_word")
        .agg(F.expr("bit_or(_bits) AS _marks"))
    )
    probed = left.selectExpr("*", *bloom_exprs).join(
        F.broadcast(checkpoint(bloom_filter)), "_word", "left"
    )
    might_match = F.expr("(_marks & _bits) <=> _bits")
    return probed.where(might_match).select(*left.columns), probed.where(
        ~might_match
    ).select(*left.columns)


def salted_full_outer_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], most_per_key: int
) -> DataFrame:
    """Full outer join two DataFrames that each have up to about `most_per_key` rows per key.

    Hot keys are salted if a single key could produce more rows than the per-task target.
    """
    spark, keys = left.sparkSession, list(on)
    if most_per_key**2 <= rows_per_task(spark):
        return left.join(right, keys, "full")
    salted, replicated = _salt(
        left, right, keys, max(1, rows_per_task(spark) // most_per_key)
    )
    # The inputs are small relative to the join output, so AQE must not coalesce their partitions.
    repartitioned = salted.repartition(shuffle_partitions(spark), *keys, "_salt")
    return (
        repartitioned.join(replicated, [*keys, "_salt"], "left")
        .drop("_salt")
        .unionByName(right.join(left, keys, "anti"), allowMissingColumns=True)
    )


def outer_join_aggregates(dfs: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
    """Full outer join aggregated DataFrames that each have one row per key."""
    return reduce(lambda left, right: left.join(right, list(on), "full"), dfs)


def _salt(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    rows_per_salt: int,
    keys_from: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in `left` and replicate the matching `right` rows for each `_salt` value."""
    hot_keys = F.broadcast(
        _find_hot_keys(left if keys_from is None else keys_from, on, rows_per_salt)
    )
    # Hashing the partition ID spreads exact duplicates across salts. Unlike a random number, it
    # is stable across task retries.
    hashable_columns = [
        field.name for field in left.schema if "map<" not in field.simpleString()
    ]
    row_hash = F.xxhash64(*hashable_columns, F.spark_partition_id())
    salted = (
        left.withColumn("_salt", row_hash)
        .join(hot_keys, on, "left")
        .withColumn("_salt", F.expr("pmod(_salt, coalesce(_salts, 1))"))
    )
    replicated = right.join(hot_keys, on, "left").withColumn(
        "_salt", F.expr("explode(sequence(0L, coalesce(_salts, 1) - 1))")
    )
    return salted.drop("_salts"), replicated.drop("_salts")


def _find_hot_keys(df: DataFrame, on: list[str], rows_per_salt: int) -> DataFrame:
    """Return the most frequent keys in a sample and their salt counts. Other keys join unsalted."""
    fraction = min(1.0, _SAMPLES_PER_SALT / rows_per_salt)
    num_salts_sql = f"least(ceil(count(*) / {fraction * rows_per_salt}D), {_MAX_SALTS})"
    return checkpoint(
        df.select(*on)
        .sample(fraction, seed=0)
        .groupBy(*on)
        .agg(F.expr(f"{num_salts_sql} AS _salts"))
        .where("_salts > 1")
        .orderBy(F.desc("_salts"))
        .limit(_MAX_HOT_KEYS)
    )
