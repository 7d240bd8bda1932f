"""Helpers for replacing stored rows by key with minimal write amplification."""

from collections.abc import Collection
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarebook.operators.joins import (
    is_broadcastable,
    skew_aware_join,
    split_by_bloom_filter,
)
from tarebook.operators.sizing import Measured, measure
from tarebook.sources.layout import REJECTED_CHANGES
from tarebook.sources.store import Commit, Table


@dataclass(frozen=True)
class Batch:
    """Checkpointed incoming rows and the join key used to match them to stored rows."""

    measured: Measured
    key: str

    @classmethod
    def of(cls, df: DataFrame, key: str, **aggregates: Column) -> "Batch":
        return cls(
            measure(df, least=F.min(key), greatest=F.max(key), **aggregates), key
        )

    @property
    def rows(self) -> DataFrame:
        return self.measured.rows

    @property
    def facts(self) -> dict[str, Any]:
        return self.measured.facts

    def where(self, condition: str) -> "Batch":
        return Batch(self.measured.where(condition), self.key)

    def partitions(self, table: Table) -> list[str]:
        """Return the partitions of `table` that the batch's rows map to."""
        return self.rows.agg(table.partitions()).first()[0]

    def matching(self, existing_df: DataFrame) -> DataFrame:
        """Return the existing rows whose key is in the batch (semi join).

        The key range filter is pushed down to the scan. When keys are assigned sequentially,
        this skips all but the latest files.
        """
        in_range = F.col(self.key).between(self.facts["least"], self.facts["greatest"])
        return skew_aware_join(
            existing_df.where(in_range),
            self.measured.select(self.key),
            [self.key],
            "semi",
        )

    def others(self, existing_df: DataFrame) -> DataFrame:
        """Return the existing rows whose key is not in the batch (anti join)."""
        return skew_aware_join(
            existing_df, self.measured.select(self.key), [self.key], "anti"
        )


def replace_rows_by_key(
    commit: Commit,
    table: Table,
    batch: Batch,
    new_df: DataFrame,
    partitions: Collection[str],
) -> None:
    """Replace the stored rows that match the batch's keys with `new_df`.

    Only the given `partitions`, those that lose or gain a row, are read and rewritten. Existing
    rows are shuffled only if the keys are too large to broadcast, and then only Bloom filter hits.
    """
    existing_df = commit.store.read(table, partitions, like=new_df)
    keys = batch.measured.select(batch.key)
    if is_broadcastable(keys):
        retained_df = batch.others(existing_df)
    else:
        candidates_df, retained_df = split_by_bloom_filter(
            existing_df, keys, [batch.key]
        )
        new_df = new_df.unionByName(batch.others(candidates_df))
    commit.revise(table, new_df, retained_df, partitions)


def quarantine_changes(commit: Commit, changes: DataFrame) -> None:
    """Append invalid changes to `REJECTED_CHANGES` for review, deduplicating redeliveries."""
    existing_df = commit.store.read(REJECTED_CHANGES, like=changes)
    commit.append(
        REJECTED_CHANGES, changes.distinct().join(existing_df, "change_id", "anti")
    )
