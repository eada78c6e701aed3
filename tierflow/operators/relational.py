"""Relational building blocks of the loads: lookups, group statistics, key matching, unions.

All joins here are equi-joins on column lists, so NULL keys never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(df: DataFrame, other: DataFrame, on: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Left lookup join adding ``columns`` of ``other``; unmatched rows get NULL.

    ``other`` should have one row per key, or rows multiply.
    """
    right = other if columns is None else other.select(*on, *columns)
    return df.join(right, on=list(on), how="left")


def group_max(df: DataFrame, keys: Sequence[str], column: str, alias: str | None = None) -> DataFrame:
    """Largest ``column`` per group, combined map-side before the shuffle."""
    return df.groupBy(*keys).agg(F.max(column).alias(alias or f"max_{column}"))


def with_group_stat(df: DataFrame, population: DataFrame, on: Sequence[str],
                    aggs: Sequence[Column]) -> DataFrame:
    """Add per-group aggregates computed over ``population``, which may be another table."""
    return lookup(df, population.groupBy(*on).agg(*aggs), on)


def matched_rows(batch: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows whose key occurs in ``target`` (each batch row once, however many matches)."""
    return batch.join(target.select(*keys), list(keys), "left_semi")


def new_rows(batch: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows whose key occurs nowhere in ``target``."""
    return batch.join(target.select(*keys), list(keys), "left_anti")


def superseded_rows(dim: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Active versions of ``dim`` whose key is in the batch."""
    return dim.where(F.col("ACTIVE_IND") == "Y").join(batch.select(*keys), list(keys), "left_semi")


def combine(frames: Sequence[DataFrame], distinct: bool = False) -> DataFrame:
    """Stack frames by column name; ``distinct`` removes rows equal in every column."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct() if distinct else out
