"""First row per key under a total order, as a map-side-combinable aggregate.

A window ``row_number()`` over the key sends every row of a key to one task;
a key that holds a third of all rows then becomes one huge task. Instead the
order is encoded in a struct whose natural ascending order is the wanted
order, and ``min`` of that struct is taken per key. ``min`` aggregates
partially before the shuffle, so a hot key reaches the reducer as one row per
map partition.

Inside a struct, NULL sorts before any value, which gives "ascending, NULL
first" for free; the helpers below encode the other directions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def desc_nulls_last(c: Column, kind: str = "number") -> list[Column]:
    """Sort fields for a descending order with NULL last (numbers or timestamps)."""
    if kind == "timestamp":
        neg = -F.unix_micros(c)
    elif kind == "number":
        neg = -(c.cast("long"))
    else:
        raise ValueError(kind)
    return [c.isNull(), neg]


def asc_nulls_first(c: Column) -> list[Column]:
    return [c]


def asc_nulls_last(c: Column) -> list[Column]:
    return [c.isNull(), c]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  payload: Sequence[str], count_as: str | None = None,
                  largest: bool = False) -> DataFrame:
    """One row per ``keys``: the first row under ``order``, with ``payload`` columns.

    ``order`` lists the sort fields built by the helpers above, most
    significant first. The payload columns follow the sort fields in the
    struct, so ties on the sort fields are broken by the payload in its order.
    With ``largest=True`` the struct's maximum is taken instead: plain fields
    then sort descending with NULL last.
    """
    fields = [f.alias(f"_o{i}") for i, f in enumerate(order)]
    fields += [F.col(p).alias(f"_p_{p}") for p in payload]
    pick = F.max if largest else F.min
    aggs = [pick(F.struct(*fields)).alias("_first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    grouped = df.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys]
    out += [F.col(f"_first._p_{p}").alias(p) for p in payload if p not in keys]
    if count_as:
        out.append(F.col(count_as))
    return grouped.select(*out)
