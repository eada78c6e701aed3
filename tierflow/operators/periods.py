"""Periods of rows that follow each other in time, without a task that holds all rows of a busy key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierflow.session import cut_lineage

# People stay far below this many changes, service records don't. One task orders so many rows at once with a few MB.
BUSY_ROWS = 10_000


def busy_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys with more than ``BUSY_ROWS`` rows, which are better spread over tasks. They are few: less than one in ``BUSY_ROWS`` rows."""
    return rows.dropna(subset=list(keys)).groupBy(*keys).count().where(F.col("count") > BUSY_ROWS).select(*keys)


def in_months(rows: DataFrame, keys: Sequence[str], at: str, spread: bool = True) -> DataFrame:
    """Bring the rows of each key's calendar months together, or all of a key's rows unless ``spread``.

    ``with_neighbours`` then need not move them again.
    """
    if not spread:
        # With a given count, adaptive execution does not merge partitions: a task sorts its rows twice and would need more memory.
        return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
    return rows.withColumn("_month", F.date_trunc("month", at)).repartition(*keys, "_month")


def with_neighbours(rows: DataFrame, keys: Sequence[str], at: str, before: Sequence[str] = (), after: Sequence[str] = (),
                    instants: DataFrame | None = None, spread: bool = True) -> DataFrame:
    """Add ``previous`` and ``next``: ``at`` of the neighbouring rows of the same key, NULL at either end.

    ``previous`` also holds the columns ``before``, and ``next`` the columns
    ``after``. ``at`` is unique per key. Windows run within a key's calendar
    months, so a key with very many rows is spread; months are then linked
    through their first and last rows. Where no other columns are asked for,
    these may come from ``instants``, a plainer table with the same keys and times.
    Where no key is busy, ``spread=False`` saves the links: one window then runs over all of a key's rows.
    """
    earlier, later = F.struct(at, *before), F.struct(at, *after)
    if not spread:
        whole = Window.partitionBy(*keys).orderBy(at)
        return rows.withColumns({"previous": F.lag(earlier).over(whole), "next": F.lead(later).over(whole)})
    if "_month" not in rows.columns:
        rows = rows.withColumn("_month", F.date_trunc("month", at))
    month, months = Window.partitionBy(*keys, "_month").orderBy(at), Window.partitionBy(*keys).orderBy("_month")
    ends = (rows if instants is None else instants.withColumn("_month", F.date_trunc("month", at))).groupBy(*keys, "_month").agg(
        F.min(later).alias("_first"), F.max(earlier).alias("_last"))
    links = ends.select(*keys, "_month", F.lag("_last").over(months).alias("_before"), F.lead("_first").over(months).alias("_after"))
    near = rows.withColumns({"previous": F.lag(earlier).over(month), "next": F.lead(later).over(month)}).join(links, [*keys, "_month"])
    return near.withColumns({"previous": F.coalesce("previous", "_before"), "next": F.coalesce("next", "_after")}).drop("_month", "_before", "_after")


def merge_equal(periods: DataFrame, keys: Sequence[str], start: str, end: str, values: Sequence[str], spread: bool = True) -> DataFrame:
    """Join periods that follow each other without a gap and agree in all ``values``; NULL equals NULL.

    Periods are ``[start, end)``, with a NULL end for one that lasts. A key's
    periods must not overlap. ``spread`` is that of ``with_neighbours``.
    """
    equal = F.struct(*[F.col(f"previous.{c}").alias(c) for c in values]).eqNullSafe(F.struct(*values))
    opens = ~F.coalesce((F.col(f"previous.{end}") == F.col(start)) & equal, F.lit(False))
    near = with_neighbours(periods, keys, start, before=[end, *values], spread=spread).withColumn("_opens", opens)
    # Of each run its first period is left, and of each key the last one. Each tells where the run before it, or its own, ends.
    edges = near.where(F.col("_opens") | F.col("next").isNull()).select(
        *periods.columns, "_opens", F.when(F.col("_opens"), F.col(f"previous.{end}")).otherwise(F.col(end)).alias("_until"))
    found = with_neighbours(cut_lineage(edges) if spread else edges, keys, start, after=["_until"], spread=spread).where("_opens")
    return found.withColumn(end, F.when(F.col("next").isNull(), F.col(end)).otherwise(F.col("next._until"))).select(*periods.columns)
