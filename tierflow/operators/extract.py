"""Incremental extraction of change rows per tenant window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions.predicates import in_window
from tierflow.operators.relational import combine
from tierflow.schemas import TENANT


def stamp_ingestion(df: DataFrame, deleted: Column | str | None, now: Column) -> DataFrame:
    """Keep all columns and add ``IS_DELETED``, ``INGESTION_TIME`` and ``INGESTION_ID``.

    With ``deleted=None`` the rows already carry their flag and only the
    ingestion time and id are added.
    """
    stamps = {"INGESTION_TIME": now, "INGESTION_ID": F.lit("System")}
    if deleted is not None:
        stamps = {"IS_DELETED": F.lit(deleted) if isinstance(deleted, str) else deleted, **stamps}
    return df.withColumns(stamps)


def extract(rows: DataFrame, windows: DataFrame, columns: list[str], closed: str = "both") -> DataFrame:
    """Rows of the windows' tenants whose ``LAST_UPDATED_DT`` lies in their window.

    ``windows`` has one row per tenant with ``window_start``/``window_end``.
    The overall ranges of times and tenants are read first, times as
    microseconds that no time zone can shift, and filter the scan; the planner chooses how to join the windows.
    """
    usable = windows.where("window_start <= window_end")
    low, high, *tenants = usable.agg(F.unix_micros(F.min("window_start")), F.unix_micros(F.max("window_end")),
                                     *[bound(c) for c in TENANT for bound in (F.min, F.max)]).first()
    if low is None:
        return rows.select(*columns).limit(0)
    src = rows.where(F.col("LAST_UPDATED_DT").between(F.timestamp_micros(F.lit(low)), F.timestamp_micros(F.lit(high))))
    for column, first, last in zip(TENANT, tenants[::2], tenants[1::2]):
        src = src.where(F.col(column).between(first, last))
    joined = src.alias("r").join(windows.alias("w"), on=TENANT, how="inner")
    cond = in_window(F.col("r.LAST_UPDATED_DT"), F.col("w.window_start"), F.col("w.window_end"), closed)
    return joined.where(cond).select(*columns)


def change_extract(live: DataFrame, deletes: DataFrame | None, windows: DataFrame,
                   columns: list[str], now: Column) -> DataFrame:
    """Live rows flagged 'N', plus delete rows flagged 'Y' when a delete feed is given.

    With the delete feed, rows equal in every output column collapse to one
    (a row in both feeds stays twice, once per flag); without it, repeated
    rows stay. Duplicates are removed before the constant audit columns are
    added, so the shuffle carries only source columns and the flag.
    """
    out = extract(live, windows, columns).withColumn("IS_DELETED", F.lit("N"))
    if deletes is not None:
        dels = extract(deletes, windows, columns).withColumn("IS_DELETED", F.lit("Y"))
        out = combine([out, dels], distinct=True)
    return stamp_ingestion(out, None, now)
