"""Change rows: flagging the live and delete feeds and reducing them per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions.predicates import in_window
from tierflow.operators.latest import asc_nulls_first, desc_nulls_last, first_per_key
from tierflow.operators.relational import combine
from tierflow.schemas import EMPLOYEE_COLUMNS, EMPLOYEE_KEY


def flag_changes(live: DataFrame, deletes: DataFrame | None, columns: list[str]) -> DataFrame:
    """Stack live rows (``IS_DELETED`` 'N') and delete rows ('Y'); duplicates stay."""
    frames = [live.select(*columns, F.lit("N").alias("IS_DELETED"))]
    if deletes is not None:
        frames.append(deletes.select(*columns, F.lit("Y").alias("IS_DELETED")))
    return combine(frames)


def window_changes(live: DataFrame, deletes: DataFrame | None, start: Column, end: Column,
                   columns: list[str] = EMPLOYEE_COLUMNS, closed: str = "both") -> DataFrame:
    """Flagged change rows whose ``LAST_UPDATED_DT`` lies in ``[start, end]``.

    The window is applied to each feed before the union, so the time filter
    reaches both Parquet scans.
    """
    cond = in_window(F.col("LAST_UPDATED_DT"), start, end, closed)
    return flag_changes(live.where(cond), deletes.where(cond) if deletes is not None else None, columns)


def employee_change_order() -> list[Column]:
    """Order that picks a key's latest change.

    Latest ``LAST_UPDATED_DT`` first; at equal times a tombstone before a
    change; then the higher ``SALARY`` (NULL last); then the remaining source
    columns ascending in table order, NULL first (they follow as payload).
    """
    return [
        *desc_nulls_last(F.col("LAST_UPDATED_DT"), "timestamp"),
        *asc_nulls_first(F.col("IS_DELETED") != F.lit("Y")),
        *desc_nulls_last(F.col("SALARY")),
    ]


def latest_change_per_key(changes: DataFrame, keys: list[str] = EMPLOYEE_KEY,
                          count_as: str | None = None) -> DataFrame:
    """Reduce flagged employee changes to the latest row per key.

    Rows with a NULL key column must be removed first (they are quarantined
    by the loaders). The result has the 14 source columns, ``IS_DELETED`` and
    optionally the number of candidate rows per key.
    """
    payload = [c for c in EMPLOYEE_COLUMNS if c not in ("LAST_UPDATED_DT", "SALARY")]
    payload = ["LAST_UPDATED_DT", "IS_DELETED", "SALARY", *payload]
    picked = first_per_key(changes, keys, employee_change_order(), payload, count_as=count_as)
    cols = [*EMPLOYEE_COLUMNS, "IS_DELETED"] + ([count_as] if count_as else [])
    return picked.select(*cols)
