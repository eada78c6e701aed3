"""Predicates and comparisons over columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def for_tenants(tenants: Sequence[tuple[int, int]]) -> Column:
    """Rows of the given tenants (application and entity); literal lists, so that the filter reaches the scan."""
    entities: dict[int, list[int]] = {}
    for app_id, entity_id in tenants:
        entities.setdefault(app_id, []).append(entity_id)
    found = F.lit(False)
    for app_id, ids in entities.items():
        found = found | ((F.col("APP_ID") == app_id) & F.col("ENTITY_ID").isin(ids))
    return found


def in_window(column: Column, start: Column, end: Column, closed: str = "both") -> Column:
    """``start <= column <= end``; NULL times never match.

    ``closed="right"`` gives ``start < column <= end``, so consecutive windows
    that share a boundary are disjoint.
    """
    if closed == "both":
        return (column >= start) & (column <= end)
    if closed == "right":
        return (column > start) & (column <= end)
    raise ValueError("closed must be 'both' or 'right'")


def for_tasks(control: DataFrame, names: Iterable[str]) -> DataFrame:
    """Control rows whose task name equals one of ``names`` exactly."""
    return control.where(F.col("JOB_NAME").isin(list(names)))


def same_values(left: str, right: str, columns: Sequence[str]) -> Column:
    """Null-safe equality of ``columns`` between two aliased frames."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def digits_id(text: Column) -> Column:
    """An id written as text: its integer value when, trimmed, it is all decimal digits."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike("^[0-9]+$"), trimmed.try_cast("bigint"))


def require_not_null(df: DataFrame, columns: Sequence[str], table: str) -> DataFrame:
    """Fail the write if a row has NULL in one of ``columns``.

    The check is part of the written plan, so it costs no extra pass.
    """
    cols = []
    for c in df.columns:
        if c in columns:
            cols.append(F.when(F.col(c).isNull(),
                               F.raise_error(F.lit(f"NULL in NOT NULL column {c} of {table}")))
                        .otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(cols)
