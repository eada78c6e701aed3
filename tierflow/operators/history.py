"""Type-2 history of the employee-department dimension.

One load applies a batch of one-row-per-key enriched changes to the
dimension as a single snapshot transformation:

* **expire** - active versions of batch keys are closed at ``now``;
* **re-version** - batch keys already in the dimension (any version) get a
  new active version;
* **first versions** - keys never seen get their first version.

All three use one ``now``, so a closed version ends exactly where its
successor starts. Options: ``compare`` skips keys whose active versions all
equal the batch row on those columns; ``delete_flag`` closes keys whose
batch row is a tombstone without opening a successor.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions.predicates import same_values
from tierflow.operators.keys import assign_keys
from tierflow.schemas import BUSINESS_COLUMNS, DIMENSION_COLUMNS, EMPLOYEE_KEY
from tierflow.session import cut_lineage

def is_active():
    """``ACTIVE_IND`` is exactly 'Y'."""
    return F.col("ACTIVE_IND") == F.lit("Y")


def current_rows(dim: DataFrame) -> DataFrame:
    """The current view: versions whose ``ACTIVE_IND`` is exactly 'Y'."""
    return dim.where(is_active())


def stamp_version(df: DataFrame, now: Column, actor: str) -> DataFrame:
    """Open a version from business columns: active from ``now``, created by ``actor``."""
    cols = {c: F.col(c) for c in BUSINESS_COLUMNS + ["APP_ID", "ENTITY_ID"]}
    cols.update({
        "ACTIVE_IND": F.lit("Y"),
        "EFFECT_START_DT": now,
        "EFFECT_END_DT": F.lit(None).cast("timestamp"),
        "LAST_CREATED_DT": now,
        "CREATED_BY": F.lit(actor),
        "LAST_UPDATED_DT": F.lit(None).cast("timestamp"),
        "UPDATED_BY": F.lit(None).cast("string"),
    })
    keep = [c for c in df.columns if c.startswith("_")]
    return df.select(*[cols[c].alias(c) for c in DIMENSION_COLUMNS if c != "EMP_DEPT_ID"], *keep)


def close_version(now: Column, actor: str, when: Column) -> dict[str, Column]:
    """Assignments that close a version where ``when`` holds; others are unchanged."""
    return {
        "ACTIVE_IND": F.when(when, F.lit("N")).otherwise(F.col("ACTIVE_IND")),
        "EFFECT_END_DT": F.when(when, now).otherwise(F.col("EFFECT_END_DT")),
        "LAST_UPDATED_DT": F.when(when, now).otherwise(F.col("LAST_UPDATED_DT")),
        "UPDATED_BY": F.when(when, F.lit(actor)).otherwise(F.col("UPDATED_BY")),
    }


@dataclass
class HistoryChange:
    """Outcome of one history load, before it is written.

    ``dimension`` is the full new dimension, the union of ``kept`` (every
    earlier version, some of them closed) and ``opened`` (the new versions,
    also apart as ``reopened``, those of known keys, and ``first``);
    ``decisions`` has one row per batch key with its flags; ``counts`` is a
    summary of the load.
    """

    dimension: DataFrame
    decisions: DataFrame
    counts: dict[str, int]
    kept: DataFrame | None = None
    opened: DataFrame | None = None
    reopened: DataFrame | None = None
    first: DataFrame | None = None


def decide(dim: DataFrame, batch: DataFrame, keys: list[str] = EMPLOYEE_KEY,
           compare: list[str] | None = None, delete_flag: bool = False) -> DataFrame:
    """One row per batch key: the batch row plus what the load does with it.

    Flags: ``_known`` (the key has a version), ``_active`` (number of active
    versions), ``_skip`` (unchanged under ``compare``), ``_close`` (close its
    active versions) and ``_add`` (open a new version). Only versions of
    batch keys take part in the join; NULL key columns never match.
    """
    d = dim.select(*keys, *(compare or []), "ACTIVE_IND").alias("d")
    b = batch.select(*keys, *(compare or [])).alias("b")
    matched = d.join(b, [F.col(f"d.{k}") == F.col(f"b.{k}") for k in keys])
    aggs = [F.count(F.lit(1)).alias("_versions"),
            F.count_if(F.col("d.ACTIVE_IND") == "Y").alias("_active")]
    if compare:
        aggs.append(F.count_if((F.col("d.ACTIVE_IND") == "Y")
                               & ~same_values("d", "b", compare)).alias("_active_changed"))
    stats = matched.groupBy(*[F.col(f"d.{k}").alias(k) for k in keys]).agg(*aggs)
    out = batch.join(stats, keys, "left")
    known = F.col("_versions").isNotNull()
    active = F.coalesce(F.col("_active"), F.lit(0))
    tomb = F.coalesce(F.col("IS_DELETED") == "Y", F.lit(False)) if delete_flag else F.lit(False)
    skip = F.lit(False)
    if compare:
        # A deletion usually repeats the last values; it still closes the version.
        skip = ~tomb & known & (active >= 1) & (F.coalesce(F.col("_active_changed"), F.lit(0)) == 0)
    return (out.withColumn("_known", known).withColumn("_active", active)
            .withColumn("_skip", skip)
            .withColumn("_close", ~skip)
            .withColumn("_add", ~skip & ~tomb)
            .withColumn("_close_only", ~skip & tomb & (active >= 1))
            .drop("_versions", "_active_changed"))


def apply_history(dim: DataFrame, batch: DataFrame, now: _dt.datetime | Column, actor: str,
                  keys: list[str] = EMPLOYEE_KEY, compare: list[str] | None = None,
                  delete_flag: bool = False, key_column: str = "EMP_DEPT_ID") -> HistoryChange:
    """Apply one batch of enriched changes (one row per key) to the dimension.

    The batch is checkpointed first, so its scan and reduction run once
    although the decisions read it twice. The decisions are checkpointed as
    well: they fix which keys close and open, and they feed the key
    numbering, the closing join and the load counts without recomputing the
    join with the dimension.
    """
    now_col = now if isinstance(now, Column) else F.lit(now).cast("timestamp")
    batch = cut_lineage(batch)
    decisions = cut_lineage(decide(dim, batch, keys, compare, delete_flag))
    counts_row = decisions.agg(
        F.count(F.lit(1)).alias("batch_keys"),
        F.count_if(F.col("_add") & F.col("_known")).alias("reversioned"),
        F.count_if(F.col("_add") & ~F.col("_known")).alias("first_versions"),
        F.count_if(F.col("_skip")).alias("skipped"),
        F.count_if(F.col("_close_only")).alias("closed_deleted"),
        F.coalesce(F.sum(F.when(F.col("_close"), F.col("_active"))), F.lit(0)).alias("closed"),
    ).first()
    counts = counts_row.asDict()
    old_max = dim.agg(F.max(key_column)).first()[0] or 0
    counts["old_max_key"] = old_max

    closing = decisions.where(F.col("_close") & (F.col("_active") > 0)).select(*keys) \
        .withColumn("_closing", F.lit(True))
    marked = dim.join(closing, keys, "left")
    hit = F.coalesce(F.col("_closing"), F.lit(False)) & is_active()
    kept = marked.withColumns(close_version(now_col, actor, hit)).select(*DIMENSION_COLUMNS)

    opened = stamp_version(decisions.where(F.col("_add")), now_col, actor).drop(
        *[c for c in decisions.columns if c.startswith("_") and c != "_known"])
    marked = assign_keys(opened, key_column, old_max, keys)
    numbered, reopened, first = (rows.select(*DIMENSION_COLUMNS) for rows in (marked, marked.where("_known"), marked.where("not _known")))
    return HistoryChange(dimension=kept.unionByName(numbered), decisions=decisions, counts=counts,
                         kept=kept, opened=numbered, reopened=reopened, first=first)


def expire(dim: DataFrame, batch: DataFrame, now: Column, actor: str,
           keys: list[str] = EMPLOYEE_KEY) -> DataFrame:
    """The dimension with the active versions of batch keys closed at ``now``.

    Keys absent from the batch keep their versions unchanged.
    """
    closing = batch.select(*keys).distinct().withColumn("_closing", F.lit(True))
    hit = F.coalesce(F.col("_closing"), F.lit(False)) & is_active()
    return dim.join(closing, keys, "left").withColumns(close_version(now, actor, hit)).select(*DIMENSION_COLUMNS)


def next_versions(dim: DataFrame, batch: DataFrame, now: Column, actor: str,
                  keys: list[str] = EMPLOYEE_KEY) -> DataFrame:
    """New active versions for batch keys that already have a version, active or not."""
    from tierflow.operators.relational import matched_rows
    return stamp_version(matched_rows(batch, dim.select(*keys).distinct(), keys), now, actor)


def first_versions(dim: DataFrame, batch: DataFrame, now: Column, actor: str,
                   keys: list[str] = EMPLOYEE_KEY) -> DataFrame:
    """First versions for batch keys never seen in the dimension."""
    from tierflow.operators.relational import new_rows
    return stamp_version(new_rows(batch, dim.select(*keys).distinct(), keys), now, actor)
