"""Manager chains by pointer doubling.

Every employee points to its manager (a current employee of the same
tenant); employees without one point to themselves at distance 0. Each round
replaces a pointer by its target's pointer and adds the distances, so after
round k every chain of length up to 2^k ends at its top. A round that
resolves no further employee proves that the rest never reach a top: their
chains revisit an employee. Rounds are about log2 of the longest chain, each
one join; the state is checkpointed between rounds so the plan stays flat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.functions.predicates import digits_id
from tierflow.schemas import TENANT
from tierflow.session import cut_lineage


def chain_depth(people: DataFrame) -> DataFrame:
    """Depth, top manager and loop flag per (``APP_ID``, ``ENTITY_ID``, ``EMPLOYEE_ID``).

    ``people`` has one row per employee key with its ``MANAGER_ID`` text.
    """
    nodes = people.select(*TENANT, F.col("EMPLOYEE_ID").cast("long").alias("v"),
                          digits_id(F.col("MANAGER_ID")).alias("m"))
    ids = nodes.select(*TENANT, F.col("v").alias("m"), F.lit(True).alias("_exists"))
    with_parent = nodes.join(ids, [*TENANT, "m"], "left")
    has_parent = F.coalesce(F.col("_exists"), F.lit(False))
    state = cut_lineage(with_parent.select(
        *TENANT, "v",
        F.when(has_parent, F.col("m")).otherwise(F.col("v")).alias("anc"),
        F.when(has_parent, F.lit(1)).otherwise(F.lit(0)).alias("dist"),
        (~has_parent).alias("is_top")))
    tops = state.where("is_top").select(*TENANT, F.col("v").alias("anc"), F.lit(True).alias("anc_top"))

    def resolved_count(s: DataFrame) -> int:
        return s.where("anc_top").count()

    state = cut_lineage(state.join(tops, [*TENANT, "anc"], "left")
                        .withColumn("anc_top", F.coalesce(F.col("anc_top"), F.lit(False))))
    done = resolved_count(state)
    while True:
        t = state.select(*TENANT, F.col("v").alias("anc"), F.col("anc").alias("anc2"),
                         F.col("dist").alias("dist2"), F.col("anc_top").alias("anc_top2"))
        # Only open pointers are joined: those that reached a top would all meet at a few managers.
        moved = state.where(~F.col("anc_top")).join(t, [*TENANT, "anc"]).select(
            *TENANT, "v", F.col("anc2").alias("anc"), (F.col("dist") + F.col("dist2")).alias("dist"),
            "is_top", F.col("anc_top2").alias("anc_top"))
        state = cut_lineage(state.where("anc_top").select(*moved.columns).unionByName(moved))
        now_done = resolved_count(state)
        if now_done == done:
            break
        done = now_done
    return state.select(
        *TENANT, F.col("v").cast("int").alias("EMPLOYEE_ID"),
        F.when(F.col("anc_top"), F.col("dist")).cast("int").alias("depth"),
        F.when(F.col("anc_top"), F.col("anc")).cast("int").alias("top_manager"),
        (~F.col("anc_top")).alias("in_cycle"))
