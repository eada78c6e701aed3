"""Business columns of a history version: department top salary and name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.operators.latest import first_per_key
from tierflow.operators.relational import group_max, lookup
from tierflow.schemas import BUSINESS_COLUMNS, DEPARTMENT_KEY
from tierflow.session import cut_lineage


def department_top_salary(live: DataFrame) -> DataFrame:
    """Highest ``SALARY`` per tenant and department over the whole live feed.

    The aggregate is combined map-side, so its shuffle carries one row per
    department and map partition however skewed the feed is.
    """
    return group_max(live.where(F.col("DEPARTMENT_ID").isNotNull()), DEPARTMENT_KEY, "SALARY", "MAX_SALARY")


def stored_top_salaries(live: DataFrame) -> DataFrame:
    """One stored row per department that stands for the whole feed in ``department_top_salary``.

    Several loads over the same feed then read it once for this, and each
    load knows beforehand whether the top salaries are small enough to broadcast.
    """
    return cut_lineage(department_top_salary(live)).withColumnRenamed("MAX_SALARY", "SALARY")


def latest_department_names(departments: DataFrame) -> DataFrame:
    """Name of each tenant's department on its latest row.

    Latest ``LAST_UPDATED_DT`` first (NULL times last); at equal times the
    larger name, NULL last. Names are kept as stored.
    """
    return first_per_key(departments, DEPARTMENT_KEY,
                         [F.col("LAST_UPDATED_DT"), F.col("DEPARTMENT_NAME")],
                         ["DEPARTMENT_NAME"], largest=True)


def enrich(batch: DataFrame, top_salary: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``MAX_SALARY`` and ``DEPARTMENT_NAME`` to one-row-per-key changes.

    Both lookups have one row per tenant and department, so row counts are
    preserved. Output: key, the business columns and ``IS_DELETED``; the
    lookups are small aggregates that adaptive execution broadcasts when
    their measured size allows and shuffles otherwise.
    """
    out = lookup(lookup(batch, top_salary, DEPARTMENT_KEY), names, DEPARTMENT_KEY)
    return out.select(*BUSINESS_COLUMNS, "APP_ID", "ENTITY_ID", "IS_DELETED")
