"""Bronze loads that find their tables by name, from an environment and an application alone.

Every application keeps its employees in a source table of its own, with a
sibling for deleted rows, and gets a bronze table of its own. The sources'
layouts may differ: columns are matched by name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.plans.bronze import BronzeRun, BronzeSpec, load_bronze
from tierflow.schemas import BRONZE_EMPLOYEE, EMPLOYEE_COLUMNS, EMPLOYEE_SOURCE, TENANT
from tierflow.session import Workspace
from tierflow.sinks.tables import append_rows, create_table
from tierflow.sources.tables import Namespace, delete_table_name, read_source

DIFFERENCES = "source_differences"


def fit_columns(df: DataFrame, schema: T.StructType) -> tuple[DataFrame, list[str], list[str]]:
    """``df`` in the columns, order and types of ``schema``, and the names that it lacks or has besides.

    Names are matched without regard to case. A missing column is NULL.
    """
    present = {name.lower(): name for name in df.columns}
    missing = [field.name for field in schema if field.name.lower() not in present]
    extra = [name for name in df.columns if name.lower() not in {field.name.lower() for field in schema}]
    columns = [(F.lit(None) if field.name in missing else df[present[field.name.lower()]]).cast(field.dataType).alias(field.name) for field in schema]
    return df.select(*columns), missing, extra


def load_applications(spark: SparkSession, ws: Workspace, environment: str, applications: Iterable[int], run: BronzeRun,
                      read: Callable[[SparkSession, str], DataFrame] = read_source) -> DataFrame:
    """Stage the employees of all given applications; returns their bronze rows with the name of their table.

    All names are worked out, and all sources opened, before anything is
    written. Columns that a source lacks or has besides are listed in the
    table ``source_differences``. An application that fails does not hold up
    the others; the first error is raised at the end.
    """
    names = Namespace(f"hr_{environment}")
    create_table(spark, ws.table(DIFFERENCES), T.StructType.fromDDL("SOURCE string, MISSING array<string>, EXTRA array<string>, LOADED_AT timestamp"))
    opened, differences = [], []
    for app_id in applications:
        live = names.table("dbo", f"employees_a{app_id}")
        feeds = []
        for source in (live, delete_table_name(live)):
            rows, missing, extra = fit_columns(read(spark, source), EMPLOYEE_SOURCE)
            feeds.append(rows)
            if missing or extra:
                differences.append((source, missing, extra, run.now))
        spec = BronzeSpec("employee", live, EMPLOYEE_COLUMNS, f"stage_a{app_id}_employees", f"stage_employee_a{app_id}_e", BRONZE_EMPLOYEE)
        opened.append((names.table(f"stage_a{app_id}", "employees"), spec, feeds))
    if differences:
        append_rows(spark, ws.table(DIFFERENCES), differences)
    loaded, failures = [], []
    for target, spec, feeds in opened:
        create_table(spark, ws.table(spec.bronze_table), BRONZE_EMPLOYEE, partition_by=TENANT)
        try:
            load_bronze(spark, ws, spec, *feeds, run)
        except Exception as error:
            failures.append(error)
        loaded.append(spark.table(ws.table(spec.bronze_table)).select(F.lit(target).alias("TRGT_TABLE"), *BRONZE_EMPLOYEE.fieldNames()))
    if failures:
        raise failures[0]
    return reduce(DataFrame.unionByName, loaded)
