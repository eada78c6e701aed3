"""Run one job from the command line, for spark-submit or python -m.

    spark-submit tierflow/cli.py tierflow.plans.silver:silver_emp_dept_load /data/hr \\
        --param start=2024-01-01 --param end=2024-07-01 --out /warehouse/exports/emp_dept

The job is named as ``module:function``; it receives the session, the table
folder and the ``--param`` values as keyword arguments, converted to the type
of the parameter's default. Its result is written as Parquet to ``--out``, or its row count
and first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession


def resolve(target: str):
    module, _, name = target.partition(":")
    if not module.startswith("tierflow.") or not name:
        raise SystemExit(f"job must be given as tierflow.<module>:<function>, not {target!r}")
    return getattr(importlib.import_module(module), name)


def parse_params(items: list[str], job=None) -> dict:
    """``key=value`` pairs; values take the type of the job parameter's default, lists are separated by commas."""
    import inspect
    defaults, lists = {}, set()
    if job is not None:
        lists = {n for n, p in inspect.signature(job).parameters.items() if str(p.annotation).startswith(("Sequence", "list", "tuple"))}
        defaults = {n: p.default for n, p in inspect.signature(job).parameters.items()
                    if p.default is not inspect.Parameter.empty}
    params = {}
    for item in items:
        key, sep, value = item.partition("=")
        if not sep:
            raise SystemExit(f"--param needs key=value, not {item!r}")
        default = defaults.get(key)
        if isinstance(default, bool):
            params[key] = value.lower() in ("1", "true", "yes", "y")
        elif isinstance(default, (int, float)):
            params[key] = type(default)(value)
        elif isinstance(default, (list, tuple)) or key in lists:
            params[key] = [part.strip() for part in value.split(",")]
        else:
            params[key] = value
    return params


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run a tierflow job.")
    parser.add_argument("job", help="tierflow.<module>:<function>")
    parser.add_argument("data_dir", help="folder holding the job's Parquet tables")
    parser.add_argument("--param", action="append", default=[], help="key=value passed to the job")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tierflow {args.job}").getOrCreate()
    job = resolve(args.job)
    result = job(spark, args.data_dir, **parse_params(args.param, job))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        print(f"{result.count()} rows")
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
