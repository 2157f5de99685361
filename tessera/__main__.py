"""Run one job over a landing folder: ``python -m tessera JOB LANDING [options]``.

The job is looked up by name in the job modules (``tessera.plans.*`` and the
streaming price load).  Its result is written as parquet with ``--out``, or a
few rows are shown.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

JOB_MODULES = ("refresh", "valuation", "market", "register", "portfolio", "quality",
               "statements", "access_log", "statistics", "performance")


def find_job(name: str):
    modules = [importlib.import_module(f"tessera.plans.{m}") for m in JOB_MODULES]
    modules.append(importlib.import_module("tessera.streaming.prices"))
    for module in modules:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "landing"]:
                return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__)
    parser.add_argument("job", help="job name, e.g. load_prices, monthly_bars, valuation_refresh")
    parser.add_argument("landing", help="folder with the landed feeds")
    parser.add_argument("--warehouse", help="warehouse root for jobs that write tables")
    parser.add_argument("--out", help="write the result here as parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)

    from tessera.session import build_session
    spark = build_session(args.master)
    job = find_job(args.job)
    kwargs = {}
    if args.warehouse and "warehouse_root" in inspect.signature(job).parameters:
        kwargs["warehouse_root"] = args.warehouse
    result = job(spark, args.landing, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
