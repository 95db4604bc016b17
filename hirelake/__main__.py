"""Run one job from the command line, for schedulers and ``spark-submit``.

    python -m hirelake JOB ROOT [--output PATH] [--show N]

``ROOT`` is the folder holding the tables as ``<name>.parquet``.  With
``--output`` the result is written there as Parquet (the path must not
exist); otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from hirelake.plans import classify, exports, load, marts, models, pages, reports, upkeep
from hirelake.streaming import jobs as streams

MODULES = [marts, reports, exports, classify, pages, load, upkeep, models, streams]


def is_job(fn) -> bool:
    """A public function of ``(spark, root)`` returning a DataFrame, other arguments optional."""
    code = getattr(fn, "__code__", None)
    if code is None or code.co_varnames[:2] != ("spark", "root"):
        return False
    optional = len(fn.__defaults__ or ())
    return code.co_argcount - optional == 2 and fn.__annotations__.get("return") == "DataFrame"


def job_names() -> dict[str, object]:
    """Every job of the plan and streaming modules, by function name."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and is_job(fn)):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    jobs = job_names()
    parser = argparse.ArgumentParser(prog="hirelake", description="Run one hirelake job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("root", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"hirelake-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.root)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
