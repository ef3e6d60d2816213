"""Command line: run one job over a table folder and write or show its result.

    python -m sunledger JOB FOLDER [--out PATH] [--show N] [--param NAME=VALUE ...]

Parameters are passed to the job by keyword; values that parse as JSON
(numbers, lists, true/false) are passed as such, anything else as text.
Without --out the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from pyspark.sql import SparkSession

from sunledger import jobs
from sunledger.streaming import jobs as stream_jobs


def available() -> dict:
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "folder"]:
                    found[name] = fn
    return found


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    registry = available()
    parser = argparse.ArgumentParser(prog="python -m sunledger", description="Run a sunledger job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("folder", help="folder holding the tables")
    parser.add_argument("--out", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--param", action="append", default=[], help="NAME=VALUE passed to the job")
    args = parser.parse_args(argv)
    params = {}
    for item in args.param:
        name, _, text = item.partition("=")
        params[name] = _value(text)
    spark = SparkSession.builder.appName(f"sunledger-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.folder, **params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
