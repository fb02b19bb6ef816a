"""Command line: run one job over a source folder and publish its result.

    spark-submit --py-files lifecycle_analytics.zip lifecycle_analytics/cli.py \
        JOB SOURCE --output PATH [--format csv]

or ``python -m lifecycle_analytics`` for a local session.  ``--list`` prints
the job names.
"""

from __future__ import annotations

import argparse
import sys

from lifecycle_analytics.plans import activation, cohorts, insights, loads, maintenance
from lifecycle_analytics.plans import customers, quality, reports, success_rate
from lifecycle_analytics.session import build_session
from lifecycle_analytics.sources.sinks import publish
from lifecycle_analytics.streaming import jobs as streaming

JOB_MODULES = (reports, loads, maintenance, streaming, activation, success_rate, cohorts,
               quality, insights, customers)


def jobs() -> dict:
    """Every public ``(spark, source)`` job of the plan modules, by name."""
    found = {}
    for module in JOB_MODULES:
        for name, value in vars(module).items():
            if (callable(value) and not name.startswith("_")
                    and getattr(value, "__module__", None) == module.__name__
                    and value.__code__.co_varnames[:2] == ("spark", "source")):
                found.setdefault(name, value)
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="lifecycle_analytics", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("source", nargs="?", help="folder of Parquet tables")
    parser.add_argument("--output", help="folder to publish the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", help="Spark master, for local runs such as local[8]")
    parser.add_argument("--list", action="store_true", help="print the job names")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.source:
        parser.error(f"unknown job {args.job!r} or missing source")
    spark = build_session(args.master)
    result = registry[args.job](spark, args.source)
    if args.output:
        commit = publish(result, args.output, fmt=args.format)
        print(f"published version {commit['version']} to {args.output}")
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
