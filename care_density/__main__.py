"""Run one job over a delivery folder from the command line.

    python -m care_density JOB SOURCE_DIR [--show N]

JOB is a job name such as ``refresh_all``, ``pop_doctor_ratio`` or
``lookup_miss_rate`` (``--list`` prints them).  Stored tables and exports go
under ``spark.checkpoint.dir``; set it with ``--conf`` or in the Spark
configuration of the cluster.
"""

from __future__ import annotations

import argparse
import inspect

from care_density.plans import access, loads, quality, refresh, reports, requests, steps, updates
from care_density.session import build_session

_MODULES = [loads, reports, updates, requests, access, quality, steps, refresh]


def jobs() -> dict:
    """Every function of (spark, source_dir) named ``<job>_job`` in the plans."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                found[name[:-4]] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="care_density", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return
    if args.job not in table or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing SOURCE_DIR; see --list")
    spark = build_session(conf=dict(c.split("=", 1) for c in args.conf))
    table[args.job](spark, args.source_dir).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
