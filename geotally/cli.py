"""Command-line runner for the named jobs.

    python -m geotally list
    python -m geotally run top_locations_per_window --tables /data/checkins \\
        --out /results/top --master local[8]

``run`` executes one job over a folder of tables and writes its result as
Parquet.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from geotally.plans import checkins, dumps, history, live, messages, places, profiles, streams

_MODULES = (checkins, messages, dumps, profiles, streams, history, live, places)


def jobs() -> dict[str, Callable]:
    """Every public plan function taking ``(spark, tables_dir)``."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="geotally")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding the Parquet tables")
    run.add_argument("--out", required=True, help="write the result here as Parquet")
    run.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    catalog = jobs()
    if args.command == "list":
        for name, fn in catalog.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return
    from geotally.session import build_session
    spark = build_session(args.master, f"geotally-{args.job}")
    result = catalog[args.job](spark, args.tables)
    result.write.mode("overwrite").parquet(args.out)
