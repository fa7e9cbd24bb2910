"""Run one analysis from the command line.

    python -m shoplens below_cost_buyers /data/retail --show 5
    python -m shoplens customer_rfm /data/retail --out /data/reports/rfm
    python -m shoplens household_groups /data/retail --conf spark.checkpoint.dir=/shared/ckpt
    python -m shoplens --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shoplens import jobs
from shoplens.session import create_session


def available() -> dict[str, object]:
    """Every job function taking (spark, data_dir)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shoplens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="analysis to run")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[*]")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE",
                        help="extra Spark setting, e.g. spark.checkpoint.dir=/shared/checkpoints (repeatable)")
    parser.add_argument("--list", action="store_true", help="list the analyses and exit")
    args = parser.parse_args(argv)
    catalogue = available()
    if args.list or not args.job:
        for name, fn in sorted(catalogue.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in catalogue or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    conf = {}
    for item in args.conf:
        key, sep, value = item.partition("=")
        if not sep:
            parser.error(f"--conf expects KEY=VALUE, got {item!r}")
        conf[key.strip()] = value.strip()
    spark = create_session(app_name=f"shoplens-{args.job}", master=args.master, conf=conf)
    result = catalogue[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
