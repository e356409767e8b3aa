"""Run one job from the command line.

    python -m ecolake full_refresh --root /data/landed
    python -m ecolake ips_percent_rank --root /data/landed --out /data/reports/ips_percent_rank

Without ``--out`` the first rows are printed; with it the whole result is
written there as Parquet (replacing what was there).  ``--list`` shows the
jobs.  The session comes from ``spark-submit`` (or a local one), with the
settings of ``ecolake.settings``.
"""

from __future__ import annotations

import argparse
import inspect

from ecolake.plans import classes, enrolment, equity, feed, index, models, profile, quality, registry, schools, spans
from ecolake.settings import session

MODULES = (schools, index, enrolment, classes, equity, registry, quality, profile, spans, models, feed)


def jobs() -> dict:
    """Every documented ``(spark, root)`` function of the plan modules, by name."""
    out = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_") or not fn.__doc__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "root"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ecolake", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--root", help="folder of landed tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:32s} {doc}")
        return
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.root:
        parser.error("--root is required")
    spark = session(app=f"ecolake-{args.job}")
    result = available[args.job](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
