"""Run one job from the command line.

    python -m tillroll JOB --warehouse PATH [--mart-dir PATH] [--master URL] [--show N]
    python -m tillroll --list

JOB is any public job in ``tillroll.plans`` (for example rfm_mart_refresh,
sales_trend_mart, inventory_positions_load, market_basket_pairs). The result
is computed in full; ``--show`` prints its first rows, ``--output`` writes it
as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from tillroll.plans import baskets, cohorts, forecast, inventory, refresh, returns, rfm, trends, warehouse

MODULES = (rfm, cohorts, trends, baskets, forecast, inventory, warehouse, returns, refresh)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "warehouse"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tillroll", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("--warehouse", help="folder with one Parquet dataset per table")
    parser.add_argument("--mart-dir", help="folder for marts (jobs that load one)")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    parser.add_argument("--show", type=int, default=0, help="print the first N rows")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(message)s")

    from tillroll.session import build_session

    spark = build_session(f"tillroll-{args.job}", master=args.master)
    fn = available[args.job]
    kwargs = {}
    if args.mart_dir and "mart_dir" in inspect.signature(fn).parameters:
        kwargs["mart_dir"] = args.mart_dir
    result = fn(spark, args.warehouse, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    elif args.show:
        result.show(args.show, truncate=False)
    else:
        result.write.format("noop").mode("overwrite").save()
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
