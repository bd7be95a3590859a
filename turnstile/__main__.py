"""Run one job from the command line.

    python -m turnstile top_stations /data/warehouse --show 10
    python -m turnstile sheet_to_star /data/raw --out /data/star
    python -m turnstile station_growth /data/warehouse --save /data/results/station_growth

The root folder holds the tables as `<table>.parquet`. Jobs that write take --out;
--save writes the returned rows as Parquet. Spark settings come from spark-submit
or the usual configuration files.
"""

from __future__ import annotations

import argparse
import inspect

from turnstile.plans import modelling, reports, streams, warehouse
from turnstile.session import build_session
from turnstile.sources.files import save_result

MODULES = (reports, modelling, warehouse, streams)


def jobs() -> dict:
    """Every job of the plans modules that takes (spark, root) and returns a DataFrame, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            returns_frame = str(sig.return_annotation) in ("DataFrame", "<class 'pyspark.sql.dataframe.DataFrame'>")
            if (fn.__module__ == module.__name__ and list(sig.parameters)[:2] == ["spark", "root"]
                    and returns_frame and not name.startswith("_")):
                found[name] = fn
    return found


def main(argv=None) -> None:
    """Parse the command line, run the job, then save and print its result."""
    available = jobs()
    parser = argparse.ArgumentParser(prog="turnstile", description="Run a ridership warehouse job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("root", help="folder holding the input tables as <table>.parquet")
    parser.add_argument("--out", help="output folder for jobs that write")
    parser.add_argument("--save", help="write the returned rows as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    args = parser.parse_args(argv)
    spark = build_session()
    fn = available[args.job]
    kwargs = {"out": args.out} if args.out and "out" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.root, **kwargs)
    if args.save:
        save_result(result, args.save)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
