"""Command line: run one pipeline output over a folder of raw Parquet tables.

    python -m strata list
    python -m strata <output> <tables_dir> [--show N] [--out PATH] [--as-of DATE] [--master local[8]]
"""

from __future__ import annotations

import argparse
import inspect
from datetime import date

from strata.plans import entrypoints


def outputs() -> dict:
    return {name: fn for name, fn in vars(entrypoints).items()
            if inspect.isfunction(fn) and fn.__module__ == entrypoints.__name__ and not name.startswith("_")}


def run_output(spark, name: str, folder: str, as_of: date | None = None):
    """Run one output; those with trailing windows get ``as_of``, today if not given."""
    output = outputs()[name]
    dated = {"as_of": as_of or date.today()} if "as_of" in inspect.signature(output).parameters else {}
    return output(spark, folder, **dated)


def main() -> None:
    parser = argparse.ArgumentParser(prog="strata", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("output", help="output name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet raw feeds")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet to this path instead of printing")
    parser.add_argument("--as-of", type=date.fromisoformat, default=None, help="last day of trailing windows, yyyy-MM-dd (default: today)")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    args = parser.parse_args()
    if args.output == "list":
        for name, fn in sorted(outputs().items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    if not args.tables_dir:
        parser.error("tables_dir is required")
    from strata.session import build_session
    spark = build_session(args.master)
    df = run_output(spark, args.output, args.tables_dir, args.as_of)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
