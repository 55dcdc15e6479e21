"""Run one named query over a folder of tables.

    python -m clearstat.run QUERY FOLDER [--out PATH] [--show N] [--master URL]

With ``--out`` the result is written as Parquet (overwriting PATH); otherwise the first N
rows are shown. ``--list`` prints the query names.
"""

from __future__ import annotations

import argparse

from .plans.catalog import queries
from .session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="clearstat.run")
    parser.add_argument("query", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    catalog = queries()
    if args.list or not args.query:
        print("\n".join(catalog))
        return
    if args.query not in catalog or not args.folder:
        parser.error(f"unknown query {args.query!r} or missing folder; use --list")
    spark = build_session(args.master)
    result = catalog[args.query](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
