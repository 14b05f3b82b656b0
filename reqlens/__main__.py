"""Run one query over a folder of log tables and print its rows.

    python -m reqlens <query> <folder> [--rows N] [--out PATH]
    python -m reqlens --list

``<folder>`` holds the log tables as ``<name>.parquet``. With ``--out`` the
result is written as Parquet instead of printed.
"""

import argparse
import inspect

from reqlens.plans import queries


def available() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == queries.__name__
    }


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m reqlens", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    table = available()
    if args.list or not args.query:
        for name, fn in sorted(table.items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.query not in table or not args.folder:
        parser.error("give a query name from --list and a table folder")
    from pyspark.sql import SparkSession

    # A one-shot batch run needs no web UI.
    spark = (
        SparkSession.builder.appName(f"reqlens-{args.query}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    df = table[args.query](spark, args.folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
