"""Command line: run one query over a store folder and show or save its result.

    python -m visitflow --list
    python -m visitflow top_categories /data/clickstore --show 10
    python -m visitflow page_conversion /data/clickstore --out /data/reports/conversion
    python -m visitflow --text-log /data/logs --path 1,2,3,4 --out /data/reports

The last form reads plain text log files and writes the three core reports
(conversion along the path, categories, sessions) below the output folder; an
invalid line fails it.

Under spark-submit the cluster's session settings apply; run directly, the
session is local. The session must name a shared ``spark.checkpoint.dir``
for queries that write tables.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from visitflow.plans import jobs, reports
from visitflow.session import configure
from visitflow.sources.textlog import read_text_log


def available() -> dict[str, str]:
    """Query name -> first line of its description."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_"):
            doc = (fn.__doc__ or "").strip().splitlines()
            out[name] = doc[0] if doc else ""
    return out


def report_on_text_log(files: list[str], path: str, out: str) -> None:
    """Write the core reports of text log files to conversion, categories and sessions below out."""
    spark = configure(SparkSession.builder.appName("visitflow-reports").getOrCreate())
    lines = read_text_log(spark, files)
    reports.conversion_report_from_log(lines, f"{out}/conversion", path)
    reports.category_report_from_log(spark, lines, f"{out}/categories", f"{out}/sessions")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m visitflow", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("store", nargs="?", help="folder holding the Parquet tables")
    parser.add_argument("--text-log", nargs="+", help="text log files or folders to report on")
    parser.add_argument("--path", default="1,2,3,4,5,6,7", help="page path of the conversion report")
    parser.add_argument("--list", action="store_true", help="list the queries")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not saving")
    parser.add_argument("--out", help="save the result as a table at this path")
    parser.add_argument("--format", default="parquet", help="table format for --out")
    args = parser.parse_args(argv)

    queries = available()
    if args.list:
        for name, doc in sorted(queries.items()):
            print(f"{name:40s} {doc}")
        return 0
    if args.text_log:
        if args.query or not args.out:
            parser.error("--text-log takes --out and no query")
        report_on_text_log(args.text_log, args.path, args.out)
        return 0
    if args.query not in queries or not args.store:
        parser.error("give a query name from --list and a store folder")

    spark = configure(SparkSession.builder.appName(f"visitflow-{args.query}").getOrCreate())
    result = getattr(jobs, args.query)(spark, args.store)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
