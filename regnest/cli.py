"""Command line for the extract runs (``spark-submit regnest/cli.py ...`` or ``python -m regnest.cli ...``).

    regnest.cli companies --input DIR [--year Y] [--mode panel|wide] [--format parquet|json] [--english]
    regnest.cli filings   --input DIR [--year Y] [--format parquet|json]
    regnest.cli accounts  --input DIR --year Y [--last-year Y2] [--no-resume] [--filings TABLE]

Outputs land under ``--output`` (or the session's ``regnest.output.dir``, else
the shared checkpoint folder); row and column counts of every written table
are printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from regnest.plans import runs
from regnest.session import OUTPUT_DIR_CONF


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="regnest")
    sub = parser.add_subparsers(dest="run", required=True)
    for name in ("companies", "filings", "accounts"):
        p = sub.add_parser(name)
        p.add_argument("--input", required=True, help="folder holding the landed tables")
        p.add_argument("--output", help="folder for written tables")
        p.add_argument("--year", type=int, required=name == "accounts")
        if name in ("companies", "filings"):
            p.add_argument("--format", default="parquet", choices=["parquet", "json"])
        if name == "companies":
            p.add_argument("--mode", default="panel", choices=["panel", "wide"])
            p.add_argument("--english", action="store_true", help="English column names and values")
        if name == "accounts":
            p.add_argument("--last-year", type=int)
            p.add_argument("--no-resume", action="store_true")
            p.add_argument("--filings", help="flat filings table of an earlier run, instead of the landed filings")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"regnest-{args.run}").config("spark.ui.enabled", "false").getOrCreate()
    if args.output:
        spark.conf.set(OUTPUT_DIR_CONF, args.output)
    if args.run == "companies":
        tables = runs.run_company_extract(spark, args.input, args.year, args.mode, args.format, args.english)
    elif args.run == "filings":
        tables = runs.run_filings_extract(spark, args.input, args.year, args.format)
    else:
        if args.last_year is not None and args.last_year < args.year:
            parser.error("--last-year is before --year")
        tables = runs.run_accounts_extract(spark, args.input, args.year, args.last_year, not args.no_resume, args.filings)
    for name, table in tables.items():
        print(f"{name}: {table.count()} rows, {len(table.columns)} columns")
    return 0


if __name__ == "__main__":
    sys.exit(main())
