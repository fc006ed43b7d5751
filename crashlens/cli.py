"""Command line: run the crash report over an extract folder.

    spark-submit --py-files crashlens.zip crashlens/cli.py \\
        --input /data/extract --output /data/report [--format csv] [--resume]

or, with the package importable, ``python -m crashlens.cli ...``.  The session
is the one spark-submit configures; the command sets no Spark options.  With
``--resume`` answers already stored for the current inputs are kept.  The
answer rows are printed when the report is stored.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from crashlens.plans.report import ANSWER_COLUMNS, run_report
from crashlens.sources.tables import load_crash_tables


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="crashlens", description="Store the ten crash-report answers.")
    parser.add_argument("--input", required=True, help="folder holding the six crash tables")
    parser.add_argument("--output", required=True, help="folder for Analysis1 ... Analysis10")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"), help="format of the tables")
    parser.add_argument("--resume", action="store_true", help="keep answers already stored for these inputs")
    parser.add_argument("--parallel", type=int, default=8, help="answers computed at once")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName("crashlens-report").getOrCreate()
    tables = load_crash_tables(spark, args.input, fmt=args.format)
    rows = run_report(tables, args.output, resume=args.resume, parallel=args.parallel)
    for row in rows.orderBy("analysis", "place").collect():
        print("\t".join("" if row[c] is None else str(row[c]) for c in ANSWER_COLUMNS))
    return 0


if __name__ == "__main__":
    sys.exit(main())
