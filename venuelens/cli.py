"""Command-line entry points.

    python -m venuelens business-filter INPUT OUTPUT_ROOT
    python -m venuelens business INPUT OUTPUT_ROOT
    python -m venuelens checkins INPUT OUTPUT_ROOT
    python -m venuelens users INPUT OUTPUT_ROOT
    python -m venuelens tips INPUT WORDS OUTPUT_ROOT
    python -m venuelens reviews INPUT WORDS OUTPUT_ROOT
    python -m venuelens run-all INPUT_ROOT OUTPUT_ROOT

Inputs are Parquet or JSON lines (by extension, or ``--input-format``); each
job writes one folder per output under OUTPUT_ROOT.  The session is taken from
``spark-submit`` (or created locally) and stopped at the end; any failed read
or write ends the process with a non-zero exit status.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from venuelens.plans import jobs


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="venuelens", description="Local-business analytics jobs on Spark")
    p.add_argument("--format", default="parquet", choices=["parquet", "json"], help="output format")
    p.add_argument("--input-format", default=None, choices=["parquet", "json"], help="input format")
    sub = p.add_subparsers(dest="job", required=True)
    for name in ["business-filter", "business", "checkins", "users"]:
        s = sub.add_parser(name)
        s.add_argument("input")
        s.add_argument("output_root")
    for name in ["tips", "reviews"]:
        s = sub.add_parser(name)
        s.add_argument("input")
        s.add_argument("words")
        s.add_argument("output_root")
    s = sub.add_parser("run-all")
    s.add_argument("input_root")
    s.add_argument("output_root")
    return p


def run(args: argparse.Namespace, spark: SparkSession) -> None:
    fmt, inf = args.format, args.input_format
    if args.job == "business-filter":
        result = jobs.business_filter_job(spark, args.input, args.output_root, fmt, inf)
    elif args.job == "business":
        result = jobs.business_job(spark, args.input, args.output_root, fmt, input_format=inf)
    elif args.job == "checkins":
        result = jobs.checkin_job(spark, args.input, args.output_root, fmt, input_format=inf)
    elif args.job == "users":
        result = jobs.user_job(spark, args.input, args.output_root, fmt, input_format=inf)
    elif args.job == "tips":
        result = jobs.tip_job(spark, args.input, args.words, args.output_root, fmt, input_format=inf)
    elif args.job == "reviews":
        result = jobs.review_job(spark, args.input, args.words, args.output_root, fmt, input_format=inf)
    else:
        manifest = jobs.batch_run(spark, args.input_root, args.output_root, fmt, inf or "parquet")
        for row in manifest.collect():
            print(f"{row.output_name}\t{row.row_count}")
        return
    for name, path in result.outputs.items():
        print(f"{name}\t{path}")


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"venuelens-{args.job}").getOrCreate()
    try:
        run(args, spark)
    except Exception as exc:
        print(f"venuelens {args.job} failed: {exc}", file=sys.stderr)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
