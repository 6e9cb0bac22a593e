"""Run one query over a table folder from the command line.

    python -m critiq reviews.avg_rating_by_business /data/tables --out /data/out/avg_rating
    python -m critiq reports.batch_review_report /data/tables --show 20

The query is named ``<module>.<function>`` of ``critiq.plans``.  Results are
written as Parquet (or CSV with ``--csv``) to ``--out``, or printed with
``--show``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from critiq.session import build_session
from critiq.sources.sinks import write_csv


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m critiq", description=__doc__.split("\n\n")[0])
    parser.add_argument("query", help="<module>.<function> of critiq.plans, e.g. reviews.top_keywords")
    parser.add_argument("data_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="folder to write the result to")
    parser.add_argument("--csv", action="store_true", help="write CSV instead of Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.query.rpartition(".")
    query = getattr(importlib.import_module(f"critiq.plans.{module_name}"), function_name)
    existing = SparkSession.getActiveSession()
    spark = build_session(app_name=f"critiq {args.query}", master=args.master)
    result = query(spark, args.data_dir)
    if args.out:
        if args.csv:
            write_csv(result, args.out)
        else:
            result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    if existing is None:
        spark.stop()


if __name__ == "__main__":
    main()
