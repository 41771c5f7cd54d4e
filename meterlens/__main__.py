"""Command line for the batch jobs.

    python -m meterlens land FOLDER ROOT [--snapshot yyyyMMdd] [--crlf]
    python -m meterlens daily-reports ROOT OUT [--run-id yyyyMMdd-HHmmss] [--snapshot yyyyMMdd]
    python -m meterlens report JOB ROOT OUT [--run-id ...] [--snapshot ...]
    python -m meterlens snapshot-reports ROOT OUT [--snapshot yyyyMMdd] [--run-id ...]
    python -m meterlens repaired-tables ROOT OUT
    python -m meterlens pseudonymised-tables ROOT OUT SECRET_FILE
    python -m meterlens merge {readings,meters,phases} ROOT TARGET
    python -m meterlens typed-tables ROOT OUT
    python -m meterlens cleaned-tables ROOT OUT
    python -m meterlens incremental-load ROOT TARGET [--files-per-run N]

ROOT holds the landing tables (``<ROOT>/<table>.parquet``). The same commands run under
``spark-submit`` on a cluster, where the session comes from the submit settings.
"""

from __future__ import annotations

import argparse
import sys
from pathlib import Path

from pyspark.sql import SparkSession

from meterlens.plans import feeds, incremental, repairs, reports, sharing
from meterlens.session import apply_recommended_conf
from meterlens.sources import text
from meterlens.streaming import merges


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="meterlens")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily-reports", help="write all eight reports")
    daily.add_argument("root")
    daily.add_argument("out")
    daily.add_argument("--run-id")
    daily.add_argument("--snapshot", help="day to report on; all days by default")
    one = sub.add_parser("report", help="write one report")
    one.add_argument("job", choices=sorted(reports.REPORTS))
    one.add_argument("root")
    one.add_argument("out")
    one.add_argument("--run-id")
    one.add_argument("--snapshot", help="day to report on; all days by default")
    day = sub.add_parser("snapshot-reports", help="write the reports on one day")
    day.add_argument("root")
    day.add_argument("out")
    day.add_argument("--run-id")
    day.add_argument("--snapshot", help="the latest day by default")
    mended = sub.add_parser("repaired-tables", help="write repaired lines, and the rejects that stay")
    mended.add_argument("root")
    mended.add_argument("out")
    shared = sub.add_parser("pseudonymised-tables", help="write a copy without meter ids, to hand on")
    shared.add_argument("root")
    shared.add_argument("out")
    shared.add_argument("secret_file", type=Path, help="text file with the secret that ties pseudonyms to ids")
    typed = sub.add_parser("typed-tables", help="write typed feeds and the quarantine")
    typed.add_argument("root")
    typed.add_argument("out")
    cleaned = sub.add_parser("cleaned-tables", help="write landing tables without reload copies")
    cleaned.add_argument("root")
    cleaned.add_argument("out")
    inc = sub.add_parser("incremental-load", help="load reading files not loaded before")
    inc.add_argument("root")
    inc.add_argument("target")
    inc.add_argument("--files-per-run", type=int, default=None)
    land = sub.add_parser("land", help="add a folder of raw feed files to the landing tables")
    land.add_argument("folder")
    land.add_argument("root")
    land.add_argument("--snapshot", default="*")
    land.add_argument("--crlf", action="store_true", help="lines end with a carriage return and a line feed")
    merge = sub.add_parser("merge", help="merge newly landed files into a keyed table")
    merge.add_argument("table", choices=sorted(merges.MERGES))
    merge.add_argument("root")
    merge.add_argument("target")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"meterlens {args.command}").getOrCreate()
    apply_recommended_conf(spark)
    if args.command == "daily-reports":
        for job, path in reports.run_daily_reports(spark, args.root, args.out, args.run_id, args.snapshot).items():
            print(f"{job}\t{path}")
    elif args.command == "report":
        print(reports.run_report(spark, args.root, args.job, args.out, args.run_id, args.snapshot))
    elif args.command == "snapshot-reports":
        snapshot = args.snapshot or reports.latest_snapshot(spark, args.root)
        for job, path in reports.run_snapshot_reports(spark, args.root, args.out, snapshot, args.run_id).items():
            print(f"{job}\t{path}")
    elif args.command == "repaired-tables":
        for name, path in repairs.write_repaired_tables(spark, args.root, args.out).items():
            print(f"{name}\t{path}")
    elif args.command == "pseudonymised-tables":
        secret = args.secret_file.read_text().strip()
        if not secret:
            parser.error("the secret file is empty")
        for name, path in sharing.write_pseudonymised_tables(spark, args.root, args.out, secret).items():
            print(f"{name}\t{path}")
    elif args.command == "typed-tables":
        for name, path in feeds.write_typed_tables(spark, args.root, args.out).items():
            print(f"{name}\t{path}")
    elif args.command == "cleaned-tables":
        feeds.write_cleaned_tables(spark, args.root, args.out)
    elif args.command == "incremental-load":
        print(incremental.load_new_files(spark, args.root, args.target, args.files_per_run))
    elif args.command == "land":
        text.land_folder(spark, args.folder, args.root, args.snapshot, "\r\n" if args.crlf else "\n")
    elif args.command == "merge":
        merges.MERGES[args.table](spark, args.root, args.target)
    return 0


if __name__ == "__main__":
    sys.exit(main())
