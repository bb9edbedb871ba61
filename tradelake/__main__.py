"""Command-line runs for a scheduler or ``spark-submit``.

    python -m tradelake medallion --source <csv> --root <lake folder>
    python -m tradelake daily --landing <folder> --root <lake folder> [--run-date YYYY-MM-DD]
    python -m tradelake ingest --landing <folder> --root <lake folder>
    python -m tradelake refresh --root <lake folder>
    python -m tradelake kpis --root <lake folder>

Each run prints its report (rows per layer, quality before cleaning, nulls
after it) as one JSON line.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from tradelake.plans import medallion
from tradelake.schema import DASHBOARD_TABLE
from tradelake.session import build_session
from tradelake.sources.files import layer_scan
from tradelake.streaming.ingest import incremental_ingest


def _report(report: medallion.RunReport) -> dict:
    return {"rows": report.rows, "quality": report.quality, "silver_nulls": report.silver_nulls, "paths": report.paths}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tradelake", description="Medallion runs over export trade records.")
    parser.add_argument("--format", default="parquet", help="storage format of the layers")
    parser.add_argument("--table", default=DASHBOARD_TABLE, help="name of the published gold table")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("medallion", help="raw CSV to bronze, silver, gold and the published table")
    p.add_argument("--source", required=True)
    p.add_argument("--root", required=True)
    p.add_argument("--source-file", default=None, help="file name recorded in the lineage")

    p = sub.add_parser("daily", help="the dated drop of the day before the run date through every layer")
    p.add_argument("--landing", required=True)
    p.add_argument("--root", required=True)
    p.add_argument("--run-date", type=dt.date.fromisoformat, default=dt.date.today())

    p = sub.add_parser("ingest", help="append newly landed daily drops to bronze")
    p.add_argument("--landing", required=True)
    p.add_argument("--root", required=True)

    p = sub.add_parser("refresh", help="rebuild silver and gold over the appended bronze")
    p.add_argument("--root", required=True)

    p = sub.add_parser("kpis", help="write the five KPI folders from silver")
    p.add_argument("--root", required=True)

    args = parser.parse_args(argv)
    spark = build_session(app_name=f"tradelake-{args.command}")
    layout = medallion.Layout(args.root)
    if args.command == "medallion":
        out = _report(medallion.medallion_run(spark, args.source, args.root, args.source_file, args.table, args.format))
    elif args.command == "daily":
        out = _report(medallion.daily_run(spark, args.landing, args.root, args.run_date, args.table, args.format))
    elif args.command == "ingest":
        incremental_ingest(spark, args.landing, layout.appended, f"{args.root}/_checkpoints/bronze_appended", fmt=args.format)
        out = {"bronze": layout.appended}
    elif args.command == "refresh":
        out = _report(medallion.refresh_from_bronze(spark, layout.appended, args.root, table=args.table, fmt=args.format))
    else:
        out = medallion.publish_kpis(layer_scan(spark, layout.silver, args.format), args.root, fmt=args.format)
    print(json.dumps(out, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
