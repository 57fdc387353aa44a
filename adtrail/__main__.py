"""Run one report from the command line.

    python -m adtrail REPORT TABLES_DIR [--out FOLDER] [--show N] [--request JSON ...]

REPORT is a function name in ``adtrail.jobs`` (``python -m adtrail --list``
prints them). With ``--out`` the report is written as Parquet into a new run
folder under FOLDER/REPORT; otherwise its first rows are printed.

``requested_campaign_reports`` answers the given requests, for example
``--request '{"name": "vk", "mediums": ["cpc", "cpm"], "sources": ["vk"], "limit": 50}'``.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from adtrail import jobs


def report_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m adtrail", description=__doc__.split("\n")[0])
    parser.add_argument("report", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="folder to write the report under")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--request", action="append", type=json.loads, default=[],
                        help="name, mediums, sources and limit of a campaign report, as JSON")
    parser.add_argument("--list", action="store_true", help="list the reports")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(report_names()))
        return 0
    if args.report not in report_names() or not args.tables_dir:
        parser.error("give a report name (see --list) and the folder of raw tables")
    if args.request and args.report != "requested_campaign_reports":
        parser.error("only requested_campaign_reports takes requests")

    from adtrail.plans.requests import CampaignRequest
    from adtrail.session import build_session
    from adtrail.sources.outputs import write_run

    spark = build_session()
    options = {"requests": [CampaignRequest(**r) for r in args.request]} if args.request else {}
    df = getattr(jobs, args.report)(spark, args.tables_dir, **options)
    if args.out:
        print(write_run(df, f"{args.out.rstrip('/')}/{args.report}"))
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
