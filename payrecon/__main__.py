"""Command line: run one dataset over a data folder and write or show the result.

    python -m payrecon list
    python -m payrecon run seller_reconciliation --data /data/payouts --out /reports/recon
    python -m payrecon run run_reconciliation --data /data/payouts --work /shared/payrecon --show 20
    python -m payrecon run discrepancies_by_type --data /data/payouts --set discrepancy_type=Underpayment --show 20
    python -m payrecon run merge_feed_into_ledger --data /data/payouts --set target=/shared/ledger
"""

from __future__ import annotations

import argparse
import json

from payrecon.plans.jobs import datasets
from payrecon.session import build_session
from payrecon.sources.tables import export_csv
from payrecon.streaming import jobs as streaming_jobs

STREAMING = {
    "streaming_monthly_summary": streaming_jobs.streaming_monthly_summary,
    "streaming_discrepancy_queue": streaming_jobs.streaming_discrepancy_queue,
    "streaming_overview_kpis": streaming_jobs.streaming_overview_kpis,
    "streaming_ledger_build": streaming_jobs.streaming_ledger_build,
    "streaming_seller_alerts": streaming_jobs.streaming_seller_alerts,
}


def _parameter(text: str) -> tuple[str, object]:
    """``name=value``; a value that is valid JSON (a number, true, "007") is read as such."""
    name, found, value = text.partition("=")
    if not found:
        raise argparse.ArgumentTypeError("expected name=value")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="payrecon", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the datasets")
    run = sub.add_parser("run", help="run one dataset")
    run.add_argument("dataset")
    run.add_argument("--data", required=True, help="folder with payout_ledger, sellers and sales_feed Parquet tables")
    run.add_argument("--out", help="write the result here (Parquet, or CSV with --csv)")
    run.add_argument("--csv", action="store_true", help="write headered CSV instead of Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--work", help="shared work folder for jobs that write (sets spark.checkpoint.dir)")
    run.add_argument("--set", action="append", default=[], type=_parameter, metavar="NAME=VALUE", help="a parameter of the dataset; can be repeated")
    run.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    every = {**datasets(), **STREAMING}
    if args.command == "list":
        for name in sorted(every):
            doc = (every[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return
    conf = {"spark.checkpoint.dir": args.work} if args.work else {}
    spark = build_session(args.master, conf=conf)
    result = every[args.dataset](spark, args.data, **dict(args.set))
    if args.out:
        if args.csv:
            export_csv(result, args.out)
        else:
            result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
