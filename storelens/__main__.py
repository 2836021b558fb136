"""Command line: run a named report over a data root and print or save it.

    python -m storelens list
    python -m storelens run daily_store_kpis /data/retail [--out /marts/kpis] [--show 20]
"""

from __future__ import annotations

import argparse

from storelens.catalog import REPORTS


def main() -> None:
    parser = argparse.ArgumentParser(prog="storelens")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("report", choices=sorted(REPORTS))
    run.add_argument("root", help="folder holding <table>.parquet datasets")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args()
    if args.cmd == "list":
        print("\n".join(sorted(REPORTS)))
        return
    from storelens.session import build_session

    spark = build_session(app=f"storelens-{args.report}")
    df = REPORTS[args.report](spark, args.root)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
