"""Command line: run a job over a table folder.

    python -m tillsight list
    python -m tillsight run most_ordered /data/shop --show 10
    python -m tillsight run daily_profit /data/shop --param start=2025-01-01 --param end=2025-01-31 \\
        --out /data/reports/daily_profit
    python -m tillsight write ingest_sales /data/shop /data/shop-next
    python -m tillsight write delete_members /data/shop /data/shop-next --param ids=4,9

``run`` executes a report, table-change, stream or audit job and shows its rows
or writes them as Parquet; ``write`` runs a snapshot job that persists the next
tables and side outputs. The session is created with the recommended settings;
under ``spark-submit`` the submitted configuration applies.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tillsight.plans import reports, shop, snapshots
from tillsight.session import build_session
from tillsight.streaming import streams

JOB_MODULES = (reports, shop, streams)


def _jobs() -> dict:
    found = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            if module is streams and not name.startswith("stream_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def _writers() -> dict:
    return {name[len("write_"):]: fn for name, fn in vars(snapshots).items()
            if name.startswith("write_") and name != "write_tables" and inspect.isfunction(fn)}


def _value(text: str):
    if "," in text and all(part.strip().lstrip("-").isdigit() for part in text.split(",")):
        return [int(part) for part in text.split(",")]
    return int(text) if text.lstrip("-").isdigit() else text


def _params(pairs: list[str]) -> dict:
    out = {}
    for pair in pairs:
        key, _, value = pair.partition("=")
        out[key] = _value(value)
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillsight")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and show or save its rows")
    run.add_argument("job")
    run.add_argument("root")
    run.add_argument("--param", action="append", default=[], help="name=value")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--out", help="write the rows as Parquet here instead of showing them")
    write = sub.add_parser("write", help="persist the next snapshot of a table change")
    write.add_argument("job")
    write.add_argument("root")
    write.add_argument("out")
    write.add_argument("--base")
    write.add_argument("--param", action="append", default=[], help="name=value")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(_jobs()):
            print("run  ", name)
        for name in sorted(_writers()):
            print("write", name)
        return 0
    spark = build_session()
    if args.command == "run":
        df = _jobs()[args.job](spark, args.root, **_params(args.param))
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    else:
        _writers()[args.job](spark, args.root, args.out, base=args.base, **_params(args.param))
    return 0


if __name__ == "__main__":
    sys.exit(main())
