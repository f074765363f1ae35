r"""Command line: run one job over a folder of tables.

    python -m roadlens list
    python -m roadlens run weather_shares --tables /data/accidents [--out /data/out/weather] [--show 20]

``--tables`` is a folder holding ``accidents.parquet``, ``state_centroids.parquet``,
``accident_feed.parquet`` and ``accident_csv_lines.parquet`` (the ones the job needs).
Tables stored otherwise are read with ``--format`` and its options, for example
``--format json``, or a document store's connector without ``--tables``:

    python -m roadlens run weather_shares --format mongodb --option database=roads \
        --option accidents.collection=records --show 20

An option that begins with a table's name holds for that table alone.
Jobs that store tables write under the folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from roadlens.jobs import batch_jobs
from roadlens.session import build_session
from roadlens.sources.tables import Tables


TABLE_NAMES = ("accidents", "state_centroids", "accident_feed", "accident_csv_lines")


def tables_of(root: str | None, fmt: str, options: list[str]) -> Tables:
    """The input tables that the command line describes."""
    shared, each = {}, {}
    for option in options:
        name, value = option.split("=", 1)
        table, _, own = name.partition(".")
        if own and table in TABLE_NAMES:
            each.setdefault(table, {})[own] = value
        else:
            shared[name] = value
    return Tables(root, fmt, shared, each)


def main() -> None:
    parser = argparse.ArgumentParser(prog="roadlens")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--tables")
    run.add_argument("--format", default="parquet")
    run.add_argument("--option", action="append", default=[], metavar="[TABLE.]NAME=VALUE")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=0)
    run.add_argument("--master")
    args = parser.parse_args()
    jobs = batch_jobs()
    if args.cmd == "list":
        print("\n".join(jobs))
        return
    spark = build_session(master=args.master)
    df = jobs[args.job](spark, tables_of(args.tables, args.format, args.option))
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.out and not args.show:
        df.write.format("noop").mode("overwrite").save()


if __name__ == "__main__":
    main()
