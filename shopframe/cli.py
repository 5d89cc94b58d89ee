"""Command line: run one job and write its result.

    python -m shopframe.cli run region_margin --data /warehouse --out /reports/region_margin
    python -m shopframe.cli stream streaming_monthly_trend --landing /landing/lines --state /state/monthly \\
        --out /reports/monthly

``--out`` must not exist yet; the result is written there as parquet (or CSV
with ``--format csv``). Jobs that write tables of their own put them below
``--checkpoint-dir`` (or the session's ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse
import sys

from shopframe.plans import catalogue, loads, report_suite, sales
from shopframe.session import build_session
from shopframe.streaming import catalogue_stream, order_streams

BATCH_MODULES = (sales, catalogue, loads, report_suite)
STREAM_MODULES = (order_streams, catalogue_stream)


def find_job(name: str, modules) -> object:
    """The public function ``name`` in the first of ``modules`` that has it."""
    for module in modules:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shopframe", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run a batch job over a folder of tables")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding order_lines.parquet and the other tables")
    stream = sub.add_parser("stream", help="process what has landed for a streaming job")
    stream.add_argument("job")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--state", required=True)
    for p in (run, stream):
        p.add_argument("--out", required=True, help="new folder for the result")
        p.add_argument("--format", choices=["parquet", "csv"], default="parquet")
        p.add_argument("--master", default=None)
        p.add_argument("--checkpoint-dir", default=None)
        p.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args(argv)

    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    if args.shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(args.shuffle_partitions)
    spark = build_session(args.master, conf=conf)
    if args.command == "run":
        result = find_job(args.job, BATCH_MODULES)(spark, args.data)
    else:
        result = find_job(args.job, STREAM_MODULES)(spark, args.landing, args.state)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).option("escape", '"').csv(args.out)
    else:
        writer.parquet(args.out)
    print(f"{args.job}: {spark.read.format(args.format).option('header', True).load(args.out).count()} rows "
          f"written to {args.out}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
