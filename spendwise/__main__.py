"""Command-line entry for scheduled runs.

    python -m spendwise clean    --input /data/retail --output /data/retail/clean
    python -m spendwise allocate --input /data/retail --output /data/retail/allocation
    python -m spendwise train    --input /data/retail
    python -m spendwise score    --input /data/retail --output /data/retail/predictions
    python -m spendwise stream-clean --source "/landing/order_lines/*" --output /data/retail/stream
    python -m spendwise stream-score --input /data/retail --source "/landing/requests/*" --output /data/retail/scored

On a cluster, ship the package with ``--py-files`` and submit this file:
``spark-submit --py-files spendwise.zip spendwise/__main__.py train --input ...``.

Order lines are read from ``order_lines.parquet`` in the input folder, or from
CSV exports in ``order_lines.csv`` there.  ``clean``, ``train`` and ``score`` take
another period of orders with ``--after`` and ``--until``, given as ``2016-06-30``
or ``2016-06-30T12:00:00``.

Batch outputs are appended as Parquet; streams keep their checkpoints
below the output folder and process what has arrived, then stop.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from spendwise import config
from spendwise.operators import history
from spendwise.operators.cleaning import clean_order_lines
from spendwise.plans import allocation, model
from spendwise.sources.tables import read_order_lines
from spendwise.streaming import exports, order_lines, requests
from spendwise.streaming.common import StreamOptions


def _add_period(parser: argparse.ArgumentParser) -> None:
    moment = dt.datetime.fromisoformat
    parser.add_argument("--after", type=moment, default=config.PERIOD_AFTER, help="use orders after this time")
    parser.add_argument("--until", type=moment, default=config.PERIOD_UNTIL, help="and not after this one")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spendwise", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("clean", "allocate", "score"):
        p = sub.add_parser(name)
        p.add_argument("--input", required=True, help="folder with the input tables")
        p.add_argument("--output", required=True, help="Parquet table to append to")
        if name in ("clean", "score"):
            _add_period(p)
    p = sub.add_parser("add-export", help="clean an export and add the lines that the store lacks")
    p.add_argument("--input", required=True, help="folder with the new order lines")
    p.add_argument("--store", required=True, help="folder that keeps all cleaned lines")
    _add_period(p)
    p = sub.add_parser("train")
    p.add_argument("--input", required=True)
    _add_period(p)
    p.add_argument("--retrain", action="store_true", help="fit again even if a model is registered")
    p = sub.add_parser("stream-clean")
    p.add_argument("--source", required=True, help="folder (or glob) where order-line exports land")
    p.add_argument("--output", required=True)
    p.add_argument("--csv", action="store_true", help="exports are CSV files; cleaned lines go to a line store")
    p.add_argument("--max-files", type=int, default=None)
    p = sub.add_parser("stream-score")
    p.add_argument("--input", required=True, help="folder with the tables the model is trained on")
    p.add_argument("--source", required=True, help="folder (or glob) where request files land")
    p.add_argument("--output", required=True)
    p.add_argument("--max-files", type=int, default=None)
    return parser


def run(spark: SparkSession, argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    if args.command == "clean":
        lines = read_order_lines(spark, args.input)
        clean_order_lines(lines, after=args.after, until=args.until).write.mode("append").parquet(args.output)
    elif args.command == "add-export":
        added = history.add_export(spark, args.store, read_order_lines(spark, args.input), args.after, args.until)
        print(f"{added.count()} new lines")
    elif args.command == "allocate":
        allocation.allocate_spend(spark, args.input).write.mode("append").parquet(args.output)
    elif args.command == "train":
        period = config.Period(args.after, args.until)
        model.ensure_model(spark, args.input, retrain=args.retrain, period=period)
        model.train_gmv_model(spark, args.input, period=period).show(truncate=False)
    elif args.command == "score":
        period = config.Period(args.after, args.until)
        model.score_requests_batch(spark, args.input, output=args.output, period=period)
    elif args.command == "stream-clean":
        options = StreamOptions(max_files_per_trigger=args.max_files)
        if args.csv:
            exports.clean_csv_exports_stream(
                spark, args.source, f"{args.output}/store", f"{args.output}/quarantine", f"{args.output}/checkpoint", options
            ).awaitTermination()
            return
        for q in order_lines.clean_order_lines_stream(
            spark, args.source, f"{args.output}/clean", f"{args.output}/quarantine", f"{args.output}/checkpoint", options
        ):
            q.awaitTermination()
    elif args.command == "stream-score":
        options = StreamOptions(max_files_per_trigger=args.max_files)
        gmv = model.ensure_model(spark, args.input)
        for q in requests.score_requests_stream(
            spark, gmv, args.source, f"{args.output}/predictions", f"{args.output}/quarantine",
            f"{args.output}/checkpoint", options,
        ):
            q.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    spark = SparkSession.builder.appName("spendwise").getOrCreate()
    run(spark, argv)


if __name__ == "__main__":
    main()
