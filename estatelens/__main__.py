"""Command-line entry: run a job against feed files.

    python -m estatelens refresh-reports SOURCE DEST [--format csv|parquet]
    python -m estatelens validate-feed SOURCE [--format csv|parquet]
    python -m estatelens train-model SOURCE METRICS_FILE [--predictions PATH] [--model PATH]
                                     [--exact-split | --train-only] [--format csv|parquet]
    python -m estatelens score-sales SALES_SOURCE OUTPUT (--model PATH | --training SOURCE)
                                     [--format csv|parquet]
    python -m estatelens merge-sales SOURCE TABLE [--format csv|parquet]
    python -m estatelens stream-reports INBOX DEST CHECKPOINT [--once] [--format csv|parquet]
    python -m estatelens stream-ingest INBOX TARGET QUARANTINE CHECKPOINT [--once] [--format csv|parquet]

SOURCE is a Parquet table of delivered text or, with ``--format csv``, a folder of
delivered CSV files.  With spark-submit, pass this module as the application;
the session comes from the submitting environment.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    return SparkSession.builder.appName("estatelens").getOrCreate()


def _training(spark: SparkSession, path: str, fmt: str):
    from estatelens.sources.feeds import scan_csv_header
    return spark.read.parquet(path) if fmt == "parquet" else scan_csv_header(spark, path)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="estatelens", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("refresh-reports", help="compute and publish the four market reports")
    p.add_argument("source")
    p.add_argument("dest")
    p = sub.add_parser("validate-feed", help="check a report feed and print its line counts")
    p.add_argument("source")
    p = sub.add_parser("train-model", help="train the price model and write its metric file")
    p.add_argument("source")
    p.add_argument("metrics_file")
    p.add_argument("--predictions")
    p.add_argument("--model", help="folder to save the trained model in")
    mode = p.add_mutually_exclusive_group()
    mode.add_argument("--exact-split", action="store_true")
    mode.add_argument("--train-only", action="store_true")
    p = sub.add_parser("score-sales", help="score every report-feed line with a saved or freshly trained model")
    p.add_argument("sales_source")
    p.add_argument("output")
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--model", help="folder of a saved model")
    source.add_argument("--training", help="model feed to train on first")
    p = sub.add_parser("merge-sales", help="merge unmerged feed files into the current-sales table")
    p.add_argument("source")
    p.add_argument("table")
    p = sub.add_parser("stream-reports", help="keep the four reports current as files land")
    p.add_argument("inbox")
    p.add_argument("dest")
    p.add_argument("checkpoint")
    p.add_argument("--once", action="store_true", help="process what has landed, then stop")
    p.add_argument("--format", choices=("csv", "parquet"), default="csv", help="landing file format")
    p = sub.add_parser("stream-ingest", help="append typed lines of landing files to a sales table")
    p.add_argument("inbox")
    p.add_argument("target")
    p.add_argument("quarantine")
    p.add_argument("checkpoint")
    p.add_argument("--once", action="store_true", help="process what has landed, then stop")
    p.add_argument("--format", choices=("csv", "parquet"), default="csv", help="landing file format")
    for name in ("refresh-reports", "validate-feed", "train-model", "score-sales", "merge-sales"):
        sub.choices[name].add_argument("--format", choices=("csv", "parquet"), default="parquet", help="feed format")
    args = parser.parse_args(argv)

    spark = _session()
    if args.command == "refresh-reports":
        from estatelens.plans.reports_job import refresh_reports
        refresh_reports(spark, args.source, args.dest, args.format).show(truncate=False)
    elif args.command == "validate-feed":
        from estatelens.plans.reports_job import validate_sale_feed
        validate_sale_feed(spark, args.source, args.format).show()
    elif args.command == "train-model":
        from estatelens.plans import model_job
        from estatelens.sinks import write_metrics
        raw = _training(spark, args.source, args.format)
        run = (model_job.train_price_model_train_only_fit(raw) if args.train_only
               else model_job.train_price_model(raw, exact=args.exact_split))
        if args.predictions:
            run.predictions.write.mode("overwrite").parquet(args.predictions)
        if args.model:
            model_job.save_model(spark, run.model, args.model)
        write_metrics(spark, run.metrics, args.metrics_file)
        run.metrics.show()
    elif args.command == "score-sales":
        from estatelens.operators.cleaning import type_sale_lines
        from estatelens.plans import model_job
        from estatelens.plans.reports_job import read_feed
        model = (model_job.load_model(spark, args.model) if args.model
                 else model_job.train_price_model(_training(spark, args.training, args.format)).model)
        scored = model_job.score_sale_lines(model, type_sale_lines(read_feed(spark, args.sales_source, args.format)))
        scored.write.mode("overwrite").parquet(args.output)
    elif args.command == "merge-sales":
        from estatelens.operators.cleaning import type_sale_lines
        from estatelens.plans import merge_job
        from estatelens.plans.reports_job import read_feed
        n = merge_job.merge_sale_files(spark, type_sale_lines(read_feed(spark, args.source, args.format)), args.table)
        print(f"merged {n} files")
    elif args.command in ("stream-reports", "stream-ingest"):
        from estatelens import streaming
        fmt = args.format
        trigger = {"availableNow": True} if args.once else {"processingTime": "1 minute"}
        stream = streaming.sale_feed_stream(spark, args.inbox, fmt)
        if args.command == "stream-reports":
            q = streaming.report_stream(stream, args.dest, args.checkpoint, trigger=trigger)
        else:
            q = streaming.sales_ingest_stream(stream, args.target, args.quarantine, args.checkpoint, trigger)
        q.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
