"""Command line for the jobs: `spark-submit runnel/jobs/cli.py <job> [options]`.

Jobs:
  word-count           --input DIR [--input DIR …] --output DIR [--execution-mode batch|streaming|automatic]
                       [--discovery-interval "10 seconds" --checkpoint DIR]
  windowed-word-count  as word-count, plus --window 250 --slide 150
  grade-salary-join    --grades PARQUET --salaries PARQUET --output DIR [--window-size 2000]
  generated-join       --output DIR --checkpoint DIR [--window-size 2000] [--rate 3]
  grade-salary-stream  --grades DIR --salaries DIR --output DIR --checkpoint DIR [--window-size 2000]
                       (Parquet folders of name, grade|salary, ts, read as streams)
  tick-ingest          --input DIR --output DIR --table DIR [--columns symbol,ts,price,volume,mediaStatus]
  tick-watch           --input DIR --output DIR --table DIR --checkpoint DIR [--interval "10 seconds"]
                       [--columns …]
"""

from __future__ import annotations

import argparse
import sys
from pathlib import Path

MODES = ("batch", "streaming", "automatic")


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="runnel", description=__doc__, formatter_class=argparse.RawTextHelpFormatter)
    sub = p.add_subparsers(dest="job", required=True)
    for name in ("word-count", "windowed-word-count"):
        s = sub.add_parser(name)
        s.add_argument("--input", action="append", required=True)
        s.add_argument("--output", required=True)
        s.add_argument("--execution-mode", default="automatic", choices=MODES)
        s.add_argument("--discovery-interval")
        s.add_argument("--checkpoint")
        if name == "windowed-word-count":
            s.add_argument("--window", type=int, default=250)
            s.add_argument("--slide", type=int, default=150)
    s = sub.add_parser("grade-salary-join")
    s.add_argument("--grades", required=True)
    s.add_argument("--salaries", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--window-size", type=int, default=2000)
    s = sub.add_parser("generated-join")
    s.add_argument("--output", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--window-size", type=int, default=2000)
    s.add_argument("--rate", type=int, default=3)
    s = sub.add_parser("grade-salary-stream")
    s.add_argument("--grades", required=True)
    s.add_argument("--salaries", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--window-size", type=int, default=2000)
    for name in ("tick-ingest", "tick-watch"):
        s = sub.add_parser(name)
        s.add_argument("--input", required=True)
        s.add_argument("--output", required=True)
        s.add_argument("--table", required=True)
        s.add_argument("--columns", default="symbol,ts,volume,price,mediaStatus", help="fields in file order")
        if name == "tick-watch":
            s.add_argument("--checkpoint", required=True)
            s.add_argument("--interval", default="10 seconds")
    return p


def main(argv: list[str] | None = None) -> None:
    # Run as a file by spark-submit, the package sits two folders up from here.
    sys.path.insert(0, str(Path(__file__).resolve().parents[2]))
    from pyspark.sql import SparkSession

    from runnel.jobs import joins, ticks, wordcount

    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"runnel-{args.job}").getOrCreate()
    query = None
    if args.job == "word-count":
        query = wordcount.word_count_job(spark, args.input, args.output, args.execution_mode,
                                         args.discovery_interval, args.checkpoint)
    elif args.job == "windowed-word-count":
        query = wordcount.windowed_word_count_job(spark, args.input, args.output, args.window, args.slide,
                                                  args.execution_mode, args.discovery_interval, args.checkpoint)
    elif args.job == "grade-salary-join":
        joins.grade_salary_join_job(spark.read.parquet(args.grades), spark.read.parquet(args.salaries),
                                    args.output, args.window_size)
    elif args.job == "generated-join":
        query = joins.generated_join_job(spark, args.output, args.checkpoint, args.window_size, args.rate)
    elif args.job == "grade-salary-stream":
        grades = spark.readStream.schema("name string, grade int, ts timestamp").parquet(args.grades)
        salaries = spark.readStream.schema("name string, salary int, ts timestamp").parquet(args.salaries)
        query = joins.grade_salary_join_stream_job(grades, salaries, args.output, args.checkpoint,
                                                   args.window_size)
    elif args.job == "tick-ingest":
        ticks.tick_ingest_job(spark, args.input, args.output, args.table, args.columns.split(","))
    elif args.job == "tick-watch":
        query = ticks.watch_tick_folder(spark, args.input, args.table, args.checkpoint,
                                        interval=args.interval, columns=args.columns.split(","))
    if query is not None:
        query.awaitTermination()


if __name__ == "__main__":
    main()
