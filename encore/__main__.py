"""Command line: run the batch jobs as one command.

    python -m encore run-star   --data DIR --out DIR [--mode overwrite|append] [--run-id ID]
    python -m encore json-star  --events PREFIX --songs PREFIX --paths PATH --out DIR [--mode ...]
    python -m encore reset      --paths PATH --out DIR

``--data`` is a folder with ``listen_log.parquet`` and ``song_catalog.parquet``;
``--events`` and ``--songs`` are folders of raw JSON files (read at any depth);
``--paths`` is the Parquet key-to-column table of the event load.
"""

import argparse
import sys

from encore.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="encore")
    sub = p.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run-star", help="typed log and catalogue to the five star tables")
    run.add_argument("--data", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--mode", default="overwrite", choices=["overwrite", "append"])
    run.add_argument("--run-id", default=None, help="makes a stopped run resumable")
    js = sub.add_parser("json-star", help="raw JSON files through staging to the star tables")
    js.add_argument("--events", required=True)
    js.add_argument("--songs", required=True)
    js.add_argument("--paths", required=True)
    js.add_argument("--out", required=True)
    js.add_argument("--mode", default="overwrite", choices=["overwrite", "append"])
    reset = sub.add_parser("reset", help="drop and recreate the seven tables empty")
    reset.add_argument("--paths", required=True)
    reset.add_argument("--out", required=True)
    p.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    return p


def main(argv=None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session("encore", master=args.master)
    from encore.plans import jobs
    from encore.sources import json_load
    from encore.sources.store import TableStore
    if args.command == "run-star":
        result = jobs.run_star(spark, args.data, args.out, mode=args.mode, run_id=args.run_id)
    elif args.command == "json-star":
        result = jobs.json_to_star(spark, json_load.read_log_files(spark, args.events),
                                   spark.read.parquet(args.paths),
                                   json_load.read_song_files(spark, args.songs), args.out,
                                   mode=args.mode)
    else:
        result = jobs.reset_tables(spark, TableStore(spark, args.out), spark.read.parquet(args.paths))
    for row in result.collect():
        print("\t".join(str(v) for v in row))
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
