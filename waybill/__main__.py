"""Run one job from the command line.

    python -m waybill <job> <folder> [--master local[8]] [--work <shared folder>] [--rows 20]

``folder`` holds the six tables as ``<table>.parquet``.  ``--work`` sets
``spark.checkpoint.dir`` when the session has none; jobs that write put
their outputs below it.
"""

from __future__ import annotations

import argparse
import inspect

from waybill import jobs
from waybill.session import build_session, ensure_checkpoint_dir


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m waybill", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder")
    parser.add_argument("--master", help="as spark-submit set it unless given")
    parser.add_argument("--work", default=None, help="shared folder for outputs and checkpoints")
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    if args.work:
        ensure_checkpoint_dir(spark, args.work)
    getattr(jobs, args.job)(spark, args.folder).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
