"""Run one job from the command line.

    python -m kestrel JOB FOLDER [--import TABLE=PATH] [--out PATH] [--show N]

JOB is a function name from ``kestrel.plans`` (for example ``station_means``
or ``top_linked_pages``); FOLDER holds the delivered tables.  With
``--import`` raw files are first read into a table of FOLDER.  The result is
shown, or written as Parquet to ``--out``.  The session takes its settings,
including ``spark.checkpoint.dir``, from the usual Spark configuration.
"""

from __future__ import annotations

import argparse
import importlib

from kestrel.plans import imports
from kestrel.session import build_session

MODULES = ("stations", "climate", "words", "links", "learning", "streaming")


def find_job(name: str):
    for module in MODULES:
        plans = importlib.import_module(f"kestrel.plans.{module}")
        job = getattr(plans, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kestrel", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("--import", dest="imports", action="append", default=[], metavar="TABLE=PATH",
                        help=f"read raw files into a new table first: {', '.join(imports.READERS)}")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(f"kestrel-{args.job}")
    for item in args.imports:
        table, path = item.split("=", 1)
        imports.import_files(spark, table, [path], args.folder)
    result = job(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
