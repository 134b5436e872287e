"""Command-line interface: run ``python -m fadeout JOB ...``, or use spark-submit.

Arguments can be stored in a file, one per line, and passed as ``@file``.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fadeout.cli import batches, streams
from fadeout.cli.options import OPTIONS
from fadeout.session import build_session
from fadeout.sources.workspace import Workspace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a single job, reusing the ``spark`` session if one is provided."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("fadeout").setLevel(logging.INFO)
    spark = spark or build_session(args.job.__name__)
    args.job(Workspace(spark, args.workspace, args.table_prefix), args)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fadeout", fromfile_prefix_chars="@")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, options in (streams.JOBS | batches.JOBS).items():
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in ("--workspace", "--table-prefix", "--table", *options):
            subparser.add_argument(option, **OPTIONS[option])
    return parser
