"""Command-line interface: ``python -m cupel.llm <job> <data_dir>``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cupel.cli import add_spark_conf_argument, deliver, add_job_argument
from cupel.cluster.session import build_session
from cupel.llm.queries import JOBS


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a corpus job, creating a Spark session if none is provided."""
    parser = argparse.ArgumentParser(
        "cupel.llm", description="Prepare a corpus for training."
    )
    add_spark_conf_argument(parser)
    add_job_argument(parser, "job", JOBS)
    parser.add_argument("data_dir", help="the folder with the corpus's Parquet tables")
    args = parser.parse_args(argv)
    spark = spark or build_session(settings=dict(args.conf))
    deliver(JOBS[args.job](spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
