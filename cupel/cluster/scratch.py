"""Scratch storage that is shared by all executors and survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cupel.cluster.files import FileSystemClient
from cupel.cluster.parquet import timestamps_as_micros

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_clean_up", default=None
)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the cluster's shared checkpoint directory.

    The checkpoint directory must be configured unless Spark is running in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cupel-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/cupel-{uuid.uuid4().hex}"


def is_scratch_path(path: str) -> bool:
    """Return whether the path is at or under one generated by ``new_scratch_path``."""
    return re.search(r"/cupel-[0-9a-f]{32}(/|$)", path) is not None


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to shared scratch storage and read it back.

    This truncates the lineage, so downstream steps neither recompute the rows nor depend on the
    executors that produced them. It also gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    fs = FileSystemClient(spark)
    scratch_dir = new_scratch_path(spark)
    fs.make_own_folder(scratch_dir)
    if stack := _cleanup_stack.get():
        stack.callback(fs.remove_if_own, scratch_dir)
    with timestamps_as_micros(spark):
        df.write.mode("append").parquet(scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir)


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """On exit, delete all scratch data materialized within the context."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield
