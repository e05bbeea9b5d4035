"""Run a multi-stage corpus pipeline with resumable checkpoints and bounded intermediate storage."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cupel.cluster.files import FileSystemClient
from cupel.cluster.parquet import timestamps_as_micros
from cupel.cluster.scratch import new_scratch_path, short_lived_scratch
from cupel.llm.queries import read_table
from cupel.storage.versions import VersionStore

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[tuple[str, Stage]],
    work_dir: str | None = None,
) -> DataFrame:
    """Apply the named stages to ``documents`` in ``data_dir``, checkpointing each one as Parquet.

    Once a checkpoint is complete, the stage's scratch files and the previous checkpoint are deleted
    if this run created them. A run therefore stores at most two copies of the corpus, regardless of
    the number of stages.

    Pass the ``work_dir`` of an earlier run to resume after its last completed stage. A directory
    written for a different ``data_dir`` or different stage names is rejected. Changes to the input
    tables or to a stage's code are not detected and require a new directory.
    """
    fs = FileSystemClient(spark)
    stage_names = [name for name, _ in stages]
    checkpoints = VersionStore(fs, work_dir or new_scratch_path(spark))
    source = fs.qualified(data_dir)

    def build_metadata(num_stages: int) -> dict:
        return {"source": source, "stages": stage_names[:num_stages]}

    latest = checkpoints.latest()
    num_completed = len(latest.note["stages"]) if latest else 0
    if latest and latest.note != build_metadata(num_completed):
        raise ValueError(
            f"{work_dir} holds the work of another pipeline: {latest.note}"
        )

    docs = (
        spark.read.parquet(latest.folder)
        if latest
        else read_table(spark, data_dir, "documents")
    )
    for stage_number, (_, stage) in enumerate(
        stages[num_completed:], num_completed + 1
    ):
        version = checkpoints.begin()
        with short_lived_scratch(), timestamps_as_micros(spark):
            stage(spark, docs, data_dir).write.mode("append").parquet(
                checkpoints.folder(version)
            )
        docs = spark.read.parquet(
            checkpoints.commit(version, build_metadata(stage_number)).folder
        )
        checkpoints.retire(keep={version})
    return docs
