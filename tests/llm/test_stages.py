from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from cupel.cluster.scratch import materialize
from cupel.llm.stages import run_stages
from tests.llm.corpus import read_input_rows
from tests.support import assert_rows_equal


def shifted(spark, docs, data_dir):
    return docs.select((F.col("doc_id") + 1).alias("doc_id"))


def doubled(spark, docs, data_dir):
    return docs.select((F.col("doc_id") * 2).alias("doc_id"))


def failing(spark, docs, data_dir):
    return docs.where(F.assert_true(F.col("doc_id") % 50 != 49).isNull())


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, small_data_dir, tmp_path
):
    def run(first_stage, second_stage):
        return run_stages(
            spark,
            small_data_dir,
            [("a", first_stage), ("b", second_stage)],
            str(tmp_path),
        )

    with pytest.raises(SparkRuntimeException):
        run(shifted, failing)

    expected = [
        (2 * (doc_id + 1),)
        for (doc_id,) in read_input_rows(small_data_dir, "documents", "doc_id")
    ]
    assert_rows_equal(run(failing, doubled), expected)
    assert_rows_equal(run(failing, failing), expected)
    assert sorted(path.name for path in tmp_path.iterdir()) == ["v1", "v2", "v3"]


def test_run_deletes_intermediate_outputs_and_scratch_files(
    spark, small_data_dir, tmp_path
):
    scratch_files = []

    def materialize_stage(spark, docs, data_dir):
        materialized_df = materialize(docs)
        scratch_files.extend(materialized_df.inputFiles())
        return materialized_df

    result_df = run_stages(
        spark,
        small_data_dir,
        [(name, materialize_stage) for name in "abc"],
        str(tmp_path),
    )

    assert_rows_equal(
        result_df.select("text"), read_input_rows(small_data_dir, "documents", "text")
    )
    assert [path.name for path in tmp_path.iterdir()] == ["v3"]
    assert scratch_files and not any(
        Path(urlparse(uri).path).exists() for uri in scratch_files
    )


def test_rejects_checkpoint_directory_of_another_pipeline(
    spark, small_data_dir, tmp_path
):
    run_stages(spark, small_data_dir, [("a", shifted)], str(tmp_path))

    for data_dir, name in ((small_data_dir, "b"), (str(tmp_path / "elsewhere"), "a")):
        with pytest.raises(ValueError, match="another pipeline"):
            run_stages(spark, data_dir, [(name, shifted)], str(tmp_path))
