from cupel.llm.__main__ import main
from tests.llm.corpus import read_input_rows
from tests.support import assert_rows_equal


def test_corpus_job_writes_parquet_output(spark, small_data_dir, tmp_path):
    output_path = str(tmp_path / "fingerprints")

    main(["document_fingerprints", small_data_dir, "--output", output_path], spark)

    output_df = spark.read.parquet(output_path).selectExpr(
        "doc_id", "length(fingerprint)"
    )
    assert_rows_equal(
        output_df,
        [(*row, 128) for row in read_input_rows(small_data_dir, "documents", "doc_id")],
    )
