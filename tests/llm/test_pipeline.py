from pyspark.sql import functions as F

import corpus_pipeline
from cupel.cluster.scratch import materialize
from cupel.llm.queries import read_table
from tests.llm.corpus import (
    create_documents_df,
    read_input_rows,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows


def test_each_stage_removes_only_targeted_content(spark, small_data_dir):
    texts = dict(read_input_rows(small_data_dir, "documents", "doc_id", "text"))
    benchmark_items = (
        text for (text,) in read_input_rows(small_data_dir, "benchmark", "text")
    )
    benchmark_item = next(
        item
        for item in benchmark_items
        if all(item not in text for text in texts.values())
    )
    words = max(texts.values(), key=len).split()
    unique_texts = [" ".join(words[start::7]) for start in range(3)]
    passage = " ".join(words[100:160])
    # Synthetic documents: low quality, duplicate, repeated passage, benchmark leak and clean.
    synthetic_texts = [
        "12 34",
        " ".join(words),
        f"{unique_texts[0]} {passage}",
        f"{unique_texts[1]} {benchmark_item}",
        unique_texts[2],
    ]
    synthetic_docs = create_documents_df(
        spark,
        [*enumerate(synthetic_texts, 500), (499, passage), *make_edge_case_rows()],
    )
    docs = read_table(spark, small_data_dir, "documents").unionByName(
        synthetic_docs, allowMissingColumns=True
    )
    input_docs = docs = with_conflicting_columns(docs)

    remaining_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, small_data_dir))
        assert docs.dtypes == input_docs.dtypes
        remaining_by_stage.append(
            dict(
                collect_rows(
                    docs.where(F.col("doc_id").between(500, 504)).select(
                        "doc_id", "text"
                    )
                )
            )
        )
    packed_df = corpus_pipeline.pack(spark, docs, small_data_dir)

    assert list(map(sorted, remaining_by_stage)) == [
        [501, 502, 503, 504],
        *[[502, 503, 504]] * 2,
        [502, 504],
    ]
    assert (
        remaining_by_stage[-1][502].rstrip() == unique_texts[0]
        and remaining_by_stage[-1][504] == unique_texts[2]
    )
    assert packed_df.where("start = 0").count() == docs.count() > 0.8 * len(texts)


def test_empty_corpus_returns_no_sequences(spark, small_data_dir, tmp_path):
    for name in ("documents", "benchmark"):
        read_table(spark, small_data_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
