"""Pipeline that converts raw documents into packed training sequences.

``sf_dir`` is the directory containing the ``documents`` and ``benchmark`` Parquet tables. Every
stage except the last preserves the input columns. See each stage's underlying operator for how it
handles nulls, empty or very long texts, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from cupel.llm.decontamination import drop_contaminated
from cupel.llm.language import fit_language_model, filter_by_language
from cupel.llm.packing import pack_documents
from cupel.llm.queries import read_table
from cupel.llm.repeats import remove_duplicate_spans
from cupel.llm.simhash import drop_near_duplicates
from cupel.llm.stages import run_stages


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's labelled languages."""
    return filter_by_language(docs, fit_language_model(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def passage_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans of at least 50 bytes that also appear in an earlier document."""
    return remove_duplicate_spans(docs, min_bytes=50)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token ids and its position in a 1024-token sequence."""
    return pack_documents(docs, capacity=1024)


STAGES = [
    ("language_id", language_id),
    ("simhash_near_dedup", near_dedup),
    ("suffix_array_dedup", passage_dedup),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the stages in order, materializing the output of each.

    Outputs are written to the cluster's shared directory by default. If ``work_dir`` is set, they
    are written there instead, and an interrupted run resumes after its last completed stage.
    """
    return run_stages(spark, sf_dir, STAGES, work_dir)
