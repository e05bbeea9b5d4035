"""Predefined jobs, each applying one operator to a full table of the corpus in ``data_dir``.

The tables are Parquet: ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic) and
``benchmark`` (item_id, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm.decontamination import flag_contaminated
from cupel.llm.fingerprints import to_hex, fingerprint_documents
from cupel.llm.language import fit_language_model, identify_languages
from cupel.llm.licenses import scan_licenses
from cupel.llm.packing import pack_documents, build_training_sequences
from cupel.llm.repeats import find_duplicate_spans
from cupel.llm.simhash import find_near_duplicate_groups
from cupel.llm.toxicity import fit_toxicity_model, score_toxicity


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's licence mention positions and its mention and notice labels."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("bigint").alias("n_base"),
        F.array_min("mentions.word").alias("first_word"),
        F.array_max("mentions.word").alias("last_word"),
        format_labels(F.col("mentions.label")).alias("base_labels"),
        format_labels(F.concat("mentions.label", "notices.label")).alias("labels"),
        "score",
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, verbatim or lightly edited."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the 1024-token training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"), with_ids=False)


def padded_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training sequences padded to 1024 token ids, with their document boundaries."""
    return build_training_sequences(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    return identify_languages(docs, fit_language_model(docs))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier one, and hash the remaining text."""
    return find_duplicate_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on labels that are not held out."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_toxicity(docs, fit_toxicity_model(docs, labels))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's MinHash fingerprint in hexadecimal."""
    fingerprints_df = fingerprint_documents(read_table(spark, data_dir, "documents"))
    return fingerprints_df.withColumn("fingerprint", to_hex(F.col("fingerprint")))


JOBS = {
    job.__name__: job
    for job in (
        near_duplicates,
        license_findings,
        contaminated_documents,
        packed_sequences,
        padded_sequences,
        document_languages,
        repeated_passages,
        toxicity_scores,
        document_fingerprints,
    )
}
