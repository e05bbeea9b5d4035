"""Toxicity scores from gradient-boosted trees over dense features, calibrated to probabilities.

The model is fitted on a bounded sample of the labelled documents and is small enough to serialize
in the task closure, so scoring a corpus takes one scan and no shuffle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.cluster.scratch import materialize, short_lived_scratch
from cupel.llm.boosting import CalibrationCurve, TreeEnsemble, fit_isotonic, fit_trees
from cupel.llm.texts import held_out, select_id_and_text, map_blocks
from cupel.llm.toxic_features import (
    MIN_TOXIC_EXAMPLES,
    MIN_TOXIC_SHARE,
    LearnedLexicon,
    features,
    deobfuscate_words,
)

CALIBRATION_FOLDS = 3
MAX_LEARNED_WORDS = 10_000
# Minimum log-likelihood ratio, against the toxic base rate, for a word to be significant.
MIN_EVIDENCE = 10.0
WORDS_PER_EXAMPLE = 3


class ToxicityModel(NamedTuple):
    """A learned lexicon, tree ensemble and calibration curve. Without labels, ``trees`` is None."""

    learned: LearnedLexicon = LearnedLexicon()
    trees: TreeEnsemble | None = None
    calibration: CalibrationCurve | None = None

    def feature_rows(
        self, texts: pa.Array, training_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the feature matrix, with shape (n_texts, n_features)."""
        return np.column_stack(
            list(features(texts, self.learned, training_labels).values())
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability that each text would be labelled toxic."""
        if self.trees is None:
            return np.zeros(len(texts))
        return self.calibration.probabilities(
            self.trees.margins(self.feature_rows(texts))
        )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 20_000
) -> ToxicityModel:
    """Fit a model of ``labels.toxic`` on the text of at most ``max_training_rows`` documents.

    Documents are sampled by id hash from those that have a non-null label and are not held out.
    An id with several labels is toxic if any of them is, and identical texts are deduplicated.
    The calibration is fitted on out-of-fold scores.
    """
    sampled_labels = (
        labels.where(~held_out() & F.col("toxic").isNotNull())
        .groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_training_rows)
    )
    examples = (
        select_id_and_text(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg((F.avg(F.col("toxic").cast("int")) >= 0.5).alias("toxic"))
        .withColumn("example", F.xxhash64("text"))
    )
    with short_lived_scratch():
        examples = materialize(examples)
        base_rate = examples.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
        if base_rate is None:
            return ToxicityModel()
        lexicon = (
            _learn_lexicon(examples, base_rate)
            if 0 < base_rate < 1
            else LearnedLexicon()
        )
        model = ToxicityModel(lexicon)

        def extract_features(block: pa.RecordBatch):
            feature_matrix = model.feature_rows(
                block["text"], np.asarray(block["toxic"])
            )
            return block["example"], block["toxic"], list(feature_matrix)

        features_df = map_blocks(
            examples,
            extract_features,
            "example BIGINT, toxic BOOLEAN, row ARRAY<DOUBLE>",
        )
        sample = features_df.orderBy("example").limit(max_training_rows).toArrow()

    feature_matrix = (
        sample["row"].combine_chunks().flatten().to_numpy().reshape(len(sample), -1)
    )
    targets = sample["toxic"].to_numpy().astype(float)
    margins = np.empty(len(feature_matrix))
    for fold in range(CALIBRATION_FOLDS):
        in_fold = np.arange(len(feature_matrix)) % CALIBRATION_FOLDS == fold
        margins[in_fold] = fit_trees(
            feature_matrix[~in_fold], targets[~in_fold]
        ).margins(feature_matrix[in_fold])
    return model._replace(
        trees=fit_trees(feature_matrix, targets),
        calibration=fit_isotonic(margins, targets),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``held_out``, a text-only ``score`` and ``predicted`` for each row.

    ``predicted`` is 1 if the score is at least ``threshold``. Null text is scored as empty text,
    whose features are all zero, and long texts are not truncated. A model fitted without labels
    scores everything 0. Duplicate rows and null ids are preserved; empty input gives empty output.
    """
    scored = map_blocks(
        select_id_and_text(docs),
        lambda block: (block["doc_id"], model.scores(block["text"])),
        "doc_id BIGINT, score DOUBLE",
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def _learn_lexicon(examples: DataFrame, base_rate: float) -> LearnedLexicon:
    """Learn the words that indicate toxicity, or would if one clean example were left out.

    A word is ``proven`` if it is statistically significant and ranks among the top words of some
    toxic example. Otherwise a cluster of toxic near-duplicates would flag all of its rare words.
    """
    schema = "example BIGINT, toxic BOOLEAN, word BINARY"
    toxic, clean = F.col("toxic"), F.col("clean")
    toxic_rate = toxic / (toxic + clean)
    clean_llr = F.coalesce(clean * F.log((1 - toxic_rate) / (1 - base_rate)), F.lit(0))
    candidates = materialize(
        map_blocks(examples, _distinct_words, schema)
        .groupBy("word")
        .agg(F.count_if(toxic).alias("toxic"), F.count_if(~toxic).alias("clean"))
        .where(
            (toxic >= MIN_TOXIC_EXAMPLES)
            & (toxic > MIN_TOXIC_SHARE * (toxic + clean - 1))
        )
        .where(toxic_rate > base_rate)
        .withColumn("evidence", toxic * F.log(toxic_rate / base_rate) + clean_llr)
        .orderBy(F.desc("evidence"), "word")
        .limit(MAX_LEARNED_WORDS)
    )
    rank_window = Window.partitionBy("example").orderBy(F.desc("evidence"), "word")
    significant_words = (
        map_blocks(examples.where(toxic), _distinct_words, schema)
        .join(F.broadcast(candidates.where(F.col("evidence") >= MIN_EVIDENCE)), "word")
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= WORDS_PER_EXAMPLE)
        .select("word")
        .distinct()
    )
    counts = zip(*sorted(candidates.select("word", toxic, clean).collect()))
    return LearnedLexicon(
        *counts, proven=sorted(row.word for row in significant_words.collect())
    )


def _distinct_words(block: pa.RecordBatch):
    words = deobfuscate_words(block["text"])
    row_indices = np.repeat(np.arange(len(block)), np.diff(words.first))
    pairs = pa.table({"row": row_indices, "word": words.values})
    distinct_pairs = pairs.group_by(pairs.column_names, use_threads=False).aggregate([])
    row, word = (column.combine_chunks() for column in distinct_pairs.columns)
    return block["example"].take(row), block["toxic"].take(row), word
