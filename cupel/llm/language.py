"""Language identification with a recurrent network that classifies every byte of a text.

The network is trained on a bounded sample and is only tens of kilobytes, so it is shipped in the
task closure, and labelling a corpus takes one scan without a shuffle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm import gru
from cupel.llm.arrays import from_binary_array, lengths_to_offsets, expand_ranges
from cupel.llm.texts import held_out, text_or_empty
from cupel.operators.lookup import adaptive_lookup_join

UNDETERMINED = "und"
EXCERPT_CHARS = 400
TRAINING_SHAPE = (40, 96)
# Texts are split into chunks of this many bytes, which bounds the context of each byte. Chunks are
# processed in batches sized to fit the CPU cache.
CHUNK_BYTES = 96
CHUNKS_PER_BATCH = 768
# A script that makes up less than this fraction of the training sample is treated as unseen.
MIN_SCRIPT_SHARE = 1e-4


class LanguageModel(NamedTuple):
    """A trained network and its class labels. ``network`` is None if there was no training data.

    ``scripts`` holds the UTF-8 lead bytes of the non-ASCII characters in the training sample.
    """

    languages: tuple[str, ...]
    network: gru.ByteGRU | None
    scripts: bytes = b""


def fit_language_model(
    docs: DataFrame,
    rows_per_language: int = 1000,
    max_training_rows: int = 20_000,
    units: int = 8,
    steps: int = 160,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``.

    Rows that are held out, have a null ``lang`` or contain no letters are excluded. The sample is
    one excerpt of ``EXCERPT_CHARS`` characters from each of about ``rows_per_language`` documents
    per language, capped at ``max_training_rows`` in total. Sampling is hash-based, so the model
    does not depend on partitioning or row order. Increase ``units`` and ``steps`` for more than a
    handful of languages.
    """
    labelled_df = docs.where(~held_out() & F.col("lang").isNotNull()).select(
        "doc_id", "text", F.col("lang").cast("string")
    )
    row_hash = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 1)
    start = 1 + row_hash % F.greatest(F.length("text") - EXCERPT_CHARS + 1, F.lit(1))
    excerpt = F.substring("text", start.cast("int"), EXCERPT_CHARS)
    # Approximate a random rank within each language without moving its rows to one partition.
    approx_rank = row_hash / 2.0**63 * F.col("count")
    sample = (
        adaptive_lookup_join(
            labelled_df, labelled_df.groupBy("lang").count(), ["lang"], ["doc_id"]
        )
        .withColumn("place", approx_rank)
        .where((F.col("place") <= rows_per_language) & _has_letter())
        .select("place", "lang", excerpt.alias("excerpt"))
        .orderBy("place", "lang")
        .limit(max_training_rows)
        .collect()
    )
    if not sample:
        return LanguageModel((), None)

    languages, class_ids = np.unique([row.lang for row in sample], return_inverse=True)
    data, offsets = from_binary_array(pa.array([row.excerpt for row in sample]))
    sampling_probs = 1 / (np.bincount(class_ids)[class_ids] * len(languages))
    lengths = np.diff(offsets)
    rng = np.random.default_rng(seed)
    seq_len, batch_size = TRAINING_SHAPE

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        rows = rng.choice(len(sample), batch_size, p=sampling_probs)
        positions = (
            rng.integers(lengths[rows]) + np.arange(seq_len)[:, None]
        ) % lengths[rows]
        return data[offsets[rows] + positions], class_ids[rows]

    network = gru.train(
        gru.init_network(units, len(languages), rng), sample_batch, steps
    )
    seen_bytes = np.flatnonzero(np.bincount(data) >= MIN_SCRIPT_SHARE * len(data))
    return LanguageModel(
        tuple(languages.tolist()),
        network,
        bytes(seen_bytes[seen_bytes >= 0xC0].tolist()),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its text alone.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``. The score is the language's
    probability averaged over all bytes, so mixed-language text scores lower. Predictions on unseen
    scripts are unreliable, so the score is discounted by the fraction of such bytes. Ties are
    broken alphabetically.

    Text that is null, empty or has no letters is ``und`` with score 0, as is all text if the model
    is untrained. Very long texts are scored in full, duplicate rows and null ids each produce their
    own row, and empty input returns no rows.
    """
    predictions_df = docs.select(
        "doc_id", held_out().alias("held_out"), _predict_language(model).alias("found")
    )
    return predictions_df.select("doc_id", "held_out", "found.*")


def filter_by_language(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep the rows whose text is in a language the model was trained on, with all their columns.

    ``und`` is always rejected. The default threshold rejects unseen scripts and accepts text that
    mixes two known languages. An unknown language in a known script may be accepted as the most
    similar known language. An untrained model rejects only texts with no letters.
    """
    if not model.languages:
        return docs.where(_has_letter())
    return docs.where(
        _predict_language(model)["score"] >= max(min_score, np.finfo(float).tiny)
    )


def predict_mean_probabilities(network: gru.ByteGRU, texts: pa.Array) -> np.ndarray:
    """Return mean per-byte probabilities with shape (texts, classes); zeros for an empty text."""
    data, offsets = from_binary_array(texts)
    lengths = np.diff(offsets)
    chunk_counts = -(-lengths // CHUNK_BYTES)
    chunk_rows = np.repeat(np.arange(len(texts)), chunk_counts)
    chunk_starts = (
        expand_ranges(np.zeros_like(chunk_counts), chunk_counts) * CHUNK_BYTES
    )
    prob_sums = np.zeros((len(texts), len(network.bias)))
    for batch_start in range(0, len(chunk_rows), CHUNKS_PER_BATCH):
        batch_rows = chunk_rows[batch_start : batch_start + CHUNKS_PER_BATCH]
        positions = (
            chunk_starts[batch_start : batch_start + CHUNKS_PER_BATCH]
            + np.arange(CHUNK_BYTES)[:, None]
        )
        # Pad a text's last chunk by wrapping to its start; padding is context and is not scored.
        is_padding = positions >= lengths[batch_rows]
        np.remainder(positions, lengths[batch_rows], out=positions, where=is_padding)
        probs = gru.probabilities(network, data[offsets[batch_rows] + positions])
        probs *= ~is_padding[:, None]
        np.add.at(prob_sums, batch_rows, probs.sum(0).T)
    return prob_sums / np.maximum(lengths, 1)[:, None]


def _known_script_ratio(texts: pa.Array, scripts: bytes) -> np.ndarray:
    """Return the fraction of each text's bytes that are ASCII or belong to one of ``scripts``."""
    data, offsets = from_binary_array(texts)
    char_starts = np.flatnonzero(data >= 0xC0)
    char_starts = char_starts[~np.isin(data[char_starts], list(scripts))]
    char_widths = 2 + np.digitize(data[char_starts], [0xE0, 0xF0])
    unknown_byte_counts = np.diff(
        lengths_to_offsets(char_widths)[np.searchsorted(char_starts, offsets)]
    )
    return 1 - unknown_byte_counts / np.maximum(np.diff(offsets), 1)


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _predict_language(model: LanguageModel) -> Column:
    @F.arrow_udf("lang_pred STRING, score DOUBLE")
    def predict(texts: pa.Array) -> pa.Array:
        probs = np.zeros((len(texts), 1 + len(model.languages)))
        if model.languages:
            probs[:, 1:] = predict_mean_probabilities(model.network, texts)
        labels = pa.array([UNDETERMINED, *model.languages]).take(probs.argmax(1))
        scores = probs.max(1) * _known_script_ratio(texts, model.scripts)
        return pa.StructArray.from_arrays(
            [labels, scores.clip(0, 1)], ["lang_pred", "score"]
        )

    return predict(F.when(_has_letter(), text_or_empty()).otherwise(""))
