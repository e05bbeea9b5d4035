"""Helpers for processing documents in size-bounded blocks and tokenizing them into words."""

import math
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    slices_by_weight,
    find_true_runs,
)

BLOCK_BYTES = 1 << 20
ROW_OVERHEAD_BYTES = 64
NUM_FOLDS = 5
ROW_KEY_TYPE = "STRUCT<no_id: BOOLEAN, doc_id: BIGINT, text_hash: BIGINT>"

# A word is a run of ASCII letters, digits and non-ASCII characters; A-Z are lowercased.
WORD_PATTERN = re.compile(rb"[0-9a-z\x80-\xff]+")
WORD_TRANSLATION_TABLE = re.sub(
    rb"(?s)(?!%s)." % WORD_PATTERN.pattern, b" ", bytes(range(256)).lower()
)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a bigint and ``text`` with nulls replaced by empty strings."""
    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def row_key() -> Column:
    """Build a join key that handles null and duplicate ids. It sorts by id, with nulls last."""
    # Match the stored key type exactly so joins need no cast and can reuse existing partitioning.
    return F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text")).cast(ROW_KEY_TYPE)


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select the row ``key`` and ``text`` with nulls replaced by empty strings."""
    return docs.select(row_key().alias("key"), text_or_empty().alias("text"))


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    return "_" * max(map(len, df.columns)) + "key"


def held_out() -> Column:
    """Return whether a document is in the 20% held out from training. Null ids are held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0, F.lit(True)
    )


def measure_corpus_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, plus a per-row overhead so empty texts also count."""
    row_bytes = F.octet_length(text_or_empty()).cast("bigint") + ROW_OVERHEAD_BYTES
    return docs.agg(F.sum(row_bytes)).first()[0] or 0


def estimate_num_groups(docs: DataFrame, bytes_per_group: int) -> int:
    """Estimate how many groups of about ``bytes_per_group`` bytes the corpus needs."""
    return max(1, math.ceil(measure_corpus_bytes(docs) / bytes_per_group))


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_blocks(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func``, which returns the columns of ``schema``, to blocks of whole documents.

    A block holds ``block_bytes`` of text plus at most one more document, which bounds task memory
    regardless of Spark's batch size. No shuffle is required.
    """
    arrow_schema = ddl_to_arrow_schema(schema)

    def apply_to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices_by_weight(
                pc.binary_length(batch["text"]).to_numpy(), block_bytes
            ):
                yield pa.record_batch(list(func(batch[rows])), schema=arrow_schema)
            pa.default_memory_pool().release_unused()

    return docs.mapInArrow(apply_to_blocks, schema)


def map_texts(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF of ``return_type``, treating nulls as empty.

    ``func`` receives size-bounded blocks, as in ``map_blocks``. Other columns never leave the JVM.
    """

    @F.arrow_udf(return_type)
    def apply_to_blocks(texts: pa.Array) -> pa.Array:
        blocks = slices_by_weight(pc.binary_length(texts).to_numpy(), BLOCK_BYTES)
        values = pa.concat_arrays(
            [func(texts[rows]) for rows in blocks] or [func(texts)]
        )
        pa.default_memory_pool().release_unused()
        return values

    return apply_to_blocks(text_or_empty())


def split_words(text: str) -> list[bytes]:
    """Split a single short text into words, lowercasing A-Z."""
    return WORD_PATTERN.findall(text.encode().lower())


class TokenizedBlock:
    """The words in a block of texts, indexed consecutively across the block.

    ``table`` is a byte translation table that maps word separators to spaces. The words of text
    ``n`` have indices from ``first[n]`` (inclusive) to ``first[n + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array, table: bytes = WORD_TRANSLATION_TABLE):
        data, offsets = from_binary_array(texts)
        self.raw = np.insert(data, offsets[1:], ord(" "))
        self.text_offsets = offsets + np.arange(len(offsets))
        normalized = np.frombuffer(self.raw.tobytes().translate(table), np.uint8)
        is_word_byte = normalized != ord(" ")
        self.starts, ends = find_true_runs(is_word_byte)
        self.lengths = ends - self.starts
        self.first = np.searchsorted(self.starts, self.text_offsets)
        self.values = to_binary_array(
            normalized[is_word_byte], lengths_to_offsets(self.lengths)
        )

    def __len__(self) -> int:
        return len(self.starts)

    def numbers_in(self, vocabulary: pa.LargeBinaryArray) -> np.ndarray:
        """Return each word's vocabulary index, or -1 for out-of-vocabulary words."""
        return pc.index_in(self.values, value_set=vocabulary).fill_null(-1).to_numpy()

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.first, word_indices, side="right") - 1
