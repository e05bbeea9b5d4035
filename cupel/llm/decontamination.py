"""Find exact and fuzzy matches of benchmark items in documents.

The benchmark is sharded by size and indexed, and a task holds one index at a time. The last shard
is searched inline during the document scan, so a single-shard benchmark costs one scan and no
shuffle, however many documents are contaminated. Each additional shard needs its own scan, whose
matches are joined back. See ``cupel.llm.item_index`` for the CGK embedding search.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.cluster.scratch import materialize
from cupel.llm.item_index import ItemIndex, MatchConfig
from cupel.llm.texts import (
    TokenizedBlock,
    estimate_num_groups,
    map_texts,
    row_key,
    unused_column_name,
    text_or_empty,
)

_MATCH_FIELDS = ("item_id", "edit_distance", "start_word", "end_word")
_MATCHES_SCHEMA = (
    "ARRAY<STRUCT<" + ", ".join(f"{name}: BIGINT" for name in _MATCH_FIELDS) + ">>"
)


def find_benchmark_copies(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best match per document and item: ``doc_id``, ``item_id``, ``edit_distance`` and
    the half-open span from ``start_word`` to ``end_word``. Ties go to the earliest match.

    Null and empty texts on either side never match, and long texts are searched in full. Null ids
    are preserved, duplicate items are deduplicated, and duplicate documents produce duplicate rows.
    Returns no rows if either input is empty.
    """
    return _explode_matches(_find_matches_per_row(docs, benchmark, matching)).select(
        "doc_id", "copy.*"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the minimum ``edit_distance`` per row.

    A row with no match from ``find_benchmark_copies`` has zero items and a null distance.
    """
    return _find_matches_per_row(docs, benchmark, matching).select(
        "doc_id",
        (F.size("copies") > 0).alias("contaminated"),
        F.size(F.array_distinct("copies")).cast("bigint").alias("n_items"),
        F.array_min("copies.edit_distance").alias("edit_distance"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows with no match from ``find_benchmark_copies``, preserving all columns."""
    last_shard_matches, earlier_matches = _search_benchmark_shards(
        docs, benchmark, matching
    )
    clean_docs = docs.where(F.size(last_shard_matches) == 0)
    if earlier_matches is None:
        return clean_docs
    key_col = unused_column_name(docs)
    contaminated_keys = earlier_matches.select(F.col("key").alias(key_col))
    return (
        clean_docs.withColumn(key_col, row_key())
        .join(contaminated_keys, key_col, "left_anti")
        .drop(key_col)
    )


def _find_matches_per_row(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    last_shard_matches, earlier_matches = _search_benchmark_shards(
        docs, benchmark, matching
    )
    doc_matches = docs.select(
        row_key().alias("key"), last_shard_matches.alias("copies")
    )
    if earlier_matches is not None:
        doc_matches = doc_matches.join(earlier_matches, "key", "left")
        doc_matches = doc_matches.withColumn(
            "copies", F.concat("copies", F.coalesce("earlier", F.array()))
        )
    return doc_matches.select("key.doc_id", "copies")


def _search_benchmark_shards(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> tuple[Column, DataFrame | None]:
    """Return the last shard's matches as a column, and any ``earlier`` shards' by ``key``."""
    if not 0 <= matching.max_edit_share < 1 or matching.min_words < 1:
        raise ValueError(
            "max_edit_share must be from 0 to below 1, and min_words at least 1"
        )
    items = benchmark.select(
        F.col("item_id").cast("bigint"), text_or_empty().alias("text")
    )
    items = items.distinct()
    num_shards = estimate_num_groups(items, matching.shard_bytes)
    item_shard = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))

    def match_shard(shard_id: int) -> Column:
        return _match_items(
            ItemIndex(items.where(item_shard == shard_id).toArrow(), matching)
        )

    def scan_shard(shard_id: int) -> DataFrame:
        doc_matches = docs.select(
            row_key().alias("key"), match_shard(shard_id).alias("copies")
        )
        return materialize(_explode_matches(doc_matches))

    if num_shards == 1:
        return match_shard(0), None
    earlier_matches = reduce(DataFrame.union, map(scan_shard, range(num_shards - 1)))
    return match_shard(num_shards - 1), earlier_matches.groupBy("key").agg(
        F.collect_set("copy").alias("earlier")
    )


def _explode_matches(doc_matches: DataFrame) -> DataFrame:
    # Spark inserts an empty-array filter below a plain explode, which would run the search twice.
    exploded = doc_matches.withColumn("copy", F.explode_outer("copies")).drop("copies")
    return exploded.where(F.isnotnull("copy"))


def _match_items(index: ItemIndex) -> Column:
    def match_batch(texts: pa.Array) -> pa.Array:
        tokens = TokenizedBlock(texts)
        matches = sorted(
            index.copies(tokens.numbers_in(index.vocabulary), tokens.first)
        )
        row_indices, item_indices, *match_values = (
            np.array(matches, np.int64).reshape(-1, 5).T
        )
        match_structs = pa.StructArray.from_arrays(
            [index.item_ids.take(item_indices), *match_values], _MATCH_FIELDS
        )
        offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), match_structs)

    return map_texts(match_batch, _MATCHES_SCHEMA)
