"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

Fingerprints are deduplicated first. Two fingerprints within Hamming distance ``radius`` agree on at
least two of ``radius + 2`` bit bands, so sharding on each pair of bands finds every edge. A shard
too large for one tree is split again on its remaining bits by the same pigeonhole argument. This
bounds the size of every tree without missing any edge.

Trees are built on the executors and sent to the tasks that probe them: by broadcast if they total
at most ``MAX_BROADCAST_BYTES``, and otherwise by a join on the shard key. Each task emits only a
spanning forest of its matches rather than all pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.cluster.scratch import materialize
from cupel.llm import bk_tree
from cupel.llm.arrays import lengths_to_offsets, slices_by_weight
from cupel.llm.texts import (
    ROW_KEY_TYPE,
    select_key_and_text,
    map_blocks,
    row_key,
    unused_column_name,
)
from cupel.operators.components import connected_components
from cupel.operators.lookup import adaptive_lookup_join, salted_lookup_join

MAX_BROADCAST_BYTES = 16 << 20
PROBES_PER_BLOCK = 256
VISITS_PER_SEARCH = 1 << 20
_SHARD_COLUMNS = ["mask", "bits"]
_TREE_SCHEMA = """mask BIGINT, bits BIGINT, nodes ARRAY<BIGINT>,
    parents ARRAY<INT>, distances ARRAY<TINYINT>"""


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash fingerprint of a text.

    A bit is set if it is set in the XXH64 hash (seed 42) of more than half of the shingles. Words
    are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words``
    words is a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shifted = [words[offset:] for offset in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, bk_tree.BITS)
        .sum(0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, max_tree: int = 2048
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed bigint) and ``component_id`` for each row.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the
    lowest id in the row's connected component. ``max_tree`` affects only partitioning.

    Null, empty and blank texts have fingerprint zero, so they form one group. Long texts are not
    truncated. Duplicate rows and rows with null ids are preserved; ``component_id`` is null only if
    every id in the group is null. Empty input returns no rows.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    joined_df = salted_lookup_join(
        fingerprints,
        _cluster_fingerprints(fingerprints, radius, max_tree),
        ["fingerprint"],
        ["key"],
    )
    return joined_df.select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, max_tree: int = 2048
) -> DataFrame:
    """Keep one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the lowest id is kept, with nulls last. Ties are broken by a hash of the text, and
    arbitrarily if the hashes are also equal.
    """
    groups_df = _cluster_fingerprints(
        _compute_fingerprints(docs, shingle_words), radius, max_tree
    )
    key_col = unused_column_name(docs)
    canonical_keys_df = groups_df.where(F.col("own_first") == F.col("first")).select(
        F.col("first").alias(key_col)
    )
    deduped_df = docs.withColumn(key_col, row_key()).dropDuplicates([key_col])
    return deduped_df.join(canonical_keys_df, key_col, "left_semi").drop(key_col)


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int = 3, max_tree: int = 2048
) -> DataFrame:
    """Return (``node``, ``neighbour``) edges between distinct ``fingerprint`` values that give the
    same connected components as all pairs within Hamming distance ``radius``."""
    if not 0 <= radius <= 10 or max_tree < 2**radius:
        raise ValueError(
            "radius must be between 0 and 10, and max_tree at least 2 ** radius"
        )
    shards_df = (
        _assign_shards(fingerprints.select("fingerprint"), radius, max_tree)
        .groupBy(_SHARD_COLUMNS)
        .agg(F.sort_array(F.collect_set("fingerprint")).alias("nodes"))
        .where(F.size("nodes") > 1)
    )
    trees_df = materialize(shards_df.mapInArrow(_build_trees, _TREE_SCHEMA))
    block_starts = F.sequence(F.lit(1), F.size("nodes"), F.lit(PROBES_PER_BLOCK))
    probes_df = (
        trees_df.select(
            *_SHARD_COLUMNS, "nodes", F.explode(block_starts).alias("block")
        )
        .select(
            *_SHARD_COLUMNS,
            "block",
            F.slice("nodes", "block", PROBES_PER_BLOCK).alias("probes"),
        )
        .repartition(*_SHARD_COLUMNS, "block")
    )
    joined_df = adaptive_lookup_join(
        probes_df, trees_df, _SHARD_COLUMNS, ["block"], MAX_BROADCAST_BYTES
    )
    return joined_df.mapInArrow(
        partial(_probe_trees, radius), "node BIGINT, neighbour BIGINT"
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_block(block: pa.RecordBatch):
        texts = block["text"].cast(pa.large_binary()).to_pylist()
        return block["key"], [simhash(text, shingle_words) for text in texts]

    return materialize(
        map_blocks(
            select_key_and_text(docs),
            fingerprint_block,
            f"key {ROW_KEY_TYPE}, fingerprint BIGINT",
        )
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, radius: int, max_tree: int
) -> DataFrame:
    """Return each fingerprint's minimum row key (``own_first``) and its component's (``first``)."""
    distinct_df = fingerprints.groupBy("fingerprint").agg(
        F.min("key").alias("own_first")
    )
    components_df = connected_components(
        find_near_duplicate_edges(distinct_df, radius, max_tree)
    )
    labelled_df = materialize(
        distinct_df.join(
            components_df.toDF("fingerprint", "component"), "fingerprint", "left"
        )
    )
    connected_df, singletons_df = (
        labelled_df.where(F.isnull("component") == is_null) for is_null in (False, True)
    )
    min_keys_df = connected_df.groupBy("component").agg(
        F.min("own_first").alias("first")
    )
    clustered_df = salted_lookup_join(
        connected_df, min_keys_df, ["component"], ["fingerprint"]
    )
    return clustered_df.unionByName(
        singletons_df.withColumn("first", F.col("own_first"))
    ).drop("component")


def _assign_shards(fingerprints: DataFrame, radius: int, max_tree: int) -> DataFrame:
    """Assign each fingerprint to its shards, splitting any shard larger than ``max_tree``."""
    masks = [
        left | right
        for left, right in combinations(_build_band_masks(0, radius + 2), 2)
    ]
    assignments_df = _explode_masks(fingerprints, F.lit(masks))
    finalized_dfs = []
    while True:
        shard_sizes_df = assignments_df.groupBy(_SHARD_COLUMNS).count()
        oversized_df = materialize(shard_sizes_df.where(F.col("count") > max_tree))
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, finalized_dfs, assignments_df)
        flagged_df = salted_lookup_join(
            assignments_df, oversized_df, _SHARD_COLUMNS, ["fingerprint"], how="left"
        )
        finalized_dfs.append(flagged_df.where(F.isnull("count")).drop("count"))
        # The collect is bounded: the number of possible masks depends on the radius, not the data.
        masks = [row.mask for row in oversized_df.select("mask").distinct().collect()]
        refined_masks = [
            (mask, [mask | band for band in _build_band_masks(mask, radius + 1)])
            for mask in masks
        ]
        refined_masks = oversized_df.sparkSession.createDataFrame(
            refined_masks, "mask BIGINT, finer ARRAY<BIGINT>"
        )
        to_split_df = flagged_df.where(F.isnotnull("count")).join(
            F.broadcast(refined_masks), "mask"
        )
        assignments_df = materialize(
            _explode_masks(to_split_df, F.col("finer")).distinct()
        )


def _build_band_masks(mask: int, num_bands: int) -> list[int]:
    """Split the bits outside ``mask`` into ``num_bands`` signed masks of nearly equal size."""
    free_bits = [1 << bit for bit in range(bk_tree.BITS) if not mask >> bit & 1]
    bands = np.array_split(np.array(free_bits, np.uint64).view(np.int64), num_bands)
    return [int(band.sum()) for band in bands]


def _explode_masks(rows: DataFrame, masks: Column) -> DataFrame:
    exploded_df = rows.select(
        "fingerprint", F.explode(masks.cast("array<bigint>")).alias("mask")
    )
    return exploded_df.withColumn(
        "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shards in batches:
        forest = bk_tree.build_forest(
            _flatten_to_numpy(shards["nodes"]),
            lengths_to_offsets(_sizes(shards["nodes"])),
        )
        to_list_array = partial(
            pa.ListArray.from_arrays, forest.offsets.astype(np.int32)
        )
        with_parents = shards.append_column(
            "parents", to_list_array(forest.parents.astype(np.int32))
        )
        yield with_parents.append_column("distances", to_list_array(forest.distances))


def _probe_trees(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        edges = []
        max_visits = _sizes(batch["nodes"]) * _sizes(batch["probes"])
        for chunk in slices_by_weight(max_visits, VISITS_PER_SEARCH):
            rows = batch[chunk]
            nodes, parents, distances = (
                _flatten_to_numpy(rows[c]) for c in ("nodes", "parents", "distances")
            )
            forest = bk_tree.BKForest(
                nodes, lengths_to_offsets(_sizes(rows["nodes"])), parents, distances
            )
            tree_ids = np.repeat(np.arange(len(rows)), _sizes(rows["probes"]))
            edges.append(
                _to_star_edges(
                    *bk_tree.search_forest(
                        forest, _flatten_to_numpy(rows["probes"]), tree_ids, radius
                    )
                )
            )
        node, neighbour = _to_star_edges(*map(np.concatenate, zip(*edges)))
        yield pa.record_batch({"node": node, "neighbour": neighbour})


def _to_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a spanning forest that links each node to its component's minimum node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    (left, right), root = endpoints.reshape(2, -1), np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        left, right = root[left], root[right]
    is_leaf = nodes[root] != nodes
    return nodes[is_leaf], nodes[root][is_leaf]


def _flatten_to_numpy(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy()


def _sizes(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().to_numpy().astype(np.int64)
