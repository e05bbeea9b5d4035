import random
import re
from itertools import combinations

import numpy as np
import xxhash

from cupel.llm import bk_tree, simhash
from cupel.llm.queries import near_duplicates
from cupel.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from tests.llm.corpus import (
    create_documents_df,
    read_input_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    create_df,
    get_ancestor_operators,
    get_physical_plan,
    collect_rows,
)


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[pos : pos + 3] for pos in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def find_near_duplicate_pairs(fingerprints):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= 3
    ]


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


def brute_force_clusters(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = [value for _, value in doc_fingerprints]
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, value in doc_fingerprints
            if value in components[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def generate_clustered_hashes(seed, count):
    rng = random.Random(seed)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(count)
    )
    return list({to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks})


def test_bk_tree_radius_search_matches_brute_force_per_tree():
    fingerprints = np.array(generate_clustered_hashes(1, 400))
    offsets = np.array([0, 1, 150, len(fingerprints)])
    tree_ids = np.repeat(np.arange(3), np.diff(offsets))

    matches = bk_tree.search_forest(
        bk_tree.build_forest(fingerprints, offsets), fingerprints, tree_ids, 3
    )

    expected_mask = (
        bk_tree.hamming_distance(fingerprints[:, None], fingerprints) <= 3
    ) & (tree_ids[:, None] == tree_ids)
    assert sorted(zip(*matches)) == sorted(
        (fingerprints[a], fingerprints[b]) for a, b in np.argwhere(expected_mask)
    )


def test_preserves_components_with_split_shards_and_no_broadcast(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(simhash, "MAX_BROADCAST_BYTES", 0)
    fingerprints = generate_clustered_hashes(2, 500)

    edges_df = find_near_duplicate_edges(
        create_df(spark, "fingerprint BIGINT", zip(fingerprints)), max_tree=24
    )

    assert find_connected_components(
        fingerprints, collect_rows(edges_df)
    ) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )


def test_near_duplicate_groups_match_brute_force(spark, small_data_dir):
    rows = read_input_rows(small_data_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, f"{fingerprint:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in brute_force_clusters(rows)
    ]

    assert_rows_equal(near_duplicates(spark, small_data_dir), expected)


def test_groups_edge_case_rows_and_keeps_one_per_group(spark, no_broadcast):
    rows = make_edge_case_rows() + [
        (doc_id, f"{generate_text(0, 900)} {doc_id}") for doc_id in range(12)
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    expected = [
        (doc_id, to_signed_int64(fingerprint), canonical_id)
        for doc_id, fingerprint, canonical_id in brute_force_clusters(rows)
    ]

    deduplicated_df = drop_near_duplicates(docs)

    assert_rows_equal(find_near_duplicate_groups(docs), expected)
    assert deduplicated_df.dtypes == docs.dtypes
    (ancestors,) = get_ancestor_operators(
        get_physical_plan(deduplicated_df), "LocalTableScan"
    )
    assert sum("Exchange" in operator for operator in ancestors) == 1
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        zip([*{canonical_id for _, _, canonical_id in expected}, 1008]),
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).count() == 0
