import re
import struct

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cupel.llm.fingerprints import (
    DIRECT_PROBES,
    MinHashConfig,
    to_hex,
    fingerprint_documents,
)
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, get_physical_plan, collect_rows


def shingles(text):
    words = re.findall(r"\S+", (text or "").lower(), re.ASCII)
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def spark_hash(*parts):
    value = 42
    for part in parts:
        value = xxhash.xxh64_intdigest(part, value)
    return value - (value >> 63 << 64)


def reference_fingerprint(text):
    pack_int = struct.Struct("<i").pack
    pack_long = struct.Struct("<q").pack
    hashes = sorted(
        (spark_hash(*map(str.encode, s)) for s in shingles(text)), reverse=True
    )
    min_hash_by_bin = {(value >> 57) + 64: value for value in hashes}

    def densify_bin(bin_key):
        probes = [
            (spark_hash(bin_key, pack_int(-n - 1)) >> 57) + 64
            for n in range(DIRECT_PROBES)
        ]
        probes += sorted(
            range(128),
            key=lambda candidate_bin: spark_hash(bin_key, pack_int(candidate_bin)),
        )
        return spark_hash(
            pack_long(
                next(
                    min_hash_by_bin[probe]
                    for probe in probes
                    if probe in min_hash_by_bin
                )
            ),
            bin_key,
        )

    return "".join(
        f"{(min_hash_by_bin[n] if n in min_hash_by_bin else densify_bin(pack_int(n))) & 15:x}"
        for n in range(128)
    )


def test_edge_case_fingerprints_match_reference_implementation(spark):
    fingerprints_df = fingerprint_documents(
        with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    )

    expected = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in make_edge_case_rows()
    ]
    assert_rows_equal(
        fingerprints_df.select("doc_id", to_hex(F.col("fingerprint"))), expected
    )
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(fingerprints_df))


@pytest.mark.parametrize("form", [MinHashConfig(), MinHashConfig(bins=256, bits=1)])
def test_similarity_estimates_jaccard_without_bias_for_short_and_long_texts(
    spark, form
):
    pairs = [
        (
            f"{generate_text(n, num_shared)} {generate_text(f'a{n}', num_unique)}",
            f"{generate_text(n, num_shared)} {generate_text(f'b{n}', num_unique)}",
        )
        for n, (num_shared, num_unique) in enumerate(
            [(10, 4), (30, 3), (300, 300), (400, 40)] * 40
        )
    ]
    pairs_df = create_df(
        spark, "left STRING, right STRING", [*pairs, ("Same  text", "same\ntext")]
    )

    similarity_df = pairs_df.select(
        form.similarity(
            *(form.fingerprint(pairs_df[name]) for name in pairs_df.columns)
        )
    )

    *estimates, duplicate_similarity = (
        value for (value,) in collect_rows(similarity_df)
    )
    exact_jaccard = [
        len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
        for a, b in pairs
    ]
    errors = np.subtract(estimates, exact_jaccard)
    assert (
        duplicate_similarity == 1
        and abs(errors.mean()) < 0.015
        and errors.std() < 0.065
    )


def test_unrelated_short_texts_have_low_similarity(spark):
    config = MinHashConfig()
    fingerprints = (
        config.fingerprint(F.concat(F.lit(prefix), "id")) for prefix in "ab"
    )

    similarities = collect_rows(
        spark.range(200).select(config.similarity(*fingerprints))
    )

    assert np.min(similarities) == 0 and np.max(similarities) < 0.15


def test_empty_input_returns_no_rows_and_invalid_config_raises(spark):
    assert fingerprint_documents(create_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="powers of two"):
        MinHashConfig(bins=100)
