import re

from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm.license_texts import LICENSE_NAMES, LICENSE_TEMPLATES
from cupel.llm.licenses import scan_licenses
from cupel.llm.queries import license_findings
from cupel.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    create_documents_df,
    read_input_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan, collect_rows


def reference_tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_find_mentions(words):
    names = [(label, reference_tokenize(name)) for label, name in LICENSE_NAMES]
    positions = range(len(words))
    return [
        (pos, label)
        for pos in positions
        for label, name in names
        if words[pos : pos + len(name)] == name
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=25))
def test_matching_statistics_equal_brute_force_substring_search(sequences, text):
    def longest_match_length(end):
        match_lengths = (
            n
            for n in range(end + 1)
            if any(text[end - n : end] in s for s in sequences)
        )
        return max(match_lengths, default=0)

    actual = SuffixAutomaton(sequences).matching_statistics(text)

    assert [length for _, length in actual] == [
        longest_match_length(end + 1) for end in range(len(text))
    ]


def test_license_findings_match_brute_force_without_shuffle(spark, small_data_dir):
    expected = []
    for doc_id, text in read_input_rows(small_data_dir, "documents", "doc_id", "text"):
        mentions = dict(reference_find_mentions(words := reference_tokenize(text)))
        position_bounds = min(mentions, default=None), max(mentions, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(mentions),
                *position_bounds,
                ",".join(sorted({*mentions.values()})),
            )
        )

    findings_df = license_findings(spark, small_data_dir)

    assert_rows_equal(findings_df.drop("labels", "score"), expected)
    assert "Exchange" not in get_physical_plan(findings_df)


def test_finds_edge_case_mentions_without_crossing_document_boundaries(spark):
    rows = [
        (1, "the MIT"),
        (
            2,
            "License; cc cc BY-by CC_BY émit license, GNU general\npublic LICENSE apache licenses",
        ),
        *enumerate((text for _, text in LICENSE_TEMPLATES), 10),
        *make_edge_case_rows(),
    ]

    result_df = scan_licenses(
        with_conflicting_columns(create_documents_df(spark, rows)).coalesce(1)
    )

    expected = [
        (
            doc_id,
            len(words),
            [
                {"word": pos, "label": label}
                for pos, label in reference_find_mentions(words)
            ],
        )
        for doc_id, words in (
            (doc_id, reference_tokenize(text)) for doc_id, text in rows
        )
    ]
    assert_rows_equal(result_df.select("doc_id", "n_words", "mentions"), expected)
    assert_rows_equal(
        result_df.where("doc_id IN (1, 2, 1000, 1005)").select("score"),
        [(0,)] * 3 + [(0.5,)],
    )


def test_distinguishes_similar_license_templates(spark):
    rows = [
        (n, f"{generate_text(n, 7)} {text} {generate_text(n, 9)}")
        for n, (_, text) in enumerate(LICENSE_TEMPLATES)
    ]

    notices_df = scan_licenses(create_documents_df(spark, rows)).selectExpr(
        "doc_id", "inline(notices)"
    )

    template_sizes = [
        (label, len(reference_tokenize(text))) for label, text in LICENSE_TEMPLATES
    ]
    assert_rows_equal(
        notices_df,
        [
            (n, 7, 7 + size, label, 0, size, 1)
            for n, (label, size) in enumerate(template_sizes)
        ],
    )


def test_chains_matches_across_edits_but_not_out_of_order(spark):
    words = reference_tokenize(
        next(text for label, text in LICENSE_TEMPLATES if label == "bsd-3-clause")
    )
    edited = [*words[:20], "Acme", "and", "friends", *words[24:60], *words[65:]]
    reordered = [*words[66:], *words[33:66], *words[:33]]
    rows = [(1, " ".join(edited)), (2, " ".join(reordered)), (3, " ".join(words * 2))]

    notices_by_doc = dict(
        collect_rows(
            scan_licenses(create_documents_df(spark, rows)).select("doc_id", "notices")
        )
    )

    expected_notice = (
        0,
        len(edited),
        "bsd-3-clause",
        0,
        len(words),
        (len(words) - 9) / len(words),
    )
    assert [tuple(notice.values()) for notice in notices_by_doc[1]] == [expected_notice]
    assert notices_by_doc[2] == [] and len(notices_by_doc[3]) == 2


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_documents_df(spark, [])).count() == 0
