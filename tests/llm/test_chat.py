"""All chats, tools and results here are made up for the tests."""

import json
import random
import re
from graphlib import TopologicalSorter

import pytest
from pyspark.sql import functions as F

from cupel.llm.chat import MESSAGES_PER_TURN, TOOL_CALLS_SCHEMA, format_chats
from cupel.llm.json_schema import find_violations
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, create_df, get_physical_plan, collect_rows

CHAT_LOG_SCHEMA = f"""conv_id BIGINT, turn BIGINT, role STRING, text STRING,
    tool_calls {TOOL_CALLS_SCHEMA}, tool_call_id STRING"""
TOOL_ARGUMENTS_SCHEMA = {
    "type": "object",
    "required": ["n"],
    "additionalProperties": False,
    "properties": {
        "n": {"type": "integer", "minimum": 0, "maximum": 9},
        "note": {"type": ["string", "null"], "maxLength": 3},
        "deep": {
            "items": {
                "required": ["unit"],
                "properties": {"unit": {"enum": ["m", 1, None]}},
            }
        },
        "any": {},
    },
}


@pytest.fixture
def tools(spark):
    rows = [("count", json.dumps(TOOL_ARGUMENTS_SCHEMA))] * 2 + [
        ("broken", "{"),
        (None, None),
    ]
    return create_df(spark, "name STRING, parameters STRING", rows)


def make_tool_call(call_id, *dependencies, name="count", arguments='{"n": 1}'):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(dependencies),
    }


def make_tool_call_turn(conv_id, turn, *calls):
    return conv_id, turn, "assistant", "", list(calls), None


def result(conv_id, turn, call_id):
    return conv_id, turn, "tool", f"at {turn}", None, call_id


def test_validates_nested_arguments(spark):
    cases = {
        '{"n": 2.0, "note": null, "deep": [{"unit": 1}, {"unit": null}], "any": [{}]}': [],
        "[1]": ["$: wrong_type"],
        "null": ["$: wrong_type"],
        '{"other": null}': ["$.n: missing", "$.other: not_allowed"],
        '{"n": "10", "note": true}': ["$.n: wrong_type", "$.note: wrong_type"],
        '{"n": null}': ["$.n: wrong_type"],
        '{"n": 9.5, "note": "long"}': [
            "$.n: wrong_type",
            "$.n: out_of_range",
            "$.note: wrong_length",
        ],
        '{"n": 0, "deep": [{}, {"unit": "1"}]}': [
            "$.deep[0].unit: missing",
            "$.deep[1].unit: not_in_enum",
        ],
    }
    violations = find_violations(
        F.parse_json("value"), F.parse_json(F.lit(json.dumps(TOOL_ARGUMENTS_SCHEMA)))
    )

    assert_rows_equal(
        create_df(spark, "value STRING", zip(cases)).select("value", violations),
        cases.items(),
    )


def test_resolves_refs_and_any_of(spark):
    next_schema = {"anyOf": [{"$ref": "#/$defs/step"}, {"type": "null"}]}
    step_schema = {
        "type": "object",
        "properties": {"next": next_schema, "cost": {"exclusiveMinimum": 0}},
    }
    properties = {
        "route": {"$ref": "#/$defs/step"},
        "tags": {"minItems": 1, "uniqueItems": True},
        "again": {"$ref": "#"},
        "lost": {"$ref": "#/$defs/absent"},
        "nothing": {"const": None},
    }
    schema = json.dumps({"$defs": {"step": step_schema}, "properties": properties})
    cases = {
        '{"route": {"next": {"next": null, "cost": 1}}, "tags": [1, "1"], "nothing": null}': [],
        '{"route": {"cost": 0}}': ["$.route.cost: out_of_range"],
        '{"route": '
        + '{"next": ' * 30
        + "7"
        + "}" * 31: ["$.route.next: fits_no_option"],
        '{"again": {"again": {"tags": []}}}': ["$.again.again.tags: wrong_size"],
        '{"tags": [{"a": 1, "b": 2}, {"b": 2, "a": 1.0}]}': ["$.tags: repeated_items"],
        '{"lost": 1, "nothing": 0}': [
            "$.nothing: not_the_constant",
            "$.lost: not_allowed",
        ],
    }
    violations = find_violations(F.parse_json("value"), F.parse_json(F.lit(schema)))

    assert_rows_equal(
        create_df(spark, "value STRING", zip(cases)).select("value", violations),
        cases.items(),
    )


def test_nested_combinators_match_recursive_validator(spark):
    rng = random.Random(0)
    validators = {
        "minimum": lambda value, minimum: isinstance(value, list) or value >= minimum,
        "const": lambda value, constant: value == constant,
        "items": lambda value, subschema: isinstance(value, int)
        or all(is_valid(v, subschema) for v in value),
        "not": lambda value, subschema: not is_valid(value, subschema),
        "allOf": lambda value, subschemas: all(
            is_valid(value, subschema) for subschema in subschemas
        ),
        "anyOf": lambda value, subschemas: any(
            is_valid(value, subschema) for subschema in subschemas
        ),
        "oneOf": lambda value, subschemas: sum(
            is_valid(value, subschema) for subschema in subschemas
        )
        == 1,
    }

    def is_valid(value, schema):
        if isinstance(schema, bool):
            return schema
        return all(
            validators[keyword](value, constraint)
            for keyword, constraint in schema.items()
        )

    def generate_constraint(keyword, depth):
        if keyword.endswith("Of"):
            return [generate_schema(depth) for _ in range(rng.randint(1, 3))]
        return (
            generate_schema(depth) if keyword in ("items", "not") else rng.randrange(3)
        )

    def generate_schema(depth):
        if not depth:
            return rng.random() < 0.7
        return {
            k: generate_constraint(k, depth - 1)
            for k in rng.sample(list(validators), rng.randint(1, 2))
        }

    cases = [
        (rng.choice([0, 1, 2, [], [1, [2]]]), generate_schema(4)) for _ in range(500)
    ]
    expected = [(*map(json.dumps, case), is_valid(*case)) for case in cases]
    cases_df = create_df(
        spark, "value STRING, schema STRING", [row[:2] for row in expected]
    )

    has_no_violations = (
        F.size(find_violations(F.parse_json("value"), F.parse_json("schema"))) == 0
    )

    assert 100 < sum(row[2] for row in expected) < 400
    assert_rows_equal(cases_df.withColumn("valid", has_no_violations), expected)


def test_sorts_tool_calls_topologically_and_pairs_results(spark, tools, no_broadcast):
    rng, log_rows, expected = random.Random(0), [], []
    for conv_id in range(30):
        graph = {
            f"c{n}": [f"c{m}" for m in range(n) if rng.random() < 0.3] for n in range(7)
        }
        call_order, result_turns = rng.sample(list(graph), 7), dict(
            zip(graph, rng.sample(range(3, 20), 7))
        )
        arguments = ' {"n": 1, "any": {"z": [1.50, "é\\n"], "a": null}} '
        log_rows += [
            (conv_id, 0, "user", 'Say "hi"', None, None),
            (conv_id, 2, "user", None, None, None),
        ]
        log_rows += [
            make_tool_call_turn(
                conv_id,
                1,
                *(
                    make_tool_call(c, *graph[c], arguments=arguments)
                    for c in call_order
                ),
            )
        ]
        log_rows += [result(conv_id, turn, c) for c, turn in result_turns.items()]

        entries = [
            {"role": "user", "content": 'Say "hi"'},
            {"role": "assistant", "content": ""},
        ]
        (sorter := TopologicalSorter(graph)).prepare()
        while ready := sorted(sorter.get_ready(), key=call_order.index):
            sorter.done(*ready)
            for c in ready:
                call_entry = {
                    "role": "tool_call",
                    "id": c,
                    "name": "count",
                    "arguments": json.loads(arguments),
                }
                entries.append(
                    call_entry | ({"depends_on": graph[c]} if graph[c] else {})
                )
                entries.append(
                    {
                        "role": "tool",
                        "tool_call_id": c,
                        "content": f"at {result_turns[c]}",
                    }
                )
        transcript = {"messages": [*entries, {"role": "user", "content": ""}]}
        transcript_json = json.dumps(
            transcript, sort_keys=True, separators=(",", ":"), ensure_ascii=False
        )
        expected.append((conv_id, 0, 0, 17, 7, [], True, transcript_json))

    chats_df = format_chats(
        create_df(spark, CHAT_LOG_SCHEMA, rng.sample(log_rows * 2, 2 * len(log_rows))),
        tools,
    )

    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(chats_df)
    )
    assert_rows_equal(chats_df, expected)


def test_reports_all_validation_errors_without_dropping_messages(spark, tools):
    calls_by_problem = {
        "a dependency_cycle": make_tool_call("a", "a"),
        "a unmet_dependency": make_tool_call("a", "nowhere", None),
        "a unknown_tool": make_tool_call("a", name="broken"),
        "a malformed_arguments": make_tool_call("a", arguments='{"n": '),
        "a $.n: missing": make_tool_call("a", arguments=None),
    }
    log_rows = [
        row
        for conv_id, call in enumerate(calls_by_problem.values())
        for row in (make_tool_call_turn(conv_id, 0, call), result(conv_id, 1, "a"))
    ]
    log_rows += [
        make_tool_call_turn(10, 0, make_tool_call("a")),
        result(11, 0, "a"),
        result(12, 0, "a"),
        make_tool_call_turn(12, 1, make_tool_call("a")),
    ]
    log_rows += [
        make_tool_call_turn(13, 0, make_tool_call("a")),
        make_tool_call_turn(13, 1, make_tool_call("a")),
        result(13, 2, "a"),
        result(13, 3, "a"),
    ]
    log_rows += [
        make_tool_call_turn(14, 0, make_tool_call("a", "b")),
        make_tool_call_turn(14, 1, make_tool_call("b", "a")),
        result(14, 2, "a"),
        result(14, 3, "b"),
    ]
    log_rows += [
        make_tool_call_turn(None, 0, make_tool_call("a")),
        result(None, 1, "a"),
        (None,) * 6,
        (15, 0, None, "x" * 10**6, [], None),
    ]
    log_rows += [make_tool_call_turn(16, 0, None), result(16, 1, None)]
    messages_df = with_conflicting_columns(
        create_df(spark, CHAT_LOG_SCHEMA, log_rows)
    ).selectExpr("*", "1 AS place", "1 AS json")

    chats_df = format_chats(messages_df, tools).select(
        "conv_id", "n_entries", "problems"
    )

    expected = [
        *((conv_id, 3, [problem]) for conv_id, problem in enumerate(calls_by_problem)),
        (10, 2, ["a no_result"]),
        (11, 1, ["a no_call"]),
        (12, 3, ["a result_before_call"]),
        (13, 6, ["a duplicate_id", "a extra_result"]),
        (14, 6, ["a unmet_dependency"]),
        (None, 3, []),
        (None, 1, []),
        (15, 1, []),
        (16, 3, ["no_result", "unknown_tool", "no_call"]),
    ]
    assert_rows_equal(chats_df, expected)


def test_splits_large_conversation_in_order_with_tied_turns(spark, tools):
    log_rows = [
        (1, min(n, 50), "user", f"{min(n, 50)} {n}", None, None) for n in range(1000)
    ]

    chats_df = format_chats(
        create_df(spark, CHAT_LOG_SCHEMA, log_rows).drop("tool_calls", "tool_call_id"),
        tools,
        10,
    )

    parts = [json.loads(row[-1])["messages"] for row in sorted(collect_rows(chats_df))]
    turns = [int(entry["content"].split()[0]) for part in parts for entry in part]
    assert turns == [row[1] for row in log_rows]
    assert max(map(len, parts)) < 2 * 10 * MESSAGES_PER_TURN


def test_empty_input_returns_no_rows(spark, tools):
    assert (
        format_chats(create_df(spark, CHAT_LOG_SCHEMA, []), tools.limit(0)).count() == 0
    )
