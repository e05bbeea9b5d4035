"""Convert chat logs with tool use into ordered, validated transcripts in canonical JSON.

A log has one row per message: ``conv_id``, ``turn``, ``role`` and ``text``. A message may contain
``tool_calls`` (see ``TOOL_CALLS_SCHEMA``), and a message with the role ``tool`` is the result of
the call referenced by its ``tool_call_id``. Only built-in Spark functions are used.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.cluster.scratch import materialize
from cupel.llm.expressions import bind_once
from cupel.llm.json_schema import find_violations
from cupel.operators.lookup import salted_lookup_join

TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
MESSAGES_PER_TURN = 4


def format_chats(
    messages: DataFrame, tools: DataFrame, turns_per_part: int = 256
) -> DataFrame:
    """Return one row per conversation, or per part of a long one, with its transcript as ``json``.

    ``tools`` holds each tool's ``name`` and the JSON Schema of its ``parameters``. In a transcript,
    messages are ordered by ``turn``. Each message is followed by its calls in dependency order, and
    each call is immediately followed by its result, regardless of when it arrived. The JSON is
    compact with recursively sorted keys, so identical chats serialize identically.

    The output columns are the sort keys ``conv_id``, ``first_turn`` and ``part``, then
    ``n_entries``, ``n_calls``, ``problems``, ``valid`` and ``json``. Nothing is dropped;
    ``problems`` lists each ``duplicate_id``, ``no_result``, ``no_call``, ``extra_result``,
    ``result_before_call``, ``dependency_cycle``, ``unmet_dependency``, ``unknown_tool``,
    ``malformed_arguments`` and schema violation, with the call id. If an id is duplicated, its
    first call is linked to its first result.

    A part spans ``turns_per_part`` turns, or fewer if those turns hold too many messages, so no
    conversation is too large for a task. Duplicate rows are deduplicated, and a hash breaks ties
    between messages in the same turn. Null turns sort first, in a separate part, and a null
    ``conv_id`` is treated as a regular conversation. Null text is treated as empty, a null role is
    omitted, and a null id never matches. Long texts are not truncated. The two tool columns are
    optional, and an empty log returns no rows.
    """
    keyed_messages = _with_sort_key(messages)
    turn_bucket = F.floor(F.col("place.turn") / turns_per_part)
    bucket_key = F.struct("conv_id", turn_bucket.alias("block")).alias("stretch")
    num_parts = F.ceil(F.count("*") / (turns_per_part * MESSAGES_PER_TURN)).alias(
        "parts"
    )
    # Almost always empty; materializing it lets Spark detect that and avoid shuffling the texts.
    oversized_buckets = materialize(
        keyed_messages.groupBy(bucket_key).agg(num_parts).where(F.col("parts") > 1)
    )

    entries = _build_entries(keyed_messages, tools).select("*", bucket_key)
    transcripts = (
        salted_lookup_join(
            entries, oversized_buckets, ["stretch"], ["place"], how="left"
        )
        .groupBy(
            "stretch",
            F.when(F.col("parts").isNotNull(), F.col("place.turn")).alias("own_turn"),
            F.coalesce(F.pmod("place.tie", "parts"), F.lit(0)).alias("part"),
        )
        .agg(
            F.collect_set(F.struct("place", "is_call", "json", "problems")).alias(
                "entries"
            )
        )
        .withColumn("entries", F.sort_array("entries"))
    )
    errors = F.flatten("entries.problems")
    return transcripts.select(
        "stretch.conv_id",
        F.col("entries")[0]["place"]["turn"].alias("first_turn"),
        "part",
        F.size(F.array_compact("entries.json")).alias("n_entries"),
        F.size(F.array_remove("entries.is_call", False)).alias("n_calls"),
        errors.alias("problems"),
        (F.size(errors) == 0).alias("valid"),
        F.format_string('{"messages":[%s]}', F.array_join("entries.json", ",")).alias(
            "json"
        ),
    )


def _with_sort_key(messages: DataFrame) -> DataFrame:
    """Normalize the message columns and add ``place``, the sort key within a conversation."""
    column_types = {
        "role": "string",
        "text": "string",
        "tool_calls": TOOL_CALLS_SCHEMA,
        "tool_call_id": "string",
    }
    input_columns = {name.lower() for name in messages.columns}
    columns = {
        name: F.col(name) if name in input_columns else F.lit(None)
        for name in column_types
    }
    typed_columns = [
        columns[name].cast(dtype).alias(name) for name, dtype in column_types.items()
    ]
    normalized = messages.select(
        "conv_id", F.col("turn").cast("bigint"), *typed_columns
    ).fillna({"text": ""})
    return normalized.withColumn(
        "place", _make_sort_key(F.col("turn"), F.xxhash64(*column_types), F.lit(0))
    ).drop("turn")


def _make_sort_key(turn: Column, tiebreaker: Column, step: Column) -> Column:
    return F.struct(turn.alias("turn"), tiebreaker.alias("tie"), step.alias("step"))


def _offset_sort_key(sort_key: Column, offset: Column | int) -> Column:
    return _make_sort_key(sort_key["turn"], sort_key["tie"], sort_key["step"] + offset)


def _key(call_id_col: str) -> Column:
    """Build the join key as a struct, so that ``conv_id`` is compared null-safely."""
    return F.struct("conv_id", F.col(call_id_col).alias("id")).alias("key")


def _build_entries(messages: DataFrame, tools: DataFrame) -> DataFrame:
    is_result = F.col("role").eqNullSafe("tool")
    calls = materialize(_validate_calls(_toposort_calls(messages), tools))
    results = messages.where(is_result).select("*", _key("tool_call_id"))

    # Aggregate both sides to one row per id, so duplicate ids cannot fan out the join.
    calls_with_id, results_with_id = (
        df.where(F.isnotnull("key.id")) for df in (calls, results)
    )
    is_reused = (F.min("place") != F.max("place")).alias("reused")
    first_calls = calls_with_id.groupBy("key").agg(
        F.min("place").alias("call"), is_reused
    )
    first_results = results_with_id.groupBy("key").agg(F.min("place").alias("result"))
    links = materialize(
        first_calls.join(first_results.hint("shuffle_hash"), "key", "left")
    )

    message_json = _to_sorted_json(content=F.col("text"), role=F.col("role"))
    entries = [
        messages.where(~is_result).select(
            _entry_columns(F.col("place"), message_json, F.array())
        ),
        calls.select(
            _entry_columns(
                F.col("place"),
                F.col("json"),
                _prefix_with_call_id("faults"),
                is_call=True,
            )
        ),
        _build_result_entries(results, links),
        _validate_call_links(calls, links),
        _validate_dependencies(calls, links),
    ]
    return reduce(DataFrame.union, entries)


def _toposort_calls(messages: DataFrame) -> DataFrame:
    """Sort each message's calls within its row (Kahn's algorithm) and explode to one row each."""
    calls = F.col("tool_calls")
    call_indices = F.sequence(F.lit(1), F.size(calls))

    def find_sibling_dependencies(call: Column) -> Column:
        dep_ids = F.coalesce(call["depends_on"], F.array())
        dep_indices = F.transform(
            dep_ids, lambda dep_id: F.array_position(calls["id"], dep_id).cast("int")
        )
        return F.filter(dep_indices, lambda index: index > 0)

    def toposort(deps_by_call: Column) -> Column:
        def append_ready(acc: Column, _: Column) -> Column:
            pending = F.array_except(call_indices, acc)
            ready = F.filter(
                pending,
                lambda index: ~F.arrays_overlap(
                    F.element_at(deps_by_call, index), pending
                ),
            )
            return F.concat(acc, ready)

        return F.aggregate(call_indices, F.array().cast("array<int>"), append_ready)

    dependencies = F.sort_array(F.array_distinct(F.array_compact("call.depends_on")))
    return (
        messages.where(F.size(calls) > 0)
        .withColumn(
            "ordered",
            bind_once(F.transform(calls, find_sibling_dependencies), toposort),
        )
        .select(
            "*",
            F.posexplode(F.array_union("ordered", call_indices)).alias(
                "rank", "number"
            ),
        )
        .withColumn("call", F.element_at(calls, F.col("number")))
        .select(
            "conv_id",
            _key("call.id"),
            _offset_sort_key(F.col("place"), 2 * F.col("rank") + 1).alias("place"),
            "call.name",
            "call.arguments",
            dependencies.alias("needs"),
            F.array_except(dependencies, calls["id"]).alias("needs_elsewhere"),
            (F.col("rank") >= F.size("ordered")).alias("in_cycle"),
        )
    )


def _validate_calls(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Serialize each call to ``json`` and collect its row-level validation errors in ``faults``."""
    schemas = tools.groupBy(F.col("name").cast("string")).agg(
        F.max("parameters").alias("schema")
    )
    parsed = salted_lookup_join(
        calls, schemas, ["name"], ["key"], how="left"
    ).withColumns(
        {
            "schema": F.try_parse_json("schema"),
            "value": F.try_parse_json(F.coalesce("arguments", F.lit("{}"))),
        }
    )
    is_malformed = F.isnull("value")
    is_unknown_tool = F.isnull("schema")
    errors = _true_condition_names(
        dependency_cycle=F.col("in_cycle"),
        unknown_tool=is_unknown_tool,
        malformed_arguments=is_malformed,
    )
    violations = F.when(
        ~is_malformed & ~is_unknown_tool,
        find_violations(F.col("value"), F.col("schema")),
    )
    call_json = _to_sorted_json(
        arguments=F.col("value"),
        depends_on=F.when(F.size("needs") > 0, F.col("needs")),
        id=F.col("key.id"),
        name=F.col("name"),
        raw_arguments=F.when(is_malformed, F.col("arguments")),
        role=F.lit("tool_call"),
    )
    errors = F.concat(errors, F.coalesce(violations, F.array())).alias("faults")
    return parsed.select(
        "conv_id", "key", "place", "needs_elsewhere", call_json.alias("json"), errors
    )


def _validate_call_links(calls: DataFrame, links: DataFrame) -> DataFrame:
    invalid_links = materialize(links.where(F.col("reused") | F.isnull("result")))
    joined = salted_lookup_join(
        calls.select("key", "place"), invalid_links, ["key"], ["place"], how="left"
    )
    errors = _true_condition_names(
        duplicate_id=F.col("call") != F.col("place"), no_result=F.isnull("result")
    )
    return _build_error_entries(
        joined.where(F.isnotnull("call") | F.isnull("key.id")), errors
    )


def _validate_dependencies(calls: DataFrame, links: DataFrame) -> DataFrame:
    # Calls within one message are already topologically sorted or flagged as a cycle.
    dependencies = calls.withColumn("needed", F.explode("needs_elsewhere"))
    dependencies = materialize(
        dependencies.select(_key("needed"), F.col("key").alias("own"), "place")
    )
    referenced_links = links.join(
        dependencies.select("key").distinct(), "key", "left_semi"
    )
    joined = salted_lookup_join(
        dependencies, referenced_links, ["key"], ["place"], how="left"
    )
    unmet = joined.where(F.isnull("call") | (F.col("call") > F.col("place")))
    return _build_error_entries(
        unmet.withColumn("key", F.col("own")), F.lit(["unmet_dependency"])
    )


def _build_error_entries(calls: DataFrame, errors: Column) -> DataFrame:
    """Build error-only entries that sort just before their calls, so no join shuffles call JSON."""
    error_columns = _entry_columns(
        F.col("place"), F.lit(None).cast("string"), _prefix_with_call_id(errors)
    )
    return calls.withColumn("conv_id", F.col("key.conv_id")).select(error_columns)


def _build_result_entries(results: DataFrame, links: DataFrame) -> DataFrame:
    is_first_result = F.col("result") == F.col("place")
    errors = _true_condition_names(
        no_call=F.isnull("call"),
        extra_result=~is_first_result,
        result_before_call=is_first_result & (F.col("place.turn") < F.col("call.turn")),
    )
    sort_key = F.when(is_first_result, _offset_sort_key(F.col("call"), 1)).otherwise(
        F.col("place")
    )
    result_json = _to_sorted_json(
        content=F.col("text"), role=F.col("role"), tool_call_id=F.col("key.id")
    )
    joined = salted_lookup_join(results, links, ["key"], ["place"], how="left")
    return joined.select(
        _entry_columns(sort_key, result_json, _prefix_with_call_id(errors))
    )


def _entry_columns(
    sort_key: Column, entry_json: Column, errors: Column, is_call: bool = False
) -> list[Column]:
    columns = {"place": sort_key, "is_call": F.lit(is_call), "json": entry_json}
    columns["problems"] = errors.cast("array<string>")
    return [F.col("conv_id"), *(column.alias(name) for name, column in columns.items())]


def _to_sorted_json(**fields: Column) -> Column:
    """Serialize to a JSON object with sorted keys and no null fields. Variant keys sort too."""
    sorted_fields = [fields[name].alias(name) for name in sorted(fields)]
    return F.to_json(F.struct(sorted_fields), {"ignoreNullFields": "true"})


def _true_condition_names(**conditions: Column) -> Column:
    """Return an array of the names of the conditions that evaluate to true."""
    return F.array_compact(
        F.array([F.when(condition, name) for name, condition in conditions.items()])
    )


def _prefix_with_call_id(errors: Column | str) -> Column:
    return F.transform(errors, lambda error: F.concat_ws(" ", "key.id", error))
