"""Validate JSON against a per-row JSON Schema using only built-in Spark functions.

These keywords are checked, at any depth. Others, such as ``pattern`` and ``format``, are not.

* any value: ``type``, ``enum``, ``const``, ``allOf``, ``anyOf``, ``oneOf``, ``not``, and ``$ref``
  within the same schema, where an unresolvable reference rejects every value;
* numbers: ``minimum``, ``maximum``, ``exclusiveMinimum``, ``exclusiveMaximum``;
* strings: ``minLength``, ``maxLength``;
* arrays: ``items``, ``minItems``, ``maxItems``, ``uniqueItems``;
* objects: ``required``, ``properties``, ``additionalProperties``.

Spark expressions cannot recurse, so the value and schema are traversed breadth-first. Each
``anyOf``, ``oneOf`` or ``not`` is a *choice* whose subschemas are its *options*. Errors under an
option only count against that option, and choices are resolved after traversal, innermost first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cupel.llm.expressions import bind_once

_BRANCH_TYPE = "struct<choice: bigint, option: int>"
_NODES_TYPE = f"array<struct<path: string, value: variant, schema: variant, under: {_BRANCH_TYPE}>>"
_CHOICE_TYPE = "struct<id: bigint, options: array<variant>, least: int, most: int>"
_ERRORS_TYPE = (
    f"array<struct<text: string, under: {_BRANCH_TYPE}, unless: {_CHOICE_TYPE}>>"
)
_TYPE_BY_FIRST_CHARACTER = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def find_violations(value: Column, schema: Column) -> Column:
    """Validate a variant against a variant schema; return errors like ``$.a[0]: wrong_type``."""

    def make_state(nodes: Column, errors: Column) -> Column:
        return F.struct(
            nodes.cast(_NODES_TYPE).alias("nodes"),
            errors.cast(_ERRORS_TYPE).alias("found"),
        )

    def visit_node(acc: Column, node: Column) -> Column:
        def update_state(choice_errors: Column) -> Column:
            next_nodes = (
                _get_child_nodes(node),
                _expand_subschemas(node, schema),
                _expand_options(node, choice_errors),
            )
            errors = F.concat(acc["found"], _validate_node(node), choice_errors)
            return make_state(F.concat(acc["nodes"], *next_nodes), errors)

        return bind_once(_build_choice_errors(node), update_state)

    def visit_level(acc: Column, _: Column) -> Column:
        next_state = F.aggregate(
            acc["nodes"], make_state(F.array(), acc["found"]), visit_node
        )
        return F.when(F.size(acc["nodes"]) > 0, next_state).otherwise(acc)

    root = _make_node(F.lit("$"), value, schema, F.lit(None).cast(_BRANCH_TYPE))
    levels = F.sequence(F.lit(0), _depth_bound(value, schema))
    return _resolve_errors(
        F.aggregate(levels, make_state(F.array(root), F.array()), visit_level)["found"]
    )


def _depth_bound(value: Column, schema: Column) -> Column:
    """Return an upper bound on the traversal depth.

    Each step enters one schema object. With ``$ref``, an object can be entered once per nesting
    level of the value.
    """

    def compute_bound(schema_json: Column) -> Column:
        max_nesting = F.regexp_count(_to_json(value), F.lit(r"[\[{]")) + 1
        max_visits = F.when(schema_json.contains('"$ref"'), max_nesting).otherwise(1)
        return (
            F.length(schema_json) - F.length(F.replace(schema_json, F.lit("{")))
        ) * max_visits

    return bind_once(F.to_json(schema), compute_bound)


def _make_node(path: Column, value: Column, schema: Column, branch: Column) -> Column:
    fields = {"path": path, "value": value, "schema": schema, "under": branch}
    return F.struct([field.alias(name) for name, field in fields.items()])


def _make_error(node: Column, message: Column, choice: Column | None = None) -> Column:
    """Build an error for the node. It is discarded later if ``choice`` is satisfied."""
    message = F.concat(node["path"], message)
    choice = F.lit(choice).cast(_CHOICE_TYPE)
    return F.struct(
        message.alias("text"), node["under"].alias("under"), choice.alias("unless")
    )


def _get_keyword(node: Column, keyword: str, data_type: str) -> Column:
    return F.try_variant_get(node["schema"], f"$['{keyword}']", data_type)


def _get_value(node: Column, data_type: str) -> Column:
    return F.try_variant_get(node["value"], "$", data_type)


def _to_json(value: Column) -> Column:
    return F.coalesce(F.to_json(value), F.lit("null"))


def _get_json_type(value: Column) -> Column:
    types = F.create_map(
        *(F.lit(part) for pair in _TYPE_BY_FIRST_CHARACTER.items() for part in pair)
    )
    return F.coalesce(
        F.try_element_at(types, F.left(_to_json(value), F.lit(1))), F.lit("number")
    )


def _validate_node(node: Column) -> Column:
    number = _get_value(node, "double")
    length = F.length(_get_value(node, "string"))
    items = _get_value(node, "array<variant>")
    constant = _get_keyword(node, "const", "variant")
    allowed_types = F.coalesce(
        _get_keyword(node, "type", "array<string>"),
        F.array(_get_keyword(node, "type", "string")),
    )
    enum_values = F.transform(_get_keyword(node, "enum", "array<variant>"), _to_json)
    requires_unique = _get_keyword(node, "uniqueItems", "boolean")
    has_duplicates = F.size(F.array_distinct(F.transform(items, _to_json))) < F.size(
        items
    )

    def is_out_of_bounds(value: Column, min_keyword: str, max_keyword: str) -> Column:
        return (_get_keyword(node, min_keyword, "double") > value) | (
            _get_keyword(node, max_keyword, "double") < value
        )

    out_of_range = (
        is_out_of_bounds(number, "minimum", "maximum")
        | (_get_keyword(node, "exclusiveMinimum", "double") >= number)
        | (_get_keyword(node, "exclusiveMaximum", "double") <= number)
    )

    def check_rules(json_type: Column) -> Column:
        is_allowed_integer = (
            (json_type == "number")
            & (number % 1 == 0)
            & F.array_contains(allowed_types, "integer")
        )
        violations = {
            "not_allowed": ~F.try_variant_get(node["schema"], "$", "boolean"),
            "wrong_type": ~(
                F.array_contains(allowed_types, json_type) | is_allowed_integer
            ),
            "not_in_enum": ~F.array_contains(enum_values, _to_json(node["value"])),
            "not_the_constant": constant.isNotNull()
            & (_to_json(constant) != _to_json(node["value"])),
            "out_of_range": (json_type == "number") & out_of_range,
            "wrong_length": (json_type == "string")
            & is_out_of_bounds(length, "minLength", "maxLength"),
            "wrong_size": (json_type == "array")
            & is_out_of_bounds(F.size(items), "minItems", "maxItems"),
            "repeated_items": (json_type == "array")
            & F.when(requires_unique, has_duplicates),
        }
        messages = [
            F.when(condition, f": {name}") for name, condition in violations.items()
        ]
        return F.array_compact(F.array(messages))

    present_keys = F.map_keys(_get_value(node, "map<string, variant>"))
    missing_keys = F.array_except(
        _get_keyword(node, "required", "array<string>"), present_keys
    )
    missing_messages = F.transform(
        missing_keys, lambda name: F.format_string(".%s: missing", name)
    )
    messages = F.concat(
        bind_once(_get_json_type(node["value"]), check_rules),
        F.coalesce(missing_messages, F.array()),
    )
    return F.transform(messages, lambda message: _make_error(node, message))


def _get_child_nodes(node: Column) -> Column:
    """Return a node for each object property or array element that has a subschema."""

    def make_property_node(entry: Column) -> Column:
        declared_schema = F.try_element_at(
            _get_keyword(node, "properties", "map<string, variant>"), entry["key"]
        )
        schema = F.coalesce(
            declared_schema, _get_keyword(node, "additionalProperties", "variant")
        )
        path = F.concat_ws(".", node["path"], entry["key"])
        return _make_node(path, entry["value"], schema, node["under"])

    def make_element_node(value: Column, index: Column) -> Column:
        path = F.format_string("%s[%d]", node["path"], index)
        return _make_node(
            path, value, _get_keyword(node, "items", "variant"), node["under"]
        )

    properties = F.transform(
        F.map_entries(_get_value(node, "map<string, variant>")), make_property_node
    )
    elements = F.transform(_get_value(node, "array<variant>"), make_element_node)
    children = F.coalesce(properties, elements, F.array().cast(_NODES_TYPE))
    return F.filter(children, lambda child: child["schema"].isNotNull())


def _expand_subschemas(node: Column, root_schema: Column) -> Column:
    """Return a node with the same value for each ``allOf`` subschema and the ``$ref`` target."""

    def resolve_segment(schema: Column, segment: Column) -> Column:
        name = F.replace(
            F.replace(segment, F.lit("~1"), F.lit("/")), F.lit("~0"), F.lit("~")
        )
        return F.try_element_at(
            F.try_variant_get(schema, "$", "map<string, variant>"), name
        )

    reference = _get_keyword(node, "$ref", "string")
    segments = F.split(reference, "/")
    target = F.aggregate(
        F.slice(segments, 2, F.size(segments)),
        F.when(segments[0] == "#", root_schema),
        resolve_segment,
    )
    ref_schema = F.when(
        reference.isNotNull(), F.coalesce(target, F.parse_json(F.lit("false")))
    )
    all_of = F.coalesce(_get_keyword(node, "allOf", "array<variant>"), F.array())
    return F.transform(
        F.array_compact(F.concat(all_of, F.array(ref_schema))),
        lambda schema: _make_node(node["path"], node["value"], schema, node["under"]),
    )


def _build_choice_errors(node: Column) -> Column:
    """Build one conditional error per choice, with bounds on how many options must match."""

    def make_choice_error(
        error_code: str, options: Column, min_matches: int, max_matches: Column | int
    ) -> Column:
        choice_id = F.xxhash64(
            node["under"], node["path"], _to_json(node["schema"]), F.lit(error_code)
        )
        choice = F.struct(choice_id, options, F.lit(min_matches), F.lit(max_matches))
        return F.when(
            options.isNotNull(), _make_error(node, F.lit(f": {error_code}"), choice)
        )

    any_of, one_of = (
        _get_keyword(node, keyword, "array<variant>") for keyword in ("anyOf", "oneOf")
    )
    not_schema = _get_keyword(node, "not", "variant")
    choice_errors = F.array(
        make_choice_error("fits_no_option", any_of, 1, F.size(any_of)),
        make_choice_error("not_exactly_one_option", one_of, 1, 1),
        make_choice_error(
            "excluded", F.when(not_schema.isNotNull(), F.array(not_schema)), 0, 0
        ),
    )
    return F.array_compact(choice_errors)


def _expand_options(node: Column, choice_errors: Column) -> Column:
    """Return a node with the same value for each option of each choice."""

    def expand_choice(choice: Column) -> Column:
        def make_option_node(schema: Column, index: Column) -> Column:
            branch = F.struct(choice["id"], index).cast(_BRANCH_TYPE)
            return _make_node(node["path"], node["value"], schema, branch)

        return F.transform(choice["options"], make_option_node)

    return F.flatten(F.transform(choice_errors["unless"], expand_choice))


def _resolve_errors(errors: Column) -> Column:
    """Resolve the choices and return the messages of the remaining top-level errors.

    Errors are processed in reverse so that options are resolved before their choice.
    """

    def resolve_error(acc: Column, error: Column) -> Column:
        choice = error["unless"]
        failed_branches = F.filter(
            acc["under"], lambda branch: branch["choice"] == choice["id"]
        )
        num_matches = F.size(choice["options"]) - F.size(
            F.array_distinct(failed_branches)
        )
        is_satisfied = choice.isNotNull() & num_matches.between(
            choice["least"], choice["most"]
        )
        return F.when(is_satisfied, acc).otherwise(F.concat(F.array(error), acc))

    confirmed_errors = F.aggregate(
        F.reverse(errors), F.array().cast(_ERRORS_TYPE), resolve_error
    )
    return F.filter(confirmed_errors, lambda error: error["under"].isNull())["text"]
