"""Validate tool arguments against JSON Schemas using native Spark expressions.

The schemas are compiled into a flat list of rules that reference each other by index. Values are
traversed breadth-first, pairing each node with its rule, down to the maximum schema depth.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_size,
    arrays_overlap,
    coalesce,
    concat,
    concat_ws,
    exists,
    flatten,
    format_string,
    length,
    lit,
    lower,
    map_entries,
    map_keys,
    parse_json,
    regexp_like,
    schema_of_variant,
    struct,
    to_json,
    transform,
    when,
)

from tillflow.functions.columns import typed_literal, let

_BOUND_KEYWORDS = (
    "minimum",
    "maximum",
    "minLength",
    "maxLength",
    "minItems",
    "maxItems",
)
_SUBSCHEMA_KEYWORDS = ("properties", "additionalProperties", "items")
_ANNOTATION_KEYWORDS = (
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
)
SUPPORTED_KEYWORDS = frozenset(
    {
        "type",
        "enum",
        "required",
        "pattern",
        *_BOUND_KEYWORDS,
        *_SUBSCHEMA_KEYWORDS,
        *_ANNOTATION_KEYWORDS,
    }
)

_RULES_SCHEMA = f"""array<struct<
    types array<string>, choices array<string>, required array<string>, pattern string,
    {", ".join(f"{name} double" for name in _BOUND_KEYWORDS)},
    properties map<string, int>, others int, items int>>"""


class ArgumentSchemas:
    """JSON Schemas for each tool's arguments. Keywords not in SUPPORTED_KEYWORDS are rejected."""

    def __init__(self, schemas: Mapping[str, Mapping | bool]):
        self._rules: list[dict] = []
        self._depth = 0
        self._roots = {tool: self._add(schema, 0) for tool, schema in schemas.items()}

    def violations(self, tool: Column, arguments: Column) -> Column:
        """Return the violations in a call's VARIANT arguments, such as `wrong_type $.limit`."""
        root_rule_index = typed_literal(self._roots, "map<string, int>")[tool]
        schema_violations = self._from_level(
            array(_make_node(root_rule_index, lit("$"), arguments)), 0
        )
        return (
            when(root_rule_index.isNull(), array(lit("unknown_tool")))
            .when(arguments.isNull(), array(lit("malformed_arguments")))
            .otherwise(schema_violations)
        )

    def _add(self, schema: Mapping | bool, depth: int) -> int:
        if isinstance(schema, bool):
            schema = {} if schema else {"type": []}
        if unsupported := schema.keys() - SUPPORTED_KEYWORDS:
            raise ValueError(
                f"these schema keywords cannot be checked: {sorted(unsupported)}"
            )
        self._depth = max(self._depth, depth)
        rule = {name: schema.get(name) for name in ("pattern", *_BOUND_KEYWORDS)}
        types = schema.get("type")
        properties = schema.get("properties", {})
        rule["types"] = [types] if isinstance(types, str) else types
        rule["required"] = schema.get("required", [])
        rule["properties"] = {
            name: self._add(subschema, depth + 1)
            for name, subschema in properties.items()
        }
        if "enum" in schema:
            rule["choices"] = [json.dumps(choice) for choice in schema["enum"]]
        for name, keyword in (("others", "additionalProperties"), ("items", "items")):
            if keyword in schema:
                rule[name] = self._add(schema[keyword], depth + 1)
        self._rules.append(rule)
        return len(self._rules) - 1

    def _from_level(self, nodes: Column, depth: int) -> Column:
        """Return the violations for the nodes at `depth` and all of their descendants."""
        rules = typed_literal(self._rules, _RULES_SCHEMA)

        def validate_level(nodes: Column) -> Column:
            level_violations = flatten(
                transform(
                    nodes, lambda node: _node_violations(node, rules[node["rule"]])
                )
            )
            if depth == self._depth:
                return level_violations
            children = flatten(
                transform(nodes, lambda node: _child_nodes(node, rules[node["rule"]]))
            )
            children_with_rules = F.filter(
                children, lambda node: node["rule"].isNotNull()
            )
            return concat(
                level_violations, self._from_level(children_with_rules, depth + 1)
            )

        return let(nodes, validate_level)


def _make_node(rule_index: Column, path: Column, value: Column) -> Column:
    def to_json_type(spark_type: Column) -> Column:
        return (
            when(spark_type.startswith("OBJECT"), "object")
            .when(spark_type.startswith("ARRAY"), "array")
            .when(spark_type.isin("STRING", "BOOLEAN"), lower(spark_type))
            .when(spark_type == "VOID", "null")
            .when(value.try_cast("double") % 1 == 0, "integer")
            .otherwise("number")
        )

    json_type = let(schema_of_variant(value), to_json_type)
    return struct(
        rule_index.alias("rule"),
        path.alias("path"),
        value.alias("value"),
        json_type.alias("type"),
    )


def _object_members(node: Column) -> Column:
    return when(
        node["type"] == "object", node["value"].try_cast("map<string, variant>")
    )


def _array_elements(node: Column) -> Column:
    return when(node["type"] == "array", node["value"].try_cast("array<variant>"))


def _child_nodes(node: Column, rule: Column) -> Column:
    """Return a node's object members or array elements, each paired with its rule."""

    def make_member_node(entry: Column) -> Column:
        rule_index = coalesce(rule["properties"][entry["key"]], rule["others"])
        return _make_node(
            rule_index, concat_ws(".", node["path"], entry["key"]), entry["value"]
        )

    def make_element_node(value: Column, index: Column) -> Column:
        return _make_node(
            rule["items"], format_string("%s[%d]", node["path"], index), value
        )

    members = transform(map_entries(_object_members(node)), make_member_node)
    return coalesce(
        members, transform(_array_elements(node), make_element_node), array()
    )


def _node_violations(node: Column, rule: Column) -> Column:
    """Return the violations for a single node, excluding its children."""
    json_type, value = node["type"], node["value"]
    number = when(json_type.isin("integer", "number"), value.try_cast("double"))
    text = when(json_type == "string", value.try_cast("string"))
    compatible_types = array(
        json_type, when(json_type == "integer", "number").otherwise(json_type)
    )

    def is_out_of_bounds(actual: Column, min_keyword: str, max_keyword: str) -> Column:
        return (actual < rule[min_keyword]) | (actual > rule[max_keyword])

    def equals_value(choice: Column) -> Column:
        return to_json(parse_json(choice)) == to_json(value)

    checks = {
        "wrong_type": ~arrays_overlap(rule["types"], compatible_types),
        "not_in_enum": ~exists(rule["choices"], equals_value),
        "out_of_range": is_out_of_bounds(number, "minimum", "maximum"),
        "wrong_length": is_out_of_bounds(length(text), "minLength", "maxLength")
        | is_out_of_bounds(array_size(_array_elements(node)), "minItems", "maxItems"),
        "pattern_mismatch": ~regexp_like(text, rule["pattern"]),
    }
    check_violations = [
        when(condition, concat(lit(f"{name} "), node["path"]))
        for name, condition in checks.items()
    ]
    missing_keys = array_except(rule["required"], map_keys(_object_members(node)))
    missing_violations = transform(
        missing_keys, lambda name: format_string("missing %s.%s", node["path"], name)
    )
    return concat(
        array_compact(array(*check_violations)), coalesce(missing_violations, array())
    )
