"""Tests for linking, ordering, validating and serialising tool calls, using synthetic chat turns."""

import json

import pytest
from pyspark.sql.functions import col, lit, sort_array

from tests.llm.corpus import PYTHON_OPERATOR_PATTERN
from tests.support import get_physical_plan, collect_tuples
from tillflow.functions.payloads import parse_json_variant
from tillflow.llm.argument_schemas import ArgumentSchemas
from tillflow.llm.tool_calls import MESSAGE_SCHEMA, link_tool_calls, build_transcripts

STOP_SCHEMA = {
    "type": "object",
    "properties": {"city": {"pattern": "^[A-Z]"}},
    "required": ["city"],
}
BOOKING_SCHEMA = {
    "type": "object",
    "properties": {
        "seats": {"type": "integer", "minimum": 1, "maximum": 9},
        "fare": {"enum": ["low", 2, None]},
        "note": {"type": ["string", "null"], "maxLength": 3},
        "price": {"type": "number"},
        "stops": {"type": "array", "items": STOP_SCHEMA, "minItems": 1},
    },
    "required": ["seats"],
    "additionalProperties": False,
}
SCHEMAS = ArgumentSchemas({"book": BOOKING_SCHEMA, "any": True})


def make_tool_call(call_id, *dependencies, name="any", arguments="{}"):
    return call_id, name, arguments, list(dependencies)


def make_assistant_message(turn, *calls, conv=1):
    return conv, turn, "assistant", None, None, list(calls)


def result(turn, call_id, text="ok", conv=1):
    return conv, turn, "tool", text, call_id, None


def make_user_message(turn, text, conv=1):
    return conv, turn, "user", text, None, None


def link_messages(spark, *messages, **options):
    messages_df = spark.createDataFrame(
        list(messages), f"conv_id long, {MESSAGE_SCHEMA}"
    )
    conflicting_columns = {
        "place": lit("extra"),
        "json": lit(0),
        "part": lit(7),
        "copies": lit("x"),
    }
    return link_tool_calls(
        messages_df.withColumns(conflicting_columns), SCHEMAS, **options
    )


def parse_messages(linked_df):
    return [
        json.loads(text) for _, text in collect_tuples(linked_df, "position", "json")
    ]


def test_orders_calls_by_dependency_and_results_by_call(spark):
    diamond_message = make_assistant_message(
        2,
        make_tool_call("d", "b", "c"),
        make_tool_call("c", "a"),
        make_tool_call("b", "a"),
        make_tool_call("a"),
    )
    unordered_results = [result(0, "d"), result(3, "b"), result(9, "a"), result(9, "c")]
    linked_df = link_messages(
        spark,
        make_user_message(4, "thanks"),
        diamond_message,
        make_user_message(1, "go"),
        *unordered_results,
    )
    messages = parse_messages(linked_df)
    assert [call["id"] for call in messages[1]["tool_calls"]] == list("acbd")
    assert [message.get("tool_call_id") for message in messages] == [
        None,
        None,
        *"acbd",
        None,
    ]
    assert messages[-1]["content"] == "thanks"
    assert linked_df.filter("size(issues) > 0").isEmpty()
    assert not PYTHON_OPERATOR_PATTERN.search(get_physical_plan(linked_df))


def test_reports_all_link_issues_without_dropping_messages(spark):
    linked_df = link_messages(
        spark,
        make_assistant_message(
            1,
            make_tool_call("a", "later"),
            make_tool_call("x", "y"),
            make_tool_call("y", "x"),
            make_tool_call(None),
        ),
        make_assistant_message(
            2, make_tool_call("a"), make_tool_call("later", "a", "never")
        ),
        *(result(3, call_id) for call_id in ("a", "x", "y", "stray", None)),
        result(4, "a", "again"),
        result(3, "later", conv=2),
    )
    assert linked_df.count() == 9
    assert collect_tuples(build_transcripts(linked_df), "conv_id", "issues") == [
        (
            1,
            [
                "a: repeated_id",
                "a: repeated_result",
                "a: unknown_dependency",
                "later: unanswered",
                "later: unknown_dependency",
                "missing_id",
                "orphan_result",
                "stray: orphan_result",
                "x: dependency_cycle",
                "y: dependency_cycle",
            ],
        ),
        (2, ["later: orphan_result"]),
    ]


def test_serialises_arguments_as_canonical_json(spark):
    equivalent_json = [
        '{"b": [1.50, {"z":null, "a":"\\u00e9"}], "a": 2.0}',
        '{"a":2,"b":[1.5,{"a":"é","z":null}]}',
    ]
    messages = [
        make_assistant_message(0, make_tool_call("c", arguments=text), conv=n)
        for n, text in enumerate(equivalent_json)
    ]
    linked_df = link_messages(
        spark,
        *messages,
        make_assistant_message(0, make_tool_call("c", arguments="{oops"), conv=2),
    )
    template = (
        '{{"role":"assistant","tool_calls":[{{"arguments":{},"id":"c","name":"any"}}]}}'
    )
    expected = [
        template.format(text)
        for text in (equivalent_json[1], equivalent_json[1], '"{oops"')
    ]
    assert collect_tuples(linked_df, "conv_id", "json") == list(enumerate(expected))


def test_validates_arguments_against_schema(spark):
    cases = {
        '{"seats":2.0,"fare":null,"note":null,"price":3,"stops":[{"city":"Rome","more":1}]}': [],
        '{"seats":"2","fare":"2"}': ["not_in_enum $.fare", "wrong_type $.seats"],
        '{"seats":1.5,"fare":2.0}': ["wrong_type $.seats"],
        '{"seats":10,"note":"long"}': ["out_of_range $.seats", "wrong_length $.note"],
        '{"stops":[],"pet":1}': [
            "missing $.seats",
            "wrong_length $.stops",
            "wrong_type $.pet",
        ],
        '{"seats":1,"stops":[{"city":"x"},{},7]}': [
            "missing $.stops[1].city",
            "pattern_mismatch $.stops[0].city",
            "wrong_type $.stops[2]",
        ],
        "[]": ["wrong_type $"],
        "null": ["wrong_type $"],
        **dict.fromkeys(
            [None, "", "{", '{"seats":1} x', '{"seats":1}]', "{},{}"],
            ["malformed_arguments"],
        ),
    }
    arguments_df = spark.createDataFrame([(text,) for text in cases], "text string")
    violations_by_tool = {
        tool: sort_array(SCHEMAS.violations(lit(tool), parse_json_variant(col("text"))))
        for tool in ("book", "other")
    }
    assert (
        dict(arguments_df.select("text", violations_by_tool["book"]).collect()) == cases
    )
    assert arguments_df.select(violations_by_tool["other"]).first()[0] == [
        "unknown_tool"
    ]
    with pytest.raises(ValueError, match="oneOf"):
        ArgumentSchemas({"tool": {"oneOf": []}})


def test_splits_large_conversation_into_ordered_parts(spark, as_if_huge):
    calls = [
        make_assistant_message(
            2 * n, make_tool_call(f"c{n}", "c0") if n else make_tool_call("c0")
        )
        for n in range(60)
    ]
    results = [result(500 - n, f"c{n}") for n in range(60)]
    linked_df = link_messages(spark, *calls, *results, part_messages=50)
    parts = build_transcripts(linked_df).orderBy("part").collect()
    assert [(part.n_messages, part.issues) for part in parts] == [
        (50, []),
        (50, []),
        (20, []),
    ]
    all_messages = [
        message for part in parts for message in json.loads(part.json)["messages"]
    ]
    assert [message["tool_call_id"] for message in all_messages[1::2]] == [
        f"c{n}" for n in range(60)
    ]


def test_handles_mix_of_short_long_and_duplicate_heavy_conversations(spark):
    texts = {1: "ab", 2: "cdefghi", None: "jklm", 3: "nop"}
    turns = [
        make_user_message(n, text, conv)
        for conv, letters in texts.items()
        for n, text in enumerate(letters)
    ]
    linked_df = link_messages(
        spark,
        *turns,
        make_user_message(0, "a"),
        *[make_user_message(0, "z", 4)] * 20,
        part_messages=3,
    )
    actual = {
        (conv, part): "".join(
            message["content"] for message in json.loads(text)["messages"]
        )
        for conv, part, text in build_transcripts(linked_df)
        .select("conv_id", "part", "json")
        .collect()
    }
    assert actual == {
        (1, 0): "ab",
        (2, 0): "cde",
        (2, 1): "fgh",
        (2, 2): "i",
        (None, 0): "jkl",
        (None, 1): "m",
        (3, 0): "nop",
        (4, 0): "z",
    }


def test_short_conversations_are_shuffled_once(spark):
    transcripts_df = build_transcripts(
        link_messages(
            spark,
            make_user_message(0, "go"),
            make_assistant_message(1, make_tool_call("a")),
            result(2, "a"),
        )
    )
    assert [row.n_messages for row in transcripts_df.collect()] == [3]
    final_plan = get_physical_plan(transcripts_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("Exchange hashpartitioning") == 1


def test_handles_nulls_ties_duplicates_long_texts_and_empty_input(spark):
    long_text = 'say "it"\n' * 100_000
    messages = [
        (None,) * 6,
        make_user_message(1, "", None),
        make_user_message(1, long_text, None),
        make_user_message(1, "", None),
    ]
    forward_output, reverse_output = (
        parse_messages(link_messages(spark, *ordering))
        for ordering in (messages, messages[::-1])
    )
    assert forward_output == reverse_output and forward_output[0] == {}
    assert sorted(message["content"] for message in forward_output[1:]) == [
        "",
        long_text,
    ]
    assert build_transcripts(link_messages(spark)).collect() == []


def test_formats_log_without_tool_columns(spark):
    turns_df = spark.createDataFrame(
        [("k", 0, "user", "hi")], "conv_id string, turn int, role string, text string"
    )
    (transcript,) = build_transcripts(
        link_tool_calls(turns_df, ArgumentSchemas({}))
    ).collect()
    assert transcript.json == '{"messages":[{"content":"hi","role":"user"}]}'
