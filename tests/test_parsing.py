"""Edge-case tests for raw payload parsing. The malformed JSON is synthetic test data."""

import json
import re
from decimal import Decimal

from tests.support import create_input_df, get_physical_plan, collect_tuples
from tillflow.operators import changes, logs
from tillflow.schemas import HEADER_FIELDS, build_struct

PAGE_LOG = '{"common":{"mid":"m"},"page":{"page_id":"home"},"ts":1}'


def raw(spark, *payloads):
    serialized_payloads = [
        json.dumps(payload) if isinstance(payload, dict) else payload
        for payload in payloads
    ]
    return create_input_df(
        spark, "app_log", [{"payload": text} for text in serialized_payloads]
    )


def test_rejects_payloads_that_are_not_a_single_json_object(spark):
    invalid_payloads = [
        None,
        "",
        "null",
        f"[{PAGE_LOG}]",
        PAGE_LOG[:-1],
        PAGE_LOG + "}",
        PAGE_LOG + " and more",
        PAGE_LOG + PAGE_LOG,
        f"{PAGE_LOG},{PAGE_LOG}",
        PAGE_LOG + "]}",
        PAGE_LOG + '],"x":[1',
        PAGE_LOG + '],"closed":true} junk',
        f'{PAGE_LOG}],"values":[{PAGE_LOG}',
        PAGE_LOG.replace('"', "'"),
        PAGE_LOG.replace(":1}", ":NaN}"),
    ]
    parsed_df = logs.parse_logs(raw(spark, *invalid_payloads, f"\n {PAGE_LOG}\t"))
    expected = [
        (seq, "not_json_object", payload)
        for seq, payload in enumerate(invalid_payloads, 1)
    ]
    assert collect_tuples(logs.get_rejected_records(parsed_df)) == expected
    assert collect_tuples(logs.page_views(parsed_df), "seq") == [
        (len(invalid_payloads) + 1,)
    ]


def test_error_log_requires_err_object_and_is_excluded_from_other_outputs(spark):
    err_values = [{}, None, "{}", [], 5]
    payloads = [
        {"common": {}, "page": {}, "start": {}, "err": err} for err in err_values
    ]
    parsed_df = logs.parse_logs(
        raw(spark, *payloads, {"err": {"error_code": "7"}}, {"common": "{}"})
    )
    assert collect_tuples(logs.errors(parsed_df), "seq", "error_code") == [
        (1, None),
        (6, 7),
    ]
    assert collect_tuples(logs.page_views(parsed_df), "seq") == [(2,), (3,), (4,), (5,)]
    assert collect_tuples(logs.starts(parsed_df), "seq") == [(2,), (3,), (4,), (5,)]
    assert collect_tuples(logs.get_rejected_records(parsed_df), "seq", "reason") == [
        (7, "no_common")
    ]


def test_skips_malformed_array_elements_and_preserves_positions(spark):
    actions = [3, {"item": 7, "item_tyep": "old", "ts": "5"}, None, "text", [], {}]
    log = {
        "actions": actions,
        "displays": {},
        "common": {"uid": 9},
        "page": {},
        "ts": 1,
    }
    parsed_df = logs.parse_logs(raw(spark, log))
    columns = ["position", "user_id", "action_item", "action_item_type", "ts"]
    assert collect_tuples(logs.actions(parsed_df), *columns) == [
        (1, "9", "7", "old", 5),
        (5, "9", None, None, None),
    ]
    assert logs.displays(parsed_df).isEmpty()


def test_payload_prefilter_handles_unicode_escaped_field_names(spark):
    raw_df = raw(spark, PAGE_LOG, '{"\\u0065rr":{"msg":"a\\nb"}}')
    assert collect_tuples(
        logs.errors(logs.parse_logs_with_field(raw_df, "err", [])), "msg"
    ) == [("a\nb",)]


def test_downstream_filters_do_not_duplicate_json_parsing(spark):
    parsed_df = logs.parse_logs(raw(spark, PAGE_LOG))
    plan = get_physical_plan(logs.page_views(parsed_df).filter("mid = 'm' AND ts > 0"))
    full_parse_calls = re.findall(
        r"from_json\(StructField\(\w+,ArrayType\(StructType\(StructField\(common", plan
    )
    assert len(full_parse_calls) == 1


def test_duplicate_json_keys_do_not_affect_log_classification(spark):
    prefix = '{"common":{"mid":"m"},"page":{"page_id":"home"}'
    extra_fields = ['"err":{"msg":"{a}"}', '"err":"{a}"', '"start":3']
    parsed_df = logs.parse_logs(
        raw(spark, *(f'{prefix},{field},"z":1,"z":2}}' for field in extra_fields))
    )
    assert collect_tuples(logs.errors(parsed_df), "seq", "msg") == [(1, "{a}")]
    assert collect_tuples(logs.page_views(parsed_df), "seq") == [(2,), (3,)]


def test_passthrough_objects_preserve_numeric_precision(spark):
    numbers = [
        "1234567890123456.78",
        "0.123456789012345678901",
        "-1e400",
        f"{'9' * 60}.5",
        "1.10",
    ]
    json_objects = [
        f'{{"amt":{n},"text":"{{ 1.5 \\" 2e3","more":[{n},{{"z":1,"z":-2}}]}}'
        for n in numbers
    ]
    raw_df = raw(
        spark,
        *(
            f'{{"type":"insert","ts":1,"data":{obj},"err":{obj}}}'
            for obj in json_objects
        ),
    )
    expected = [json.loads(text, parse_float=Decimal) for text in json_objects]
    for parsed_df, column in (changes.parse_changes(raw_df), "data"), (
        logs.parse_logs(raw_df),
        "err",
    ):
        actual = collect_tuples(parsed_df, "seq", column)
        assert [json.loads(text, parse_float=Decimal) for _, text in actual] == expected


def test_invalid_field_does_not_affect_other_decoded_fields(spark):
    data = {
        "id": "5",
        "user_id": [1],
        "total_amount": "n/a",
        "feight_fee": "2.50",
        "extra": 1,
    }
    raw_df = raw(
        spark, {"table": "order_info", "type": "bootstrap-insert", "data": data}
    )
    from_raw_df = changes.decode_changes(
        raw_df, ["order_info"], build_struct(**HEADER_FIELDS)
    )
    from_parsed_df = changes.decode(
        changes.parse_changes(raw_df), build_struct(**HEADER_FIELDS)
    )
    columns = ["op", "id", "user_id", "total_amount", "feight_fee", "create_time"]
    for decoded_df in (from_raw_df, from_parsed_df):
        assert collect_tuples(decoded_df, *columns) == [("I", 5, None, 0.0, 2.5, None)]
