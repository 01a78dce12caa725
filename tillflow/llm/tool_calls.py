"""Convert conversation logs with tool calls into ordered, validated, canonical JSON.

Logged results may appear in completion order, precede their call, or be missing. Calls and results
are hash-joined on conversation and id, then sorted topologically: regular messages follow turn
order, a call follows its dependencies, and results follow the calling message, in call order.

Linking and ordering use only message metadata. Each text is then shuffled directly to its part of
the transcript. No step collects more than one part of a conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_size,
    array_union,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    first,
    flatten,
    floor,
    lit,
    md5,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from tillflow.cluster.scratch import (
    materialize,
    materialize_with_cleanup,
    shuffles_released,
)
from tillflow.cluster.sizes import fits_broadcast
from tillflow.functions.columns import (
    conform_to_schema,
    with_pushdown_barrier,
    let,
    union_all,
)
from tillflow.functions.payloads import parse_json_variant
from tillflow.llm.argument_schemas import ArgumentSchemas
from tillflow.operators.ranking import first_per_key
from tillflow.operators.skew import skew_join
from tillflow.operators.timeline import Timeline, running_sum

# Message columns other than `conv_id`. A result has the role "tool" and references its call by id.
MESSAGE_SCHEMA = """turn long, role string, text string, tool_call_id string,
    tool_calls array<struct<id string, name string, arguments string, depends_on array<string>>>"""

MESSAGES_PER_PART = 1_000

_MESSAGE_KEY = ["conversation", "place"]
_CALL_KEY = ["conversation", "id"]
_PART_KEY = ["conv_id", "part"]


def link_tool_calls(
    messages: DataFrame,
    schemas: ArgumentSchemas,
    part_messages: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Link tool calls to their results and return one row per distinct message.

    The output has `conv_id`, `part`, `position`, `role`, `n_calls`, `issues` and `json`. Positions
    are zero-based within a conversation, which is split into parts of `part_messages` messages.
    Invalid messages are kept and flagged in `issues`. The first call with a given id is matched to
    the first result that references it. Other results stay at their original turn.

    Duplicate rows are removed. Messages in the same turn are ordered by content hash, and null
    turns sort first. A null `conv_id` is treated as a regular conversation. Null and missing
    columns are omitted from the JSON, text is never truncated, and extra columns are ignored. Empty
    input produces empty output.
    """
    if part_messages < 1:
        raise ValueError("a part must hold at least one message")
    spark = messages.sparkSession
    normalized = _normalize_messages(messages)
    with shuffles_released(spark):
        metadata = materialize_with_cleanup(
            spark, lambda: _build_message_metadata(normalized, part_messages)
        )

    def parse_arguments(call: Column) -> Column:
        return call.withField("value", parse_json_variant(call["arguments"]))

    return (
        _attach_metadata_by_part(
            _with_part(normalized, metadata, part_messages), metadata
        )
        .withColumn("calls", with_pushdown_barrier(transform("calls", parse_arguments)))
        .select(
            *_PART_KEY,
            "position",
            "role",
            size("calls").alias("n_calls"),
            _find_issues(schemas).alias("issues"),
            _to_canonical_json().alias("json"),
        )
    )


def build_transcripts(linked: DataFrame) -> DataFrame:
    """Aggregate linked messages into `{"messages": [...]}`, with their distinct `issues`.

    Returns one row per `conv_id` and `part`. No shuffle is needed directly after `link_tool_calls`.
    """
    ordered = sort_array(collect_list(struct("position", "json")))["json"]
    return linked.groupBy(*_PART_KEY).agg(
        count("*").alias("n_messages"),
        F.sum("n_calls").alias("n_calls"),
        sort_array(array_distinct(flatten(collect_list("issues")))).alias("issues"),
        concat(lit('{"messages":['), array_join(ordered, ","), lit("]}")).alias("json"),
    )


def _normalize_messages(messages: DataFrame) -> DataFrame:
    """Conform messages to the schema, sort `calls` and wrap keys in structs for null-safe joins."""
    schema = StructType.fromDDL(MESSAGE_SCHEMA)
    conformed = conform_to_schema(
        messages, StructType([messages.schema["conv_id"], *schema])
    )
    digest = unhex(md5(to_json(struct(*schema.names))))
    calls = array_compact(coalesce("tool_calls", array()))
    return conformed.select(
        struct("conv_id").alias("conversation"),
        with_pushdown_barrier(struct("turn", digest.alias("digest"))).alias("place"),
        "role",
        "text",
        "tool_call_id",
        let(calls, _sort_topologically).alias("calls"),
    )


def _sort_topologically(calls: Column) -> Column:
    """Sort a message's calls with Kahn's algorithm.

    Calls blocked by a dependency cycle come last and are flagged as `stuck`.
    """
    all_indices = transform(calls, lambda _, i: i)

    def append_ready_calls(resolved: Column, _: Column) -> Column:
        pending = array_except(all_indices, resolved)

        def filter_ready(pending_ids: Column) -> Column:
            def is_ready(i: Column) -> Column:
                return ~arrays_overlap(calls[i]["depends_on"], pending_ids).eqNullSafe(
                    True
                )

            return F.filter(pending, is_ready)

        return concat(
            resolved, let(transform(pending, lambda i: calls[i]["id"]), filter_ready)
        )

    def reorder_calls(resolved: Column) -> Column:
        order = array_union(resolved, all_indices)
        return transform(
            order, lambda i, n: calls[i].withField("stuck", n >= size(resolved))
        )

    return aggregate(
        calls, array().cast("array<int>"), append_ready_calls, reorder_calls
    )


def _build_message_metadata(messages: DataFrame, part_messages: int) -> DataFrame:
    """Compute `copies`, resolved references, `position` and `part` for each distinct message."""
    calls = transform("calls", lambda call: call.dropFields("arguments"))
    pruned = messages.withColumn("calls", calls).drop("text")
    deduplicated = materialize(
        pruned.groupBy(*pruned.columns).agg(count("*").alias("copies"))
    )
    metadata = deduplicated.select(*_MESSAGE_KEY, "copies").join(
        _resolve_call_references(deduplicated), _MESSAGE_KEY, "left"
    )
    return _positions(metadata).withColumn(
        "part", floor(col("position") / part_messages)
    )


def _resolve_call_references(messages: DataFrame) -> DataFrame:
    """Resolve each message's call ids against the rest of its conversation.

    For calls, `owning` lists the steps that are first to use their id, `answered` the steps with a
    result, and `known` the resolved dependencies. For results, `is_first` flags the first result
    for an id and `call` holds the matching call.
    """
    calls = messages.select(*_MESSAGE_KEY, posexplode("calls").alias("step", "call"))
    calls = calls.select(*_MESSAGE_KEY, "step", "call.*")
    first_calls = first_per_key(
        calls.filter("id IS NOT NULL"), _CALL_KEY, ["place", "step"]
    )
    first_calls = first_calls.select(
        *_CALL_KEY, struct("place", "step", "name").alias("call")
    )
    results = messages.filter("role = 'tool'").selectExpr(
        *_MESSAGE_KEY, "tool_call_id AS id"
    )
    first_results = first_per_key(
        results.filter("id IS NOT NULL"), _CALL_KEY, ["place"]
    )
    # Both sides are deduplicated on the join key, so the join has no hot keys.
    links = materialize(
        first_calls.join(first_results.hint("shuffle_hash"), _CALL_KEY, "full")
    )

    call_links = links.filter("call IS NOT NULL")
    dependencies = calls.select(*_MESSAGE_KEY, explode("depends_on").alias("id"))
    resolved = skew_join(dependencies, call_links.drop("place"), _CALL_KEY).filter(
        "call.place <= place"
    )
    references = [
        call_links.selectExpr(
            "conversation",
            "call.place",
            "call.step AS owning",
            "IF(place IS NULL, NULL, call.step) AS answered",
        ),
        links.filter("place IS NOT NULL").selectExpr(
            *_MESSAGE_KEY, "call", "true AS is_first"
        ),
        resolved.selectExpr(*_MESSAGE_KEY, "id AS known"),
    ]
    set_aggs = [
        collect_set(name).alias(name) for name in ("owning", "answered", "known")
    ]
    scalar_aggs = [F.max(name).alias(name) for name in ("call", "is_first")]
    return union_all(references).groupBy(*_MESSAGE_KEY).agg(*set_aggs, *scalar_aggs)


def _positions(metadata: DataFrame) -> DataFrame:
    """Add `position`, ordering linked results directly after the calling message."""
    sort_keys = {
        "anchor": coalesce("call.place", "place"),
        "step": coalesce("call.step", lit(-1)),
    }
    keyed = materialize(metadata.withColumns(sort_keys))
    timeline = Timeline(keyed, ["conversation"], list(sort_keys))
    numbered = timeline.scan(keyed, count=running_sum(lit(1)))
    return numbered.select(*metadata.columns, (col("count") - 1).alias("position"))


def _with_part(
    messages: DataFrame, metadata: DataFrame, part_messages: int
) -> DataFrame:
    """Add each message's `part`.

    Conversations that fit in one part skip the lookup. Longer ones are deduplicated map-side before
    the join. If the long conversations are too many to broadcast, all conversations take that path.
    """
    later_parts = metadata.filter("part > 0").select(*_MESSAGE_KEY, "part")

    def look_up_part(df: DataFrame) -> DataFrame:
        return df.dropDuplicates(_MESSAGE_KEY).join(later_parts, _MESSAGE_KEY, "left")

    sizes = metadata.groupBy("conversation").agg(F.sum("copies").alias("rows"))
    long_conv_keys = materialize(
        sizes.filter(col("rows") > part_messages).select("conversation")
    )
    if not fits_broadcast(long_conv_keys):
        return look_up_part(messages).fillna({"part": 0})
    short_convs = messages.join(broadcast(long_conv_keys), "conversation", "left_anti")
    long_convs = messages.join(broadcast(long_conv_keys), "conversation", "left_semi")
    return union_all([short_convs, look_up_part(long_convs)]).fillna({"part": 0})


def _attach_metadata_by_part(messages: DataFrame, metadata: DataFrame) -> DataFrame:
    """Combine each distinct message with its metadata, partitioned by transcript part.

    A join would partition by message, so building the transcripts would shuffle the text again.
    """

    def nest_columns(df: DataFrame, name: str) -> DataFrame:
        payload = struct(*df.drop(*_MESSAGE_KEY, "part").columns)
        return df.select("conversation.conv_id", "part", "place", payload.alias(name))

    return (
        union_all([nest_columns(messages, "message"), nest_columns(metadata, "note")])
        .repartition(*_PART_KEY)
        .groupBy(*_PART_KEY, "place")
        .agg(
            *(first(name, ignorenulls=True).alias(name) for name in ("message", "note"))
        )
        .select(*_PART_KEY, "message.*", "note.*")
    )


def _find_issues(schemas: ArgumentSchemas) -> Column:
    def contains_step(steps_column: str, step: Column) -> Column:
        return array_contains(steps_column, step).eqNullSafe(True)

    def validate_call(call: Column, step: Column) -> Column:
        unresolved = array_except(call["depends_on"], coalesce("known", array()))
        link_issues = array(
            when(call["id"].isNull(), "missing_id")
            .when(~contains_step("owning", step), "repeated_id")
            .when(~contains_step("answered", step), "unanswered"),
            when(array_size(unresolved) > 0, "unknown_dependency"),
            when(call["stuck"], "dependency_cycle"),
        )
        issues = concat(
            array_compact(link_issues), schemas.violations(call["name"], call["value"])
        )
        return transform(issues, lambda issue: concat_ws(": ", call["id"], issue))

    is_orphan = col("is_first") | col("tool_call_id").isNull()
    reason = when(is_orphan, "orphan_result").otherwise("repeated_result")
    is_unlinked = (col("role") == "tool") & col("call").isNull()
    result_issues = array(when(is_unlinked, concat_ws(": ", "tool_call_id", reason)))
    return concat(
        flatten(transform("calls", validate_call)), array_compact(result_issues)
    )


def _to_canonical_json() -> Column:
    """Serialize a message as canonical JSON.

    Keys are sorted recursively, with no whitespace or redundant zeros or escapes. Arguments that
    are not valid JSON are kept as a string.
    """

    def canonicalize_call(call: Column) -> Column:
        dependencies = sort_array(array_distinct(call["depends_on"]))
        return struct(
            coalesce(call["value"], call["arguments"].cast("variant")).alias(
                "arguments"
            ),
            when(array_size(dependencies) > 0, dependencies).alias("depends_on"),
            call["id"].alias("id"),
            call["name"].alias("name"),
        )

    message = struct(
        col("text").alias("content"),
        col("call.name").alias("name"),
        "role",
        "tool_call_id",
        when(size("calls") > 0, transform("calls", canonicalize_call)).alias(
            "tool_calls"
        ),
    )
    return to_json(message, {"ignoreNullFields": "true"})
