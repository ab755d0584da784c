"""Link tool calls with their results, order them and write them as canonical JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlark.llm.common import stored

#: How Spark names the type of a JSON value, by JSON Schema type.
JSON_TYPES = {"string": "^STRING", "integer": "^BIGINT", "number": "^(BIGINT|DECIMAL|DOUBLE)", "boolean": "^BOOLEAN",
              "array": "^ARRAY", "object": "^OBJECT"}
REFERENCE = r"\$\{([^{}]+)\}"


def argument_errors(name: Column, arguments: Column, schemas: dict[str, dict]) -> Column:
    """What is wrong with a call's arguments, as an array of short texts.

    ``schemas`` maps tool names to JSON Schema objects with ``properties`` (each
    with a ``type`` and perhaps an ``enum``) and ``required``.
    """
    value = F.try_parse_json(arguments)
    keys = F.json_object_keys(arguments)
    result = F.array(F.lit("unknown tool"))
    for tool, schema in schemas.items():
        properties = schema.get("properties", {})
        checks = [F.transform(F.array_except(keys, F.array(*map(F.lit, properties)).cast("array<string>")),
                              lambda key: F.concat(F.lit("unexpected "), key))]
        for field, rule in properties.items():
            there = F.array_contains(keys, field)
            kind = F.schema_of_variant(F.try_variant_get(value, f"$['{field}']", "variant"))
            wrong = ~kind.rlike(JSON_TYPES[rule["type"]]) if "type" in rule else F.lit(False)
            if "enum" in rule:
                wrong |= ~F.coalesce(F.try_variant_get(value, f"$['{field}']", "string").isin(rule["enum"]), F.lit(False))
            missing = F.lit(f"missing {field}" if field in schema.get("required", ()) else None)
            checks.append(F.array(F.when(there, F.when(wrong, F.lit(f"wrong {field}"))).otherwise(missing)))
        result = F.when(name == tool, F.array_compact(F.concat(*checks))).otherwise(result)
    return F.when(value.isNull() | keys.isNull(), F.array(F.lit("not a JSON object"))).otherwise(result)


def call_levels(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, level`` for calls that wait for others; ``needs`` lists call ids.

    A call stands one level above the highest call it needs.  Calls that wait for
    each other in a circle get level -1.  One round per level is needed.
    """
    pairs = calls.select("conv_id", "call_id", F.explode("needs").alias("needed")).distinct()
    known = calls.select("conv_id", F.col("call_id").alias("needed")).distinct()
    waiting = stored(pairs.join(known, ["conv_id", "needed"]).select("conv_id", "call_id", "needed"), "call-needs")
    levels = calls.select("conv_id", "call_id", F.lit(0).alias("level")).filter(F.lit(False))
    left, level = waiting.count(), 0
    while left:
        level += 1
        blocked = waiting.select("conv_id", F.col("call_id").alias("needed")).distinct()
        still = stored(waiting.join(blocked, ["conv_id", "needed"], "left_semi")
                       .select("conv_id", "call_id", "needed"), "call-needs")
        count = still.count()
        placed = waiting.select("conv_id", "call_id").distinct()
        if count < left:
            placed = placed.join(still, ["conv_id", "call_id"], "left_anti")
        levels = levels.union(placed.withColumn("level", F.lit(level if count < left else -1)))
        waiting, left = still, count if count < left else 0
    return levels


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per tool call of ``messages``, with its result.

    ``messages`` has ``conv_id, turn, text, tool_calls`` (array of structs ``id,
    name, arguments``) and ``tool_call_id`` (set on results).  Arguments may refer
    to the result of another call of the conversation as ``${id}``.

    Returns ``conv_id, call_id, turn, position, level, name, arguments`` (canonical
    JSON: sorted keys, no white space; null if not JSON), ``errors, repeats`` (calls
    that share the id), ``results`` (their number), ``result_turn, result`` and
    ``record`` (call and result as one canonical JSON text; what is missing is
    ``null``).  Sorted by level, turn and position, a conversation's calls follow
    everything they need, except calls in a circle, for which no such order exists.

    The earliest result of an id counts, for every call that repeats the id.
    Calls without an id have no result, and results without a call are left out.
    Other columns are ignored.
    """
    calls = messages.select("conv_id", "turn", F.posexplode("tool_calls").alias("position", "call")).select(
        "conv_id", "turn", "position", F.col("call.id").alias("call_id"), F.col("call.name").alias("name"),
        F.col("call.arguments").alias("raw"))
    calls = stored(calls.withColumn("needs", F.array_distinct(F.regexp_extract_all("raw", F.lit(REFERENCE), F.lit(1)))),
                   "tool-calls")
    results = (messages.filter(F.col("tool_call_id").isNotNull())
               .groupBy("conv_id", F.col("tool_call_id").alias("call_id"))
               .agg(F.min(F.struct("turn", "text")).alias("first"), F.count(F.lit(1)).alias("results")))
    repeats = calls.groupBy("conv_id", "call_id").agg(F.count(F.lit(1)).alias("repeats"))
    by_id = repeats.join(results, ["conv_id", "call_id"], "left").join(call_levels(calls), ["conv_id", "call_id"], "left")
    linked = calls.join(by_id, ["conv_id", "call_id"], "left")
    value = F.try_parse_json("raw")
    linked = linked.select(
        "conv_id", "call_id", "turn", "position", F.coalesce("level", F.lit(0)).alias("level"), "name",
        _plain_numbers(F.to_json(value)).alias("arguments"), argument_errors(F.col("name"), F.col("raw"), schemas).alias("errors"),
        F.coalesce("repeats", F.lit(1)).alias("repeats"), F.coalesce("results", F.lit(0)).alias("results"),
        F.col("first.turn").alias("result_turn"), F.col("first.text").alias("result"))
    fields = [F.concat(F.lit(f'"{key}":'), F.coalesce(column, F.lit("null"))) for key, column in (
        ("arguments", F.col("arguments")), ("id", _quoted("call_id")), ("name", _quoted("name")), ("result", _quoted("result")))]
    return linked.withColumn("record", F.concat(F.lit("{"), F.concat_ws(",", *fields), F.lit("}")))


def _quoted(column: str) -> Column:
    """A text as a JSON string; null stays null."""
    written = F.to_json(F.struct(F.col(column).cast("string").alias("v")))
    return F.when(F.col(column).isNotNull(), F.regexp_extract(written, r'(?s)^\{"v":(.*)\}$', 1))


def _plain_numbers(json: Column) -> Column:
    """JSON text in which whole numbers have no fraction (``100.0`` becomes ``100``).

    Escaped quotes and backslashes become control characters, which JSON text never holds,
    so the remaining quotes part strings from the rest.
    """
    marked = F.replace(F.replace(json, F.lit("\\\\"), F.lit("\x01")), F.lit('\\"'), F.lit("\x02"))
    parts = F.transform(F.split(marked, '"'), lambda part, i: F.when(
        i % 2 == 0, F.regexp_replace(part, r"\.0(?![0-9E])", "")).otherwise(part))
    return F.replace(F.replace(F.array_join(parts, '"'), F.lit("\x02"), F.lit('\\"')), F.lit("\x01"), F.lit("\\\\"))
