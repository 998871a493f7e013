"""Chat messages with their tool calls linked, ordered, checked and serialised.

Calls meet their results by a hash join on the conversation and the call's
identifier, as conversations may number their own calls. A call that
uses the results of others comes after them: calls get a step number by a
topological sort that settles all calls of one step at a time, in as many
rounds as the longest chain of calls has links. Arguments are checked against
the tool's schema, and every message becomes one line of canonical JSON: keys
sorted, no white space. No conversation is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlens.llm.staging import stage

# Kinds of JSON value by the names that Spark gives to parsed values.
JSON_KINDS = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "BIGINT|DOUBLE|DECIMAL.*",
    "boolean": "BOOLEAN",
    "array": "ARRAY.*",
    "object": "OBJECT.*",
}


def format_messages(turns: DataFrame, calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """(conv_id, turn, step, part, call_id, message, problem): one row per message, call and result.

    ``turns`` has conv_id, turn, role and text; ``calls`` has conv_id, turn,
    call_id, tool, arguments (JSON text) and needs (call_ids whose results it
    uses); ``results`` has conv_id, call_id and content; ``tools`` has tool, parameters
    (map of name to a JSON type) and required (names). Other columns are not
    read. Ordered by (conv_id, turn, step, part, call_id), the rows read as the
    conversation went: the turn itself, then its calls step by step, each
    step's results after its calls.

    ``problem`` is NULL for a sound message, else the first that applies:
    'unknown tool', 'arguments are not a JSON object', 'missing argument',
    'unexpected argument', 'argument of wrong type', 'no identifier', 'circular
    or missing need', 'no result', 'result without call'. Calls with a problem keep their
    place, those without a step come last. Arguments that are not valid JSON
    stand in the message as a string, word for word. NULL text is an empty string. Of
    rows that repeat a call_id in one conversation the smallest counts; rows
    without a call_id all stay. Each of the tables may be empty.
    """
    calls = calls.select(_key("call").alias("key"), "conv_id", "turn", "call_id", "tool", "arguments", "needs")
    calls = _one_each(calls, "key")
    results = results.select(
        _key("result").alias("key"), F.col("conv_id").alias("result_conv"), F.col("call_id").alias("result_id"), "content"
    )
    results = _one_each(results, "key")
    tools = _one_each(tools.select("tool", "parameters", "required"), "tool")
    checked = (
        calls.join(tools.withColumn("is_known", F.lit(True)), "tool", "left")
        .withColumn("parsed", F.try_parse_json("arguments"))
        .withColumn("invalid", _invalid())
        .withColumn("parsed", F.coalesce("parsed", F.col("arguments").cast("variant")))
        .select("key", "conv_id", "turn", "call_id", "tool", F.to_json("parsed").alias("arguments"), "invalid")
    )
    needed = F.transform("needs", lambda need: F.when(need.isNotNull(), _named(need)))
    order = steps(calls.where("call_id IS NOT NULL").select(F.col("key").alias("call_id"), needed.alias("needs")))
    placed = checked.join(order.withColumnRenamed("call_id", "key"), "key", "left")
    linked = (
        placed.join(results.withColumn("has_result", F.lit(True)), "key", "full")
        .withColumn("conv_id", F.coalesce("conv_id", "result_conv"))
        .withColumn("call_id", F.coalesce("call_id", "result_id"))
    )
    place = ["conv_id", "turn", "step"]
    said = turns.select(
        "conv_id",
        "turn",
        F.lit(0).alias("step"),
        F.lit("0 turn").alias("part"),
        F.lit(None).cast(calls.schema["call_id"].dataType).alias("call_id"),
        F.to_json(F.struct(F.coalesce("text", F.lit("")).alias("content"), "role")).alias("message"),
        F.lit(None).cast("string").alias("problem"),
    )
    problem = (
        F.when(F.col("tool").isNull() & F.col("invalid").isNull(), "result without call")
        .when(F.col("invalid").isNotNull(), F.col("invalid"))
        .when(F.col("call_id").isNull(), "no identifier")
        .when(F.col("step").isNull(), "circular or missing need")
        .when(F.col("has_result").isNull(), "no result")
    )
    asked = linked.where("turn IS NOT NULL OR has_result IS NULL").select(
        *place,
        F.lit("1 call").alias("part"),
        "call_id",
        F.to_json(
            F.struct(
                F.try_parse_json("arguments").alias("arguments"),
                F.col("call_id").alias("id"),
                F.col("tool").alias("name"),
                F.lit("assistant").alias("role"),
            )
        ).alias("message"),
        problem.alias("problem"),
    )
    answered = linked.where("has_result").select(
        *place,
        F.lit("2 result").alias("part"),
        "call_id",
        F.to_json(
            F.struct(
                F.coalesce("content", F.lit("")).alias("content"), F.col("call_id").alias("id"), F.lit("tool").alias("role")
            )
        ).alias("message"),
        problem.alias("problem"),
    )
    return said.union(asked).union(answered)


def steps(calls: DataFrame) -> DataFrame:
    """(call_id, step): 1 for calls that need no other, else one more than the latest they need.

    Calls in a circle, and calls that need one that does not exist, have no row.
    """
    needs = F.array_distinct(F.array_compact(F.coalesce("needs", F.array().cast("array<string>"))))
    waiting = calls.select("call_id", needs.alias("needs"))
    links = stage(waiting.select("call_id", F.size("needs").alias("n"), F.explode("needs").alias("need")), "call-needs")
    settled = latest = stage(waiting.where(F.size("needs") == 0).select("call_id", F.lit(1).alias("step")), "call-steps")
    met = None
    while not latest.isEmpty():
        step = F.col("step") + 1
        now = links.join(latest.withColumnRenamed("call_id", "need"), "need").groupBy("call_id", "n").agg(
            F.count("*").alias("met"), F.max(step).alias("step")
        )
        met = now if met is None else met.union(now)
        met = stage(met.groupBy("call_id", "n").agg(F.sum("met").alias("met"), F.max("step").alias("step")), "call-steps")
        latest = met.where("met = n").select("call_id", "step")
        met = met.where("met < n")
        settled = settled.union(latest)
    return settled


def _key(kind: str) -> Column:
    """What a call and its result have in common; without a call_id, a key of the row's own."""
    own = F.concat(F.lit(f"{kind} "), F.monotonically_increasing_id().cast("string"))
    return F.when(F.col("call_id").isNotNull(), _named(F.col("call_id"))).otherwise(own)


def _named(call_id: Column) -> Column:
    return F.to_json(F.struct("conv_id", call_id.cast("string").alias("call_id")))


def _one_each(rows: DataFrame, key: str) -> DataFrame:
    """One row per key, the smallest where there are several."""
    others = [name for name in rows.columns if name != key]
    if "parameters" in others:  # maps cannot be compared
        return rows.groupBy(key).agg(*(F.first(name, ignorenulls=True).alias(name) for name in others))
    return rows.groupBy(key).agg(F.min(F.struct(*others)).alias("least")).select(key, "least.*")


def _invalid() -> Column:
    """What is wrong with a call's arguments, NULL if nothing is."""
    is_object = F.coalesce(F.schema_of_variant("parsed").startswith("OBJECT"), F.lit(False))
    given = F.when(is_object, F.col("parsed")).cast("map<string,variant>")
    names = F.map_keys(given)
    kinds = F.create_map(*(F.lit(x) for pair in JSON_KINDS.items() for x in pair))

    def misfit(entry: Column) -> Column:
        wanted = F.try_element_at(kinds, F.try_element_at(F.col("parameters"), entry["key"]))
        fits = F.call_function("rlike", F.schema_of_variant(entry["value"]), F.concat(F.lit("^("), wanted, F.lit(")")))
        return ~F.coalesce(fits, F.lit(False))

    wrong = F.exists(F.map_entries(given), misfit)
    return (
        F.when(F.col("is_known").isNull(), "unknown tool")
        .when(~is_object, "arguments are not a JSON object")
        .when(F.size(F.array_except("required", names)) > 0, "missing argument")
        .when(F.size(F.array_except(names, F.map_keys("parameters"))) > 0, "unexpected argument")
        .when(wrong, "argument of wrong type")
    )
