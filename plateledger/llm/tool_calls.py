"""Chat records with tool calls linked to their results, as canonical JSON.

Calls and results are joined by conversation and call identifier. A call's step is
its place in the order of use: calls that use no other result are step 0, and each
call comes after those whose results it uses. Arguments are checked against the
tool's schema. Only DataFrame functions are used, and no conversation is gathered
into one row, so its length does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateledger.llm.components import saved

KEY = ["conv_id", "call_id"]
# JSON types and the beginnings of the names that Spark gives such values.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DECIMAL|DOUBLE|FLOAT", "boolean": "BOOLEAN",
         "object": "OBJECT", "array": "ARRAY", "null": "VOID"}


def call_steps(calls: DataFrame) -> DataFrame:
    """``(conv_id, call_id, step)`` for every call of ``calls(conv_id, call_id, needs)``.

    Needed calls that do not exist are ignored. Calls on a circle, or behind one, are
    left out. Takes one round of joins for each step.
    """
    known = calls.where("conv_id IS NOT NULL AND call_id IS NOT NULL")
    waiting = saved(known.select(*KEY).distinct())
    uses = known.select(*KEY, F.explode("needs").alias("need")).distinct()
    uses = saved(uses.join(waiting.withColumnRenamed("call_id", "need"), ["conv_id", "need"], "left_semi").select(*KEY, "need"))
    steps, step = waiting.limit(0).withColumn("step", F.lit(0)), 0
    while True:
        ready = saved(waiting.join(uses, KEY, "left_anti"))
        if ready.isEmpty():
            return steps
        steps = steps.unionByName(ready.withColumn("step", F.lit(step)))
        waiting = saved(waiting.join(ready, KEY, "left_anti"))
        uses = saved(uses.join(ready.withColumnRenamed("call_id", "need"), ["conv_id", "need"], "left_anti").select(*KEY, "need"))
        step += 1


def argument_errors(arguments: Column, schema: Column) -> Column:
    """Sorted messages about missing, unknown or mistyped arguments.

    ``arguments`` is JSON text and ``schema`` an array of (parameter, type, required).
    A null schema is an unknown tool.
    """
    kinds = F.transform_values(F.from_json(arguments, "map<string,variant>"), lambda _, v: F.schema_of_variant(v))
    expected = F.create_map(*(F.lit(x) for pair in TYPES.items() for x in pair))
    given = F.coalesce(F.map_keys(kinds), F.array().cast("array<string>"))

    def check(p: Column) -> Column:
        kind = F.try_element_at(kinds, p["parameter"])
        return F.when(kind.isNull() & p["required"], F.concat(F.lit("missing "), p["parameter"])).when(
            kind.isNotNull() & ~F.regexp_like(kind, F.concat(F.lit("^("), F.try_element_at(expected, p["type"]), F.lit(")"))),
            F.concat(p["parameter"], F.lit(" is not "), p["type"]))

    unknown = F.transform(F.array_except(given, F.transform(schema, lambda p: p["parameter"])), lambda k: F.concat(F.lit("unknown "), k))
    return F.when(schema.isNull(), F.array(F.lit("unknown tool"))).when(
        F.try_parse_json(arguments).isNull() | kinds.isNull(), F.array(F.lit("arguments are not a JSON object"))).otherwise(
        F.array_sort(F.concat(F.array_compact(F.transform(schema, check)), unknown)))


def chat_records(messages: DataFrame, calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """``(conv_id, turn, step, kind, call_id, errors, record)``: one row for each message, call and unclaimed result.

    Inputs are ``messages(conv_id, turn, role, text)``, ``calls(conv_id, turn, call_id,
    name, arguments, needs)``, ``results(conv_id, call_id, turn, content)`` and
    ``schemas(name, parameter, type, required)``. Sorted by turn, step and call_id, the
    records of a conversation are in order, messages first. ``record`` is JSON with
    sorted keys, no spaces and no null fields. A call takes the first result with its
    identifier; later ones and results without a call have the kind "unclaimed". A call
    on a circle has no step and says so in its errors. Repeated calls are one call.
    """
    said = messages.select("conv_id", "turn", F.lit(-1).alias("step"), F.lit("message").alias("kind"),
                           F.lit(None).cast("string").alias("call_id"), F.array().cast("array<string>").alias("errors"),
                           F.to_json(F.struct(F.col("text").alias("content"), "role")).alias("record"))
    # Equal results are counted, so that one is taken and the others are left.
    answers = results.groupBy(*KEY, "turn", "content").agg(F.count("*").alias("copies"))
    first = answers.groupBy(*KEY).agg(F.min(F.struct("turn", "content")).alias("first"))
    tools = schemas.groupBy("name").agg(F.sort_array(F.collect_set(F.struct("parameter", "type", "required"))).alias("schema"))
    linked = (calls.dropDuplicates(["conv_id", "turn", "call_id", "name", "arguments"])
              .join(first, KEY, "left").join(call_steps(calls), KEY, "left").join(tools, "name", "left"))
    circle = F.when(F.col("step").isNull(), F.array(F.lit("no place in the order of use"))).otherwise(F.array().cast("array<string>"))
    called = linked.select(
        "conv_id", "turn", "step", F.lit("call").alias("kind"), "call_id",
        F.concat(argument_errors(F.col("arguments"), F.col("schema")), circle).alias("errors"),
        F.to_json(F.struct(F.try_parse_json("arguments").alias("arguments"), F.col("call_id").alias("id"), "name",
                           F.col("first.content").alias("result"))).alias("record"))
    claimed = first.join(calls.select(*KEY).distinct(), KEY, "left_semi").select(*KEY, "first")
    taken = F.struct("turn", "content").eqNullSafe(F.col("first"))
    left = answers.join(claimed, KEY, "left").withColumn("unused", F.col("copies") - taken.cast("int"))
    spare = left.where("unused > 0").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "unused"))).select(
        "conv_id", "turn", F.lit(None).cast("int").alias("step"), F.lit("unclaimed").alias("kind"), "call_id",
        F.array(F.lit("no call takes this result")).alias("errors"),
        F.to_json(F.struct("content", F.col("call_id").alias("id"))).alias("record"))
    return said.unionByName(called).unionByName(spare)
