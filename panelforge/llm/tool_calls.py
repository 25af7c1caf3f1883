"""Tool calls in chat transcripts: linked with their results, ordered, validated, in canonical JSON.

An assistant message may hold ``{"tool_calls": [{"id", "name", "arguments"}, ...]}`` and a tool message
``{"tool_call_id", "content"}``.  An argument ``{"$result": id}`` stands for another call's result, so
that call has to come first.

Many transcripts use the same ids again in each turn.  A result belongs to the latest turn that has a call
with its id; several calls with one id in a turn get their results in order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.session import ensure_checkpoint_dir

#: For each tool, its parameters: type and whether a call must give it.
Schemas = Mapping[str, Mapping[str, tuple[str, bool]]]
_TYPES = {
    "string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*", "boolean": "BOOLEAN", "object": "OBJECT<.*", "array": "ARRAY<.*",
}
_CALLS = "tool_calls array<struct<id:string,name:string,arguments:string>>"
_RESULT = "tool_call_id string, content string"
#: Turns of a conversation that are searched together for the latest call.
_SLICE = 64


def _time(turn: str = "turn") -> Column:
    """A turn to compare by; a message without one counts as the first."""
    return F.coalesce(F.col(turn).cast("long"), F.lit(-1 << 62))


def parse_calls(messages: DataFrame) -> DataFrame:
    """(conv_id, call, id, turn, at, place, name, arguments, copies) of every call.

    ``call`` (id, at, nth) tells calls with one id apart.  Equal calls at one place of a turn are copies of
    one message: they are one row, and ``copies`` counts them.
    """
    calls = messages.where("role = 'assistant' and text like '%tool_calls%'")
    calls = calls.select("conv_id", "turn", F.posexplode(F.from_json("text", _CALLS)["tool_calls"]).alias("place", "call")).where("call.id is not null")
    calls = calls.select("conv_id", "turn", "place", "call.*").groupBy("conv_id", "id", "turn", "place", "name", "arguments").agg(F.count("*").alias("copies"))
    nth = F.row_number().over(Window.partitionBy("conv_id", "id", "turn").orderBy("place", "name", "arguments"))
    return calls.withColumn("at", _time()).withColumn("call", F.struct("id", "at", nth.alias("nth")))


def latest_calls(points: DataFrame, calls: DataFrame) -> DataFrame:
    """Add ``asked`` to points (conv_id, id, at, ...): when the latest call with that id was made, up to ``at``; null if none was.

    Long conversations are searched in slices, so that none has to fit one task.
    """
    keys = ["conv_id", "id", "at"]
    times = points.select(*keys, F.lit(None).cast("long").alias("made")).unionByName(calls.select(*keys, F.col("at").alias("made")))
    times = times.groupBy(keys).agg(F.max("made").alias("made")).withColumn("part", F.floor(F.col("at") / _SLICE))
    inside = F.max("made").over(Window.partitionBy("conv_id", "id", "part").orderBy("at"))
    before = F.max("last").over(Window.partitionBy("conv_id", "id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    earlier = times.groupBy("conv_id", "id", "part").agg(F.max("made").alias("last")).select("conv_id", "id", "part", before.alias("before"))
    found = times.withColumn("inside", inside).join(earlier, ["conv_id", "id", "part"])
    return points.join(found.select(*keys, F.coalesce("inside", "before").alias("asked")), keys, "left")


def parse_results(messages: DataFrame, calls: DataFrame) -> DataFrame:
    """(conv_id, call, result_id, result, result_turn, result_copies, asked) of every tool message that names a call.

    ``call`` is the one it answers if there is one; copies of one message are one row.
    """
    results = messages.where("role = 'tool'").select("conv_id", "turn", F.from_json("text", _RESULT).alias("r")).where("r.tool_call_id is not null")
    results = results.groupBy("conv_id", F.col("r.tool_call_id").alias("id"), "turn", F.col("r.content").alias("content")).agg(F.count("*").alias("result_copies"))
    results = latest_calls(results.withColumn("at", _time()), calls)
    alone = F.when(F.col("asked").isNull(), F.col("at"))
    nth = F.row_number().over(Window.partitionBy("conv_id", "id", "asked", alone).orderBy("at", "content"))
    return results.select(
        "conv_id", F.struct("id", F.coalesce("asked", F.lit(-1 << 63)).alias("at"), nth.alias("nth")).alias("call"),
        F.col("id").alias("result_id"), F.col("content").alias("result"), F.col("turn").alias("result_turn"), "result_copies", "asked",
    )


def argument_errors(name: Column, arguments: Column, schemas: Schemas) -> Column:
    """What is wrong with a call's arguments (JSON text): an array of messages, empty if nothing is."""
    value = F.try_parse_json(arguments)
    is_object = F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))

    def check(tool: str) -> Column:
        found = []
        for parameter, (kind, required) in schemas[tool].items():
            path = f"$['{parameter}']"
            given = F.schema_of_variant(F.try_variant_get(value, path, "variant"))
            missing = given.isNull() | (given == "VOID")
            linked = F.try_variant_get(value, f"{path}['$result']", "string").isNotNull()
            found.append(F.when(missing, F.lit(f"{parameter} is missing" if required else None)).when(~linked & ~given.rlike(f"^({_TYPES[kind]})$"), F.lit(f"{parameter} is no {kind}")))
        unknown = F.transform(F.array_sort(F.array_except(F.json_object_keys(arguments), F.lit(list(schemas[tool])))), lambda k: F.concat(k, F.lit(" is unknown")))
        return F.concat(F.array_compact(F.array(*found)), F.coalesce(unknown, F.lit([]).cast("array<string>")))

    errors = F.when(~is_object, F.array(F.lit("arguments are no JSON object")))
    for tool in schemas:
        errors = errors.when(name == tool, check(tool))
    return errors.otherwise(F.array(F.lit("unknown tool")))


def topological_keys(calls: DataFrame) -> DataFrame:
    """(conv_id, call, key, cyclic) for calls that use results of calls written later than themselves.

    A call's key is (turn, place, hops).  Calls stand in order as written, with hops 0, unless one uses
    the result of a later call: then it takes over that call's key with one hop more, and so do calls
    that use its own.  Sorting by key puts every call behind those it uses.  A call that gets its own
    place back waits for itself: it is ``cyclic`` and keeps that key.  Of several calls with the id that one
    uses, another of its own turn is meant, or else the latest before, or else the first after.  Most transcripts have no such call
    and are done after one look; otherwise each turn of the loop moves keys one call on.
    """
    ensure_checkpoint_dir(calls.sparkSession)
    own = F.struct("turn", "place", F.lit(0).alias("hops")).alias("key")
    used = F.regexp_extract_all("arguments", F.lit(r'"\$result"\s*:\s*"([^"]+)"'), F.lit(1))
    uses = calls.where("arguments like '%$result%'").select(
        "conv_id", "call", own, F.col("at").alias("now"), (F.col("at") - 1).alias("at"), F.explode(F.array_distinct(used)).alias("id")
    ).checkpoint()
    places = calls.select("conv_id", F.col("call").alias("used"), F.struct("turn", "place", F.lit(0).alias("hops")).alias("used_key"))
    firsts = places.groupBy("conv_id", F.col("used.id").alias("id")).agg(F.min("used").alias("first"))
    beside = places.select("conv_id", F.col("used.id").alias("id"), F.col("used.at").alias("now"), "used").where("used.nth = 1").withColumnRenamed("used", "beside")
    uses = latest_calls(uses, calls).join(beside, ["conv_id", "id", "now"], "left").join(firsts, ["conv_id", "id"])
    other = F.when(F.col("beside") != F.col("call"), F.col("beside"))
    earlier = F.when(F.col("asked").isNotNull(), F.struct("id", F.col("asked").alias("at"), F.lit(1).alias("nth")))
    uses = uses.select("conv_id", "call", "key", F.coalesce(other, earlier, "beside", "first").alias("used"))
    uses = uses.join(places, ["conv_id", "used"]).checkpoint()
    moved = uses.where("used_key >= key").select("conv_id", "used", "used_key").distinct()
    keys = None
    while True:
        later = uses.drop("used_key").join(moved, ["conv_id", "used"]).withColumn(
            "new", F.struct(F.col("used_key.turn").alias("turn"), F.col("used_key.place").alias("place"), (F.col("used_key.hops") + 1).alias("hops"))
        )
        itself = (F.col("new.turn") == F.col("key.turn")) & (F.col("new.place") == F.col("key.place"))
        later = later.where("new > key").groupBy("conv_id", "call").agg(F.max("new").alias("key"), F.max(itself).alias("cyclic"))
        if keys is not None:
            old = keys.select("conv_id", "call", F.col("key").alias("old"), F.col("cyclic").alias("was_cyclic"))
            later = later.join(old, ["conv_id", "call"], "left").where("old is null or (key > old and not was_cyclic)").select("conv_id", "call", "key", "cyclic")
        later = later.checkpoint()
        if later.isEmpty():
            break
        keys = later if keys is None else keys.join(later, ["conv_id", "call"], "left_anti").unionByName(later).checkpoint()
        moved = later.where("not cyclic").select("conv_id", F.col("call").alias("used"), F.col("key").alias("used_key"))
    return later if keys is None else keys


def link_tool_calls(messages: DataFrame, schemas: Schemas) -> DataFrame:
    """One row for each call and each result without a call, in an order in which the calls can run.

    ``messages`` has conv_id, turn, role and text; other columns are ignored, as are messages that are not
    in the form above.  Columns: conv_id, call_id, name, turn, result_turn, order_key, errors (of the
    arguments), status (linked, unanswered, orphan result, repeated result or cyclic), record, the call and its
    result as JSON with sorted keys and no blanks, and copies, how often the message with the call (or the
    result without one) is there.  A result is repeated if its call has one already.  Arguments that are no JSON
    stand in the record as a string.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    calls = parse_calls(messages).checkpoint()
    linked = calls.join(parse_results(messages, calls).hint("shuffle_hash"), ["conv_id", "call"], "full").join(topological_keys(calls), ["conv_id", "call"], "left")
    linked = linked.withColumn("id", F.coalesce("id", "result_id")).withColumn("copies", F.coalesce("copies", "result_copies"))
    arguments = F.coalesce(F.when(F.try_parse_json("arguments").isNotNull(), F.col("arguments")), F.to_json(F.array("arguments")))
    rest = F.to_json(F.struct("id", "name", "result"))
    record = F.to_json(F.parse_json(F.concat(F.lit('{"arguments":'), F.coalesce(arguments, F.lit("null")), F.lit(","), F.substring(rest, F.lit(2), F.length(rest)))))
    status = (
        F.when(F.col("place").isNull(), F.when(F.col("asked").isNull(), "orphan result").otherwise("repeated result")).when(F.col("cyclic"), "cyclic").when(F.col("result_id").isNull(), "unanswered").otherwise("linked")
    )
    key = F.coalesce("key", F.struct(F.coalesce("turn", "result_turn").alias("turn"), F.coalesce("place", F.lit(0)).alias("place"), F.lit(0).alias("hops")))
    rows = linked.select(
        "conv_id", F.col("id").alias("call_id"), "name", "turn", "result_turn", key.alias("order_key"),
        F.when(F.col("place").isNotNull(), argument_errors(F.col("name"), F.col("arguments"), schemas)).alias("errors"),
        status.alias("status"), record.alias("record"), "copies",
    )
    return rows.orderBy("conv_id", "order_key", "call_id")
