"""Nested JSON: which texts are valid, and a flatten to one row per leaf at any
depth.

Paths follow JSONPath: ``$`` then ``[i]`` for array elements (0-based) and
``["key"]`` for object members.
"""

from __future__ import annotations

import json
import re
import sys
from collections import Counter

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecraft.session import ensure_checkpoint_dir


#: Options for JSON text as the standard has it, however deep or long.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
               **dict.fromkeys(("maxNestingDepth", "maxStringLen", "maxNumLen"), str(2**31 - 1))}


def is_json(text: Column) -> Column:
    """Whether ``text`` is one JSON value and nothing else; false for NULL.

    The text is put before a last member ``end``, once as a member's value and
    once as an array's element. The parser gets to ``end`` both times only if
    the text is a single value: after a comma, an object needs a name and an
    array must not have one. Repeated keys are valid.
    """
    def reads(before: str, after: str) -> Column:
        whole = F.concat(F.lit(before), text, F.lit(after))
        return F.coalesce(F.from_json(whole, "end boolean", STRICT_JSON)["end"], F.lit(False))

    return reads('{"v":', ',"end":true}') & reads('{"v":[', '],"end":true}')


def as_array(v: Column, path: str = "$") -> Column:
    """The array at ``path`` as ``array<variant>``; NULL if it is not one."""
    return F.try_variant_get(v, path, "array<variant>")


def as_object(v: Column) -> Column:
    """The object ``v`` as ``map<string, variant>``; NULL if it is not one."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def flatten_leaves(docs: DataFrame, id_col: str, v_col: str) -> DataFrame:
    """One row per leaf of every document: ``id, path, depth, kind, value``.

    A leaf is a string, number, boolean, null, empty array or empty object.
    ``value`` is the string's content for strings and JSON text otherwise.
    The walk goes one level per step; each step's open containers are
    checkpointed, so lineage does not grow with depth.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    frontier = docs.select(F.col(id_col).alias("_id"), F.lit("$").alias("path"), F.lit(0).alias("depth"),
                           F.col(v_col).alias("_v"))
    leaves = []
    while True:
        typed = frontier.select("*", as_array(F.col("_v")).alias("_arr"), as_object(F.col("_v")).alias("_obj"))
        typed = typed.checkpoint(eager=True)
        kind = (F.when(F.col("_arr").isNotNull(), F.when(F.size("_arr") == 0, F.lit("empty_array")))
                .when(F.col("_obj").isNotNull(), F.when(F.size("_obj") == 0, F.lit("empty_object")))
                .otherwise(F.lower(F.schema_of_variant(F.col("_v")))))
        scalar_kind = (F.when(F.col("_k") == "string", "string").when(F.col("_k") == "boolean", "boolean")
                       .when(F.col("_k") == "void", "null").otherwise("number"))
        done = (typed.withColumn("_k", kind).where(F.col("_k").isNotNull())
                .select("_id", "path", "depth",
                        F.when(F.col("_k").startswith("empty_"), F.col("_k")).otherwise(scalar_kind).alias("kind"),
                        F.when(F.col("_k") == "string", F.variant_get(F.col("_v"), "$", "string"))
                        .otherwise(F.to_json(F.col("_v"))).alias("value")))
        leaves.append(done)
        arrays = typed.where(F.size("_arr") > 0).select(
            "_id", "depth", "path", F.posexplode("_arr").alias("_i", "_child")).select(
            "_id", F.concat("path", F.lit("["), F.col("_i").cast("string"), F.lit("]")).alias("path"),
            (F.col("depth") + 1).alias("depth"), F.col("_child").alias("_v"))
        objects = typed.where(F.size("_obj") > 0).select(
            "_id", "depth", "path", F.explode("_obj").alias("_key", "_child")).select(
            "_id", F.concat("path", F.lit('["'), F.col("_key"), F.lit('"]')).alias("path"),
            (F.col("depth") + 1).alias("depth"), F.col("_child").alias("_v"))
        frontier = arrays.unionByName(objects)
        if frontier.isEmpty():
            break
    out = leaves[0]
    for part in leaves[1:]:
        out = out.unionByName(part)
    return out.withColumnRenamed("_id", id_col).withColumn("depth", F.col("depth").cast("int"))


# Functions below run in Python workers; ship them by value so executors do
# not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF_SCHEMA = "doc_id bigint, path string, depth int, kind string, value string"


class _Number(str):
    """A JSON number kept as its document text."""


#: A bracket, a comma or colon, a string, or any other value of valid JSON.
_TOKEN = re.compile(r'[\[\]{},:]|"[^"\\]*(?:\\.[^"\\]*)*"|[^\s\[\]{},:"]+')


def _loaded(text):
    return json.loads(text, parse_int=_Number, parse_float=_Number, parse_constant=_Number)


def _parsed(body):
    """The value of a valid JSON text. Python's parser follows nesting only so far;
    deeper texts are read token by token, with the open containers on a stack."""
    try:
        return _loaded(body)
    except RecursionError:
        top, key = [], None
    open_ = [top]
    for token in _TOKEN.finditer(body):
        token = token[0]
        if token in ",:":
            continue
        if token in "]}":
            open_.pop()
            continue
        holder = open_[-1]
        if isinstance(holder, dict) and key is None:
            key = json.loads(token)
            continue
        value = [] if token == "[" else {} if token == "{" else _loaded(token)
        if isinstance(holder, dict):
            holder[key], key = value, None
        else:
            holder.append(value)
        if token in "[{":
            open_.append(value)
    return top[0]


def _walk(value):
    """Leaves in document order as (path, depth, kind, text). Open containers
    wait on a stack of their own, so nesting has no limit here."""
    waiting = [(value, "$", 0)]
    while waiting:
        value, path, depth = waiting.pop()
        if isinstance(value, list) and value:
            waiting += [(value[i], f"{path}[{i}]", depth + 1) for i in range(len(value) - 1, -1, -1)]
        elif isinstance(value, dict) and value:
            waiting += [(value[key], f'{path}["{key}"]', depth + 1) for key in reversed(value)]
        elif isinstance(value, _Number):
            yield path, depth, "number", str(value)
        elif isinstance(value, str):
            yield path, depth, "string", value
        elif isinstance(value, bool):
            yield path, depth, "boolean", "true" if value else "false"
        elif value is None:
            yield path, depth, "null", "null"
        elif isinstance(value, list):
            yield path, depth, "empty_array", "[]"
        else:
            yield path, depth, "empty_object", "{}"


def _leaf_batches(batches, frame_rows=50_000):
    import pandas as pd

    def frame(rows):
        return pd.DataFrame(rows, columns=["doc_id", "path", "depth", "kind", "value"]).astype(
            {"doc_id": "int64", "depth": "int32"})

    for batch in batches:
        rows = []
        for doc_id, body in zip(batch["doc_id"], batch["body"]):
            for leaf in _walk(_parsed(body)):
                rows.append((doc_id, *leaf))
                if len(rows) == frame_rows:
                    yield frame(rows)
                    rows = []
        yield frame(rows)


def flatten_leaf_text(docs: DataFrame, id_col: str, body_col: str) -> DataFrame:
    """One row per leaf of every JSON text in ``body_col``:
    ``doc_id, path, depth, kind, value``, numbers as written in the document.

    One pass per document inside Arrow-batched ``mapInPandas`` tasks (a
    recursive walk cannot be written with built-in column functions); Spark
    spreads the documents over tasks. Bodies must be valid JSON.
    """
    src = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(body_col).alias("body"))
    return src.mapInPandas(_leaf_batches, LEAF_SCHEMA).withColumnRenamed("doc_id", id_col)


def _structure(value):
    """Number of values by path, kind and, for an object's members, its path."""
    found, waiting = Counter(), [(value, "$", None)]
    while waiting:
        value, path, parent = waiting.pop()
        if isinstance(value, dict):
            kind = "object"
            waiting += [(child, f'{path}["{key}"]', path) for key, child in value.items()]
        elif isinstance(value, list):
            kind = "array"
            waiting += [(child, f"{path}[*]", None) for child in value]
        else:
            kind = ("number" if isinstance(value, _Number) else "string" if isinstance(value, str)
                    else "null" if value is None else "boolean")
        found[path, kind, parent] += 1
    return found


def _structure_batches(batches):
    import pandas as pd

    for batch in batches:
        for body in batch["body"]:
            yield pd.DataFrame([(*key, n) for key, n in _structure(_parsed(body)).items()],
                               columns=["path", "kind", "parent", "occurrences"])


def structure_profile(docs: DataFrame, body_col: str) -> DataFrame:
    """Which kinds of value the JSON texts in ``body_col`` hold at which path:
    ``path, kind, documents, occurrences, absent``.

    Paths have ``[*]`` for any array element. ``absent`` counts the objects that
    lack the member, whatever its kind; it is 0 for elements and whole documents.
    Bodies must be valid JSON. Each document is counted in its task; what is joined
    and shuffled after that are counts by path.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counts = (docs.select(F.col(body_col).alias("body"))
              .mapInPandas(_structure_batches, "path string, kind string, parent string, occurrences bigint")
              .groupBy("path", "kind", "parent")
              .agg(F.count(F.lit(1)).alias("documents"), F.sum("occurrences").alias("occurrences")).checkpoint())
    objects = counts.where("kind = 'object'").groupBy(F.col("path").alias("parent")).agg(F.sum("occurrences").alias("_objects"))
    members = (counts.where("parent IS NOT NULL").groupBy("path", "parent").agg(F.sum("occurrences").alias("_there"))
               .join(objects, "parent").select("path", "parent", (F.col("_objects") - F.col("_there")).alias("absent")))
    return counts.join(members, ["path", "parent"], "left").select(
        "path", "kind", "documents", "occurrences", F.coalesce("absent", F.lit(0)).cast("bigint").alias("absent"))
