"""A two-level view of JSON text, for model replies and saved structures.

Spark's own JSON readers do not fit these inputs: ``from_json`` to strings
rewrites ``14395310.30`` as ``1.43953103E7`` and accepts single quotes and
trailing text, and variants sort object keys, while key order decides which
list a reply's rows come from. So the text is parsed once per row with
Python's ``json`` module in an Arrow-batched UDF, and everything after that
(choosing lists, exploding rows, maps, joins) is ordinary Spark.

The view of a JSON text is a struct:

- ``kind``: object, array, string, number, boolean or null; NULL when the
  text is NULL or not one valid JSON value
- ``text``: a scalar's value as text (strings as is, null as NULL)
- ``members``: the pairs of an object (``key`` set) or the elements of an
  array (``key`` NULL), each with its ``kind``, ``text`` and ``size``; when a
  member is itself an object, ``fields`` holds its pairs; when it is an array,
  ``items`` holds its elements (with their ``fields`` when they are objects).

Values are rendered as text the same way at every level: strings as is,
null as NULL, numbers, booleans and nested values as their JSON text.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from json.encoder import encode_basestring

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from remitledger.functions.pieces import spans

PAIR = StructType([
    StructField("key", StringType()), StructField("kind", StringType()),
    StructField("text", StringType()), StructField("size", IntegerType()),
])
ITEM = StructType([
    StructField("kind", StringType()), StructField("text", StringType()),
    StructField("size", IntegerType()), StructField("fields", ArrayType(PAIR)),
])
MEMBER = StructType([
    StructField("key", StringType()), StructField("kind", StringType()),
    StructField("text", StringType()), StructField("size", IntegerType()),
    StructField("fields", ArrayType(PAIR)), StructField("items", ArrayType(ITEM)),
])
VIEW = StructType([
    StructField("kind", StringType()), StructField("text", StringType()),
    StructField("members", ArrayType(MEMBER)),
])


class Number(str):
    """A JSON number exactly as it was written."""


# Made once, as ``json.dumps`` makes a new encoder for each call with these settings.
_strict_json = json.JSONEncoder(ensure_ascii=False, allow_nan=False, separators=(",", ":")).encode


_KINDS = {type(None): "null", bool: "boolean", Number: "number", int: "number", float: "number", str: "string", list: "array", dict: "object"}


def kind_of(value) -> str:
    return _KINDS[type(value)]


def render(value) -> str | None:
    """A value as text: strings as is, null as None, the rest as JSON text."""
    return value if value is None or isinstance(value, str) else _as_json(value)


def _as_json(value) -> str:
    kind = type(value)
    if kind is str:
        return encode_basestring(value)
    if kind is Number:
        return value
    if kind is dict:
        return "{" + ", ".join([f"{encode_basestring(k)}: {_as_json(v)}" for k, v in value.items()]) + "}"
    if kind is list:
        return "[" + ", ".join([_as_json(v) for v in value]) + "]"
    return json.dumps(value)


def _size(value) -> int | None:
    return len(value) if isinstance(value, (list, dict)) else None


def _pairs(obj: dict) -> list[dict]:
    return [{"key": k, "kind": kind_of(v), "text": render(v), "size": _size(v)} for k, v in obj.items()]


def _item(value) -> dict:
    return {"kind": kind_of(value), "text": render(value), "size": _size(value),
            "fields": _pairs(value) if isinstance(value, dict) else None}


def _member(key, value) -> dict:
    items, text = None, None
    if isinstance(value, list):  # the texts of its objects make up most of a list's text
        items = [_item(v) for v in value]
        text = "[" + ", ".join([item["text"] if isinstance(v, dict) else _as_json(v) for v, item in zip(value, items, strict=True)]) + "]"
    return {"key": key, "kind": kind_of(value), "text": render(value) if items is None else text, "size": _size(value),
            "fields": _pairs(value) if isinstance(value, dict) else None, "items": items}


def view(text: str | None) -> dict | None:
    """The two-level view of one JSON text (see the module docstring)."""
    if text is None:
        return None
    try:
        value = json.loads(text, parse_int=Number, parse_float=Number)
    except (ValueError, RecursionError):
        return {"kind": None, "text": None, "members": None}
    if isinstance(value, dict):
        members = [_member(k, v) for k, v in value.items()]
    elif isinstance(value, list):
        members = [_member(None, v) for v in value]
    else:
        members = None
    return {"kind": kind_of(value), "text": render(value) if members is None else None, "members": members}


def view_text(text: str | None) -> str | None:
    """The view serialized as strict JSON in which every value is a string,
    a number or null, so Spark's ``from_json`` reads it back exactly."""
    v = view(text)
    return None if v is None else _strict_json(v)


@arrow_udf(StringType())
def _view_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    # A view is many times as long as its text, so views leave Python piece by piece.
    for texts in batches:
        for start, n in spans(texts):
            yield pa.array(map(view_text, texts.slice(start, n).to_pylist()), pa.string())


# Ship this module's code with the UDF itself, so Python workers need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def json_view(c: Column) -> Column:
    """Column of JSON text -> its two-level view (NULL kind when invalid).

    Python parses and re-serializes each text in Arrow batches (strings in,
    strings out); the JVM then reads the strict result with ``from_json``.
    """
    return F.from_json(_view_texts(c), VIEW)
