"""Avro binary values as JSON text, each read with the schema that wrote it.

A schema becomes a chain of small functions once for each Python worker; each takes the bytes and a place in them and
returns a value and the place after it. Unions give the bare value, bytes one character for each byte, and logical
types their underlying value.
"""

from __future__ import annotations

import json
import math
import struct
from collections.abc import Callable
from functools import cache, partial

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

Reader = Callable[[bytes, int], tuple[object, int]]


def _long(data: bytes, at: int) -> tuple[int, int]:
    total = 0
    for shift in range(0, 70, 7):
        total |= (data[at + shift // 7] & 127) << shift
        if data[at + shift // 7] < 128:
            return (total >> 1) ^ -(total & 1), at + shift // 7 + 1
    raise ValueError("a number of more than 64 bits")


def _boolean(data: bytes, at: int) -> tuple[bool, int]:
    if data[at] > 1:
        raise ValueError("not a boolean")
    return data[at] == 1, at + 1


def _real(kind: str, data: bytes, at: int) -> tuple[object, int]:
    value, = struct.unpack_from(kind, data, at)
    return value if math.isfinite(value) else str(value), at + struct.calcsize(kind)


def _sized(charset: str, size: int | None, data: bytes, at: int) -> tuple[str, int]:
    if size is None:
        size, at = _long(data, at)
    if not 0 <= size <= len(data) - at:
        raise ValueError("longer than its record")
    return data[at:at + size].decode(charset), at + size


def _items(item: Reader, data: bytes, at: int) -> tuple[list, int]:
    found = []
    while True:
        count, at = _long(data, at)
        if count < 0:  # a block that also states its size in bytes
            count, at = -count, _long(data, at)[1]
        if count == 0:
            return found, at
        if count > len(data) - at:
            raise ValueError("more items than bytes")
        for _ in range(count):
            value, at = item(data, at)
            found.append(value)


def _record(fields: list[tuple[str, Reader]], data: bytes, at: int) -> tuple[dict, int]:
    found = {}
    for name, read in fields:
        found[name], at = read(data, at)
    return found, at


def _chosen(options: list, read: bool, data: bytes, at: int) -> tuple[object, int]:
    """The branch of a union, or the symbol of an enumeration."""
    place, at = _long(data, at)
    if not 0 <= place < len(options):
        raise ValueError("no such choice")
    return options[place](data, at) if read else (options[place], at)


PRIMITIVES: dict[str, Reader] = {
    "null": lambda data, at: (None, at), "boolean": _boolean, "int": _long, "long": _long,
    "float": partial(_real, "<f"), "double": partial(_real, "<d"),
    "bytes": partial(_sized, "latin-1", None), "string": partial(_sized, "utf-8", None),
}


def reader(schema: object, named: dict[str, Reader], space: str = "") -> Reader:
    """The function that reads values of a parsed schema; ``named`` gathers its named types by full name."""
    if isinstance(schema, list):
        return partial(_chosen, [reader(s, named, space) for s in schema], True)
    if isinstance(schema, str):
        if schema in PRIMITIVES:
            return PRIMITIVES[schema]
        full = schema if "." in schema or not space else f"{space}.{schema}"
        return lambda data, at: named[full](data, at)  # a record may hold its own kind
    kind = schema["type"]
    if kind == "array":
        return partial(_items, reader(schema["items"], named, space))
    if kind == "map":
        pair = [("key", PRIMITIVES["string"]), ("value", reader(schema["values"], named, space))]

        def read_map(data: bytes, at: int) -> tuple[dict, int]:
            entries, at = _items(partial(_record, pair), data, at)
            return {e["key"]: e["value"] for e in entries}, at
        return read_map
    if kind not in ("record", "enum", "fixed"):
        return reader(kind, named, space)
    space, _, name = schema["name"].rpartition(".") if "." in schema["name"] else (schema.get("namespace", space), "", schema["name"])
    if kind == "record":
        read = partial(_record, [(f["name"], reader(f["type"], named, space)) for f in schema["fields"]])
    elif kind == "enum":
        read = partial(_chosen, schema["symbols"], False)
    else:
        read = partial(_sized, "latin-1", schema["size"])
    named[f"{space}.{name}" if space else name] = read
    return read


@cache
def _compiled(schema: str) -> Reader | None:
    try:
        return reader(json.loads(schema), {})
    except (ValueError, KeyError, TypeError):
        return None


def to_json_text(data: bytes | None, schema: str | None) -> str | None:
    """One value as JSON text; None if it or its schema is missing, broken, cut short or has bytes left over."""
    read = _compiled(schema) if schema is not None and data is not None else None
    if read is None:
        return None
    try:
        value, end = read(data, 0)
    except (IndexError, ValueError, KeyError, struct.error, RecursionError):
        return None
    return json.dumps(value, ensure_ascii=False, separators=(",", ":")) if end == len(data) else None


@F.pandas_udf(StringType())
def avro_to_json(payload: pd.Series, schema: pd.Series) -> pd.Series:
    """:func:`to_json_text` for columns."""
    return pd.Series([to_json_text(p, s) for p, s in zip(payload, schema)], dtype=object)
