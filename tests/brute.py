"""Plain-Python versions of the catalogue's record-level rules, for checking the Spark jobs.

They work row by row on small inputs and share no code with the
library, so agreement is evidence that both follow the rules.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import types as T

INT32 = (-(2**31), 2**31 - 1)
INT64 = (-(2**63), 2**63 - 1)


def _fits(value, dtype) -> bool:
    if value is None:
        return True
    if isinstance(dtype, T.StructType):
        return isinstance(value, dict) and all(
            _fits(value.get(f.name), f.dataType) for f in dtype.fields
        )
    if isinstance(dtype, T.ArrayType):
        return isinstance(value, list) and all(_fits(v, dtype.elementType) for v in value)
    if isinstance(dtype, T.BooleanType):
        return isinstance(value, bool)
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        lo, hi = INT32 if isinstance(dtype, T.IntegerType) else INT64
        return isinstance(value, int) and not isinstance(value, bool) and lo <= value <= hi
    if isinstance(dtype, T.DoubleType):
        return isinstance(value, (int, float)) and not isinstance(value, bool)
    if isinstance(dtype, T.StringType):
        return isinstance(value, str)
    raise TypeError(dtype)


def _typed(value, dtype):
    if value is None:
        return None
    if isinstance(dtype, T.StructType):
        return tuple(_typed(value.get(f.name), f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return tuple(_typed(v, dtype.elementType) for v in value)
    if isinstance(dtype, T.DoubleType):
        return float(value)
    return value


def _no_number(name: str):
    raise ValueError(f"{name} is no JSON number")


def decode(value: bytes | None, schema: T.StructType):
    """The typed document tuple of a message value, or None when it does not decode."""
    if not value:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8"), parse_constant=_no_number)
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict) or not _fits(obj, schema):
        return None
    return _typed(obj, schema)


def present_fields(value: bytes | None) -> set[str]:
    obj = json.loads(bytes(value).decode("utf-8"))
    return set(obj)


def plain(v):
    """A Spark or Arrow value as nested tuples of plain Python values (NaN as None)."""
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dict):
        return tuple(plain(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(plain(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v
