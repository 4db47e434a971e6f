"""JSON payload access through Spark's VARIANT type.

Payloads are stored as text. They are parsed once per row with
``try_parse_json`` (NULL for invalid JSON or a repeated key) and then read by
path, so one parse serves every field a query needs.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def parse(col: "Column | str") -> Column:
    """Text to VARIANT; NULL when the text is not valid JSON."""
    return F.try_parse_json(F.col(col) if isinstance(col, str) else col)


_NUMBER = re.compile(r"(-?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?")


class _Number(str):
    """A JSON number as its sign, its digits without zeros at the ends, and the power of ten they count."""

    def __new__(cls, text: str):
        sign, whole, part, power = _NUMBER.fullmatch(text).groups("")
        digits = (whole + part).lstrip("0")
        kept = digits.rstrip("0")
        power = int(power or 0) - len(part) + len(digits) - len(kept)
        return super().__new__(cls, f"{sign}{kept}e{power}" if kept else "0")


def _once(pairs: list[tuple]) -> dict:
    if len(dict(pairs)) < len(pairs):
        raise ValueError("repeated key")
    return dict(pairs)


def _no_constant(name: str):
    raise ValueError(name)


def _write(value) -> str:
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(key)}:{_write(value[key])}" for key in sorted(value)) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_write, value)) + "]"
    return str(value) if isinstance(value, _Number) else json.dumps(value)


def canonical_text(text: str | None) -> str | None:
    """One text per JSON value: keys sorted at every level, white space dropped,
    and numbers by their exact decimal value (``1e2``, ``100`` and ``100.0`` are the
    same). None when the text is invalid or an object repeats a key."""
    if text is None:
        return None
    try:
        return _write(json.loads(
            text, object_pairs_hook=_once, parse_int=_Number, parse_float=_Number, parse_constant=_no_constant))
    except (ValueError, RecursionError):
        return None


def canonical(col: "Column | str") -> Column:
    """``canonical_text`` of a column. No built-in function keeps the digits of
    numbers that fit neither a decimal nor a double."""
    run = F.pandas_udf(lambda texts: pd.Series([canonical_text(text) for text in texts], dtype=object), "string")
    return run(F.col(col) if isinstance(col, str) else col)


def node(v: Column, path: str) -> Column:
    """The value at ``path`` as VARIANT; NULL when the path is absent."""
    return F.try_variant_get(v, path, "variant")


def kind(v: Column, path: str) -> Column:
    """JSON type at ``path``: 'VOID' for null, 'STRING', 'BIGINT', 'OBJECT', ...;
    NULL when absent."""
    return F.schema_of_variant(node(v, path))


def is_number(v: Column, path: str) -> Column:
    return kind(v, path).rlike(_NUMERIC_KINDS)


def get(v: Column, path: str, type_: str) -> Column:
    """Value at ``path`` cast to ``type_``; NULL when absent, null or not castable."""
    return F.try_variant_get(v, path, type_)


def text(v: Column, path: str) -> Column:
    """The string at ``path`` when it is a JSON string, else NULL."""
    return F.when(kind(v, path) == "STRING", get(v, path, "string"))


def number(v: Column, path: str, type_: str) -> Column:
    """The number at ``path`` when it is a JSON number, else NULL."""
    return F.when(is_number(v, path), get(v, path, type_))


def is_object(v: Column) -> Column:
    """True when the value is a JSON object (a cast, cheaper than describing it)."""
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def is_array(v: Column, path: str = "$") -> Column:
    """True when the value at ``path`` is a JSON array."""
    return F.try_variant_get(v, path, "array<variant>").isNotNull()
