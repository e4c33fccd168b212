"""Values inside JSON documents held in a string column."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import col


def json_is_object(c) -> Column:
    """True when the text is one complete, valid JSON object."""
    # the parser stops after the first value, so a list around the text shows whether more follows
    alone = F.json_array_length(F.concat(F.lit("["), col(c), F.lit("]"))) == 1
    return F.json_object_keys(col(c)).isNotNull() & F.coalesce(alone, F.lit(False))


# A JSON number token.
_JSON_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
# What may stand before a member: text, whole strings and whole flat objects.
_STRING = r'"(?:[^"\\]|\\.)*"'
_MEMBERS = r'(?:[^{}"]|' + _STRING + r'|\{(?:[^{}"]|' + _STRING + r')*\})*?'


def _raw_number(doc: Column, path: str) -> Column:
    """The number at ``$.outer.inner`` exactly as written, when ``inner`` holds
    a number and ``outer`` nests objects one level deep at most; '' otherwise."""
    keys = path[2:].split(".")
    if len(keys) != 2:
        return F.lit("")
    outer, inner = (re.escape(k) for k in keys)
    pattern = '"' + outer + r'"\s*:\s*\{' + _MEMBERS + '"' + inner + r'"\s*:\s*(' + _JSON_NUMBER + r")\s*[,}]"
    return F.regexp_extract(doc, pattern, 1)


def json_field(c, path: str = "$.price.amount", default: str = "", strict: bool = False,
               numbers_as_written: bool = True) -> Column:
    """Value at a JSON path as text: strings unquoted, nested values as JSON
    text, and numbers as written in the document (``590.90`` stays
    ``590.90``) for a two-level path; other numbers, and
    numbers whose raw text is ambiguous (the outer key also appears deeper in
    the document), come back in Spark's normal form (``590.9``). ``default`` replaces the value when the
    document is NULL, not one valid JSON object (a quoted fragment, a cut-off
    text), lacks the path, or holds JSON null there. With ``strict`` a
    document that is not a valid object fails the query instead."""
    doc = col(c)
    value = F.get_json_object(doc, path)
    valid = json_is_object(doc)
    if strict:
        valid = F.when(doc.isNull() | valid, valid).otherwise(
            F.raise_error(F.concat(F.lit("invalid JSON document: "), F.substring(doc, 1, 80))).cast("boolean"))
    if numbers_as_written:
        raw = _raw_number(doc, path)
        # the raw text is trusted only when it is the same number the parser found
        same = raw.try_cast("double") == value.try_cast("double")
        value = F.when(value.isNotNull() & (raw != "") & F.coalesce(same, F.lit(False)), raw).otherwise(value)
    return F.when(valid & value.isNotNull(), value).otherwise(F.lit(default))
