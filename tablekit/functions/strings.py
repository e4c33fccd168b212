"""String columns with 0-based positions,
exclusive ends, negative indexes counting from the end, clamped slices.

Characters are Unicode code points. Every function is a built-in Spark
expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import col, py_slice_bounds


def str_length(c) -> Column:
    """Number of characters."""
    return F.char_length(col(c))


def str_char_at(c, i: int) -> Column:
    """Character at index ``i`` (negative counts from the end); NULL when out of range."""
    s = col(c)
    n = F.char_length(s)
    pos = F.lit(i) + n if i < 0 else F.lit(i)
    return F.when((pos >= 0) & (pos < n), F.substring(s, pos + 1, F.lit(1)))


def str_slice(c, start: int | None = None, stop: int | None = None, step: int = 1) -> Column:
    """``s[start:stop:step]`` with clamping, negative bounds and any stride."""
    s = col(c)
    n = F.char_length(s)
    first, count = py_slice_bounds(n, start, stop, step)
    if step == 1:
        return F.substring(s, first + 1, count)
    if step == -1 and start is None and stop is None:
        return F.reverse(s)
    if step == 2 and start is None and stop is None:
        # keep the first character of every pair
        return F.regexp_replace(s, r"(?s)(.).?", "$1")
    picked = F.transform(
        F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0))),
        lambda k: F.substring(s, first + k * F.lit(step) + 1, F.lit(1)),
    )
    return F.when(s.isNull(), None).when(count <= 0, F.lit("")).otherwise(F.array_join(picked, ""))


def str_concat(*cols) -> Column:
    """Concatenate; NULL when any part is NULL."""
    return F.concat(*[col(c) for c in cols])


def str_contains(c, sub: str) -> Column:
    """Case-sensitive literal containment."""
    return col(c).contains(F.lit(sub))


def str_strip(c) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs and newlines too)."""
    return F.regexp_replace(F.regexp_replace(col(c), r"(?U)^\s+", ""), r"(?U)\s+$", "")


def str_case(c, mode: str = "upper") -> Column:
    """Upper or lower case, locale independent."""
    if mode == "upper":
        return F.upper(col(c))
    if mode == "lower":
        return F.lower(col(c))
    raise ValueError(f"unknown case mode {mode!r}")


def str_starts_with(c, prefix: str, start: int | None = None, end: int | None = None) -> Column:
    """Prefix test within the optional range ``s[start:end]``."""
    s = col(c) if start is None and end is None else str_slice(c, start, end)
    return s.startswith(F.lit(prefix))


def str_ends_with(c, suffix: str, start: int | None = None, end: int | None = None) -> Column:
    """Suffix test within the optional range ``s[start:end]``."""
    s = col(c) if start is None and end is None else str_slice(c, start, end)
    return s.endswith(F.lit(suffix))


def str_find(c, sub: str, start: int = 0) -> Column:
    """0-based position of the first occurrence at or after ``start``, or -1."""
    s = col(c)
    n = F.char_length(s)
    begin = F.greatest(n + F.lit(start), F.lit(0)) if start < 0 else F.lit(start)
    if sub == "":
        return F.when(s.isNull(), None).when(begin <= n, begin).otherwise(F.lit(-1))
    found = F.call_function("locate", F.lit(sub), s, begin + 1)
    return F.when(s.isNull(), None).otherwise(found - 1)


def str_count(c, sub: str, start: int | None = None, end: int | None = None) -> Column:
    """Number of non-overlapping occurrences of ``sub`` within ``s[start:end]``."""
    s = col(c) if start is None and end is None else str_slice(c, start, end)
    if sub == "":
        return F.char_length(s) + 1
    return F.regexp_count(s, F.lit(re.escape(sub))).cast("int")


def str_replace(c, old: str, new: str) -> Column:
    """Replace every literal occurrence of ``old``."""
    return F.replace(col(c), F.lit(old), F.lit(new))


def str_split(c, sep: str | None = None, maxsplit: int = -1) -> Column:
    """Split: on a literal separator keeping empty parts, or
    (``sep=None``) on runs of whitespace, dropping empty parts."""
    s = col(c)
    if sep is None:
        words = F.regexp_extract_all(s, F.lit(r"(?U)(\S+)"), 1)
        if maxsplit < 0:
            return words
        # the first maxsplit words, then the rest of the text from the next word on
        rest = F.regexp_extract(s, r"(?sU)^\s*(?:\S+\s+){" + str(maxsplit) + r"}(\S.*)$", 1)
        head = F.slice(words, 1, maxsplit) if maxsplit > 0 else F.slice(words, 1, 0)
        return F.when(F.array_size(words) <= maxsplit, words).otherwise(F.concat(head, F.array(rest)))
    if sep == "":
        raise ValueError("empty separator")
    limit = -1 if maxsplit < 0 else maxsplit + 1
    return F.split(s, re.escape(sep), limit)


def str_join(a, sep: str) -> Column:
    """Join the non-NULL elements of an array of strings with a separator."""
    return F.array_join(col(a), sep)


_SPEC = re.compile(r"%(\d+\$)?([-#+ 0,(]*)(\d+)?(\.\d+)?([a-zA-Z%])")


def _rounded_as_stored(x: Column, places: int) -> Column:
    """A double rounded half up by its exact value: 1.005, stored as a little less, gives 1.0."""
    steps = F.abs(x) * float(2 ** (places + 1))
    tie = (steps == F.floor(steps)) & (F.pmod(steps, F.lit(2.0)) == 1)  # only such numbers lie exactly between two results
    nearest = F.regexp_replace(F.format_number(x, places), ",", "").try_cast("double")
    return F.when(tie | F.isnan(x) | (F.abs(x) >= 1e15), x).otherwise(nearest)


def str_format(fmt: str, *cols, null_text: str = "null") -> Column:
    """printf-style rendering (``%s``, ``%d``, ``%.2f``, ``%2$s``, arguments
    may repeat). Each conversion is rendered on its own, so a NULL argument
    shows as ``null_text`` whatever its width or precision. ``%d`` needs an
    integral column and ``%f`` a numeric one; ``%.2f`` rounds half up on the
    stored binary value (0.125 gives 0.13, 1.005 gives 1.00)."""
    args = [col(c) for c in cols]
    parts, pos, nxt = [], 0, 0
    for m in _SPEC.finditer(fmt):
        if m.start() > pos:
            parts.append(F.lit(fmt[pos:m.start()]))
        pos = m.end()
        conv = m.group(5)
        if conv == "%":
            parts.append(F.lit("%"))
            continue
        if conv == "n":
            parts.append(F.lit("\n"))
            continue
        if m.group(1):
            idx = int(m.group(1)[:-1]) - 1
        else:
            idx, nxt = nxt, nxt + 1
        spec = "%" + (m.group(2) or "") + (m.group(3) or "") + (m.group(4) or "") + conv
        a = args[idx]
        shown = F.format_string(spec, a)
        if conv == "f":
            x = _rounded_as_stored(a.cast("double"), int((m.group(4) or ".6")[1:]))
            shown = F.when(F.typeof(a).isin("double", "float"), F.format_string(spec, x)).otherwise(shown)
        parts.append(F.when(a.isNull(), F.lit(null_text)).otherwise(shown))
    if pos < len(fmt):
        parts.append(F.lit(fmt[pos:]))
    return F.concat(*parts) if parts else F.lit("")


def str_chars(c) -> Column:
    """Array of the characters (Unicode code points, so a character outside
    the basic plane stays whole); empty for the empty string."""
    return F.regexp_extract_all(col(c), F.lit("(?s)(.)"), 1)


def str_chars_rows(df, *cols, keep=(), pos_name: str = "pos"):
    """One row per character position of one string column, or of several
    zipped up to the shortest, with the 0-based position. Empty and NULL
    strings give no rows."""
    arrays = [str_chars(c) for c in cols]
    names = [c if isinstance(c, str) else f"c{i}" for i, c in enumerate(cols)]
    shortest = F.least(*[F.array_size(a) for a in arrays])
    zipped = F.slice(F.arrays_zip(*arrays), 1, shortest)
    fields = ", ".join(f"`{n}`: string" for n in names)
    out = df.select(*keep, F.posexplode(zipped.cast(f"array<struct<{fields}>>")).alias(pos_name, "__c"))
    return out.select(*keep, F.col(pos_name).cast("int"), *[F.col("__c").getField(n).alias(n) for n in names])
