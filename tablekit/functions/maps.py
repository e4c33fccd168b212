"""Dictionary columns.

A dictionary whose insertion order matters is kept as an ordered
``array<struct<key, value>>`` ("entries"); ``MapType`` is used where order does
not matter. Repeated keys resolve to the last value, as with assignment.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import col, lit_or_col


def _later_has_key(entries: Column, e: Column, k: Column) -> Column:
    return F.exists(F.slice(entries, k + 2, F.greatest(F.array_size(entries) - k - 1, F.lit(0))),
                    lambda x: x.key.eqNullSafe(e.key))


def _earlier_has_key(entries: Column, e: Column, k: Column) -> Column:
    return F.exists(F.slice(entries, 1, k), lambda x: x.key.eqNullSafe(e.key))


def entries_last_wins(entries) -> Column:
    """Keep, for each key, only its last entry (order of those last entries)."""
    entries = col(entries)
    return F.filter(entries, lambda e, k: ~_later_has_key(entries, e, k))


def entries_to_dict(entries) -> Column:
    """Entries collapsed to one per key, ordered by first appearance, holding
    the value of the last appearance: the order a dictionary keeps."""
    entries = col(entries)
    firsts = F.filter(entries, lambda e, k: ~_earlier_has_key(entries, e, k))
    return F.transform(firsts, lambda e: F.struct(
        e.key.alias("key"),
        F.element_at(F.filter(entries, lambda x: x.key.eqNullSafe(e.key)), -1).value.alias("value")))


def map_build(entries) -> Column:
    """Map from ordered entries; the later value wins for a repeated key.
    Entries with a NULL key are left out (a map key cannot be NULL)."""
    entries = col(entries)
    kept = F.filter(entries_last_wins(entries), lambda e: e.key.isNotNull())
    return F.map_from_entries(kept)


def map_from_pairs(keys: list, values: list) -> Column:
    """Literal map; the last value wins for a repeated key."""
    d = dict(zip(keys, values))
    return F.create_map(*[x for k, v in d.items() for x in (F.lit(k), F.lit(v))])


def map_get(m, key, default=None) -> Column:
    """Value for ``key`` when present (even if NULL), else ``default``."""
    m = col(m)
    key = lit_or_col(key)
    return F.when(F.map_contains_key(m, key), F.try_element_at(m, key)).otherwise(lit_or_col(default))


def map_has_key(m, key) -> Column:
    return F.map_contains_key(col(m), lit_or_col(key))


def map_size(m) -> Column:
    return F.cardinality(col(m))


def dict_update(entries, updates: dict) -> Column:
    """Ordered update: existing keys keep their place and take the new value,
    new keys go last in the given order."""
    entries = col(entries)
    upd = F.create_map(*[x for k, v in updates.items() for x in (F.lit(k), F.lit(v))])
    kept = F.transform(entries, lambda e: F.struct(
        e.key.alias("key"),
        F.when(F.map_contains_key(upd, e.key), F.try_element_at(upd, e.key)).otherwise(e.value).alias("value")))
    new = [F.struct(F.lit(k).alias("key"), F.lit(v).cast("string").alias("value")) for k, v in updates.items()]
    extra = F.filter(F.array(*new), lambda n: ~F.exists(entries, lambda e: e.key.eqNullSafe(n.key)))
    return F.concat(kept, extra)


def dict_pop(entries, key):
    """``(value, remainder)`` for ``key``: its value (NULL if absent) and the
    entries without it."""
    entries = col(entries)
    key = lit_or_col(key)
    value = F.element_at(F.filter(entries, lambda e: e.key.eqNullSafe(key)), -1).value
    value = F.when(F.exists(entries, lambda e: e.key.eqNullSafe(key)), value)
    return value, F.filter(entries, lambda e: ~e.key.eqNullSafe(key))


def dict_pop_last(entries):
    """``(last_key, last_value, before_last)``: the most recently inserted entry
    and the entries before it."""
    entries = col(entries)
    n = F.array_size(entries)
    last = F.get(entries, n - 1)
    return last.key, last.value, F.slice(entries, 1, F.greatest(n - 1, F.lit(0)))


def map_items(df, column: str, keep=()):
    """One row per entry of a map or entries column: ``key`` and ``value``."""
    dtype = df.schema[column].dataType.typeName()
    if dtype == "map":
        return df.select(*keep, F.explode(column).alias("key", "value"))
    return df.select(*keep, F.inline(column))


def map_update(m, other) -> Column:
    """Merge ``other`` (a map Column or a dict) into ``m``; ``other`` wins."""
    m = col(m)
    if isinstance(other, dict):
        other = F.create_map(*[x for k, v in other.items() for x in (F.lit(k), F.lit(v))])
    return F.map_concat(F.map_filter(m, lambda k, _: ~F.map_contains_key(other, k)), other)


def map_pop(m, key):
    """``(value, remainder)`` for a map: the key's value (NULL if absent)
    and the map without it."""
    m = col(m)
    key = lit_or_col(key)
    return F.try_element_at(m, key), F.map_filter(m, lambda k, _: k != key)
