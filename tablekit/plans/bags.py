"""List and dictionary work on ``record_bags``: tag lists, number lists and
ordered key-value entries, one record per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import arrays as A
from ..functions import maps as M
from ..sources.tables import read_table


def _bags(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "record_bags")


def tag_element_access(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indexing, slicing, unpacking, pop and join on each tag list."""
    t = F.col("tags")
    popped, remainder = A.arr_pop(t)
    return _bags(spark, base_dir).select(
        "bag_id", A.arr_length(t).alias("n_tags"), A.arr_get(t, 0).alias("first_tag"),
        A.arr_get(t, -1).alias("last_tag"), A.arr_slice(t, 1, 3).alias("mid"), A.arr_get(t, 0).alias("head"),
        A.arr_slice(t, 1).alias("rest"), popped.alias("popped"), remainder.alias("remainder"),
        F.array_join(t, ", ").alias("joined"))


def most_frequent_tag(df: DataFrame) -> str | None:
    """The most frequent non-NULL tag over all records (ties by smallest
    string): counted with a grouped aggregate, one value to the driver."""
    counts = df.select(F.explode("tags").alias("tag")).where(F.col("tag").isNotNull()).groupBy("tag").count()
    top = counts.orderBy(F.col("count").desc(), F.col("tag").asc()).limit(1).collect()
    return top[0]["tag"] if top else None


def tag_membership(spark: SparkSession, base_dir: str, x: str | None = None) -> DataFrame:
    """Whether, how often and where tag ``x`` occurs in each list (default:
    the most frequent tag)."""
    df = _bags(spark, base_dir)
    x = most_frequent_tag(df) if x is None else x
    t = F.col("tags")
    if x is None:  # no record has a tag
        return df.select("bag_id", F.when(t.isNotNull(), False).alias("has_x"), F.when(t.isNotNull(), 0).alias("n_x"),
                         F.lit(None).cast("int").alias("pos_x"))
    return df.select("bag_id", A.arr_contains(t, x).alias("has_x"), A.arr_count(t, x).alias("n_x"),
                     A.arr_index(t, x).alias("pos_x"))


def tag_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append, insert, replace, remove-first, repeat and clear on each tag list."""
    t = F.col("tags")
    last, _ = A.arr_pop(t)
    return _bags(spark, base_dir).select(
        "bag_id", A.arr_extend(t, ["new", "more"]).alias("appended"), A.arr_insert(t, 1, "ins").alias("inserted"),
        A.arr_set(t, 0, "first").alias("replaced"), A.arr_remove_first(t, last).alias("removed"),
        A.arr_repeat(t, 2).alias("doubled"), A.arr_repeat(t, 0).alias("cleared"))


def nums_sort_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reverse, sort, comprehension with a condition and filter on the number
    lists; sorted tags."""
    u = F.col("nums")
    return _bags(spark, base_dir).select(
        "bag_id", A.arr_reverse(u).alias("nums_reversed"), A.arr_sort(u).alias("nums_sorted"),
        A.arr_map(u, lambda e: e * e, where=lambda e: e % 2 == 0).alias("even_squares"),
        A.arr_filter(u, lambda e: e > 100).alias("big"), A.arr_sort("tags").alias("tags_sorted"))


def tags_nums_zip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tags paired with numbers up to the shorter list; distinct pairs; unzipped back."""
    pairs = A.arr_zip("tags", "nums", names=[("tag", "string"), ("num", "bigint")])
    df = _bags(spark, base_dir).select("bag_id", pairs.alias("pairs"))
    tags_back, nums_back = A.arr_unzip("pairs", ["tag", "num"])
    return df.select("bag_id", "pairs", F.array_distinct("pairs").alias("distinct_pairs"),
                     tags_back.alias("tags_back"), nums_back.alias("nums_back"))


def tag_enumerate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per tag element with its 1-based index."""
    return A.arr_enumerate(_bags(spark, base_dir), "tags", start=1, index_name="idx", value_name="tag",
                           keep=("bag_id",))


TAG_ENUMERATE_ROWS_SQL = """
SELECT bag_id, CAST(i AS INTEGER) AS idx, tags[i] AS tag
FROM (SELECT bag_id, tags, unnest(range(1, len(tags) + 1)) AS i FROM record_bags WHERE tags IS NOT NULL)
"""


def entry_record_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first entry of each record unpacked into columns and into a list."""
    first = A.arr_get("entries", 0)
    return _bags(spark, base_dir).select(
        "bag_id", first.key.alias("first_key"), first.value.alias("first_value"),
        F.when(first.isNotNull(), F.array(first.key, first.value)).alias("as_list"),
        F.array_size("entries").alias("n_entries"))


def entries_to_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record's dictionary (last value wins) and its number of keys."""
    m = M.map_build("entries")
    return _bags(spark, base_dir).select("bag_id", m.alias("m")).select("bag_id", "m", M.map_size("m").alias("n_keys"))


def entry_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookup with a fallback, and a key membership test."""
    df = _bags(spark, base_dir).select("bag_id", M.map_build("entries").alias("d"))
    return df.select("bag_id", M.map_get("d", "color", "none").alias("color_or_default"),
                     M.map_has_key("d", "size").alias("has_size"))


# New keys merged into each dictionary.
DICT_UPDATES = {"tier": "gold", "extra": "x"}


def entry_update_pop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered update, pop of one key and pop of the last inserted entry."""
    df = _bags(spark, base_dir).select("bag_id", M.entries_to_dict("entries").alias("d"))
    popped, without = M.dict_pop("d", "color")
    last_key, last_value, before = M.dict_pop_last("d")
    return df.select("bag_id", M.dict_update("d", DICT_UPDATES).alias("updated"), popped.alias("popped_color"),
                     without.alias("without_color"), last_key.alias("last_key"), last_value.alias("last_value"),
                     before.alias("before_last"))


def entry_items_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record's dictionary items as ``(bag_id, key, value)`` rows."""
    df = _bags(spark, base_dir).select("bag_id", M.entries_last_wins("entries").alias("d"))
    return M.map_items(df, "d", keep=("bag_id",))
