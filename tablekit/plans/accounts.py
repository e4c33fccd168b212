"""String formatting and character work on ``account_rows``, text edits on
``house_listings``, and group-relative scores on listings and candidate pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import strings as S
from ..operators.missing import nan_to_null
from ..operators.windows import group_max_score, group_minmax_scale, pair_difference_scores
from ..sources.tables import read_table


def _accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "account_rows")


def string_slices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Character access and slices of account names."""
    s = F.col("account_name")
    return _accounts(spark, base_dir).select(
        "id", S.str_char_at(s, 0).alias("first_char"), S.str_char_at(s, -1).alias("last_char"),
        S.str_slice(s, 1, 4).alias("slice_1_4"), S.str_slice(s, None, None, -1).alias("reversed"),
        S.str_slice(s, None, None, 2).alias("every_second"), S.str_slice(s, -3).alias("tail_from_m3"))


STRING_SLICES_SQL = """
SELECT id, CASE WHEN length(account_name) > 0 THEN account_name[1] END AS first_char,
  CASE WHEN length(account_name) > 0 THEN account_name[length(account_name)] END AS last_char,
  substr(account_name, 2, 3) AS slice_1_4, reverse(account_name) AS reversed,
  array_to_string(list_transform(range(1, length(account_name) + 1, 2), lambda i: substr(account_name, i, 1)), '') AS every_second,
  CASE WHEN length(account_name) < 3 THEN account_name ELSE substr(account_name, length(account_name) - 2) END AS tail_from_m3
FROM account_rows
"""

# Layout of the account label.
ACCOUNT_LABEL_FORMAT = "%s #%d limit %.2f (%s)"


def account_label_format(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account rendered as one formatted text line."""
    return _accounts(spark, base_dir).select(
        "id", S.str_format(ACCOUNT_LABEL_FORMAT, "account_name", "id", "credit_limit", "status").alias("label"))


def char_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per character of each account name with its 0-based position."""
    df = _accounts(spark, base_dir).where(F.col("account_name").isNotNull() & (F.length("account_name") > 0))
    return df.select("id", F.posexplode(S.str_chars("account_name")).alias("pos", "ch")).select(
        "id", F.col("pos").cast("int"), "ch")


CHAR_POSITIONS_SQL = """
SELECT id, CAST(i - 1 AS INTEGER) AS pos, substr(account_name, i, 1) AS ch
FROM (SELECT id, account_name, unnest(range(1, length(account_name) + 1)) AS i FROM account_rows
      WHERE account_name IS NOT NULL AND length(account_name) > 0)
"""


def _listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "house_listings")


def listing_text_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case changes, literal replacement and concatenation on listing text."""
    return _listings(spark, base_dir).select(
        "listing_id", S.str_case("district", "upper").alias("district_upper"),
        S.str_case("house_name", "lower").alias("name_lower"),
        S.str_replace("room_count", "+", " plus ").alias("rooms_text"),
        S.str_concat("district", F.lit("/"), "house_name").alias("full_name"))


def district_minmax_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing price and size min-max scaled within the district."""
    df = nan_to_null(_listings(spark, base_dir).select("listing_id", "district", "price", "size_m2"))
    out = group_minmax_scale(df, ["district"], ["price", "size_m2"])
    return out.select("listing_id", "district", "price_score", F.col("size_m2_score").alias("size_score"))


DISTRICT_MINMAX_SCALE_SQL = """
WITH l AS (SELECT listing_id, district, price, CASE WHEN isnan(size_m2) THEN NULL ELSE size_m2 END AS size_m2
           FROM house_listings),
g AS (SELECT district, min(price) AS pmin, max(price) AS pmax, min(size_m2) AS smin, max(size_m2) AS smax
      FROM l GROUP BY district)
SELECT listing_id, district,
  CASE WHEN pmax <> pmin THEN (price - pmin) / (pmax - pmin) END AS price_score,
  CASE WHEN smax <> smin THEN (size_m2 - smin) / (smax - smin) END AS size_score
FROM l JOIN g USING (district)
"""


def district_max_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing price and size scored against the district maximum."""
    df = nan_to_null(_listings(spark, base_dir).select("listing_id", "district", "price", "size_m2"))
    out = group_max_score(df, ["district"], ["price", "size_m2"])
    return out.select("listing_id", "district", "price_score", F.col("size_m2_score").alias("size_score"))


DISTRICT_MAX_SCORE_SQL = """
WITH l AS (SELECT listing_id, district, price, CASE WHEN isnan(size_m2) THEN NULL ELSE size_m2 END AS size_m2
           FROM house_listings),
g AS (SELECT district, max(price) AS pmax, max(size_m2) AS smax FROM l GROUP BY district)
SELECT listing_id, district,
  CASE WHEN pmax <> 0 THEN (pmax - price) / pmax END AS price_score,
  CASE WHEN smax <> 0 THEN (smax - size_m2) / smax END AS size_score
FROM l JOIN g USING (district)
"""


def pair_gap_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price and size gaps and the distance of each candidate, min-max
    scaled within its anchor."""
    df = read_table(spark, base_dir, "candidate_pairs")
    out = pair_difference_scores(df, "group_id", {"price_dif": ("price", "price1"), "size_dif": ("size", "size1")},
                                 extra=["distance"])
    return out.select("group_id", "group_id1", "price_dif", "size_dif", "distance", "price_dif_score",
                      "size_dif_score", "distance_score")


PAIR_GAP_SCORES_SQL = """
WITH p AS (SELECT group_id, group_id1, abs(price - price1) AS price_dif, abs(size - size1) AS size_dif, distance
           FROM candidate_pairs),
g AS (SELECT group_id, min(price_dif) a0, max(price_dif) a1, min(size_dif) b0, max(size_dif) b1,
             min(distance) c0, max(distance) c1 FROM p GROUP BY group_id)
SELECT group_id, group_id1, price_dif, size_dif, distance,
  CASE WHEN a1 <> a0 THEN (price_dif - a0) / (a1 - a0) END AS price_dif_score,
  CASE WHEN b1 <> b0 THEN (size_dif - b0) / (b1 - b0) END AS size_dif_score,
  CASE WHEN c1 <> c0 THEN (distance - c0) / (c1 - c0) END AS distance_score
FROM p JOIN g USING (group_id)
"""


def listing_cleanup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chained clean-up of listings: drop the listing date, drop listings
    missing size, price or room count (NaN counts), rename ``house_name`` to
    ``house`` and add the price per square metre."""
    from ..operators.relational import clean_table
    df = nan_to_null(_listings(spark, base_dir), ["size_m2"])
    return clean_table(df, drop=["listed_on"], required=["size_m2", "price", "room_count"],
                       rename={"house_name": "house"},
                       assign={"price_per_m2": F.try_divide(F.col("price").cast("double"), F.col("size_m2"))})


LISTING_CLEANUP_SQL = """
SELECT listing_id, house_name AS house, district, size_m2, price, room_count,
       CASE WHEN size_m2 <> 0 THEN price / size_m2 END AS price_per_m2
FROM house_listings
WHERE size_m2 IS NOT NULL AND NOT isnan(size_m2) AND price IS NOT NULL AND room_count IS NOT NULL
"""
