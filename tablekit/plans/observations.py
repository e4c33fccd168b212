"""Profiling, bucketing, sampling and random features over ``observations``
(six numeric features, two categories and a 0/1 outcome)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import case_buckets, keyed_choice, keyed_int, keyed_normal, keyed_uniform, threshold_label
from ..operators import aggregates as agg
from ..operators.classify import train_test_split
from ..operators.relational import derive_columns, positional_join, sample_rows
from ..operators.windows import top_n_per_group
from ..sources.tables import read_table

FEATURES = ["normal1", "normal2", "normal3", "normal4", "normal5", "normal6"]


def _obs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "observations")


def observation_column_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, min, max, mean, rounded sum and sample deviation of normal2."""
    return agg.column_stats(_obs(spark, base_dir), "normal2")


def _stats_sql(col: str) -> str:
    return (f"count({col}) AS n, min({col}) AS min_value, max({col}) AS max_value, avg({col}) AS mean_value, "
            f"round(sum({col}), 2) AS sum_value, stddev_samp({col}) AS stddev_value")


OBSERVATION_COLUMN_STATS_SQL = f"SELECT {_stats_sql('normal2')} FROM observations"


def observation_group_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same statistics of normal1 per (c1, c2) combination."""
    return agg.group_stats(_obs(spark, base_dir), ["c1", "c2"], "normal1")


OBSERVATION_GROUP_STATS_SQL = f"SELECT c1, c2, {_stats_sql('normal1')} FROM observations GROUP BY c1, c2"

# The SQL predicate of the filtered profile.
FILTER_PREDICATE = "c1 = 'A' AND normal3 <> 0.9 AND y = 0 AND normal1 > 0"


def observation_filtered_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics of normal1 over the rows passing a SQL predicate string."""
    return agg.filtered_stats(_obs(spark, base_dir), FILTER_PREDICATE, "normal1")


OBSERVATION_FILTERED_STATS_SQL = f"SELECT {_stats_sql('normal1')} FROM observations WHERE {FILTER_PREDICATE}"


def label_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per outcome value (NULL its own group)."""
    return agg.value_counts(_obs(spark, base_dir), ["y"])


LABEL_VALUE_COUNTS_SQL = "SELECT y, count(*) AS n FROM observations GROUP BY y"


def category_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of c1 against c2 with zeros in empty cells."""
    return agg.crosstab(_obs(spark, base_dir), "c1", "c2", ["ZA", "ZB", None])


CATEGORY_CROSSTAB_SQL = """
SELECT coalesce(c1, 'null') AS c1_c2, CAST(count_if(c2 = 'ZA') AS BIGINT) AS "ZA", CAST(count_if(c2 = 'ZB') AS BIGINT) AS "ZB",
       CAST(count_if(c2 IS NULL) AS BIGINT) AS "null"
FROM observations GROUP BY coalesce(c1, 'null')
"""


def describe_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed summary row per numeric column."""
    return agg.describe_columns(_obs(spark, base_dir), FEATURES + ["y"])


DESCRIBE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{'int' if c == 'y' else 'double'}' AS data_type, count({c}) AS n, "
    f"avg({c}) AS mean, stddev_samp({c}) AS stddev, CAST(min({c}) AS DOUBLE) AS min_value, "
    f"CAST(max({c}) AS DOUBLE) AS max_value FROM observations" for c in FEATURES + ["y"])


def describe_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary with exact, interpolated quartiles of each feature."""
    return agg.describe_quartiles(_obs(spark, base_dir), FEATURES)


DESCRIBE_QUARTILES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"min({c}) AS min_value, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, max({c}) AS max_value FROM observations" for c in FEATURES)


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of features."""
    return agg.correlation_matrix(_obs(spark, base_dir), FEATURES)


CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS x, '{b}' AS y, "
    + ("CASE WHEN count_if(" + a + " IS NOT NULL) >= 2 AND var_samp(" + a + ") > 0 THEN 1.0 END"
       if a == b else f"CASE WHEN isnan(corr({a}, {b})) THEN NULL ELSE corr({a}, {b}) END")
    + " AS r FROM observations" for a in FEATURES for b in FEATURES)


def pair_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """10 x 10 binned counts for every ordered pair of features."""
    return agg.pair_histogram(_obs(spark, base_dir), FEATURES, 10)


def _bin_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN b.{c}_hi = b.{c}_lo THEN 1 ELSE "
            f"least(1 + CAST(floor(10 * ({c} - b.{c}_lo) / (b.{c}_hi - b.{c}_lo)) AS INTEGER), 10) END")


PAIR_HISTOGRAM_SQL = (
    "WITH b AS (SELECT " + ", ".join(f"min({c}) AS {c}_lo, max({c}) AS {c}_hi" for c in FEATURES)
    + " FROM observations), binned AS (SELECT " + ", ".join(f"{_bin_sql(c)} AS {c}" for c in FEATURES)
    + " FROM observations, b) "
    + " UNION ALL ".join(
        f"SELECT '{a}' AS x, '{b}' AS y, {a} AS x_bin, {b} AS y_bin, count(*) AS n FROM binned "
        f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY {a}, {b}" for a in FEATURES for b in FEATURES))


def top2_per_category_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two largest normal1 per (c1, c2), numbered within the group."""
    df = _obs(spark, base_dir).select("obs_id", "c1", "c2", "normal1")
    order = [F.col("normal1").desc_nulls_last(), F.col("obs_id").asc()]
    return top_n_per_group(df, ["c1", "c2"], order, 2, name="row_number")


TOP2_PER_CATEGORY_PAIR_SQL = """
SELECT obs_id, c1, c2, normal1, CAST(row_number AS INTEGER) AS row_number FROM (
  SELECT obs_id, c1, c2, normal1,
         row_number() OVER (PARTITION BY c1, c2 ORDER BY normal1 DESC NULLS LAST, obs_id) AS row_number
  FROM observations) WHERE row_number <= 2
"""

# Range buckets of normal3: (upper bound, bound included, label); the rest is 'E'.
NORMAL3_CUTS = [(0.1, True, "A"), (0.7, True, "B"), (1.0, True, "C"), (1.3, False, "D")]


def normal3_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Letter bucket of normal3 by the first matching range."""
    df = _obs(spark, base_dir).select("obs_id", "normal3")
    return df.withColumn("bucket", case_buckets("normal3", NORMAL3_CUTS, "E"))


NORMAL3_BUCKETS_SQL = """
SELECT obs_id, normal3, CASE WHEN normal3 <= 0.1 THEN 'A' WHEN normal3 <= 0.7 THEN 'B' WHEN normal3 <= 1 THEN 'C'
  WHEN normal3 < 1.3 THEN 'D' ELSE 'E' END AS bucket FROM observations
"""


def threshold_product_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """1 when the six features multiply to more than 80."""
    df = _obs(spark, base_dir)
    return df.select("obs_id", threshold_label(FEATURES, 80.0).alias("flag"))


THRESHOLD_PRODUCT_LABEL_SQL = """
SELECT obs_id, CASE WHEN coalesce(normal1 * normal2 * normal3 * normal4 * normal5 * normal6 > 80, false)
  THEN 1 ELSE 0 END AS flag FROM observations
"""


def weighted_difference(spark: SparkSession, base_dir: str) -> DataFrame:
    """A derived column: three times normal1 minus three times normal3."""
    df = _obs(spark, base_dir).select("obs_id", "normal1", "normal3")
    return derive_columns(df, {"new_col": 3 * F.col("normal1") - 3 * F.col("normal3")})


WEIGHTED_DIFFERENCE_SQL = "SELECT obs_id, normal1, normal3, 3 * normal1 - 3 * normal3 AS new_col FROM observations"


def _keyed_u_sql(seed, key: str) -> str:
    return (f"(CAST(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8)) AS UBIGINT)"
            f" / 4294967296.0)")


def keyed_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """A reproducible 10% Bernoulli sample by a keyed hash of obs_id."""
    return sample_rows(_obs(spark, base_dir), 0.1, seed=0, key="obs_id")


KEYED_SAMPLE_SQL = f"SELECT * FROM observations WHERE {_keyed_u_sql(0, 'obs_id')} < 0.1"


def keyed_random_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reproducible uniform, normal and categorical draws per obs_id."""
    df = _obs(spark, base_dir).select("obs_id")
    normal = keyed_normal(2, 3, "obs_id")
    return df.select(
        "obs_id", keyed_uniform(1, "obs_id").alias("uniform"), normal.alias("normal"),
        F.abs(F.round(F.lit(10.0) * normal, 2)).alias("normal_abs"),
        keyed_choice(4, "obs_id", ["A", "B"], [0.3, 0.7]).alias("category"),
        keyed_int(5, "obs_id", 5, 15).alias("int_draw"))


def keyed_train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """70/30 train/test tag per obs_id by a keyed hash."""
    return train_test_split(_obs(spark, base_dir).select("obs_id"), "obs_id", 0.7, seed=0)


KEYED_TRAIN_TEST_SPLIT_SQL = (f"SELECT obs_id, CASE WHEN {_keyed_u_sql(0, 'obs_id')} < 0.7 THEN 'train' "
                              "ELSE 'test' END AS split FROM observations")


def positional_pairing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The n-th observation (by obs_id) paired with the n-th account (by id)."""
    obs = _obs(spark, base_dir).select("obs_id")
    acc = read_table(spark, base_dir, "account_rows").select(F.col("id").alias("account_id"))
    return positional_join(obs, acc, ["obs_id"], ["account_id"], name="pos").select("pos", "obs_id", "account_id")


POSITIONAL_PAIRING_SQL = """
SELECT o.pos, o.obs_id, a.account_id FROM
 (SELECT obs_id, row_number() OVER (ORDER BY obs_id) AS pos FROM observations) o JOIN
 (SELECT id AS account_id, row_number() OVER (ORDER BY id) AS pos FROM account_rows) a ON o.pos = a.pos
"""


def least_squares_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of normal2 on normal1 and normal3 without an intercept."""
    from ..operators.linalg import least_squares
    return least_squares(_obs(spark, base_dir), ["normal1", "normal3"], "normal2")


def observations_arrow_export(spark: SparkSession, base_dir: str, max_rows: int = 5_000_000) -> DataFrame:
    """Hand the table to pandas through Arrow batches (refused above
    ``max_rows``) and return the delivered frame as a table again."""
    from ..sources.arrow import arrow_export, arrow_import
    df = _obs(spark, base_dir)
    pdf = arrow_export(df, max_rows)
    return arrow_import(spark, pdf, df.schema)
