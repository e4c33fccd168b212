"""Cleaning and profiling of survey answers with gaps (``survey_people``).

NULL, and NaN in ``height``, count as missing; the empty string is a value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import aggregates as agg
from ..operators import missing as nul
from ..operators.relational import binarize_columns, encode_labels, equi_join
from ..sources.tables import read_table, table_from_rows

COLUMNS = ["person_id", "name", "height", "age", "gender", "profession"]
ANSWERS = ["height", "age", "gender", "profession"]


def _people(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "survey_people")


def drop_rows_any_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with no missing value in any column."""
    return nul.drop_null_any(_people(spark, base_dir))


DROP_ROWS_ANY_NULL_SQL = """
SELECT * FROM survey_people
WHERE person_id IS NOT NULL AND name IS NOT NULL AND height IS NOT NULL AND NOT isnan(height)
  AND age IS NOT NULL AND gender IS NOT NULL AND profession IS NOT NULL
"""


def drop_rows_all_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that are not entirely missing (an id alone keeps a row)."""
    return nul.drop_null_all(_people(spark, base_dir))


DROP_ROWS_ALL_NULL_SQL = """
SELECT * FROM survey_people
WHERE NOT (person_id IS NULL AND name IS NULL AND (height IS NULL OR isnan(height)) AND age IS NULL
           AND gender IS NULL AND profession IS NULL)
"""


def keep_rows_min_present(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with at least two present answers among height, age, gender and profession."""
    return nul.drop_null_thresh(_people(spark, base_dir), 2, ANSWERS)


KEEP_ROWS_MIN_PRESENT_SQL = """
SELECT * FROM survey_people
WHERE (CASE WHEN height IS NULL OR isnan(height) THEN 0 ELSE 1 END) + (CASE WHEN age IS NULL THEN 0 ELSE 1 END)
    + (CASE WHEN gender IS NULL THEN 0 ELSE 1 END) + (CASE WHEN profession IS NULL THEN 0 ELSE 1 END) >= 2
"""


def fill_numeric_zero(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing numbers become 0; text columns keep their NULLs."""
    return nul.fill_numeric(_people(spark, base_dir), 0)


FILL_NUMERIC_ZERO_SQL = """
SELECT coalesce(person_id, 0) AS person_id, name,
       CASE WHEN height IS NULL OR isnan(height) THEN 0.0 ELSE height END AS height,
       coalesce(age, 0) AS age, gender, profession
FROM survey_people
"""


def fill_profession_free(spark: SparkSession, base_dir: str) -> DataFrame:
    """A missing profession becomes 'Free'; '' stays."""
    return nul.fill_string(_people(spark, base_dir), "Free", ["profession"])


FILL_PROFESSION_FREE_SQL = """
SELECT person_id, name, height, age, gender, coalesce(profession, 'Free') AS profession FROM survey_people
"""


def profession_presence_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profession replaced by 'Occupied' when present, 'Unknown' when missing."""
    df = _people(spark, base_dir)
    return df.withColumn("profession", nul.presence_label("profession", "Occupied", "Unknown"))


PROFESSION_PRESENCE_LABEL_SQL = """
SELECT person_id, name, height, age, gender,
       CASE WHEN profession IS NOT NULL THEN 'Occupied' ELSE 'Unknown' END AS profession
FROM survey_people
"""


def impute_median_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing height and age filled with an approximate median (rank error 0.001)."""
    return nul.impute_median(_people(spark, base_dir), ["height", "age"], rel_error=0.001)


def rows_missing_height(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose height is missing (NaN shown as NULL)."""
    return nul.filter_null(_people(spark, base_dir), "height")


ROWS_MISSING_HEIGHT_SQL = """
SELECT person_id, name, CAST(NULL AS DOUBLE) AS height, age, gender, profession
FROM survey_people WHERE height IS NULL OR isnan(height)
"""


def rows_with_profession(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose profession is present and not ''."""
    return nul.filter_present(_people(spark, base_dir), "profession", blank_is_missing=True)


ROWS_WITH_PROFESSION_SQL = "SELECT * FROM survey_people WHERE profession IS NOT NULL AND profession <> ''"


def null_counts_by_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per column, from one pass."""
    return nul.null_counts(_people(spark, base_dir), COLUMNS)


NULL_COUNTS_BY_COLUMN_SQL = """
SELECT 'person_id' AS column_name, CAST(count_if(person_id IS NULL) AS BIGINT) AS n_missing FROM survey_people UNION ALL
SELECT 'name', CAST(count_if(name IS NULL) AS BIGINT) FROM survey_people UNION ALL
SELECT 'height', CAST(count_if(height IS NULL OR isnan(height)) AS BIGINT) FROM survey_people UNION ALL
SELECT 'age', CAST(count_if(age IS NULL) AS BIGINT) FROM survey_people UNION ALL
SELECT 'gender', CAST(count_if(gender IS NULL) AS BIGINT) FROM survey_people UNION ALL
SELECT 'profession', CAST(count_if(profession IS NULL) AS BIGINT) FROM survey_people
"""


def age_stats_by_profession(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, count and sum of known ages per profession (NULL its own group)."""
    return agg.group_null_aware(_people(spark, base_dir), ["profession"], "age", ("mean_age", "n_age", "sum_age"))


AGE_STATS_BY_PROFESSION_SQL = """
SELECT profession, avg(age) AS mean_age, count(age) AS n_age, CAST(sum(age) AS BIGINT) AS sum_age
FROM survey_people GROUP BY profession
"""


def gender_age_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean age and number of stated professions per gender value."""
    return _people(spark, base_dir).groupBy("gender").agg(
        F.avg("age").alias("avg_age"), F.count("profession").alias("count_profession"))


GENDER_AGE_PROFILE_SQL = """
SELECT gender, avg(age) AS avg_age, count(profession) AS count_profession FROM survey_people GROUP BY gender
"""


def age_over_30_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics of the ages above 30."""
    names = ("n", "min_age", "max_age", "mean_age", "sum_age", "stddev_age")
    return agg.filtered_stats(_people(spark, base_dir), F.col("age") > 30, "age", names=names, sum_digits=None)


AGE_OVER_30_STATS_SQL = """
SELECT count(age) AS n, min(age) AS min_age, max(age) AS max_age, avg(age) AS mean_age,
       CAST(sum(age) AS BIGINT) AS sum_age, stddev_samp(age) AS stddev_age
FROM survey_people WHERE age > 30
"""


def binarize_over_40(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each answer column becomes 1 when its value, read as a number, exceeds 40."""
    return binarize_columns(_people(spark, base_dir), 40, ["name", "height", "age", "gender", "profession"])


BINARIZE_OVER_40_SQL = """
SELECT person_id,
  CASE WHEN coalesce(TRY_CAST(trim(name) AS DOUBLE) > 40 AND NOT isnan(TRY_CAST(trim(name) AS DOUBLE)), false) THEN 1 ELSE 0 END AS name,
  CASE WHEN coalesce(height > 40 AND NOT isnan(height), false) THEN 1 ELSE 0 END AS height,
  CASE WHEN coalesce(age > 40, false) THEN 1 ELSE 0 END AS age,
  CASE WHEN coalesce(TRY_CAST(trim(gender) AS DOUBLE) > 40 AND NOT isnan(TRY_CAST(trim(gender) AS DOUBLE)), false) THEN 1 ELSE 0 END AS gender,
  CASE WHEN coalesce(TRY_CAST(trim(profession) AS DOUBLE) > 40 AND NOT isnan(TRY_CAST(trim(profession) AS DOUBLE)), false) THEN 1 ELSE 0 END AS profession
FROM survey_people
"""


def category_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct levels of each text column, NULL counting as one."""
    return agg.category_cardinality(_people(spark, base_dir), ["name", "gender", "profession"])


CATEGORY_CARDINALITY_SQL = """
SELECT 'name' AS column_name, count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) AS n_levels FROM survey_people UNION ALL
SELECT 'gender', count(DISTINCT gender) + max(CASE WHEN gender IS NULL THEN 1 ELSE 0 END) FROM survey_people UNION ALL
SELECT 'profession', count(DISTINCT profession) + max(CASE WHEN profession IS NULL THEN 1 ELSE 0 END) FROM survey_people
"""

# Codes for the gender answers.
GENDER_CODES = {"M": 0, "F": 1}


def category_label_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gender recoded with a fixed dictionary; other values become NULL."""
    df = _people(spark, base_dir).select("person_id", "gender")
    return encode_labels(df, ["gender"], GENDER_CODES, suffix="_code").select(
        "person_id", "gender", F.col("gender_code").cast("int"))


CATEGORY_LABEL_ENCODING_SQL = """
SELECT person_id, gender, CAST(CASE WHEN gender = 'M' THEN 0 WHEN gender = 'F' THEN 1 END AS INTEGER) AS gender_code
FROM survey_people
"""

# Lookup of professions and their sectors.
PROFESSION_SECTORS = [
    ("Doctor", "Health"), ("Nurse", "Health"), ("Engineer", "Industry"), ("Farmer", "Industry"),
    ("Teacher", "Education"), ("Analyst", "Finance"), ("Lawyer", "Law"),
]


def profession_sector_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survey rows joined to a small literal lookup of sectors (exact match)."""
    lookup = table_from_rows(spark, PROFESSION_SECTORS, "profession string, sector string")
    people = _people(spark, base_dir).select("person_id", "profession")
    # the lookup is a fixed literal table, so broadcasting it is bounded
    return equi_join(people, F.broadcast(lookup).withColumnRenamed("profession", "lk_profession"),
                     ["profession"], ["lk_profession"]).select("person_id", "profession", "sector")


PROFESSION_SECTOR_LOOKUP_SQL = """
SELECT p.person_id, p.profession, l.sector FROM survey_people p JOIN (VALUES
 ('Doctor', 'Health'), ('Nurse', 'Health'), ('Engineer', 'Industry'), ('Farmer', 'Industry'),
 ('Teacher', 'Education'), ('Analyst', 'Finance'), ('Lawyer', 'Law')) l(profession, sector)
ON p.profession = l.profession
"""


def clean_survey(df: DataFrame, placeholder: str = "Profession") -> DataFrame:
    """NaN to NULL; drop rows whose answers and name are all missing; fill
    height with its mean, age with its mean truncated to an integer, and the
    text columns with ``placeholder``. ``person_id`` is never filled."""
    df = nul.nan_to_null(df, ["height"])
    df = nul.drop_null_all(df, ["name", "height", "age", "gender", "profession"])
    df = nul.impute_mean(df, ["height", "age"])
    return nul.fill_string(df, placeholder, ["name", "gender", "profession"])


def survey_null_cleanup(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean the survey table and save it to a new folder; returns the saved table."""
    from ..session import scratch_path
    cleaned = clean_survey(_people(spark, base_dir))
    out_path = out_path or scratch_path(spark, "survey_clean")
    cleaned.write.mode("errorifexists").parquet(out_path)
    return spark.read.schema(cleaned.schema).parquet(out_path)


SURVEY_NULL_CLEANUP_SQL = """
WITH base AS (
  SELECT person_id, name, CASE WHEN isnan(height) THEN NULL ELSE height END AS height, age, gender, profession
  FROM survey_people),
kept AS (SELECT * FROM base WHERE NOT (name IS NULL AND height IS NULL AND age IS NULL AND gender IS NULL AND profession IS NULL)),
m AS (SELECT avg(height) AS mh, trunc(avg(age)) AS ma FROM kept)
SELECT person_id, coalesce(name, 'Profession') AS name, coalesce(height, m.mh) AS height,
       coalesce(age, CAST(m.ma AS BIGINT)) AS age, coalesce(gender, 'Profession') AS gender,
       coalesce(profession, 'Profession') AS profession
FROM kept, m
"""


def survey_mean_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing height and age filled with their column means in one pass
    (NaN counts as missing; the integer age takes the mean truncated)."""
    df = nul.nan_to_null(_people(spark, base_dir), ["height"])
    return nul.impute_mean(df, ["height", "age"])


SURVEY_MEAN_IMPUTATION_SQL = """
WITH base AS (SELECT person_id, name, CASE WHEN isnan(height) THEN NULL ELSE height END AS height, age, gender,
                     profession FROM survey_people),
m AS (SELECT avg(height) AS mh, trunc(avg(age)) AS ma FROM base)
SELECT person_id, name, coalesce(height, m.mh) AS height, coalesce(age, CAST(m.ma AS BIGINT)) AS age, gender, profession
FROM base, m
"""
