"""Vector and matrix work on ``matrix_rows`` (one matrix row per record) and
``embeddings`` (one vector per record)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import vectors as V
from ..operators import centroids, linalg
from ..operators import matrices as MX
from ..sources.tables import read_table


def _rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "matrix_rows")


def matrix_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, width range, cells and NULL rows per matrix; ragged flag."""
    return MX.matrix_shape(_rows(spark, base_dir))


MATRIX_SHAPE_SQL = """
SELECT matrix_id, count(*) AS n_rows, CAST(min(len(vals)) AS INTEGER) AS min_width,
  CAST(max(len(vals)) AS INTEGER) AS max_width, CAST(coalesce(sum(len(vals)), 0) AS BIGINT) AS n_cells,
  CAST(count_if(vals IS NULL) AS BIGINT) AS n_null_rows, min(len(vals)) <> max(len(vals)) AS ragged
FROM matrix_rows GROUP BY matrix_id
"""


def matrix_transpose(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every matrix transposed, in cell form."""
    return MX.matrix_transpose(_rows(spark, base_dir))


MATRIX_TRANSPOSE_SQL = """
SELECT matrix_id, CAST(j - 1 AS INTEGER) AS i_t, row_idx AS j_t, vals[j] AS v
FROM (SELECT matrix_id, row_idx, vals, unnest(range(1, len(vals) + 1)) AS j FROM matrix_rows WHERE vals IS NOT NULL)
"""


def matrix_block_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last ten rows of each matrix, columns 1 to 3."""
    return MX.matrix_block(_rows(spark, base_dir), 10, 1, 4)


MATRIX_BLOCK_SLICE_SQL = """
SELECT r.matrix_id, r.row_idx, r.vals[2:4] AS block FROM matrix_rows r
JOIN (SELECT matrix_id, count(*) AS n FROM matrix_rows GROUP BY matrix_id) c USING (matrix_id)
WHERE r.row_idx >= c.n - 10
"""


def matrix_reshape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row-major reshape to width 4 where the cell count allows."""
    return MX.matrix_reshape(_rows(spark, base_dir), 4)


def matrix_hstack_squares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each matrix with the columns of its element-wise square appended."""
    # both halves come from the same row, so no join is needed to bring them together
    rows = _rows(spark, base_dir).where("vals is not null")
    return rows.select("matrix_id", "row_idx", F.concat("vals", F.transform("vals", lambda e: e * e)).alias("stacked"))


MATRIX_HSTACK_SQL = """
SELECT matrix_id, row_idx, list_concat(vals, list_transform(vals, lambda e: e * e)) AS stacked
FROM matrix_rows WHERE vals IS NOT NULL
"""


def matrix_reductions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum, mean, population variance and deviation and max, per matrix,
    column and row."""
    return MX.matrix_reduce(_rows(spark, base_dir))


def matrix_column_center(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each matrix minus its column means."""
    return MX.matrix_center_columns(_rows(spark, base_dir))


def matrix_vector_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row times the vector 1, 2, 3, ... of its width."""
    return MX.matrix_vector_product(_rows(spark, base_dir))


MATRIX_VECTOR_PRODUCT_SQL = """
SELECT matrix_id, row_idx,
  CAST(list_sum(list_transform(range(1, len(vals) + 1), lambda j: vals[j] * j)) AS BIGINT) AS value
FROM matrix_rows WHERE vals IS NOT NULL AND len(vals) > 0 AND list_count(vals) = len(vals)
UNION ALL
SELECT matrix_id, row_idx, CASE WHEN len(vals) = 0 THEN 0 END FROM matrix_rows
WHERE vals IS NOT NULL AND (len(vals) = 0 OR list_count(vals) < len(vals))
"""


def matrix_symmetry_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each square matrix equals its transpose within tolerance."""
    return MX.matrix_symmetric(_rows(spark, base_dir))


def row_dot_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dot product of each row with the next row of its matrix."""
    return MX.row_dot_next(_rows(spark, base_dir))


def stack_rows_by_width(spark: SparkSession, base_dir: str) -> DataFrame:
    """All rows of equal length stacked per length."""
    return MX.stack_by_width(_rows(spark, base_dir))


STACK_ROWS_BY_WIDTH_SQL = """
SELECT CAST(len(vals) AS INTEGER) AS w,
  row_number() OVER (PARTITION BY len(vals) ORDER BY matrix_id, row_idx) - 1 AS stacked_idx,
  matrix_id, row_idx, vals
FROM matrix_rows WHERE vals IS NOT NULL
"""


def vector_elementwise(spark: SparkSession, base_dir: str) -> DataFrame:
    """Affine map, square root, log, clipping and cast of each row vector."""
    v = F.col("vals")
    return _rows(spark, base_dir).select(
        "matrix_id", "row_idx", F.transform(v, lambda e: 2 * e + 1).alias("affine"),
        V.vec_math(v, "sqrt").alias("sqrt_v"), V.vec_math(v, "log").alias("log_v"),
        V.vec_where(v, lambda e: e >= 0, 0).alias("clipped"), V.vec_cast(v, "double").alias("as_double"))


def vector_mask_gather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mask, selection, matching positions and gathered positions."""
    v = F.col("vals")

    def big(e):
        return e > 50
    return _rows(spark, base_dir).select(
        "matrix_id", "row_idx", V.vec_mask(v, big).alias("mask"), V.vec_select(v, big).alias("selected"),
        V.vec_argwhere(v, big).alias("positions"), V.vec_gather(v, [0, 2, 4]).alias("gathered"))


def principal_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five leading principal components of the embeddings."""
    return linalg.principal_components(read_table(spark, base_dir, "embeddings"), "embedding", 5)


def embedding_centering(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each embedding minus the mean embedding (per dimension, over the rows
    that have a vector). The mean vector is one aggregate; it has one value
    per dimension, so it is applied to every row as a literal."""
    emb = read_table(spark, base_dir, "embeddings").where(F.col("embedding").isNotNull())
    cells = emb.select(F.posexplode(F.col("embedding").cast("array<double>")).alias("j", "x"))
    means = {r["j"]: r["m"] for r in cells.groupBy("j").agg(F.avg("x").alias("m")).collect()}
    vec = [means.get(j, 0.0) for j in range(len(means))]
    rows = emb.select(F.lit(0).cast("bigint").alias("matrix_id"), "vec_id",
                      F.col("embedding").cast("array<double>").alias("vals"))
    centered = MX.matrix_broadcast(rows, vec, "-")
    return centered.select("vec_id", F.col("vals").alias("centered"))


def embedding_label_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding's similarity to the mean of its label and to the closest
    mean of any label; where these differ, the label may be wrong."""
    return centroids.label_similarities(read_table(spark, base_dir, "embeddings"), "vec_id", "embedding", "label", width=64)
