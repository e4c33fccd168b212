"""Jobs over the input tables: each function takes ``(spark, base_dir)``,
where ``base_dir`` holds one Parquet file per table, and returns a
DataFrame. Where SQL can state the result, a ``*_SQL`` constant beside the
job gives it for an independent engine (tables as views under their names).
"""
