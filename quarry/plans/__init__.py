"""Complete jobs, each ``job(spark, data_dir) -> DataFrame`` over a folder of Parquet
tables, grouped by data domain. Jobs with a ``<NAME>_SQL`` constant beside them have
their result stated in DuckDB SQL as well."""
