"""Entry points that run each table, report and job directly on Parquet exports, given `(spark, folder)`.

Jobs write to a new directory under the checkpoint folder and return the stored output. Each module has a
companion `*_sql` module with equivalent DuckDB queries, where the result can be expressed in SQL.
"""
