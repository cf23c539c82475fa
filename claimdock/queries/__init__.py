"""Entry points that run each job on a folder of tables: `query(spark, data_dir) -> DataFrame`.

The input folder is never modified. Queries that write data use a new store in the shared folder.
`sql/` reimplements many of the queries in DuckDB SQL as an independent reference for the tests.
"""
