"""Entry points that run each job, audit and report from a SparkSession and a dataset directory.

No existing warehouse is required. Queries that write tables use a scratch warehouse, so they act
as dry runs of the real jobs on a data snapshot. Each module has a companion `_sql` module with
reference queries in plain DuckDB SQL, which the tests compare the results against.
"""
