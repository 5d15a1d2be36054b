"""Predefined jobs that run on a directory of shop tables.

Every public function here takes ``(spark, data_dir)`` and returns its result as a DataFrame. Where a result
can be expressed in SQL, an equivalent DuckDB query is defined next to the job, and the tests compare the two.
"""
