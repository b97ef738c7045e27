"""Named queries over a directory of Parquet tables.

Every public function here takes ``(spark, data_dir)`` and returns a DataFrame. Those that write
tables or models also take an ``output`` directory, by default a new one under the shared directory.
Each module has a matching ``*_sql`` module with equivalent DuckDB SQL, used as a test reference.
"""
