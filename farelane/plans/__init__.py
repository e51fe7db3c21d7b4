"""Jobs, one function ``(spark, root)`` per query, grouped by domain.

``root`` is a folder holding one Parquet file per input table. Each module
also keeps, as top-level constants, DuckDB SQL stating what its deterministic
queries return; the tests compare the Spark result with it.
"""
