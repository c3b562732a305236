"""End-to-end jobs, one module per domain.

Every job is a function ``(spark, source, **settings) -> DataFrame``. ``source`` is a directory of
input tables or a mapping from table name to DataFrame. Jobs that write data take an ``output``
directory, which defaults to a new one under the cluster's shared directory. The ``*_sql`` modules
contain equivalent DuckDB queries that the tests use as reference implementations.
"""
