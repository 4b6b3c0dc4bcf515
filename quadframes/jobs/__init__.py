"""Ready-to-run jobs: functions that take ``(spark, tables)`` and return their main result.

``tables`` is a directory of ``<name>.parquet`` tables, or a mapping from names to locations. A job
that writes takes an ``output`` location and publishes all its tables there as one new version;
the default is a new path in the shared checkpoint directory. Keyword arguments set the query
parameters.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL to cross-check results.
"""
