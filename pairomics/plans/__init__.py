"""Predefined queries over a data directory, using the default design and cutoffs.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write results also take
an ``output_dir``, which defaults to a new directory under the session's shared checkpoint directory.
The ``sql`` directory has DuckDB SQL equivalents of most queries, for cross-checking.
"""
