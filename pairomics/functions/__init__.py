"""Formulas and small per-row helpers that the operators are built from.

Most functions here take and return Spark SQL expression strings, for use in ``selectExpr``,
``F.expr`` and ``spark.sql``. This keeps long formulas close to their mathematical notation and
sends each to the JVM in a single call.
"""
