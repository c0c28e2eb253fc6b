"""Spark SQL expression builders.

Each builder takes SQL strings, such as column names, and returns an expression for ``selectExpr``, ``where`` or
``derive_columns``. Only built-in functions are used. Strings let a whole expression reach the JVM in one call,
and allow expressions to be defined at module level before a SparkSession exists.
"""
