"""Row-level logic, written as Spark SQL expressions.

The functions take and return SQL strings for ``selectExpr``, ``where`` or ``expr``. A string needs
one JVM call, whereas building a nested ``Column`` takes hundreds, repeated in every micro-batch.
Arguments must be column names or other expressions that need no parentheses.
"""
