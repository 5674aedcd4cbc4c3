"""Reusable scalar functions built as Spark SQL expressions.

Each function takes SQL expressions (usually column names) and returns a SQL expression. The result works in
``selectExpr``, ``where`` and the SQL functions of :mod:`airgrid.functions.registry`, and is evaluated entirely
in the JVM.
"""
