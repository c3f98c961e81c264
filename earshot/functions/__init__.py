"""Scalar and aggregate expressions shared by the operators.

These helpers take and return Spark SQL strings for ``selectExpr``, ``where`` and ``expr``. Each
``Column`` operation makes several JVM calls, so building the wide projections here would take
longer than running many of the queries. A SQL string needs one call and produces the same plan.
"""
