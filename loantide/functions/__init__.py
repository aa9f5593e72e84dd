"""Scalar SQL expression builders.

Each takes and returns Spark SQL strings for use in `selectExpr`, `where` or `expr`. A composed
expression is therefore sent to Spark in a single call and runs in generated JVM code.
"""
