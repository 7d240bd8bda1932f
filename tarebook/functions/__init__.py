"""Column expressions built from Spark's built-in functions.

Arguments are column names or SQL expressions, as in `selectExpr`. Results are independent of the
session time zone and ANSI mode.
"""
