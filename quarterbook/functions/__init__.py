"""Builders for row-level Spark SQL expressions.

Each function takes a SQL string (usually a column name) and returns a SQL string for `selectExpr`,
`where` or `expr`. A wide projection then needs one JVM call instead of one call per operator, and
everything stays inside whole-stage code generation. String values must be escaped with `sql.quoted`
before being interpolated into an expression.
"""
